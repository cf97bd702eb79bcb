"""Declared column types of load definitions and what they become.

Declared types come from the source database.  Bare ``float`` and ``decimal``
are widened to ``double`` and ``decimal(38,6)`` rather than passed through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared type name (lower case) -> lake column type.
LAKE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "bit": "tinyint",
    "real": "float",
    "float": "double",
    "decimal": "decimal(38,6)",
    "numeric": "decimal(38,6)",
    "datetime2": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
    "date": "date",
}
# Text types map to string with or without a length such as (50) or (max).
TEXT_TYPES = ("nvarchar", "varchar", "uniqueidentifier")
TEXT_PATTERN = r"^(nvarchar|varchar|uniqueidentifier)(\s*\([^)]*\))?$"

# Declared type name (lower case) -> serving database column type.
SQL_TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "bit": "TINYINT",
    "real": "FLOAT",
    "nvarchar": "VARCHAR(MAX)",
    "varchar": "VARCHAR(MAX)",
    "uniqueidentifier": "VARCHAR(MAX)",
    "datetime2": "DATETIME2",
    "timestamp": "DATETIME2",
    "datetime": "DATETIME2",
    "date": "DATE",
}


def lake_type_name(declared: str | None) -> str | None:
    """Python form of :func:`lake_type`, used when building a load spec."""
    if declared is None:
        return None
    d = declared.strip().lower()
    if d in LAKE_TYPES:
        return LAKE_TYPES[d]
    if re.match(TEXT_PATTERN, d):
        return "string"
    return d


def lake_type(declared: Column) -> Column:
    """Column form: declared type text to lake type text."""
    d = F.lower(F.trim(declared))
    expr = F.when(d.rlike(TEXT_PATTERN), F.lit("string"))
    for name, target in LAKE_TYPES.items():
        expr = expr.when(d == F.lit(name), F.lit(target))
    return expr.otherwise(d)


def sql_type(declared: Column) -> Column:
    """Column form: declared type text to serving column type."""
    d = F.lower(F.trim(declared))
    expr = None
    for name, target in SQL_TYPES.items():
        cond = d == F.lit(name)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(declared)
