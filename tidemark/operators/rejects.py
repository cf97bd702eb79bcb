"""Splitting a batch of text values into typed rows and rejected values.

A cast that fails must not fail the load: the row is held back, and every value that did not fit
is kept with its column, its text and the reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNREADABLE, OUT_OF_RANGE = "unreadable", "out_of_range"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Forms in which a value of a declared type may be delivered; other types take any text.
FORMS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "decimal": NUMBER,
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}
REJECTED = "rejected"
PROBLEMS = "problems"


def rejection(value: Column, dtype: str) -> Column:
    """Why ``value`` is no ``dtype``: unreadable, out_of_range, or NULL where it fits.

    Numbers in plain form can only fail by their size; times can only fail by not existing.
    Decimals beyond the declared places are rounded half away from zero, never rejected.
    """
    kind = dtype.split("(")[0]
    readable = value.rlike(FORMS[kind]) if kind in FORMS else F.lit(True)
    lost = OUT_OF_RANGE if kind in ("int", "bigint", "decimal") else UNREADABLE
    return F.when(value.isNotNull(), F.when(~readable, UNREADABLE)
                  .when(value.try_cast(dtype).isNull(), lost))


def split_rejects(raw: DataFrame, types: Mapping[str, str], row_id: str, path: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Type the text columns of ``raw`` and part the rows that cannot be typed.

    One pass over ``raw`` writes both kinds of rows under ``path``.  Returns the good rows with
    their declared types, and one row per rejected value: the text of ``row_id``, column_name,
    value and reason.
    """
    problems = F.filter(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).alias("value"),
        rejection(F.col(c), dtype).alias("reason")) for c, dtype in types.items()]),
        lambda p: p["reason"].isNotNull())
    typed = [F.col(c).try_cast(dtype).alias(c) for c, dtype in types.items()]
    checked = raw.select(*typed, F.col(row_id).alias("delivered_id"), problems.alias(PROBLEMS))
    checked.withColumn(REJECTED, F.size(PROBLEMS) > 0).write.partitionBy(REJECTED).parquet(
        f"{path}/checked")
    both = raw.sparkSession.read.schema(
        f"{checked._jdf.schema().toDDL()}, {REJECTED} boolean").parquet(f"{path}/checked")
    rejects = both.where(REJECTED).select(F.col("delivered_id").alias(row_id), F.inline(PROBLEMS))
    return both.where(~F.col(REJECTED)).select(*types), rejects
