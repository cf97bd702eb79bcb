"""Preparing a batch for a load: filter, map, type, deduplicate, hash, stamp.

Order matters: the watermark filter runs before deduplication so Catalyst can
push it into the scan, and deduplication is a top-1 window, which Spark plans
as a partial per-partition limit before the shuffle and a final one after it.
A hot key therefore ships at most one row per input partition.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.hashing import row_hash
from ..functions.timefn import VALID_FROM_INITIAL, VALID_TO_OPEN, ts_lit
from ..spec import AUDIT, CHECKSUM_SCD1, CHECKSUM_SCD2, SURROGATE, VALID_FLAG, VALID_FROM, \
    VALID_TO, LoadSpec

_COMPARE = {
    "=": operator.eq, "<>": operator.ne, "<": operator.lt,
    "<=": operator.le, ">": operator.gt, ">=": operator.ge,
}


def compare(c: Column, op: str, value) -> Column:
    """``c op value`` for one of the six comparison operators."""
    try:
        fn = _COMPARE[op.strip()]
    except KeyError:
        raise ValueError(f"unsupported operator {op!r}") from None
    return fn(c, value)


def map_columns(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Mapped columns under their target names, in declared order."""
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for c in spec.columns:
        src = lookup.get(c.source_name.lower())
        if src is None:
            raise ValueError(f"source has no column {c.source_name!r}")
        cols.append(F.col(f"`{src}`").alias(c.target))
    return df.select(*cols)


def conform_types(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Cast mapped columns to their declared lake types."""
    types = dict(df.dtypes)
    casts = {}
    for c in spec.columns:
        if c.dtype and c.target in types and types[c.target] != c.dtype.replace(" ", ""):
            casts[c.target] = F.col(c.target).cast(c.dtype)
    return df.withColumns(casts) if casts else df


def add_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Widen ``df`` to ``schema``: missing columns are added as typed NULLs."""
    have = {c.lower() for c in df.columns}
    cols = [F.col(f.name) if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)


def _literal(value) -> Column:
    if isinstance(value, dt.datetime):
        return ts_lit(value)
    return value if isinstance(value, Column) else F.lit(value)


def incremental_filter(df: DataFrame, column: str, op: str, value, dtype: str = "timestamp_ntz"
                       ) -> DataFrame:
    """Rows where ``column op value``; the stored value is cast to ``dtype``.

    NULL values of the column never pass.
    """
    if value is None:
        raise ValueError("an incremental load needs a stored watermark")
    return df.where(compare(F.col(column), op, _literal(value).cast(dtype)))


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                   ties: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key: order columns descending, NULLs last.

    A NULL key forms one group of its own.  Rows that still tie are compared on the ``ties``
    columns one after another, and the greatest row counts, NULL being lowest; so the same
    rows give the same result in any order.  ``ties`` are all columns unless named: naming
    only the columns that the caller returns keeps the others out of the scan.
    """
    ordered = {o for o in [*keys, *order] if isinstance(o, str)}
    order_cols = [F.col(o).desc_nulls_last() if isinstance(o, str) else o for o in order]
    order_cols += [F.col(c).desc_nulls_last() for c in (df.columns if ties is None else ties)
                   if c not in ordered]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (NULL equals NULL)."""
    cols = list(cols or df.columns)
    return df.select(*cols).dropDuplicates()


def change_hashes(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Type-1 and type-2 checksums over the non-key columns of each class."""
    return df.withColumns({
        CHECKSUM_SCD1: row_hash(spec.scd1),
        CHECKSUM_SCD2: row_hash(spec.scd2),
    })


def key_hash(keys: Sequence[str], all_columns: Sequence[str] = ()) -> Column:
    """Hash of the sorted key columns, or of every mapped column without a key."""
    return row_hash(list(keys) if keys else list(all_columns))


def surrogate_key(keys: Sequence[str], version_ts: Column | None = None) -> Column:
    """64-bit surrogate of the sorted keys, plus the version time for history."""
    return surrogate_of([F.col(k) for k in sorted(keys)], version_ts)


def surrogate_of(keys: Sequence[Column], version_ts: Column | None = None) -> Column:
    """64-bit surrogate of key values in a fixed order.

    Hashing skips NULLs, so composite keys also hash where their NULLs are.
    """
    args = list(keys)
    if len(args) > 1:
        args += [k.isNull() for k in keys]
    if version_ts is not None:
        args.append(version_ts)
    return F.xxhash64(*args)


def stamp_audit(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every row of a run gets the same modification time."""
    return df.withColumn(AUDIT, ts_lit(run_ts))


def stamp_validity(df: DataFrame, valid_from: dt.datetime = VALID_FROM_INITIAL) -> DataFrame:
    """An open type-2 interval and the current flag."""
    return df.withColumns({
        VALID_FROM: ts_lit(valid_from),
        VALID_TO: ts_lit(VALID_TO_OPEN),
        VALID_FLAG: F.lit(1).cast("tinyint"),
    })


def business_columns(spec: LoadSpec,
                     exclude: Sequence[str] = ("id", "sinkcreatedon", "sinkmodifiedon")
                     ) -> list[str]:
    """Type-1 and type-2 columns of a load without the replication id and times.

    ``exclude`` names source columns, in any case.
    """
    return [c.target for c in spec.columns
            if (c.scd1 or c.scd2) and c.source_name.lower() not in exclude]


def any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """NULL-safe: true when any pair of values differs."""
    if not left:
        return F.lit(False)
    return reduce(operator.or_, [~a.eqNullSafe(b) for a, b in zip(left, right)])


def all_null(cols: Sequence[str]) -> Column:
    return reduce(operator.and_, [F.col(c).isNull() for c in cols])


def source_column(df: DataFrame, spec: LoadSpec, name: str) -> Column:
    """The source column behind a target name, as its declared type.

    A name that is not mapped is looked up in the source as it is.
    """
    mapped = next((c for c in spec.columns if c.target.lower() == name.lower()), None)
    wanted = (mapped.source_name if mapped else name).lower()
    found = next((c for c in df.columns if c.lower() == wanted), None)
    if found is None:
        raise ValueError(f"source has no column {wanted!r}")
    column = F.col(f"`{found}`")
    if mapped and mapped.dtype and dict(df.dtypes)[found] != mapped.dtype.replace(" ", ""):
        return column.cast(mapped.dtype)
    return column


def latest_source_rows(source: DataFrame, spec: LoadSpec, order_extra: Sequence[str] = ()
                       ) -> DataFrame:
    """The newest source row per key of a load, all source columns included.

    Rows are ordered by the spec's order columns, then ``order_extra``, newest first, then by
    all other source columns in their order.  Loads and the checks on them share this order.
    Ordering happens before columns are renamed, so an order column need not be mapped.
    """
    keys = [source_column(source, spec, k) for k in spec.keys]
    order = [source_column(source, spec, o).desc_nulls_last() for o in spec.order_by]
    return latest_per_key(source, keys, order + list(order_extra))


def prepare_batch(source: DataFrame, spec: LoadSpec, watermark=None,
                  order_extra: Sequence[str] = ()) -> DataFrame:
    """Filter by the watermark, keep one row per key, map and type the columns.

    ``order_extra`` are source columns that break ties after the spec's order columns, newest
    first.  Without a key, one row is kept per distinct combination of mapped columns.
    """
    df = source
    if spec.is_incremental and watermark is not None:
        column = source_column(df, spec, spec.incremental_column)
        df = df.where(compare(column, spec.incremental_operator, _literal(watermark)))
    if spec.keys:
        df = latest_source_rows(df, spec, order_extra)
    df = conform_types(map_columns(df, spec), spec)
    return df if spec.keys else dedup_rows(df, spec.names)
