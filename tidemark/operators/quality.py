"""Reconciling a target copy against its source.

One full outer join on the key, NULL-safe comparisons per business column;
keys missing from the target, extra in it, or with differing values are
reported with the names of the differing columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .prepare import any_differs


class ValidationError(Exception):
    """Raised when a reconciliation finds differences and the caller asked to fail."""


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str],
              columns: Sequence[str]) -> DataFrame:
    """Keys that are not equal in source and target: missing, extra or different."""
    names = list(dict.fromkeys(list(keys) + list(columns)))
    s = source.select(*[F.col(n).alias("s__" + n) for n in names], F.lit(True).alias("s__in"))
    t = target.select(*[F.col(n).alias("t__" + n) for n in names], F.lit(True).alias("t__in"))
    j = s.join(t, [s["s__" + k] == t["t__" + k] for k in keys], "full_outer")
    s_in, t_in = F.col("s__in").isNotNull(), F.col("t__in").isNotNull()
    diffs = [F.when(~F.col("s__" + c).eqNullSafe(F.col("t__" + c)), F.lit(c)) for c in columns]
    differs = any_differs([F.col("s__" + c) for c in columns], [F.col("t__" + c) for c in columns])
    status = F.when(~t_in, "missing").when(~s_in, "extra").when(differs, "different")
    out = j.select(*[F.coalesce(F.col("s__" + k), F.col("t__" + k)).alias(k) for k in keys],
                   status.alias("status"),
                   F.when(s_in & t_in & differs, F.concat_ws(",", *diffs)).alias("differing_columns"))
    return out.where(F.col("status").isNotNull())


def count_differences(source: DataFrame, copy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keyless reconciliation: rows that the two sides hold a different number of times.

    Both sides are counted per distinct combination of ``columns`` in one aggregation, so rows
    are never paired and repeats on either side show up with their surplus.  NULL equals NULL.
    """
    sides = [side.select(*columns, F.lit(s).alias("source_rows"), F.lit(1 - s).alias("copy_rows"))
             for side, s in ((source, 1), (copy, 0))]
    counted = sides[0].unionAll(sides[1]).groupBy(*columns).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("copy_rows").alias("copy_rows"))
    return counted.where(F.col("source_rows") != F.col("copy_rows"))


def value_text(table: DataFrame, name: str) -> Column:
    """A column as text; times keep all six places of their seconds."""
    if table.schema[name].dataType.typeName().startswith("timestamp"):
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(name).cast("string")


def column_drift(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str],
                 names: Sequence[str] = ("left_value", "right_value")) -> DataFrame:
    """One row per differing column of each key that both tables hold, with both values.

    NULL equals only NULL.
    """
    a, b = [t.select(key, F.struct(*[value_text(t, c).alias(c) for c in columns]).alias(side))
            for t, side in ((left, "a"), (right, "b"))]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("a")[c].alias(names[0]),
                               F.col("b")[c].alias(names[1])) for c in columns])
    differing = F.filter(pairs, lambda p: ~p[names[0]].eqNullSafe(p[names[1]]))
    return a.join(b, key).select(key, F.inline(differing))
