"""Change-data-capture sync of a curated table into a serving table.

The sync applies, in order: a guarded type-1 merge (batch rows without a
record id neither insert nor update), tombstone flagging (a batch row with a
NULL record id and ``isdelete = 1`` flags its ``id`` as deleted) and a purge
of flagged rows (a NULL flag survives).  When the merge key is the tombstone
id, the three steps share one join of target and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .prepare import any_differs

T, B = "t__", "b__"


def _side(df: DataFrame, prefix: str, names) -> DataFrame:
    return df.select(*[F.col(n).alias(prefix + n) for n in names],
                     F.lit(True).alias(prefix + "_present"))


def guarded_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  guard: str | None = "recid") -> DataFrame:
    """Type-1 merge of every non-key column; rows with a NULL guard are ignored."""
    if guard is not None and guard in batch.columns:
        batch = batch.where(F.col(guard).isNotNull())
    names = target.columns
    t, b = _side(target, T, names), _side(batch.select(*names), B, names)
    j = t.join(b, [t[T + k] == b[B + k] for k in keys], "full_outer")
    t_in, b_in = F.col(T + "_present").isNotNull(), F.col(B + "_present").isNotNull()
    values = [c for c in names if c not in keys]
    upd = t_in & b_in & any_differs([F.col(T + c) for c in values], [F.col(B + c) for c in values])
    take_b = (b_in & ~t_in) | upd
    return j.select(*[F.when(take_b, F.col(B + n)).otherwise(F.col(T + n)).alias(n)
                      for n in names])


def tombstone_ids(batch: DataFrame, id_col: str = "id", guard: str = "recid",
                  flag: str = "isdelete") -> DataFrame:
    """Distinct ids the batch marks as deleted."""
    return batch.where(F.col(guard).isNull() & (F.col(flag) == 1)).select(id_col).distinct()


def apply_tombstones(target: DataFrame, batch: DataFrame, id_col: str = "id",
                     guard: str = "recid", flag: str = "isdelete") -> DataFrame:
    """Set the delete flag on target rows whose id the batch tombstones."""
    ids = tombstone_ids(batch, id_col, guard, flag).withColumn("__dead", F.lit(True))
    j = target.join(ids, id_col, "left")
    return j.withColumn(flag, F.when(F.col("__dead"), F.lit(1).cast(target.schema[flag].dataType))
                        .otherwise(F.col(flag))).drop("__dead").select(*target.columns)


def purge_deleted(df: DataFrame, flag: str = "isdelete") -> DataFrame:
    """Remove rows flagged deleted; a NULL flag survives."""
    return df.where(~F.col(flag).eqNullSafe(F.lit(1)))


def sync_serving(target: DataFrame, batch: DataFrame, keys: Sequence[str], id_col: str = "id",
                 guard: str = "recid", flag: str = "isdelete") -> DataFrame:
    """Guarded merge, tombstone flagging and purge as one step.

    ``batch`` must hold at most one row per key.  With ``keys == [id_col]``
    everything happens in one full outer join; otherwise the steps are
    composed.  Rows whose keys are all NULL never reach the serving table.
    """
    if list(keys) != [id_col]:
        merged = guarded_merge(target, batch, keys, guard)
        out = purge_deleted(apply_tombstones(merged, batch, id_col, guard, flag), flag)
        return out.where(~_all_null(keys))
    names = target.columns
    t, b = _side(target, T, names), _side(batch.select(*names), B, names)
    j = t.join(b, t[T + id_col] == b[B + id_col], "full_outer")
    t_in, b_in = F.col(T + "_present").isNotNull(), F.col(B + "_present").isNotNull()
    guarded = b_in & F.col(B + guard).isNotNull()
    values = [c for c in names if c != id_col]
    upd = t_in & guarded & any_differs([F.col(T + c) for c in values],
                                       [F.col(B + c) for c in values])
    take_b = (guarded & ~t_in) | upd
    dead = t_in & b_in & F.col(B + guard).isNull() & (F.col(B + flag) == 1)
    cols = []
    for n in names:
        v = F.when(take_b, F.col(B + n)).otherwise(F.col(T + n))
        if n == flag:
            v = F.when(dead, F.lit(1).cast(target.schema[flag].dataType)).otherwise(v)
        cols.append(v.alias(n))
    keep = (t_in | guarded)
    return purge_deleted(j.where(keep).select(*cols), flag).where(F.col(id_col).isNotNull())


def _all_null(keys) -> Column:
    out = None
    for k in keys:
        c = F.col(k).isNull()
        out = c if out is None else out & c
    return out


def bulk_reload(source: DataFrame, guard: str = "recid") -> DataFrame:
    """Every source row with a guard value; no deduplication or purge."""
    return source.where(F.col(guard).isNotNull())
