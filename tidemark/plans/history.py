"""Replaying a change feed as a series of daily type-2 runs, in one plan.

Running a load per day rewrites the history table once per run.  The runs
only interact through the watermark and the per-key version chain, and both
have closed forms:

* The watermark before run r is the largest change time landed by run r-1
  (or the initial watermark), because every visible row newer than the stored
  watermark is kept.  So each row belongs to at most one run: the first run
  after it lands, and only if its change time beats that run's watermark.
  The per-run maxima are one row per run, so the running maximum is tiny.
* Per key, the runs' batch rows form a chain.  A row opens a version when its
  type-2 values differ from the previous row's (the current version always
  carries them), type-1 values of every version end as the last row's, and a
  version's audit time is its opening, its closing, or the last type-1 change
  after it opened.

This is the same result as running :func:`~tidemark.plans.loads.run_load` once
per run in order (the tests check both agree), with one shuffle by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import VALID_FROM_INITIAL, VALID_TO_OPEN, ts_lit
from ..operators.prepare import any_differs, latest_per_key
from ..spec import AUDIT, VALID_FLAG, VALID_FROM, VALID_TO, LoadSpec


def daily_runs(first: dt.datetime, last: dt.datetime, step: dt.timedelta = dt.timedelta(days=1)):
    out, r = [], first
    while r <= last:
        out.append(r)
        r += step
    return out


def replay_history(feed: DataFrame, spec: LoadSpec, runs: list[dt.datetime],
                   first_watermark: dt.datetime, landed_col: str = "landed_at") -> DataFrame:
    """The type-2 table left by running ``spec`` at each time of ``runs``.

    ``opened_at`` is the run that inserted each version.
    """
    spark = feed.sparkSession
    inc, keys = spec.incremental_column, spec.keys
    runs = sorted(runs)
    run_table = spark.createDataFrame([(r,) for r in runs], "run_ts timestamp_ntz")
    # Each row is first seen by the earliest run at or after its landing time:
    # a lookup in the sorted run times (one per run, a bounded literal array).
    w_next = Window.orderBy("run_ts")
    run_times = F.array(*[ts_lit(r) for r in runs])
    first_run = F.array_min(F.filter(run_times, lambda r: r >= F.col(landed_col)))
    rows = feed.withColumn("run_ts", first_run).where(F.col("run_ts").isNotNull())
    # Watermark before each run: running maximum of change times landed so far.
    per_run = rows.groupBy("run_ts").agg(F.max(inc).alias("run_high"))
    marks = (run_table.join(per_run, "run_ts", "left")
             .withColumn("seen", F.max("run_high").over(
                 w_next.rowsBetween(Window.unboundedPreceding, -1)))
             .select("run_ts", F.greatest(F.coalesce("seen", ts_lit(first_watermark)),
                                          ts_lit(first_watermark)).alias("wm")))
    kept = rows.join(F.broadcast(marks), "run_ts").where(F.col(inc) > F.col("wm"))
    kept = kept.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else kept
    mapped = kept.select(*[F.col(n) for n in spec.names], "run_ts", landed_col)
    batch = latest_per_key(mapped, keys + ["run_ts"], list(spec.order_by) + [landed_col])

    by_key = Window.partitionBy(*keys).orderBy("run_ts")
    s1 = [F.lag(c).over(by_key) for c in spec.scd1]
    s2 = [F.lag(c).over(by_key) for c in spec.scd2]
    first = F.lag("run_ts").over(by_key).isNull()
    chain = batch.select(
        "*",
        first.alias("__first"),
        (first | any_differs([F.col(c) for c in spec.scd2], s2)).alias("__opens"),
        (~first & any_differs([F.col(c) for c in spec.scd1], s1)).alias("__t1"),
    )
    whole = Window.partitionBy(*keys)
    last_row = Window.partitionBy(*keys).orderBy("run_ts").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    chain = chain.select(
        "*",
        *[F.last(c).over(last_row).alias(f"__final_{c}") for c in spec.scd1],
        F.max(F.when(F.col("__t1"), F.col("run_ts"))).over(whole).alias("__last_t1"),
    )
    versions = chain.where("__opens")
    nxt = F.lead("run_ts").over(by_key)
    closed_at = nxt
    out = versions.select(
        *[F.col(f"__final_{n}").alias(n) if n in set(spec.scd1) else F.col(n)
          for n in spec.names],
        F.when(F.col("__first"), ts_lit(VALID_FROM_INITIAL)).otherwise(F.col("run_ts"))
        .alias(VALID_FROM),
        F.coalesce(F.timestamp_add("SECOND", F.lit(-1), closed_at), ts_lit(VALID_TO_OPEN))
        .alias(VALID_TO),
        F.when(closed_at.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias(VALID_FLAG),
        F.greatest(F.col("run_ts"), F.coalesce(closed_at, F.col("run_ts")),
                   F.when(F.col("__last_t1") > F.col("run_ts"), F.col("__last_t1"))
                   .otherwise(F.col("run_ts"))).alias(AUDIT),
        F.col("run_ts").alias("opened_at"),
    )
    return out
