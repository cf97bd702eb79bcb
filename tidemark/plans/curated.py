"""Curated loads of the replicated customer entity (``custtable_feed``).

The feed holds change rows as landed in hourly snapshots.  A run at time R sees
the snapshots landed by R, keeps rows changed after the stored watermark and
the newest row per ``id`` (latest change time, then latest landing), and
merges that batch into the curated table.  The jobs here run that load as a
type-1 table, a hybrid type-2 history table, an append log or a full refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ts_lit
from ..operators.merge import classify_changes
from ..operators.prepare import latest_per_key
from ..session import work_dir
from ..sources.lake import read_source
from ..spec import ColumnSpec, LoadSpec
from .control import ControlStore
from .loads import audit_frame, run_load, state_path

FEED = "custtable_feed"
D = dt.datetime

# Runs of the two-run loads: the first sees snapshots landed by R1, the second
# everything landed by R2; W0 is the watermark stored before the first run.
R1 = D(2025, 4, 1)
R2 = D(2025, 7, 1)
W0 = D(2025, 1, 1)

CURATED_COLUMNS = ["id", "recid", "isdelete", "sinkmodifiedon", "dataareaid", "accountnum",
                   "name", "email", "custgroup", "creditlimit", "note", "recversion"]
SCD1_COLUMNS = ["recid", "isdelete", "sinkmodifiedon", "dataareaid", "accountnum", "name",
                "email", "custgroup", "creditlimit"]

# Type-1 table: every business column is overwritten; note and recversion are
# written on insert only.
CUSTOMER_SCD1 = LoadSpec.build(
    CURATED_COLUMNS, keys=["id"], scd1=SCD1_COLUMNS, order_by=("sinkmodifiedon",),
    incremental_column="sinkmodifiedon", incremental_operator=">")

# Hybrid history table: custgroup and creditlimit open versions; creditlimit is
# also type 1, so it is overwritten on closed versions too.
CUSTOMER_SCD2 = LoadSpec.build(
    CURATED_COLUMNS, keys=["id"],
    scd1=[c for c in SCD1_COLUMNS if c != "custgroup"], scd2=["custgroup", "creditlimit"],
    order_by=("sinkmodifiedon",), incremental_column="sinkmodifiedon", incremental_operator=">")

# Append log: no comparison with the target.
CUSTOMER_APPEND = LoadSpec.build(
    [c for c in CURATED_COLUMNS if c != "recversion"], keys=["id"], order_by=("sinkmodifiedon",),
    incremental_column="sinkmodifiedon", incremental_operator=">", is_merge=False)

# Account master: every column has a new name, and an account is known by company and number.
ACCOUNT_MASTER = LoadSpec(
    columns=(ColumnSpec("company", "dataareaid", key=True),
             ColumnSpec("account", "accountnum", key=True),
             ColumnSpec("customer_name", "name", scd1=True),
             ColumnSpec("contact", "email", scd1=True),
             ColumnSpec("customer_group", "custgroup", scd1=True),
             ColumnSpec("credit_limit", "creditlimit", "decimal(38,6)", scd1=True),
             ColumnSpec("changed_at", "sinkmodifiedon", "timestamp_ntz", scd1=True)),
    order_by=("changed_at",), incremental_column="changed_at")

ORDER_EXTRA = ("landed_at",)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, FEED)


def landed_by(feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """What a run at ``run_ts`` can see: snapshots landed at or before it."""
    return feed.where(F.col("landed_at") <= ts_lit(run_ts))


# Each run is (run time, landing bound); a bound of None sees the whole feed.
TWO_RUNS = ((R1, R1), (R2, None))


def two_runs(spark: SparkSession, feed: DataFrame, spec: LoadSpec, mode: str, name: str,
             runs=TWO_RUNS, first_watermark: dt.datetime = W0):
    """Run a load once per run time on an empty target; return every run."""
    root = work_dir(spark, name)
    control = ControlStore(spark, f"{root}/control")
    target, wm, out = None, first_watermark, []
    for r, bound in runs:
        visible = feed if bound is None else landed_by(feed, bound)
        run = run_load(spark, visible, spec, r, state_path(f"{root}/table", r), target=target,
                       watermark=wm, mode=mode, order_extra=ORDER_EXTRA, control=control,
                       task=name)
        target, wm = run.table, run.watermark
        out.append(run)
    return out, control


def curated_scd1_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 curated customer table after two incremental runs."""
    runs, _ = two_runs(spark, read_feed(spark, data_dir), CUSTOMER_SCD1, "merge", "curated_scd1")
    return runs[-1].table


def curated_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid type-2 customer history after two incremental runs."""
    runs, _ = two_runs(spark, read_feed(spark, data_dir), CUSTOMER_SCD2, "merge", "curated_scd2")
    return runs[-1].table


def curated_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append log of each run's deduplicated batch."""
    runs, _ = two_runs(spark, read_feed(spark, data_dir), CUSTOMER_APPEND, "append",
                       "curated_append")
    return runs[-1].table.select(*CUSTOMER_APPEND.names, "dwh_id", "etllastmodifiedtimestamp")


def curated_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reload of the whole feed at R2; no watermark applies."""
    runs, _ = two_runs(spark, read_feed(spark, data_dir), CUSTOMER_SCD1, "full",
                       "curated_full", runs=((R2, None),))
    return runs[-1].table.select(*CUSTOMER_SCD1.names, "etllastmodifiedtimestamp")


def customer_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account master after two incremental runs, under renamed columns and a two-column key.

    An account without a company or without a number never matches an earlier row, so each run
    that reads it inserts it again; rows without both are purged.
    """
    runs, _ = two_runs(spark, read_feed(spark, data_dir), ACCOUNT_MASTER, "merge", "accounts")
    return runs[-1].table.select(*ACCOUNT_MASTER.names, "dwh_id", "etllastmodifiedtimestamp")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row of the second type-1 run: batch size and change counts."""
    runs, _ = two_runs(spark, read_feed(spark, data_dir), CUSTOMER_SCD1, "merge", "load_audit")
    return audit_frame(spark, R2, runs[-1].audit)


# What the jobs on current states return or compare; these columns also decide ties.
STATE_COLUMNS = ["recid", "dataareaid", "accountnum", "name", "email", "custgroup", "creditlimit",
                 "isdelete"]


def current_state(feed: DataFrame, keep_deleted: bool = False,
                  by_version: bool = True) -> DataFrame:
    """Latest known row per non-NULL id: latest change time (NULLs last), then
    latest landing, then largest record version.  Deleted ids are dropped
    unless ``keep_deleted``."""
    order = ["sinkmodifiedon", "landed_at"] + (["recversion"] if by_version else [])
    latest = latest_per_key(feed.where(F.col("id").isNotNull()), ["id"], order, STATE_COLUMNS)
    if not keep_deleted:
        latest = latest.where(~F.col("isdelete").eqNullSafe(F.lit(1)))
    return latest


def current_entity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each customer entity, deleted entities dropped."""
    return current_state(read_feed(spark, data_dir)).select(
        "id", "recid", "sinkmodifiedon", "dataareaid", "accountnum", "name", "email",
        "custgroup", "creditlimit")


def change_classification(spark: SparkSession, data_dir: str,
                          split: dt.datetime = R1) -> DataFrame:
    """Each id of the batch landed after ``split`` against the state before it."""
    feed = read_feed(spark, data_dir)
    target = current_state(feed.where(F.col("landed_at") <= ts_lit(split)), keep_deleted=True)
    batch = current_state(feed.where(F.col("landed_at") > ts_lit(split)), keep_deleted=True)
    return classify_changes(target, batch, ["id"], ["email", "name", "dataareaid"], ["custgroup"])


# DuckDB SQL stating what the jobs above return, used as test oracles.

_DEDUP = ("QUALIFY row_number() OVER (PARTITION BY id ORDER BY sinkmodifiedon DESC NULLS LAST, "
          "landed_at DESC NULLS LAST) = 1")
_COLS = ("id, recid, isdelete, sinkmodifiedon, dataareaid, accountnum, name, email, custgroup, "
         "creditlimit, note, recversion")
_DIFF1 = " OR ".join(f"t.{c} IS DISTINCT FROM b.{c}" for c in SCD1_COLUMNS)

RUN_BATCHES_SQL = f"""
b1 AS (SELECT * FROM custtable_feed
       WHERE landed_at <= TIMESTAMP '2025-04-01' AND sinkmodifiedon > TIMESTAMP '2025-01-01'),
w1 AS (SELECT max(sinkmodifiedon) AS w FROM b1),
d1 AS (SELECT * FROM b1 {_DEDUP}),
b2 AS (SELECT f.* FROM custtable_feed f, w1 WHERE f.sinkmodifiedon > w1.w),
d2 AS (SELECT * FROM b2 {_DEDUP})
"""

CUSTOMER_TYPE1_AFTER_TWO_RUNS_SQL = f"""
WITH {RUN_BATCHES_SQL},
t1 AS (SELECT {_COLS}, TIMESTAMP '2025-04-01' AS etllastmodifiedtimestamp
       FROM d1 WHERE id IS NOT NULL)
SELECT t.* FROM t1 t WHERE t.id NOT IN (SELECT id FROM d2 WHERE id IS NOT NULL)
UNION ALL
SELECT t.id,
       {", ".join(f"CASE WHEN {_DIFF1} THEN b.{c} ELSE t.{c} END AS {c}" if c in SCD1_COLUMNS
                  else f"t.{c}" for c in CURATED_COLUMNS[1:])},
       CASE WHEN {_DIFF1} THEN TIMESTAMP '2025-07-01' ELSE t.etllastmodifiedtimestamp END
FROM t1 t JOIN d2 b ON t.id = b.id
UNION ALL
SELECT {_COLS}, TIMESTAMP '2025-07-01' FROM d2
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t1)
"""

CUSTOMER_APPEND_LOG_SQL = f"""
WITH {RUN_BATCHES_SQL}
SELECT id, recid, isdelete, sinkmodifiedon, dataareaid, accountnum, name, email, custgroup,
       creditlimit, note, TIMESTAMP '2025-04-01' AS etllastmodifiedtimestamp
FROM d1 WHERE id IS NOT NULL
UNION ALL
SELECT id, recid, isdelete, sinkmodifiedon, dataareaid, accountnum, name, email, custgroup,
       creditlimit, note, TIMESTAMP '2025-07-01' FROM d2 WHERE id IS NOT NULL
"""

CUSTOMER_FULL_RELOAD_SQL = f"""
SELECT {_COLS}, TIMESTAMP '2025-07-01' AS etllastmodifiedtimestamp
FROM custtable_feed WHERE id IS NOT NULL {_DEDUP}
"""

SECOND_RUN_AUDIT_SQL = f"""
WITH {RUN_BATCHES_SQL},
t1 AS (SELECT * FROM d1 WHERE id IS NOT NULL)
SELECT TIMESTAMP '2025-07-01' AS run_time,
       (SELECT count(*) FROM b2) AS source_rows,
       (SELECT count(*) FROM d2) AS batch_rows,
       (SELECT count(*) FROM d2 b WHERE NOT EXISTS (SELECT 1 FROM t1 t WHERE t.id = b.id))
         AS inserted,
       (SELECT count(*) FROM d2 b JOIN t1 t ON t.id = b.id WHERE {_DIFF1}) AS updated,
       (SELECT count(*) FROM d2 b JOIN t1 t ON t.id = b.id WHERE NOT ({_DIFF1})) AS unchanged,
       (SELECT count(*) FROM d2 WHERE id IS NULL) AS purged,
       'success' AS status
"""

_LATEST = ("QUALIFY row_number() OVER (PARTITION BY id ORDER BY sinkmodifiedon DESC NULLS LAST, "
           "landed_at DESC NULLS LAST, recversion DESC NULLS LAST) = 1")

CURRENT_ENTITIES_SQL = f"""
SELECT id, recid, sinkmodifiedon, dataareaid, accountnum, name, email, custgroup, creditlimit
FROM (SELECT * FROM custtable_feed WHERE id IS NOT NULL {_LATEST})
WHERE isdelete IS DISTINCT FROM 1
"""

CHANGE_TYPES_SQL = f"""
WITH t AS (SELECT * FROM custtable_feed
           WHERE id IS NOT NULL AND landed_at <= TIMESTAMP '2025-04-01' {_LATEST}),
b AS (SELECT * FROM custtable_feed
      WHERE id IS NOT NULL AND landed_at > TIMESTAMP '2025-04-01' {_LATEST})
SELECT coalesce(b.id, t.id) AS id,
  CASE WHEN t.id IS NULL THEN 'new' WHEN b.id IS NULL THEN 'absent'
       WHEN (t.email IS DISTINCT FROM b.email OR t.name IS DISTINCT FROM b.name
             OR t.dataareaid IS DISTINCT FROM b.dataareaid)
            AND t.custgroup IS DISTINCT FROM b.custgroup THEN 'both'
       WHEN t.email IS DISTINCT FROM b.email OR t.name IS DISTINCT FROM b.name
            OR t.dataareaid IS DISTINCT FROM b.dataareaid THEN 'scd1'
       WHEN t.custgroup IS DISTINCT FROM b.custgroup THEN 'scd2'
       ELSE 'unchanged' END AS change_type
FROM t FULL OUTER JOIN b ON t.id = b.id
"""


# Daily runs of the history replay, each at midnight.
REPLAY_FIRST = D(2025, 1, 2)
REPLAY_LAST = D(2025, 7, 1)


def scd2_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer history left by daily hybrid type-2 runs over the feed."""
    from .history import daily_runs, replay_history
    out = replay_history(read_feed(spark, data_dir), CUSTOMER_SCD2,
                         daily_runs(REPLAY_FIRST, REPLAY_LAST), W0)
    return out.select("id", "custgroup", "creditlimit", "email", "validfromdate", "validtodate",
                      "validflag", "etllastmodifiedtimestamp")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the daily runs, with every tie between feed rows decided.

    Of the rows of one id that share change and landing time, the greatest in the order of
    the feed's columns counts, with NULL lowest.
    """
    from .history import daily_runs, replay_history
    feed = read_feed(spark, data_dir)
    tied = ["id", "sinkmodifiedon", "landed_at"]
    rest = F.struct(*[c for c in feed.columns if c not in tied])
    rows = feed.groupBy(*tied).agg(F.max(rest).alias("rest")).select(*tied, "rest.*")
    return replay_history(rows, CUSTOMER_SCD2, daily_runs(REPLAY_FIRST, REPLAY_LAST), W0)


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every customer, and the run that opened it."""
    return customer_history(spark, data_dir).where("validflag = 1").select(
        "id", *SCD1_COLUMNS, "validfromdate", "opened_at", "etllastmodifiedtimestamp")


# Month starts at which the customer groups are counted.
GROUP_DATES = [D(2025, month, 1) for month in range(2, 8)]


def customer_groups_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per customer group as of each month start, read from the history."""
    dates = F.filter(F.array(*map(ts_lit, GROUP_DATES)),
                     lambda t: t.between(F.col("validfromdate"), F.col("validtodate")))
    held = customer_history(spark, data_dir).select(F.explode(dates).alias("as_of"), "custgroup")
    return held.groupBy("as_of", "custgroup").agg(F.count("*").alias("customers"))


def landing_load(spark: SparkSession, landing_root: str, name: str = "landing_load"):
    """The type-1 two-run load over a landing folder of snapshot files.

    All files are read together; snapshots written with fewer columns are
    widened by Parquet schema merging, and the landing time (a partition
    column of the folder) is brought back to ``timestamp_ntz``.
    """
    from ..sources.lake import scan_landing
    feed = scan_landing(spark, landing_root, merge_schema=True)
    feed = feed.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    runs, _ = two_runs(spark, feed, CUSTOMER_SCD1, "merge", name)
    return runs[-1].table

_DIFF2 = " OR ".join(f"t.{c} IS DISTINCT FROM b.{c}" for c in CUSTOMER_SCD2.scd2)
_DIFF1H = " OR ".join(f"t.{c} IS DISTINCT FROM b.{c}" for c in CUSTOMER_SCD2.scd1)

CUSTOMER_HISTORY_AFTER_TWO_RUNS_SQL = f"""
WITH {RUN_BATCHES_SQL},
t1 AS (SELECT {_COLS} FROM d1 WHERE id IS NOT NULL),
m AS (SELECT t.*, b.id AS b_id,
             {", ".join(f"b.{c} AS b_{c}" for c in CURATED_COLUMNS[1:])},
             ({_DIFF2}) AS d2, ({_DIFF1H}) AS d1
      FROM t1 t LEFT JOIN d2 b ON t.id = b.id)
SELECT id, {", ".join(f"CASE WHEN b_id IS NOT NULL AND d1 THEN b_{c} ELSE {c} END AS {c}"
                      if c in CUSTOMER_SCD2.scd1 else c for c in CURATED_COLUMNS[1:])},
       CASE WHEN b_id IS NOT NULL AND (d1 OR d2) THEN TIMESTAMP '2025-07-01'
            ELSE TIMESTAMP '2025-04-01' END AS etllastmodifiedtimestamp,
       TIMESTAMP '1900-01-01' AS validfromdate,
       CASE WHEN b_id IS NOT NULL AND d2 THEN TIMESTAMP '2025-06-30 23:59:59'
            ELSE TIMESTAMP '2099-12-31 23:59:59' END AS validtodate,
       CASE WHEN b_id IS NOT NULL AND d2 THEN 0 ELSE 1 END AS validflag
FROM m
UNION ALL
SELECT b_id, {", ".join(f"b_{c}" for c in CURATED_COLUMNS[1:])}, TIMESTAMP '2025-07-01',
       TIMESTAMP '2025-07-01', TIMESTAMP '2099-12-31 23:59:59', 1
FROM m WHERE b_id IS NOT NULL AND d2
UNION ALL
SELECT {_COLS}, TIMESTAMP '2025-07-01', TIMESTAMP '1900-01-01', TIMESTAMP '2099-12-31 23:59:59', 1
FROM d2 WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t1)
"""
