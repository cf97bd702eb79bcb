"""Serving-side jobs: bulk reload, CDC sync runs and the curated-to-serving job.

Serving tables are written as Parquet tables under a serving folder, with a
constraint-free ``stg_<table>`` twin used for staging each batch.  The same
frames can be written to a SQL database with :mod:`tidemark.sources.jdbc`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.cdc import bulk_reload, sync_serving
from ..operators.prepare import latest_per_key
from ..session import work_dir
from ..sources.lake import read_source, write_table
from .control import ControlStore

SERVING_COLUMNS = ["id", "recid", "isdelete", "sinkmodifiedon", "dataareaid", "accountnum", "name",
                   "email", "custgroup", "creditlimit"]
FEED = "custtable_feed"


def serving_bulk_reload(spark: SparkSession, data_dir: str,
                        run_ts: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Replace the serving table with every feed row that has a record id."""
    root = work_dir(spark, "serving-bulk")
    control = ControlStore(spark, f"{root}/control")
    src = bulk_reload(read_source(spark, data_dir, FEED)).select(*SERVING_COLUMNS)
    obs = Observation(f"bulk-{uuid.uuid4().hex}")
    src = src.observe(obs, F.max("sinkmodifiedon").alias("high"), F.count(F.lit(1)).alias("rows"))
    table = write_table(src, f"{root}/serving/{FEED}")
    control.save_watermark(FEED, obs.get["high"], run_ts)
    control.log(FEED, uuid.uuid4().hex, run_ts, "success", {"source_rows": obs.get["rows"]})
    return table


def latest_change(df: DataFrame, keys=("id",)) -> DataFrame:
    """One row per key: latest change time (NULLs last), then latest landing."""
    return latest_per_key(df, list(keys), ["sinkmodifiedon", "landed_at"],
                          [c for c in SERVING_COLUMNS if c in df.columns])


def run_sync(spark: SparkSession, target: DataFrame, batch: DataFrame, root: str,
             run_ts: dt.datetime, table: str, watermark: dt.datetime | None,
             control: ControlStore | None = None):
    """Stage a batch, sync it into the serving table and record the run.

    The batch is written to the staging twin first (one folder per run) and
    the sync reads it from there, so a failure after staging can be retried
    from the staged rows.  Returns the new serving state and the
    advanced watermark and its folder.
    """
    label = run_ts.strftime("%Y%m%d%H%M%S")
    staged = write_table(batch.select(*target.columns), f"{root}/serving/stg_{table}/run={label}")
    obs = Observation(f"sync-{uuid.uuid4().hex}")
    staged = staged.observe(obs, F.max("sinkmodifiedon").alias("high"),
                            F.count(F.lit(1)).alias("rows"))
    path = f"{root}/serving/{table}/state={label}"
    out = write_table(sync_serving(target, staged, ["id"]), path)
    high = obs.get["high"]
    wm = max(watermark, high) if (watermark is not None and high is not None) else (high or watermark)
    if control is not None:
        control.save_watermark(table, wm, run_ts)
        control.log(table, uuid.uuid4().hex, run_ts, "success", {"source_rows": obs.get["rows"]})
    return out, wm, path


# DuckDB SQL stating what the bulk reload returns, used as a test oracle.
BULK_RELOAD_SQL = """
SELECT id, recid, isdelete, sinkmodifiedon, dataareaid, accountnum, name, email, custgroup,
       creditlimit FROM custtable_feed WHERE recid IS NOT NULL
"""
