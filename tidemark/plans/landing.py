"""Landing-area jobs: snapshots, partitioned layouts and compaction.

Each job writes to a fresh folder under the shared checkpoint folder and
returns what it wrote, read back, so the result reflects the stored layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ts_lit
from ..session import work_dir
from ..sources import schemas
from ..sources.lake import land_snapshot, landing_folder, read_day, read_snapshot, \
    read_source, write_by_batch, write_by_day, write_compacted

RUN_TS = dt.datetime(2025, 7, 1)
FEED = "custtable_feed"
FEED_SCHEMA = schemas.CUSTTABLE_FEED


def landing_folder_of(spark: SparkSession, data_dir: str, table: str) -> str:
    """The landing folder of ``table`` from its Parquet landing object.

    Falls back to ``<db>_<schema>_<table>`` of the first object of that name.
    """
    objs = read_source(spark, data_dir, "data_objects").where(
        F.lower("object_name") == table.lower())
    rows = objs.select("connection_type", "folder_path", "database_name", "schema_name",
                       "object_name").collect()
    for r in rows:
        if r["connection_type"] == "parquet" and r["folder_path"]:
            return r["folder_path"]
    if rows:
        r = rows[0]
        return landing_folder(r["database_name"], r["schema_name"], r["object_name"])
    return landing_folder("landing", None, table)


def land_table(spark: SparkSession, data_dir: str, table: str, run_ts: dt.datetime,
               root: str) -> str:
    """Copy a source table into ``root/<landing folder>/<run label>``."""
    src = read_source(spark, data_dir, table)
    return land_snapshot(src, f"{root}/{landing_folder_of(spark, data_dir, table)}", run_ts)


def land_source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """vendtrans landed as a Snappy Parquet snapshot named after the run time."""
    root = work_dir(spark, "landing")
    path = land_table(spark, data_dir, "vendtrans", RUN_TS, root)
    return read_snapshot(spark, path, schemas.VENDTRANS)


DAY = dt.date(2025, 3, 15)


def write_feed_by_day(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """The feed written under year/month/day folders of its landing time; one
    day read back, listing only that day's folders."""
    root = work_dir(spark, "by-day")
    write_by_day(read_source(spark, data_dir, FEED), root, "landed_at")
    schema = FEED_SCHEMA + ", year int, month int, day int"
    return read_day(spark, root, day, schema=schema)


def write_feed_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed written as one partition per landing time; rows per stored partition."""
    root = work_dir(spark, "by-batch")
    write_by_batch(read_source(spark, data_dir, FEED), root, "landed_at")
    back = spark.read.schema(FEED_SCHEMA).parquet(root)
    return back.groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows"))


JUNE = (dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1))


def compact_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """June's landed feed rows written as one file and read back unchanged."""
    path = work_dir(spark, "compact")
    feed = read_source(spark, data_dir, FEED)
    batch = feed.where((F.col("landed_at") >= ts_lit(JUNE[0])) & (F.col("landed_at") < ts_lit(JUNE[1])))
    write_compacted(batch, path, files=1)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


# DuckDB SQL stating what the jobs above return, used as test oracles.

LAND_SOURCE_SNAPSHOT_SQL = "SELECT * FROM vendtrans"
WRITE_FEED_BY_DAY_SQL = """
SELECT *, 2025 AS year, 3 AS month, 15 AS day FROM custtable_feed
WHERE landed_at::DATE = DATE '2025-03-15'
"""
WRITE_FEED_BY_BATCH_SQL = "SELECT landed_at, count(*) AS rows FROM custtable_feed GROUP BY 1"
COMPACT_LANDING_BATCH_SQL = """
SELECT * FROM custtable_feed
WHERE landed_at >= TIMESTAMP '2025-06-01' AND landed_at < TIMESTAMP '2025-07-01'
"""
