"""Run state of loads: stored watermarks and the run log.

Both are append-only Parquet tables under one folder.  A watermark is stored
only after the load that produced it has been written; a failed load appends
a failed log row and re-raises.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ts_lit
from ..sources.lake import read_state

WATERMARKS = ("task string, watermark timestamp_ntz, run_time timestamp_ntz")
RUN_LOG = (
    "task string, lineage_id string, run_time timestamp_ntz, status string, "
    "source_rows bigint, batch_rows bigint, inserted bigint, updated bigint, "
    "unchanged bigint, purged bigint, error string, watermark timestamp_ntz, path string, "
    "lower_bound timestamp_ntz")
CENSUS = ("table_name string, changed_rows bigint, run_time timestamp_ntz")


def log_row(task: str, lineage_id: str, run_ts: dt.datetime, status: str,
            metrics: dict | None = None, error: str | None = None,
            watermark: dt.datetime | None = None, path: str | None = None,
            lower_bound: dt.datetime | None = None) -> tuple:
    """One row of the run log."""
    m = metrics or {}
    return (task, lineage_id, run_ts, status, m.get("source_rows"), m.get("batch_rows"),
            m.get("inserted"), m.get("updated"), m.get("unchanged"), m.get("purged"), error,
            watermark, path, lower_bound)


class ControlStore:
    """Watermarks, run log and census rows kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _append(self, name: str, schema: str, rows: list[tuple]) -> None:
        # Each append is its own folder, so concurrent tasks never share a
        # writer's temporary folder.
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{self._path(name)}/{uuid.uuid4().hex}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_state(self.spark, f"{self._path(name)}/*", schema)

    def watermark(self, task: str, default: dt.datetime | None = None) -> dt.datetime | None:
        """The latest stored watermark of ``task``: saved directly or with a successful run."""
        saved = self._read("watermarks", WATERMARKS).where(F.col("task") == task)
        runs = self.run_log().where((F.col("task") == task) & (F.col("status") == "success")
                                    & F.col("watermark").isNotNull())
        both = saved.select("watermark", "run_time").unionByName(runs.select("watermark",
                                                                             "run_time"))
        rows = both.orderBy(F.col("run_time").desc()).limit(1).collect()
        return rows[0]["watermark"] if rows else default

    def save_watermark(self, task: str, value: dt.datetime | None, run_ts: dt.datetime) -> None:
        self._append("watermarks", WATERMARKS, [(task, value, run_ts)])

    def save_watermarks(self, found: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Store ``new_watermark`` of each ``task_id`` once ``found`` is complete.

        ``found`` is computed and written first; only then do its values take effect.  Returns
        it as written.
        """
        path = f"{self._path('found')}/{uuid.uuid4().hex}"
        found.write.parquet(path)
        written = self.spark.read.parquet(path)
        written.select(F.col("task_id").cast("string").alias("task"),
                       F.col("new_watermark").alias("watermark"),
                       ts_lit(run_ts).alias("run_time")).write.parquet(
            f"{self._path('watermarks')}/{uuid.uuid4().hex}")
        return written

    def successful_runs(self) -> DataFrame:
        """Runs that stored a watermark.  Every one is kept; the latest is in force."""
        return self.run_log().where((F.col("status") == "success") & F.col("watermark").isNotNull())

    def latest_watermarks(self) -> dict[str, dt.datetime]:
        """The watermark in force for each task, from the run log."""
        latest = self.successful_runs().groupBy("task").agg(F.max_by("watermark", "run_time"))
        return {task: value for task, value in latest.collect()}

    def watermark_history(self) -> DataFrame:
        """Every stored watermark, with the bound that its run started from and the rows it read."""
        return self.successful_runs().select(
            "run_time", "task", "lower_bound", F.col("source_rows").alias("rows_read"),
            F.col("watermark").alias("new_watermark"))

    def log(self, task: str, lineage_id: str, run_ts: dt.datetime, status: str,
            metrics: dict | None = None, error: str | None = None,
            watermark: dt.datetime | None = None, path: str | None = None,
            lower_bound: dt.datetime | None = None) -> None:
        """Append one run-log row; a successful run may carry its new watermark and the
        folder it wrote, so that both become valid together."""
        self.log_all([log_row(task, lineage_id, run_ts, status, metrics, error, watermark, path,
                              lower_bound)])

    def log_all(self, rows: list[tuple]) -> None:
        """Append the rows of several tasks in one write, so that they become valid together."""
        self._append("run_log", RUN_LOG, rows)

    def table_paths(self, task: str) -> list[str]:
        """The folders that successful runs of ``task`` wrote, oldest first."""
        runs = self.run_log().where((F.col("task") == task) & (F.col("status") == "success")
                                    & F.col("path").isNotNull())
        return [r["path"] for r in runs.orderBy("run_time", "watermark").select("path").collect()]

    def run_log(self) -> DataFrame:
        return self._read("run_log", RUN_LOG)

    def watermarks(self) -> DataFrame:
        return self._read("watermarks", WATERMARKS)

    def write_census(self, census: DataFrame, run_ts: dt.datetime) -> None:
        census.select("table_name", "changed_rows").withColumn(
            "run_time", ts_lit(run_ts)).write.parquet(
            f"{self._path('census')}/{uuid.uuid4().hex}")

    def census(self) -> DataFrame:
        return self._read("census", CENSUS)
