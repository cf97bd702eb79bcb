"""Structured Streaming over a landing folder.

Snapshot files land in a folder; a file stream picks up new files, and each
micro-batch is applied with ``foreachBatch``.  Progress (which files were
processed) lives in the stream's checkpoint.  Table state lives in
:class:`BatchVersions`: micro-batch ``n`` reads the state committed by the
latest batch before ``n`` and writes its own version ``n``, overwriting it on a
replay.  A replayed micro-batch therefore yields the same state, and a restart
from the checkpoint neither loses nor double-applies a batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ts_lit
from ..plans.loads import run_load
from ..plans.serving import latest_change, run_sync
from ..sources.lake import read_state
from ..spec import LoadSpec

COMMITS = ("batch_id bigint, path string, watermark timestamp_ntz, run_time timestamp_ntz")


class BatchVersions:
    """Table versions keyed by micro-batch id, with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        """A new folder for one attempt at ``batch_id``; a replay gets another one."""
        return f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"

    def _commits(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/_commits", COMMITS)

    def latest_before(self, batch_id: int | None = None):
        """``(path, watermark, run_time)`` of the latest commit before ``batch_id``."""
        c = self._commits()
        if batch_id is not None:
            c = c.where(F.col("batch_id") < batch_id)
        rows = c.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not rows:
            return None, None, None
        r = rows[0]
        return r["path"], r["watermark"], r["run_time"]

    def commit(self, batch_id: int, path: str, watermark, run_ts) -> None:
        self.spark.createDataFrame([(batch_id, path, watermark, run_ts)], COMMITS) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def stage(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the micro-batch's rows under ``_staged/batch=<id>`` and read them back.

        Each attempt writes its own folder, so a replay never deletes files.

        Later steps then read a fixed copy through the job's own session, so a
        replay sees the same rows and row-count observations work as in batch
        jobs.
        """
        path = f"{self.root}/_staged/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)

    def current(self) -> DataFrame | None:
        path, _, _ = self.latest_before(None)
        return self.spark.read.parquet(path) if path else None


def _run(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
         max_files: int | None = None) -> None:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def landing_stream(spark: SparkSession, landing_root: str, schema: str,
                   max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_root)


def stream_load(spark: SparkSession, landing_root: str, schema: str, spec: LoadSpec,
                table_root: str, checkpoint: str, first_watermark: dt.datetime,
                max_files: int | None = None, time_col: str = "landed_at",
                order_extra=("landed_at",)) -> BatchVersions:
    """Apply each micro-batch of landed files as one curated load.

    The run time of a micro-batch is the latest landing time in it; its
    watermark is the one committed by the previous batch.
    """
    versions = BatchVersions(spark, table_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        prev_path, wm, _ = versions.latest_before(batch_id)
        wm = wm if wm is not None else first_watermark
        batch = versions.stage(batch, batch_id)
        run_ts = batch.agg(F.max(time_col)).first()[0]
        if run_ts is None:
            if prev_path:
                versions.commit(batch_id, prev_path, wm, None)
            return
        target = spark.read.parquet(prev_path) if prev_path else None
        run = run_load(spark, batch, spec, run_ts, versions.path(batch_id), target=target,
                       watermark=wm, order_extra=order_extra)
        versions.commit(batch_id, run.path or prev_path, run.watermark, run_ts)

    _run(landing_stream(spark, landing_root, schema, max_files), step, checkpoint)
    return versions


def stream_sync(spark: SparkSession, landing_root: str, schema: str, columns: list[str],
                table_root: str, checkpoint: str, max_files: int | None = None,
                table: str = "serving") -> BatchVersions:
    """Apply each micro-batch of landed changes as one serving CDC sync."""
    versions = BatchVersions(spark, table_root)
    empty_schema = spark.createDataFrame([], schema).select(*columns).schema

    def step(batch: DataFrame, batch_id: int) -> None:
        prev_path, wm, _ = versions.latest_before(batch_id)
        batch = versions.stage(batch, batch_id)
        run_ts = batch.agg(F.max("landed_at")).first()[0]
        if run_ts is None:
            if prev_path:
                versions.commit(batch_id, prev_path, wm, None)
            return
        target = (spark.read.parquet(prev_path) if prev_path
                  else spark.createDataFrame([], empty_schema))
        changes = batch if wm is None else batch.where(F.col("sinkmodifiedon") > ts_lit(wm))
        deduped = latest_change(changes).select(*columns)
        root = versions.path(batch_id)
        _, new_wm, path = run_sync(spark, target, deduped, root, run_ts, table, wm)
        versions.commit(batch_id, path, new_wm, run_ts)

    _run(landing_stream(spark, landing_root, schema, max_files), step, checkpoint)
    return versions


ARRIVALS = "landed_at timestamp_ntz, id string, rows bigint, late_rows bigint"
LATE_MINUTES = 90


def stream_arrivals(spark: SparkSession, landing_root: str, schema: str, out_root: str,
                    checkpoint: str, max_files: int | None = None,
                    late_minutes: int = LATE_MINUTES) -> None:
    """Per micro-batch, row counts per landing time and entity, written per batch id.

    Each attempt writes its own folder and is then committed; the result reads
    one committed attempt per batch, so a replayed batch is never counted twice.
    """
    versions = BatchVersions(spark, out_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        late = F.col("sinkmodifiedon") < F.timestamp_add("MINUTE", F.lit(-late_minutes),
                                                         F.col("landed_at"))
        part = batch.groupBy("landed_at", "id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
        path = versions.path(batch_id)
        part.write.parquet(path)
        versions.commit(batch_id, path, None, None)

    _run(landing_stream(spark, landing_root, schema, max_files), step, checkpoint)


def arrivals_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Final arrival counts per landing time from all committed batches."""
    commits = BatchVersions(spark, out_root)._commits()
    latest = commits.groupBy("batch_id").agg(F.max("path").alias("path"))
    paths = [r["path"] for r in latest.collect()]
    if not paths:
        return spark.createDataFrame([], "landed_at timestamp_ntz, rows bigint, entities bigint, "
                                         "late_rows bigint")
    parts = spark.read.schema(ARRIVALS).parquet(*paths)
    per_entity = parts.groupBy("landed_at", "id").agg(F.sum("rows").alias("rows"),
                                                      F.sum("late_rows").alias("late_rows"))
    return per_entity.groupBy("landed_at").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("id").alias("entities"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))
