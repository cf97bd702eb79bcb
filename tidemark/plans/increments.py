"""Landing the changes of a job's source tables run by run, with every watermark kept.

A run reads each table from the watermark that the run before stored, lands the rows it read in
a folder of its own, and stores the new watermarks once all of them are written.  The run log
keeps every value, so it shows how a lower bound moved and what each run read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import label_of, ts_lit
from ..operators.prepare import compare
from ..session import work_dir
from ..sources.lake import read_source
from . import catalog
from .control import ControlStore, log_row
from .jobs import arrived_by, broken_definitions

# The first day of every month from February 2024 to July 2025.
MONTHLY_RUNS = tuple(dt.datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(1, 19))


def land_increment(source: DataFrame, operator: str, bound: dt.datetime, path: str
                   ) -> tuple[int, dt.datetime]:
    """Write the rows that pass the bound; returns their number and the new watermark."""
    changed = F.col(catalog.CHANGE_COLUMN)
    read = Observation(f"increment-{uuid.uuid4().hex}")
    source.where(compare(changed, operator, ts_lit(bound))).observe(
        read, F.count("*").alias("rows"), F.max(changed).alias("high")).write.parquet(path)
    return read.get["rows"], max(bound, read.get["high"] or bound)


def land_increments(spark: SparkSession, data_dir: str, control: ControlStore, root: str,
                    run_ts: dt.datetime, tasks: Sequence, parallel: int) -> None:
    """One run over all ``tasks``; its watermarks take effect together."""
    stored, lineage = control.latest_watermarks(), uuid.uuid4().hex

    def one(task):
        name = str(task["task_id"])
        bound = stored.get(name, task["previous_watermark"])
        path = f"{root}/{task['table_name']}/task={name}/run={label_of(run_ts)}-{lineage[:8]}"
        source = arrived_by(read_source(spark, data_dir, task["table_name"]), run_ts)
        rows, high = land_increment(source, task["op"], bound, path)
        return log_row(name, lineage, run_ts, "success", {"source_rows": rows}, watermark=high,
                       path=path, lower_bound=bound)

    with ThreadPoolExecutor(parallel) as pool:
        control.log_all(list(pool.map(one, tasks)))


def watermark_history(spark: SparkSession, data_dir: str,
                      run_times: Sequence[dt.datetime] = MONTHLY_RUNS, job_id: int = 1,
                      root: str | None = None, parallel: int = 8) -> DataFrame:
    """Every watermark that monthly runs of a job store, with the rows each run read.

    Tasks with problems in their definition do not run.  With ``root``, runs continue from the
    state kept there.
    """
    root = root or work_dir(spark, "increments")
    control = ControlStore(spark, f"{root}/control")
    broken = broken_definitions(spark, data_dir, job_id)
    tasks = [t for t in catalog.watermark_candidates(spark, data_dir, job_id).collect()
             if t["task_id"] not in broken and t["table_name"] in catalog.REPLICATED_TABLES]
    for run_ts in run_times:
        land_increments(spark, data_dir, control, root, run_ts, tasks, parallel)
    return control.watermark_history().select("run_time", F.col("task").cast("int").alias("task_id"),
                                              "lower_bound", "rows_read", "new_watermark")
