"""Repairing a history table where incremental loads missed changes.

A row that lands after the watermark has passed its change time is never read by a later run.
The repair compares the current version of each key with the newest source row, and merges only
the source rows of keys that are missing or differ.  The history lies in key folders, of which
only those with repaired keys are written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prepare import all_null, any_differs, change_hashes, latest_source_rows, \
    surrogate_key
from ..session import table_path, work_dir
from ..sources.folders import FolderTable, folders_for, new_table
from ..sources.lake import write_table
from ..spec import SURROGATE, VALID_FLAG, LoadSpec
from . import curated
from .control import ControlStore
from .loads import LoadRun, run_load

REPAIR_RUN = dt.datetime(2025, 7, 2)
COMPARED = ("recid", "isdelete", "dataareaid", "accountnum", "name", "email", "custgroup",
            "creditlimit")


def missed_rows(source: DataFrame, history: DataFrame, spec: LoadSpec, columns: Sequence[str],
                order_extra: Sequence[str] = ()) -> DataFrame:
    """The newest source row of each key that ``history`` lacks or holds with other values.

    ``action`` is ``inserted`` for a missing key and ``corrected`` for a differing one;
    ``new_version`` tells whether merging the row opens a version.  ``columns`` are compared on
    the current version, where NULL equals NULL.  Rows without a key don't count.  The source
    columns behind keys and compared columns must have the names that the table uses.
    """
    latest = latest_source_rows(source.where(~all_null(spec.keys)), spec, order_extra).alias("s")
    held = history.where(F.col(VALID_FLAG) == 1).select(
        *spec.keys, F.struct(*dict.fromkeys([*columns, *spec.scd2])).alias("held")).alias("t")
    both = latest.join(held, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in spec.keys], "left")

    def differs(names: Sequence[str]):
        return any_differs([F.col(f"s.{c}") for c in names], [F.col("t.held")[c] for c in names])

    missing = F.col("t.held").isNull()
    return both.where(missing | differs(columns)).select(
        "s.*", F.when(missing, "inserted").otherwise("corrected").alias("action"),
        (missing | differs(spec.scd2)).alias("new_version"))


def repair(spark: SparkSession, source: DataFrame, history: FolderTable, spec: LoadSpec,
           run_ts: dt.datetime, root: str, control: ControlStore, columns: Sequence[str],
           order_extra: Sequence[str] = ()) -> tuple[DataFrame, LoadRun]:
    """Merge what the loads missed into ``history``.

    The rows to apply are written under ``root`` first, so that a failed merge can be repeated
    from them.  Returns them and the merge, whose ``state`` is the repaired table.
    """
    found = write_table(missed_rows(source, history.read(), spec, columns, order_extra),
                        f"{root}/repaired")
    run = run_load(spark, found.drop("action", "new_version"), replace(spec, is_incremental=False),
                   run_ts, f"{root}/history", target=history, order_extra=order_extra,
                   control=control, task="repair")
    return found, run


def stored_history(spark: SparkSession, data_dir: str, root: str) -> FolderTable:
    """The customer history of the daily runs as a table in key folders."""
    spec = curated.CUSTOMER_SCD2
    rows = change_hashes(curated.customer_history(spark, data_dir), spec).withColumn(
        SURROGATE, surrogate_key(spec.keys, F.col("opened_at"))).select(*spec.output_columns)
    folders = folders_for(spark, table_path(data_dir, curated.FEED))
    return new_table(rows, folders).replace(rows, spec.keys, range(folders), f"{root}/daily-runs")


def missed_change_repair(spark: SparkSession, data_dir: str,
                         run_ts: dt.datetime = REPAIR_RUN) -> DataFrame:
    """Repair the customer history after its daily runs; one row per repaired customer."""
    root = work_dir(spark, "history-repair")
    found, _ = repair(spark, curated.read_feed(spark, data_dir),
                      stored_history(spark, data_dir, root), curated.CUSTOMER_SCD2, run_ts,
                      f"{root}/repair", ControlStore(spark, f"{root}/control"), COMPARED,
                      curated.ORDER_EXTRA)
    return found.select("id", "action", "sinkmodifiedon", "landed_at", "new_version")
