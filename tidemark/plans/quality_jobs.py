"""Validation jobs that write their findings and record a verdict."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import ValidationError, count_differences, reconcile
from ..sources.lake import write_table
from .control import ControlStore


def reconcile_tables(spark: SparkSession, source: DataFrame, target: DataFrame,
                     keys: Sequence[str], columns: Sequence[str], root: str,
                     run_ts: dt.datetime = dt.datetime(2025, 7, 1),
                     fail: bool = False) -> DataFrame:
    """Write the differences between source and target and log the verdict.

    The validation fails when any difference is found: a failed row is logged,
    and with ``fail=True`` :class:`ValidationError` is raised.
    """
    return store_verdict(spark, reconcile(source, target, keys, columns), "reconcile", root, run_ts,
                         fail)


def check_copy(spark: SparkSession, source: DataFrame, copy: DataFrame, columns: Sequence[str],
               root: str, run_ts: dt.datetime = dt.datetime(2025, 7, 1),
               fail: bool = False) -> DataFrame:
    """Check that a copy holds exactly its source's rows, where no column identifies a row.

    The verdict is kept as in :func:`reconcile_tables`.
    """
    return store_verdict(spark, count_differences(source, copy, columns), "copy-check", root,
                         run_ts, fail)


def store_verdict(spark: SparkSession, differences: DataFrame, check: str, root: str,
                  run_ts: dt.datetime, fail: bool) -> DataFrame:
    """Write the differences that a check found and log whether it passed."""
    out = write_table(differences, f"{root}/result")
    found = not out.isEmpty()
    control = ControlStore(spark, f"{root}/control")
    control.log(check, uuid.uuid4().hex, run_ts, "failed" if found else "success",
                error="differences found" if found else None)
    if found and fail:
        raise ValidationError(f"source and target differ; see {root}/result")
    return out
