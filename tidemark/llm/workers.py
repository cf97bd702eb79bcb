"""Session settings for operators that run Python on the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tidemark.session import ensure_checkpoint_dir

# Long texts make a fixed number of rows unsafe, so batches are cut by size.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Bound the batches sent to Python workers and let them import this package.

    Workers find the package where it lies on this machine; on a cluster it must be
    installed on, or shipped to, the executors.  Where no checkpoint folder is set, one
    beside the session's warehouse is used.
    """
    ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
