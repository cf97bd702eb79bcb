"""Packing the many small files of a landing folder into few large ones.

Landing writes a file per snapshot, which makes later scans slow.  Compaction writes the same
rows to a new folder with one partition per month and as many files as the bytes of the month
call for.  The old folder stays as it is, readable until readers move to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lake import file_sizes

FILE_BYTES = 16 << 20
MONTH = "month"


def month_of(column: str):
    return F.trunc(column, "month").alias(MONTH)


def landed_files(landing: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Month, path and size of every file behind ``landing``, a folder just read.

    The files are named by Spark's own listing; no column of theirs is read.
    """
    return landing.select(month_of(landed), "_metadata.file_path", "_metadata.file_size").distinct()


def files_per_month(files: DataFrame, overhead: int, file_bytes: int) -> DataFrame:
    """How many files each month needs, and the number of files of all months before it.

    ``overhead`` is what a file takes besides its rows; packing saves that.
    """
    packed = files.groupBy(MONTH).agg(
        F.sum(F.greatest(F.col("file_size") - overhead, F.lit(0))).alias("bytes"))
    # One row per month, so a single task orders them.
    return packed.withColumn("files", F.greatest(F.lit(1), F.round(F.col("bytes") / file_bytes))
                             .cast("int")).select(
        MONTH, "files", F.coalesce(F.sum("files").over(
            Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("int").alias("first"))


def compact_landing(landing: DataFrame, files: DataFrame, out: str, landed: str = "landed_at",
                    file_bytes: int = FILE_BYTES) -> DataFrame:
    """Pack the rows of ``landing``, which lie in ``files``, into ``out``; returns them read back.

    Files of different months are never joined.  Within a month, rows are dealt over its files
    by their hash, so that files come out equal in size whatever the sizes of the snapshots.
    """
    spark = landing.sparkSession
    rows = landing.withColumn(landed, F.col(landed).cast("timestamp_ntz"))
    # A file with a single row shows what each file costs apart from its rows.
    rows.limit(1).coalesce(1).write.parquet(f"{out}/overhead")
    overhead = file_sizes(spark, f"{out}/overhead").agg(F.max("length")).first()[0] or 0
    plan = files_per_month(files, overhead, file_bytes).checkpoint()
    total = plan.agg(F.sum("files")).first()[0] or 1
    file_id = F.col("first") + F.pmod(F.xxhash64(*rows.columns), F.col("files")).cast("int")
    placed = rows.withColumn(MONTH, month_of(landed)).join(F.broadcast(plan), MONTH)
    (placed.repartitionById(total, file_id).drop("files", "first")
     .write.partitionBy(MONTH).parquet(f"{out}/rows"))
    return spark.read.schema(placed.drop("files", "first").schema).parquet(f"{out}/rows")


def compaction_report(files: DataFrame, packed: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Per month: snapshots and rows in the new folder, and files before and after."""
    before = files.groupBy(MONTH).agg(F.count("*").alias("files_before"))
    after = packed.groupBy(MONTH).agg(
        F.count_distinct(landed).alias("snapshots"), F.count("*").alias("rows"),
        F.count_distinct("_metadata.file_path").alias("files_after"))
    return after.join(before, MONTH).select(MONTH, "snapshots", "rows", "files_before",
                                            "files_after")
