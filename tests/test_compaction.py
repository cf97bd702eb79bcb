"""Packing small landing files: same rows, months apart, files by bytes."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.sources.compaction import compact_landing, compaction_report, landed_files


def packed(spark, path, out, file_bytes):
    landing = spark.read.parquet(path)
    files = landed_files(landing).checkpoint()
    rows = compact_landing(landing, files, out, file_bytes=file_bytes)
    report = compaction_report(files, rows).orderBy("month").collect()
    return rows, [tuple(r) for r in report]


def test_files_follow_the_bytes(spark, scratch):
    """Made-up snapshots: thirty small ones in January, three large ones in February."""
    day = F.when(F.col("id") < 300, F.col("id") % 30).otherwise(31 + F.col("id") % 3)
    rows = spark.range(60_000).select(
        F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.timestamp_add("DAY", day.cast("int"), F.lit("2025-01-01").cast("timestamp_ntz"))
        .alias("landed_at"))
    rows = rows.unionAll(rows.where("id < 5"))
    rows.repartition(4, "landed_at").write.partitionBy("landed_at").parquet(f"{scratch}/landed")
    once, report = packed(spark, f"{scratch}/landed", f"{scratch}/1", 512 << 10)
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    files = report[1][-1]
    assert report == [(january, 30, 305, 30, 1), (february, 3, 59_700, 3, files)] and files > 3
    assert once.select(*rows.columns).exceptAll(rows).isEmpty() and once.count() == rows.count()
    sizes = [r[0] for r in once.where("month = '2025-02-01'").select(
        "_metadata.file_size").distinct().collect()]
    assert 256 << 10 < sum(sizes) / files < 1 << 20
    again, _ = packed(spark, f"{scratch}/1/rows", f"{scratch}/2", 64 << 20)
    assert again.exceptAll(once).isEmpty() and again.count() == once.count()
