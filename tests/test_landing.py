import glob
import os

import pytest

from tidemark.plans import landing as L
from tidemark.sources.lake import land_snapshot, read_snapshot

from .oracle import assert_same, duck

CASES = [
    (L.land_source_snapshot, L.LAND_SOURCE_SNAPSHOT_SQL),
    (L.write_feed_by_day, L.WRITE_FEED_BY_DAY_SQL),
    (L.write_feed_by_batch, L.WRITE_FEED_BY_BATCH_SQL),
    (L.compact_landing_batch, L.COMPACT_LANDING_BATCH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)


def _files(df):
    return [f for f in df.inputFiles()]


def test_a_second_snapshot_replaces_the_first(spark, sf001, scratch):
    path = L.land_table(spark, sf001, "vendtrans", L.RUN_TS, scratch)
    assert path.endswith("landing_erp_vendtrans/20250701000000")
    assert read_snapshot(spark, path).count() == spark.read.parquet(
        f"{sf001}/vendtrans.parquet").count()
    root = os.path.dirname(path)
    for low, high in ((0, 5), (3, 11)):
        assert land_snapshot(spark.range(low, high), root, L.RUN_TS) == path
        landed = read_snapshot(spark, path)
        assert sorted(r["id"] for r in landed.collect()) == list(range(low, high))
    assert all(f.endswith(".snappy.parquet") for f in landed.inputFiles())


def test_compacted_is_one_file(spark, sf01):
    df = L.compact_landing_batch(spark, sf01)
    assert len([f for f in _files(df) if f.endswith(".parquet")]) == 1


def test_day_read_prunes_partitions(spark, sf01):
    df = L.write_feed_by_day(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "= 2025)" in plan


def test_hot_day_is_split_across_tasks(spark, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from tidemark.sources.lake import write_by_day
    # made-up rows: nine in ten fall on one day
    base = spark.range(20000).select(
        F.col("id"),
        F.when(F.col("id") % 10 == 0, F.lit(dt.datetime(2025, 1, 2)))
        .otherwise(F.lit(dt.datetime(2025, 1, 1))).cast("timestamp_ntz").alias("ts"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    known = spark.conf.get(size)
    spark.conf.set(size, "16k")  # these few rows then count as large
    write_by_day(base, scratch, "ts")
    spark.conf.set(size, known)
    hot = glob.glob(os.path.join(scratch, "year=2025", "month=1", "day=1", "*.parquet"))
    cold = glob.glob(os.path.join(scratch, "year=2025", "month=1", "day=2", "*.parquet"))
    assert len(hot) >= 4 and len(cold) >= 1
    assert spark.read.parquet(scratch).count() == 20000
