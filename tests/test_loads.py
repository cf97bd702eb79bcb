"""Loads of small made-up tables: what each mode writes, and what a failed read means."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timefn import ts_lit
from tidemark.operators.prepare import latest_per_key, surrogate_key
from tidemark.sources.lake import read_state
from tidemark.spec import LoadSpec

FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)


@pytest.fixture()
def spec():
    return LoadSpec.build(["id", "email"], keys=["id"], scd1=["email"])


def rows(spark, *values):
    return spark.createDataFrame(values, "id string, email string")


def test_missing_state_is_empty_but_unreadable_state_raises(spark, scratch):
    assert read_state(spark, f"{scratch}/none", "a int").count() == 0
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.parquet", "w") as f:
        f.write("this is no Parquet file")
    with pytest.raises(Exception):
        read_state(spark, f"{scratch}/bad", "a int").collect()


def test_time_literals_ignore_the_local_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    try:
        found = spark.range(1).select(ts_lit(SECOND).cast("string")).first()[0]
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()
    assert found == "2025-07-01 00:00:00"


def test_composite_surrogates_tell_where_nulls_are(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert df.select(surrogate_key(["a", "b"])).distinct().count() == 2


def test_ties_give_the_same_row_in_any_order(spark):
    df = spark.createDataFrame([("a", 1, i) for i in range(50)], "id string, t int, v int")
    picks = {latest_per_key(df.orderBy(F.rand(seed)).repartition(3), ["id"], ["t"]).first()["v"]
             for seed in range(4)}
    assert len(picks) == 1
