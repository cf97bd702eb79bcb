import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import changes as C

from .oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_customer_changes_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same(C.customer_change_history(spark, d), duck(d), C.CUSTOMER_CHANGE_HISTORY_SQL)


def test_versions_across_hours_and_deletions(spark):
    """Made-up changes: a version over several hours, a NULL value, deletions in a row."""
    at = dt.datetime(2025, 1, 1, 10)
    steps = [(0, "x", True), (1, "a", False), (30, "a", None), (200, "a", False), (201, None, False),
             (202, None, False), (300, "a", True), (301, "a", True), (600, "a", False)]
    rows = [("k", at + dt.timedelta(minutes=m), v, gone) for m, v, gone in steps]
    frame = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string, gone boolean")
    found = C.change_versions(frame, "k", "t", ["v"], F.col("gone")).orderBy("validfromdate")
    tick = dt.timedelta(microseconds=1)

    def minute(m):
        return at + dt.timedelta(minutes=m)

    assert [tuple(r) for r in found.collect()] == [
        ("k", "a", dt.datetime(1900, 1, 1), minute(201) - tick, 0, 3),
        ("k", None, minute(201), minute(300) - tick, 0, 2),
        ("k", "a", minute(600), dt.datetime(2099, 12, 31, 23, 59, 59), 1, 1)]
    assert C.change_versions(frame.limit(0), "k", "t", ["v"], F.col("gone")).count() == 0
