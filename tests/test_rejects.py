"""Text values that do not fit their types, and copies compared without a key."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tidemark.operators.quality import ValidationError, count_differences
from tidemark.operators.rejects import split_rejects
from tidemark.plans.quality_jobs import check_copy

TYPES = {"id": "bigint", "amount": "decimal(6,2)", "at": "timestamp_ntz"}


def test_rows_are_loaded_or_rejected(spark, scratch):
    """Made-up values: rounding up to a size that does not fit, dates that do not exist."""
    rows = [("1", "12.345", "2024-02-29 00:00:00"), ("2", "-9999.994", None),
            ("3", "9999.995", "2025-02-29 10:00:00"), ("4", "1e3", ""), ("5", "1,5", None),
            ("x", None, "29/02/2024"), (None, " 1", "2024-02-29 25:00:00")]
    raw = spark.createDataFrame(rows, "id string, amount string, at string")
    good, rejects = split_rejects(raw, TYPES, "id", scratch)
    assert sorted(tuple(r) for r in good.collect()) == [
        (1, Decimal("12.35"), dt.datetime(2024, 2, 29)), (2, Decimal("-9999.99"), None)]
    assert {tuple(r) for r in rejects.collect()} == {
        ("3", "amount", "9999.995", "out_of_range"), ("3", "at", "2025-02-29 10:00:00", "unreadable"),
        ("4", "amount", "1e3", "unreadable"), ("4", "at", "", "unreadable"),
        ("5", "amount", "1,5", "unreadable"), ("x", "id", "x", "unreadable"),
        ("x", "at", "29/02/2024", "unreadable"), (None, "amount", " 1", "unreadable"),
        (None, "at", "2024-02-29 25:00:00", "unreadable")}


def test_surplus_rows_equal_plain_counts(spark, scratch):
    a = [("x", 1), ("x", 1), (None, 2), ("y ", None), ("z", 3)]
    b = [("x", 1), (None, 2), (None, 2), ("y", None), ("z", 3)]
    left, right = [spark.createDataFrame(rows, "k string, v int") for rows in (a, b)]
    found = {tuple(r) for r in count_differences(left, right, ["k", "v"]).collect()}
    ca, cb = Counter(a), Counter(b)
    assert found == {(*row, ca[row], cb[row]) for row in ca | cb if ca[row] != cb[row]}
    assert check_copy(spark, left, left, ["k", "v"], f"{scratch}/same", fail=True).isEmpty()
    with pytest.raises(ValidationError):
        check_copy(spark, left, right, ["k", "v"], f"{scratch}/other", fail=True)
