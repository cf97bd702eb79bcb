"""Packed windows hold every token once and are full."""

import numpy as np
import pytest

from tidemark.llm import packing


def check(spark, docs, window):
    """Pack made-up documents; every sequence must be gapless, and full or a power of two long."""
    rows = [(i, None if ids is None else np.array(ids, "<u4").tobytes()) for i, ids in docs]
    frame = spark.createDataFrame(rows, "doc_id long, ids binary")
    pieces = [r.asDict() for r in packing.pack(frame, window).collect()]
    assert sorted((repr(p["doc_id"]), i) for p in pieces for i in np.frombuffer(p["ids"], "<u4")) == sorted(
        (repr(d), i) for d, ids in docs for i in ids or [])
    wanted = {d: list(ids or []) for d, ids in docs}
    sequences = {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        if len(docs) == len(wanted):
            assert ids == wanted[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == window or end < window and end & (end - 1) == 0
    return pieces


def test_all_lengths(spark):
    dice = np.random.default_rng(5)
    docs = [(i, list(range(i * 1000, i * 1000 + int(n)))) for i, n in enumerate(
        [*dice.integers(1, 64, 300), 64, 128, 200, 1, 1])]
    pieces = check(spark, docs, 64)
    assert sum(p["length"] < min(64, p["doc_tokens"] - p["start"] // 64 * 64) for p in pieces) < 60


@pytest.mark.parametrize("docs", [
    [], [(1, None), (2, [])], [(1, [7])], [(None, [1, 2, 3]), (5, [4] * 40), (5, [4] * 40)],
    [(i, [i] * 11) for i in range(50)]], ids=["none", "empty", "one", "repeats", "one length"])
def test_odd_tables(spark, docs):
    check(spark, docs, 16)


def test_combinations_take_up_the_histogram():
    rows, sequences, over = packing.plan_windows({10: 100, 54: 100, 16: 400, 7: 3}, 64)
    assert sequences == 200 and over == 21
    assert sum(to - start for _, start, to, *_ in rows) == 603
