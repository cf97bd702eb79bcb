"""Run bounds from settings and history, and the watermarks that runs leave behind."""

import datetime as dt

import duckdb
from tidemark.plans import catalog, increments
from tidemark.plans.control import ControlStore

D = dt.datetime


def test_watermarks_equal_runs_in_plain_python(spark, sf01):
    runs = increments.MONTHLY_RUNS[9:14]
    got = {tuple(r) for r in increments.watermark_history(spark, sf01, runs).collect()}
    expected = set()
    for t in catalog.watermark_candidates(spark, sf01).collect():
        landed = "landed_at" if t["table_name"] == "custtable_feed" else "sinkmodifiedon"
        rows = duckdb.sql(f"SELECT sinkmodifiedon, {landed} FROM '{sf01}/{t['table_name']}.parquet' "
                          "WHERE sinkmodifiedon IS NOT NULL").fetchall()
        bound = t["previous_watermark"]
        for run_ts in runs:
            read = [c for c, arrived in rows if arrived <= run_ts and (
                c > bound or t["op"] == ">=" and c == bound)]
            high = max([bound, *read])
            expected.add((run_ts, t["task_id"], bound, len(read), high))
            bound = high
    assert got == expected


def test_high_watermarks_are_stored(spark, sf001, scratch):
    found = catalog.high_watermark(spark, sf001, D(2025, 7, 1), scratch).collect()
    store = ControlStore(spark, scratch)
    assert found and all(store.watermark(str(r["task_id"])) == r["new_watermark"] for r in found)
