"""Repairs of the customer history against a comparison row by row."""

import datetime as dt

import duckdb
import pytest

from tidemark.plans import curated, repair
from tidemark.plans.control import ControlStore


def newest_rows(path):
    """Each id's newest feed row: by change and landing time, then by all columns, NULL lowest."""
    source = duckdb.sql(f"SELECT * FROM '{path}'")
    rows = [dict(zip(source.columns, r)) for r in source.fetchall()]

    def rank(row):
        order = ["sinkmodifiedon", "landed_at", *source.columns]
        return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in order]

    best = {}
    for row in rows:
        if row["id"] is not None and (row["id"] not in best or rank(row) > rank(best[row["id"]])):
            best[row["id"]] = row
    return best


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_repair_brings_every_customer_up_to_date(spark, data_root, scratch, which):
    d = f"{data_root}/{which}"
    wanted, spec = newest_rows(f"{d}/custtable_feed.parquet"), curated.CUSTOMER_SCD2
    history = repair.stored_history(spark, d, scratch)

    def current(table):
        return {r["id"]: r.asDict() for r in table.where("validflag = 1").collect()}

    before = current(history.read())
    differing = {k for k, row in wanted.items() if k in before and any(
        row[c] != before[k][c] for c in repair.COMPARED)}
    expected = {(k, "corrected" if k in before else "inserted", row["sinkmodifiedon"],
                 row["landed_at"], k not in before or any(row[c] != before[k][c]
                                                          for c in spec.scd2))
                for k, row in wanted.items() if k not in before or k in differing}
    feed, control = curated.read_feed(spark, d), ControlStore(spark, f"{scratch}/control")

    def run(state, name):
        return repair.repair(spark, feed, state, spec, repair.REPAIR_RUN, f"{scratch}/{name}",
                             control, repair.COMPARED, curated.ORDER_EXTRA)

    found, merged = run(history, "first")
    columns = ["id", "action", "sinkmodifiedon", "landed_at", "new_version"]
    assert expected and {tuple(r) for r in found.select(*columns).collect()} == expected
    assert found.count() == len(expected)
    after = current(merged.table)
    assert after.keys() == wanted.keys()
    assert all(after[k][c] == row[c] for k, row in wanted.items() for c in repair.COMPARED)
    repaired = {row[0] for row in expected}
    assert all(after[k] == row for k, row in before.items() if k not in repaired)
    assert all((after[k]["validfromdate"] == repair.REPAIR_RUN) == opened
               for k, action, _, _, opened in expected if action == "corrected")
    again, unchanged = run(merged.state, "second")
    assert again.count() == 0 and current(unchanged.table) == after


def test_a_row_that_landed_late(spark, scratch):
    """Made-up rows: a change that no run could read, and a key without any change time."""
    old, new = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    names = curated.CURATED_COLUMNS + ["landed_at"]
    blank = dict.fromkeys(names)
    rows = [blank | {"id": "a", "name": "x", "sinkmodifiedon": old, "landed_at": old},
            blank | {"id": "a", "name": "y", "sinkmodifiedon": new, "landed_at": new},
            blank | {"id": "b", "landed_at": new}, blank | {"name": "no id", "landed_at": new}]
    types = {"recid": "bigint", "isdelete": "tinyint", "sinkmodifiedon": "timestamp_ntz",
             "creditlimit": "decimal(38,6)", "recversion": "int", "landed_at": "timestamp_ntz"}
    schema = ", ".join(f"{n} {types.get(n, 'string')}" for n in names)
    feed = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
    held = feed.where("name = 'x'").selectExpr("*", "1 AS validflag")
    found = repair.missed_rows(feed, held, curated.CUSTOMER_SCD2, repair.COMPARED, ("landed_at",))
    assert {(r.id, r.name, r.action, r.new_version) for r in found.collect()} == {
        ("a", "y", "corrected", False), ("b", None, "inserted", True)}
