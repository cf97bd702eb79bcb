import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tidemark.functions.timefn import VALID_TO_OPEN
from tidemark.plans import curated as C
from tidemark.spec import LoadSpec

D = dt.datetime
SPEC = LoadSpec.build(["id", "email", "tier", "note"], keys=["id"], scd1=["email"],
                      scd2=["tier"], is_incremental=False)
# made-up rows for a hand-worked case: one key with type-1 and type-2 changes
BATCHES = [
    (D(2025, 1, 2), [("1", "a", "gold", "n1"), ("1", "b", "gold", "n2"), ("2", "c", "silver", "n3"),
                     (None, "x", "gold", "n4")]),
    (D(2025, 1, 3), [("1", "b", "platinum", "n5"), ("2", "c", "silver", "n6"),
                     ("3", "d", "gold", "n7")]),
    (D(2025, 1, 4), [("1", "e", "platinum", "n8")]),
]


def _laws(df):
    cur = df.where("validflag = 1").groupBy("id").count()
    assert cur.where("count != 1").count() == 0
    assert df.select("id").distinct().count() == cur.count()
    assert df.where(f"validflag = 1 and validtodate != timestamp_ntz'{VALID_TO_OPEN}'").count() == 0


def test_history_replay_laws(spark, sf01):
    df = C.scd2_history_replay(spark, sf01)
    _laws(df)
    # closed versions end one second before the next version starts
    from pyspark.sql import Window
    w = Window.partitionBy("id").orderBy("validfromdate")
    gaps = df.withColumn("nxt", F.lead("validfromdate").over(w)).where(
        "nxt is not null and validtodate != nxt - interval 1 second")
    assert gaps.count() == 0


def test_current_view_and_groups_follow_the_history(spark, sf001):
    history = C.customer_history(spark, sf001).select(
        "id", "custgroup", "validfromdate", "validtodate", "validflag", "opened_at").collect()
    current = C.scd2_current_view(spark, sf001).collect()
    assert {(r.id, r.opened_at) for r in current} == {
        (r.id, r.opened_at) for r in history if r.validflag}
    assert len(current) == len({r.id for r in history})
    for r in current:
        assert r.opened_at <= r.etllastmodifiedtimestamp
        assert r.validfromdate in (D(1900, 1, 1), r.opened_at)
    expected = Counter((t, r.custgroup) for t in C.GROUP_DATES for r in history
                       if r.validfromdate <= t <= r.validtodate)
    groups = C.customer_groups_over_time(spark, sf001).collect()
    assert {(r.as_of, r.custgroup): r.customers for r in groups} == expected
