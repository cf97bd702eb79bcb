import pytest

from tidemark.plans import curated as C

from .oracle import assert_same, duck

CASES = [
    (C.curated_scd1_load, C.CUSTOMER_TYPE1_AFTER_TWO_RUNS_SQL,
     C.CURATED_COLUMNS + ["etllastmodifiedtimestamp"]),
    (C.curated_scd2_load, C.CUSTOMER_HISTORY_AFTER_TWO_RUNS_SQL,
     C.CURATED_COLUMNS + ["etllastmodifiedtimestamp", "validfromdate", "validtodate",
                          "validflag"]),
    (C.curated_append_load, C.CUSTOMER_APPEND_LOG_SQL,
     C.CUSTOMER_APPEND.names + ["etllastmodifiedtimestamp"]),
    (C.curated_full_refresh, C.CUSTOMER_FULL_RELOAD_SQL, None),
    (C.load_audit, C.SECOND_RUN_AUDIT_SQL, None),
    (C.current_entity_snapshot, C.CURRENT_ENTITIES_SQL, None),
    (C.change_classification, C.CHANGE_TYPES_SQL, None),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf01, fn, sql, cols):
    assert_same(fn(spark, sf01), duck(sf01), sql, cols)


def test_type1_dwh_id_unique(spark, sf01):
    df = C.curated_scd1_load(spark, sf01)
    assert df.select("dwh_id").distinct().count() == df.count()
    assert df.where("id is null").count() == 0


def test_watermark_and_log_recorded(spark, sf001):
    runs, control = C.two_runs(spark, C.read_feed(spark, sf001), C.CUSTOMER_SCD1, "merge", "wm")
    assert control.watermark("wm") == runs[-1].watermark
    log = control.run_log().collect()
    assert len(log) == 2 and all(r.status == "success" for r in log)
