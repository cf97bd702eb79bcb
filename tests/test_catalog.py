import pytest

from tidemark.plans import catalog as K

from .oracle import assert_same, duck

CASES = [
    (K.column_lineage, K.COLUMN_LINEAGE_SQL),
    (K.qualified_names, K.QUALIFIED_NAMES_SQL),
    (K.declared_type_mapping, K.DECLARED_TYPES_SQL),
    (K.watermark_casts, K.WATERMARK_CASTS_SQL),
    (K.change_census, K.CENSUS_SQL),
    (K.stale_tables, K.STALE_TABLES_SQL),
    (K.lookback_bounds, K.LOOKBACK_BOUNDS_SQL),
    (K.high_watermark, K.HIGH_WATERMARK_SQL),
    (K.load_health_summary, K.LOAD_HEALTH_SQL),
    (K.freshness_audit, K.FRESHNESS_SQL),
    (K.null_violations, K.NULL_VIOLATIONS_SQL),
    (K.serving_schema_create, K.SERVING_SCHEMA_SQL),
    (K.dispatch_order, K.DISPATCH_ORDER_SQL),
    (K.last_run_by_status, K.LAST_RUN_BY_STATUS_SQL),
    (K.validate_load_specs, K.VALIDATE_LOAD_SPECS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, fn, sql, which):
    d = f"{data_root}/{which}"
    assert_same(fn(spark, d), duck(d), sql)


def test_validate_load_specs(spark, data_root):
    got = {(r.task_id, r.problem) for r in K.validate_load_specs(spark, f"{data_root}/odd").collect()}
    # task 6 has no comparison operator in the odd copy of the tables
    assert (6, "bad_operator") in got
    clean = K.validate_load_specs(spark, f"{data_root}/sf0.01").collect()
    assert all(r.problem != "bad_operator" for r in clean)


def test_lookback_override(spark, sf01):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    got = {r.job_id: r.lookback_from for r in K.lookback_bounds(spark, sf01, {1: t, 2: None}).collect()}
    assert got[1] == t
    base = {r.job_id: r.lookback_from for r in K.lookback_bounds(spark, sf01).collect()}
    assert got[2] == base[2]


def test_create_serving_tables(spark, sf01, scratch):
    objs = K.create_serving_tables(spark, sf01, scratch)
    import os
    assert os.path.isdir(os.path.join(scratch, "dbo.vendtrans"))
    assert os.path.isdir(os.path.join(scratch, "dbo.stg_vendtrans"))
    made = {r.object_id: r.iscreated for r in objs.collect()}
    assert made[106] == 1 and made[110] == 1
    cols = spark.read.parquet(os.path.join(scratch, "dbo.vendtrans")).columns
    assert "dwh_id" in cols and "recid" in cols and "validflag" not in cols
