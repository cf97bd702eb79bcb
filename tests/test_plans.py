"""Physical plans: no Cartesian products or nested-loop joins, no Python UDFs,
filters pushed into scans, top-1 deduplication limited before the shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import catalog, curated, expressions, feed, filters, payables
from tidemark.plans.history import daily_runs, replay_history

JOBS = [
    curated.current_entity_snapshot, curated.change_classification, curated.scd2_history_replay,
    feed.row_fingerprints, feed.hash_collisions, feed.approx_key_profile,
    feed.landing_batch_counts, payables.voucher_tiers, payables.unapproved_invoices_report,
    payables.month_end_payables, catalog.column_lineage, catalog.high_watermark,
    catalog.stale_tables, catalog.null_violations, catalog.validate_load_specs,
    filters.unpaid_transactions_not_in, filters.open_at_cutoff_filter,
    expressions.amount_rounding,
]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf001, fn):
    df = fn(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_of(df)
    for b in BANNED:
        assert b not in plan, f"{fn.__name__} plans {b}"


def test_watermark_filter_reaches_scan(spark, sf001):
    feed_df = curated.read_feed(spark, sf001)
    from tidemark.operators.prepare import prepare_batch
    batch = prepare_batch(feed_df, curated.CUSTOMER_SCD1, watermark=dt.datetime(2025, 3, 1),
                          order_extra=("landed_at",))
    plan = plan_of(batch)
    assert "PushedFilters: [IsNotNull(sinkmodifiedon), GreaterThan(sinkmodifiedon" in plan


def test_top1_is_limited_before_shuffle(spark, sf001):
    df = curated.current_entity_snapshot(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2 or "Partial" in text


def test_column_pruning(spark, sf001):
    df = feed.date_parts(spark, sf001)
    plan = plan_of(df)
    assert "ReadSchema: struct<landed_at:timestamp_ntz>" in plan
