import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import payables as P

from .oracle import assert_same, duck

CASES = [
    (P.ledger_lines, P.LEDGER_LINES_SQL),
    (P.vendor_vouchers, P.VENDOR_VOUCHERS_SQL),
    (P.paid_vouchers, P.PAID_VOUCHERS_SQL),
    (P.invoice_balances, P.INVOICE_BALANCES_SQL),
    (P.voucher_tiers, P.VOUCHER_TIERS_SQL),
    (P.tier_posted_after_approval, P.TIER_SQL[1]),
    (P.tier_settled_by_cutoff, P.TIER_SQL[2]),
    (P.tier_open_at_cutoff, P.TIER_SQL[3]),
    (P.tier_approved_late, P.TIER_SQL[4]),
    (P.unapproved_invoices_report, P.UNAPPROVED_INVOICES_SQL),
    (P.vendor_balances_over_time, P.VENDOR_BALANCES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, fn, sql, which):
    d = f"{data_root}/{which}"
    assert_same(fn(spark, d), duck(d), sql)


def test_tiers_disjoint_and_nonzero(spark, sf01):
    t = P.voucher_tiers(spark, sf01)
    assert t.groupBy("voucher").count().where("count > 1").count() == 0
    assert t.where(F.col("value") == 0).count() == 0
    assert t.select("tier").distinct().count() == 4


def test_month_end_matches_single_calls(spark, sf001):
    src = P.Sources(spark, sf001)
    calls = [P.Call("C1", dt.date(2024, 12, 31), dt.date(2025, 1, 30)),
             P.Call("C2", dt.date(2025, 3, 31), dt.date(2025, 4, 30)),
             P.Call(None, dt.date(2025, 1, 31), dt.date(2025, 3, 2))]
    both = P.report_for(src, calls)
    for i, c in enumerate(calls):
        one = P.report_for(src, [c]).drop(*P.CALL)
        part = both.where(F.col("p_call") == i).drop(*P.CALL)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, part.collect()))


def test_copies_for_calls_are_spread_by_number_of_transactions(spark, sf001, monkeypatch):
    """Small rows make large copies, so tasks are not merged by the size of the rows."""
    src, calls = P.Sources(spark, sf001), P.month_end_calls()
    whole = P.report_for(src, calls).collect()
    monkeypatch.setattr(P, "TASK_ROWS", src.vendtrans.count() // 6)
    spread = P.report_for(src, calls)
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    by_number = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert by_number and all("hashpartitioning(voucher" in line for line in by_number)
