"""Accounts-payable report of supplier invoices not approved at a cut-off date.

The report is one Spark plan over the curated ERP tables.  A *call* is a set
of parameters (company, cut-off date, due-date bound), and one plan answers many
calls at once: a single report is the same plan with one call.

Totals up to a cut-off are running sums over the cut-offs: a transaction is added
once, at the first cut-off after it closed, and a total is kept as one row for the
run of cut-offs over which it stays the same.  Only a transaction that makes its
voucher a candidate gets a row per call, with the call's parameters as columns
(``p_company``, ``p_cutoff``, ``p_due_to``), so rows of different calls never mix.

Text keys (voucher, company, invoice, account) are right-trimmed on input, as
the source database ignores trailing spaces in comparisons.  Comparisons stay
case-sensitive, and a comparison with NULL is false.

Steps, per call:

* ``ledger_lines``: the company's ledger lines, amounts rounded to cents.
* ``paid_vouchers``: invoice vouchers paid through payment journals and
  closed before the cut-off.
* ``invoice_balances``: non-zero invoice balances closed before the cut-off.
* four tiers of candidate vouchers, each grouped by voucher with a non-zero
  total; a voucher belongs to the first tier that accepts it.
* the report: ledger lines joined to their voucher's tier row, vendor, party
  and journal dimension, grouped per company voucher and due date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.money import round_cents
from ..functions.text import ltrim_spaces, present, rtrim_spaces
from ..functions.timefn import ts_lit
from ..sources.lake import read_source

# Transactions that one task copies to their calls.
TASK_ROWS = 20_000
CALL = ["p_call", "p_company", "p_cutoff", "p_due_to"]
TIER_COLUMNS = ["voucher", "value", "transdate", "approveddate", "invoice", "accountnum",
                "dataareaid", "duedate", "settledate"]
REPORT_COLUMNS = ["dataareaid", "voucher", "trans_date", "doc_date", "approved_date", "due_date",
                  "vendor", "supplier_invoice", "amount_cur", "currency", "amount_mst",
                  "purchase_orders"]


@dataclass(frozen=True)
class Call:
    """One report call.  ``company=None`` means every company."""

    company: str | None
    cutoff: dt.date
    due_to: dt.date


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all calls of a job."""

    excluded: tuple[str, ...] = ("CX", "CY")
    account_text: str = "2101"
    invoice_prefix: str = "PZ"
    payment_prefix: str = "PV"
    vendor_account_type: int = 2
    vendor_journal_type: int = 2
    party_language: str = "en-gb"


# The standard call: company C1 at the end of March 2025.
DEFAULT_CALL = Call("C1", dt.date(2025, 3, 31), dt.date(2025, 4, 30))
DEFAULT_SETTINGS = Settings()


class Sources:
    """The curated ERP tables of the report, with text keys right-trimmed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        def rd(t):
            return read_source(spark, data_dir, t)

        def trim(df, cols):
            return df.withColumns({c: rtrim_spaces(F.col(c)) for c in cols})

        self.vendtrans = trim(rd("vendtrans"), ["voucher", "dataareaid", "invoice", "accountnum"])
        self.headers = trim(rd("generaljournalentry"),
                            ["subledgervoucher", "subledgervoucherdataareaid"])
        self.lines = rd("generaljournalaccountentry")
        self.journals = trim(rd("ledgerjournaltable"), ["dataareaid"])
        self.journal_lines = trim(rd("ledgerjournaltrans"), ["voucher", "dataareaid"])
        self.vendors = trim(rd("vendtable"), ["accountnum", "dataareaid"])
        self.parties = rd("dirpartytable")


def _call_struct(i: int, c: Call) -> Column:
    return F.struct(F.lit(i).alias("p_call"), F.lit(c.company).cast("string").alias("p_company"),
                    F.lit(c.cutoff).cast("date").alias("p_cutoff"),
                    F.lit(c.due_to).cast("date").alias("p_due_to"))


def _call_array(calls: Sequence[Call]) -> Column:
    return F.array(*[_call_struct(i, c) for i, c in enumerate(calls)])


def for_calls(df: DataFrame, calls: Sequence[Call], applies: Callable[[Column], Column]
              ) -> DataFrame:
    """A copy of each row for every call that ``applies`` accepts, with its parameters."""
    found = df.select("*", F.explode(F.filter(_call_array(calls), applies)).alias("__call"))
    return found.select("*", *[F.col("__call." + c).alias(c) for c in CALL]).drop("__call")


def cutoff_array(cutoffs: Iterable[dt.date]) -> Column:
    """The distinct cut-offs as an array, earliest first."""
    return F.array(*[F.lit(t).cast("date") for t in sorted(set(cutoffs))])


def _midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def not_excluded(c: Column, s: Settings) -> Column:
    return ~c.isin(list(s.excluded)) if s.excluded else F.lit(True)


def ledger_lines_for(src: Sources, companies: Iterable[str | None], s: Settings) -> DataFrame:
    """Ledger lines of some companies (None: of all): header dates, amounts rounded to cents."""
    h = src.headers.where(not_excluded(F.col("subledgervoucherdataareaid"), s))
    wanted = set(companies)
    if None not in wanted:
        h = h.where(F.col("subledgervoucherdataareaid").isin(sorted(wanted)))
    joined = src.lines.join(h, src.lines["generaljournalentry"] == h["recid"])
    return joined.select(
        src.lines["recid"].alias("recid"),
        F.col("subledgervoucher").alias("voucher"),
        F.to_date("accountingdate").alias("accountdate"),
        F.to_date("documentdate").alias("documentdate"),
        F.col("transactioncurrencycode").alias("currencycode"),
        round_cents(F.col("transactioncurrencyamount")).alias("amountcur"),
        round_cents(F.col("accountingcurrencyamount")).alias("amountmst"),
        F.col("subledgervoucherdataareaid").alias("dataareaid"),
        F.col("ledgeraccount"),
    )


def vendor_vouchers_for(src: Sources, s: Settings) -> DataFrame:
    """Distinct company and invoice voucher pairs posted through vendor journals."""
    jl, j = src.journal_lines, src.journals
    joined = jl.join(j, (jl["journalnum"] == j["journalnum"]) & (jl["dataareaid"] == j["dataareaid"]))
    return joined.where(
        (jl["accounttype"] == s.vendor_account_type) & (j["journaltype"] == s.vendor_journal_type)
        & jl["voucher"].startswith(s.invoice_prefix) & not_excluded(jl["dataareaid"], s)
    ).select(jl["dataareaid"].alias("dataareaid"), jl["voucher"].alias("voucher")).distinct()


def totals_by_cutoff(closed: DataFrame, keys: Sequence[str], cutoffs: Iterable[dt.date]
                     ) -> DataFrame:
    """Totals of ``amountmst`` by ``keys`` over the rows that closed before each cut-off.

    One row for each run of cut-offs with the same ``total``: from ``since`` to before
    ``until``, which is NULL for the last run.
    """
    since = F.array_min(F.filter(cutoff_array(cutoffs), lambda t: F.col("closed") < _midnight(t)))
    added = (closed.withColumn("since", since).where(F.col("since").isNotNull())
             .groupBy(*keys, "since").agg(F.sum("amountmst").alias("added")))
    run = Window.partitionBy(*keys).orderBy("since")
    return added.select(*keys, "since", F.lead("since").over(run).alias("until"),
                        F.sum("added").over(run).alias("total"))


def paid_vouchers_for(src: Sources, cutoffs: Iterable[dt.date], s: Settings) -> DataFrame:
    """Totals by journal and invoice voucher paid before each cut-off."""
    pay = src.journal_lines.where(F.col("voucher").startswith(s.payment_prefix)).select(
        "journalnum", "vendtransid")
    vt = src.vendtrans.select("recid", "voucher", "amountmst", "closed")
    return totals_by_cutoff(pay.join(vt, pay["vendtransid"] == vt["recid"]),
                            ["journalnum", "voucher"], cutoffs)


def invoice_balances_for(src: Sources, cutoffs: Iterable[dt.date]) -> DataFrame:
    """Non-zero balances by invoice and vendor closed before each cut-off."""
    return totals_by_cutoff(src.vendtrans.where(present(F.col("invoice"))),
                            ["invoice", "accountnum"], cutoffs).where(F.col("total") != 0)


def _tier_rows(vt: DataFrame) -> DataFrame:
    return vt.withColumns({"A": F.to_date("approveddate"), "S": F.to_date("lastsettledate")})


def _group_tier(df: DataFrame, keys: Sequence[str], tier: int) -> DataFrame:
    """Group a tier's rows by call and voucher; drop groups netting to zero."""
    return (df.groupBy(*keys, "voucher").agg(
        F.sum("amountmst").alias("value"),
        F.to_date(F.min("transdate")).alias("transdate"),
        F.to_date(F.min("approveddate")).alias("approveddate"),
        F.min("invoice").alias("invoice"),
        F.min("accountnum").alias("accountnum"),
        F.min("dataareaid").alias("dataareaid"),
        F.to_date(F.min("duedate")).alias("duedate"),
        F.to_date(F.min("lastsettledate")).alias("settledate"),
    ).where(F.col("value") != 0).withColumn("tier", F.lit(tier)))


def _group_tiers(df: DataFrame, keys: Sequence[str], conditions: dict) -> DataFrame:
    """Several tiers over the same rows in one aggregation.

    Each tier's aggregates only see the rows meeting its condition; a tier row
    is produced for a group with at least one such row and a non-zero total.
    """
    aggs = []
    for k, cond in conditions.items():
        def on(c, cond=cond):
            return F.when(F.coalesce(cond, F.lit(False)), c)
        aggs += [
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"n{k}"),
            F.sum(on(F.col("amountmst"))).alias(f"value{k}"),
            F.to_date(F.min(on(F.col("transdate")))).alias(f"transdate{k}"),
            F.to_date(F.min(on(F.col("approveddate")))).alias(f"approveddate{k}"),
            F.min(on(F.col("invoice"))).alias(f"invoice{k}"),
            F.min(on(F.col("accountnum"))).alias(f"accountnum{k}"),
            F.min(on(F.col("dataareaid"))).alias(f"dataareaid{k}"),
            F.to_date(F.min(on(F.col("duedate")))).alias(f"duedate{k}"),
            F.to_date(F.min(on(F.col("lastsettledate")))).alias(f"settledate{k}"),
        ]
    g = df.groupBy(*keys, "voucher").agg(*aggs)
    fields = ["value", "transdate", "approveddate", "invoice", "accountnum", "dataareaid",
              "duedate", "settledate"]
    per_tier = F.array(*[
        F.when((F.col(f"n{k}") > 0) & (F.col(f"value{k}") != 0), F.struct(
            *[F.col(f"{f}{k}").alias(f) for f in fields], F.lit(k).alias("tier")))
        for k in conditions])
    out = g.select(*keys, "voucher", F.explode(F.filter(per_tier, lambda x: x.isNotNull()))
                   .alias("__t"))
    return out.select(*keys, "voucher", *[F.col("__t." + f).alias(f) for f in fields],
                      F.col("__t.tier").alias("tier"))


def voucher_tiers_for(src: Sources, calls: Sequence[Call], s: Settings,
                      last: int = 4) -> DataFrame:
    """Every call's candidate vouchers, each in the first tier up to ``last`` that accepts it.

    Exclusion of earlier tiers is on the grouping key (voucher), so computing
    the tiers independently and keeping the lowest tier per call and voucher
    gives the same sets as applying the tiers in sequence.  NULL vouchers are never paid.
    """
    cutoffs = [c.cutoff for c in calls]
    tasks = src.vendtrans.count() // TASK_ROWS + 1

    def dealt(rows: DataFrame) -> DataFrame:
        """``rows`` by voucher over a number of tasks that grows with the transactions.

        Copies for many calls take far more memory than the rows they are made from, so the
        size of these rows says little.  Copies then also stay in the task that adds them up.
        """
        return rows.repartition(tasks, "voucher")

    # Both sets are read by several tiers; they are written once to the shared
    # checkpoint folder rather than recomputed from the source tables by each.
    paid = paid_vouchers_for(src, cutoffs, s).groupBy("voucher").agg(
        F.min("since").alias("paid_since")).checkpoint()
    balances = invoice_balances_for(src, cutoffs).select("invoice", "since", "until").checkpoint()
    base = _tier_rows(src.vendtrans).join(paid, "voucher", "left")
    A, S = F.col("A"), F.col("S")

    def unpaid(t: Column) -> Column:
        return F.col("paid_since").isNull() | (t < F.col("paid_since"))

    # Tiers 1 and 2 read a company's own transactions, once per vendor with a closed balance
    # of the same invoice.  Only rows with an invoice can meet a balance, so rows without one
    # are dropped before the join rather than shuffled to a single partition.
    own = base.where(not_excluded(F.col("dataareaid"), s) & present(F.col("invoice"))
                     & (F.col("accountingevent") == 0)).join(balances, "invoice")

    def of_call(p: Column) -> Column:
        t = p["p_cutoff"]
        return ((p["p_company"].isNull() | (p["p_company"] == F.col("dataareaid"))) & unpaid(t)
                & (F.col("since") <= t) & (F.col("until").isNull() | (t < F.col("until"))))

    # Tier 1: posted to the ledger after approval; settled at the cut-off or
    # approved after it.  Each header joins with its number of ledger lines
    # (counted once per header), so the total inflated by the lines is the
    # amount times that count, without joining every line.
    line_counts = src.lines.groupBy(F.col("generaljournalentry").alias("h_recid")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    hdr = src.headers.select(F.col("recid").alias("h_recid"), "subledgervoucher",
                             "subledgervoucherdataareaid", "accountingdate") \
        .join(line_counts, "h_recid")
    posted = (own.join(hdr, (own["voucher"] == hdr["subledgervoucher"])
                       & (own["dataareaid"] == hdr["subledgervoucherdataareaid"]))
              .where(F.to_date("accountingdate") > A)
              .withColumn("amountmst", F.col("amountmst") * F.col("n_lines")))
    tiers = [_group_tier(for_calls(dealt(posted), calls, lambda p: of_call(p) & (
        (S == p["p_cutoff"]) | (A > p["p_cutoff"]))), CALL, 1)]

    # Tier 2: a closed invoice balance; settled by the cut-off or approved after it.
    if last >= 2:
        tiers.append(_group_tier(for_calls(dealt(own), calls, lambda p: of_call(p) & (
            (S <= p["p_cutoff"]) | (A > p["p_cutoff"]))), CALL, 2))

    # Tiers 3 and 4 read the same rows of any company, so one aggregation per
    # cut-off and voucher computes both.  Tier 3: dated by the cut-off, open at
    # it or approved after it, not paid.  Tier 4: approved after the cut-off,
    # whatever the event and payment.
    if last >= 3:
        def open_at(t: Column) -> Column:
            return (((S >= t) | (A > t)) & (F.col("transdate") <= _midnight(t))
                    & (F.col("accountingevent") == 0) & unpaid(t))

        rules = {3: open_at, 4: lambda t: A > t}
        rules = {k: rule for k, rule in rules.items() if k <= last}

        def candidate(t: Column) -> Column:
            return reduce(Column.__or__, [F.coalesce(r(t), F.lit(False)) for r in rules.values()])

        any_company = dealt(base).withColumn("p_cutoff", F.explode(F.filter(
            cutoff_array(cutoffs), candidate)))
        grouped = _group_tiers(any_company, ["p_cutoff"],
                               {k: rule(F.col("p_cutoff")) for k, rule in rules.items()})
        at = grouped.withColumnRenamed("p_cutoff", "__at")
        tiers.append(for_calls(at, calls, lambda p: p["p_cutoff"] == F.col("__at")))

    cols = CALL + TIER_COLUMNS + ["tier"]
    found = reduce(DataFrame.unionByName, [t.select(*cols) for t in tiers])
    first = Window.partitionBy(*CALL, "voucher").orderBy("tier")
    return found.withColumn("__rn", F.row_number().over(first)).where("__rn = 1").drop("__rn")


def report_for(src: Sources, calls: Sequence[Call], s: Settings = DEFAULT_SETTINGS,
               collapse_dimensions: bool = False) -> DataFrame:
    """The twelve-column report for every call, with the call's parameters.

    A voucher with several journal dimension names has its totals multiplied,
    since each dimension row joins every ledger line of the voucher;
    ``collapse_dimensions`` keeps one name per voucher (the smallest) instead.
    """
    # Lines are added up by voucher and date before they meet the calls.
    L = (ledger_lines_for(src, [c.company for c in calls], s)
         .where(F.col("ledgeraccount").like(f"%{s.account_text}%")
                & F.col("voucher").startswith(s.invoice_prefix))
         .groupBy("voucher", "dataareaid", "accountdate").agg(
             F.max("documentdate").alias("documentdate"), F.min("currencycode").alias("currencycode"),
             F.sum("amountcur").alias("amountcur"), F.sum("amountmst").alias("amountmst")))
    V = voucher_tiers_for(src, calls, s).select(
        *CALL, "voucher", "dataareaid", F.col("accountnum").alias("v_accountnum"),
        F.col("invoice").alias("v_invoice"), F.col("approveddate").alias("v_approved"),
        F.col("duedate").alias("v_duedate"))
    vend = src.vendors.select(F.col("accountnum").alias("v_accountnum"),
                              F.col("dataareaid").alias("dataareaid"),
                              F.col("accountnum").alias("vend_account"), "party")
    party = src.parties.where(F.col("languageid") == s.party_language).select(
        F.col("recid").alias("party"))
    dims = src.journal_lines.groupBy("voucher", "ledgerdimensionname").agg(
        F.max("purchidrange").alias("purchidrange"), F.min("dataareaid").alias("dataareaid"))
    if collapse_dimensions:
        first = Window.partitionBy("voucher", "dataareaid").orderBy("ledgerdimensionname")
        dims = dims.withColumn("__rn", F.row_number().over(first)).where("__rn = 1").drop("__rn")

    j = (L.join(V, ["voucher", "dataareaid"])
         .where((F.col("accountdate") <= F.col("p_cutoff"))
                & (F.col("p_company").isNull() | (F.col("dataareaid") == F.col("p_company"))))
         .where(F.col("v_duedate") <= F.col("p_due_to"))
         .join(vend, ["v_accountnum", "dataareaid"])
         .join(party, "party", "left")
         .join(dims, ["voucher", "dataareaid"]))
    vendor_label = F.concat(ltrim_spaces(F.col("vend_account")), F.lit(" - "),
                            F.col("ledgerdimensionname"))
    out = j.groupBy(*CALL, "dataareaid", "voucher", "v_duedate").agg(
        F.min("accountdate").alias("trans_date"),
        F.max("documentdate").alias("doc_date"),
        F.min("v_approved").alias("approved_date"),
        F.min(vendor_label).alias("vendor"),
        F.min(ltrim_spaces(F.col("v_invoice"))).alias("supplier_invoice"),
        F.sum("amountcur").cast(DecimalType(38, 2)).alias("amount_cur"),
        F.min("currencycode").alias("currency"),
        F.sum("amountmst").cast(DecimalType(38, 2)).alias("amount_mst"),
        F.min("purchidrange").alias("purchase_orders"),
    ).where(F.col("amount_mst") != 0)
    return out.select(*CALL, "dataareaid", "voucher", "trans_date", "doc_date", "approved_date",
                      F.col("v_duedate").alias("due_date"), "vendor", "supplier_invoice",
                      "amount_cur", "currency", "amount_mst", "purchase_orders")


# Queries over the standard call.

def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company C1's ledger lines for the report."""
    return ledger_lines_for(Sources(spark, data_dir), [DEFAULT_CALL.company], DEFAULT_SETTINGS)


def vendor_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct company and invoice-voucher pairs posted through vendor journals."""
    return vendor_vouchers_for(Sources(spark, data_dir), DEFAULT_SETTINGS)


def paid_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice vouchers paid through payment journals before the cut-off."""
    paid = paid_vouchers_for(Sources(spark, data_dir), [DEFAULT_CALL.cutoff], DEFAULT_SETTINGS)
    return paid.select("journalnum", "voucher", round_cents(F.col("total")).alias("value"))


def invoice_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero invoice balances closed before the cut-off."""
    found = invoice_balances_for(Sources(spark, data_dir), [DEFAULT_CALL.cutoff])
    return found.select("invoice", "accountnum", round_cents(F.col("total")).alias("value"))


def voucher_tiers(spark: SparkSession, data_dir: str, last: int = 4) -> DataFrame:
    """Candidate vouchers with the first tier that accepts each."""
    return voucher_tiers_for(Sources(spark, data_dir), [DEFAULT_CALL], DEFAULT_SETTINGS,
                             last).select(*TIER_COLUMNS, "tier")


def _tier(k: int):
    def q(spark: SparkSession, data_dir: str) -> DataFrame:
        return voucher_tiers(spark, data_dir, k).where(F.col("tier") == k).select(*TIER_COLUMNS)
    return q


tier_posted_after_approval = _tier(1)
tier_posted_after_approval.__doc__ = "Tier 1: posted after approval; settled at the cut-off or approved after it."
tier_settled_by_cutoff = _tier(2)
tier_settled_by_cutoff.__doc__ = "Tier 2: closed invoice balance; settled by the cut-off or approved after it."
tier_open_at_cutoff = _tier(3)
tier_open_at_cutoff.__doc__ = "Tier 3: any company; dated by the cut-off, open at it or approved after it."
tier_approved_late = _tier(4)
tier_approved_late.__doc__ = "Tier 4: any company; approved after the cut-off."


def unapproved_invoices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for company C1 at 31 March 2025, sorted by company and voucher."""
    out = report_for(Sources(spark, data_dir), [DEFAULT_CALL]).drop(*CALL)
    return out.orderBy("dataareaid", "voucher")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of each month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


MONTH_END_COMPANIES = ("C1", "C2", "C3")
MONTH_END_FIRST, MONTH_END_LAST = dt.date(2024, 6, 1), dt.date(2025, 5, 1)
DUE_DAYS = 30


def month_end_calls() -> list[Call]:
    return [Call(c, t, t + dt.timedelta(days=DUE_DAYS)) for c in MONTH_END_COMPANIES
            for t in month_ends(MONTH_END_FIRST, MONTH_END_LAST)]


def month_end_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for three companies at every month end, in one plan."""
    out = report_for(Sources(spark, data_dir), month_end_calls())
    return out.select(F.col("p_cutoff").alias("cutoff"), *REPORT_COLUMNS)


BALANCES_FIRST, BALANCES_LAST = dt.date(2024, 1, 1), dt.date(2025, 6, 1)
NEVER_CLOSED = dt.datetime(1900, 1, 1)


def vendor_balances_for(transactions: DataFrame, cutoffs: Iterable[dt.date]) -> DataFrame:
    """What was owed to each vendor at midnight of each cut-off, and what was overdue.

    Transactions that are open, and overdue, at the same cut-offs are added up first.  Only
    these sums are copied to their cut-offs, and a vendor has no more of them than there are
    runs of cut-offs, however many transactions it has.
    """
    days = F.transform(cutoff_array(cutoffs), _midnight)
    is_open = F.filter(days, lambda t: (F.col("transdate") <= t) & (
        (F.col("closed") == ts_lit(NEVER_CLOSED)) | (F.col("closed") >= t)))
    sums = (transactions.select("dataareaid", "accountnum", "amountmst", "duedate",
                                is_open.alias("open_at"))
            .where(F.size("open_at") > 0)
            .withColumn("overdue_from", F.array_min(
                F.filter("open_at", lambda t: F.col("duedate") < t)))
            .groupBy("dataareaid", "accountnum", "open_at", "overdue_from").agg(
                F.count(F.lit(1)).alias("items"), F.sum("amountmst").alias("amount"),
                F.min("duedate").alias("due")))
    overdue = F.when(F.col("at") >= F.col("overdue_from"), F.col("amount"))
    money = DecimalType(38, 6)
    return (sums.withColumn("at", F.explode("open_at"))
            .groupBy(F.to_date("at").alias("cutoff"), "dataareaid", "accountnum").agg(
                F.sum("items").alias("open_items"), F.sum("amount").cast(money).alias("balance"),
                F.coalesce(F.sum(overdue), F.lit(0)).cast(money).alias("overdue"),
                F.min("due").alias("oldest_due")))


def vendor_balances_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items, balance and overdue part of every vendor at each month end."""
    return vendor_balances_for(Sources(spark, data_dir).vendtrans,
                               month_ends(BALANCES_FIRST, BALANCES_LAST))


VENDOR_BALANCES_SQL = """
WITH cutoffs AS (
  SELECT last_day(m::DATE) AS cutoff
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) s(m))
SELECT cutoff, rtrim(dataareaid, ' ') AS dataareaid, rtrim(accountnum, ' ') AS accountnum,
       count(*) AS open_items, sum(amountmst) AS balance,
       coalesce(sum(amountmst) FILTER (duedate < cutoff), 0) AS overdue,
       min(duedate) AS oldest_due
FROM vendtrans JOIN cutoffs
  ON transdate <= cutoff AND (closed = TIMESTAMP '1900-01-01' OR closed >= cutoff)
GROUP BY ALL
"""

# DuckDB SQL stating what the standard call returns, used as test oracles.  It
# applies the rules literally: tiers one after another, each excluding the
# vouchers of earlier tiers with NOT IN.

PAYABLES_INPUTS_SQL = """
vt AS (SELECT recid, rtrim(voucher) AS voucher, rtrim(dataareaid) AS dataareaid,
              rtrim(accountnum) AS accountnum, rtrim(invoice) AS invoice, amountmst, transdate,
              approveddate, duedate, lastsettledate, closed, accountingevent,
              approveddate::DATE AS A, lastsettledate::DATE AS S FROM vendtrans),
gje AS (SELECT recid, rtrim(subledgervoucher) AS subledgervoucher,
               rtrim(subledgervoucherdataareaid) AS subledgervoucherdataareaid, accountingdate,
               documentdate FROM generaljournalentry),
ljt AS (SELECT journalnum, rtrim(dataareaid) AS dataareaid, rtrim(voucher) AS voucher,
               accounttype, vendtransid, ledgerdimensionname, purchidrange FROM ledgerjournaltrans),
ll AS (SELECT a.recid, h.subledgervoucher AS voucher, h.accountingdate::DATE AS accountdate,
              h.documentdate::DATE AS documentdate, a.transactioncurrencycode AS currencycode,
              round(a.transactioncurrencyamount, 2)::DECIMAL(18,2) AS amountcur,
              round(a.accountingcurrencyamount, 2)::DECIMAL(18,2) AS amountmst,
              h.subledgervoucherdataareaid AS dataareaid, a.ledgeraccount
       FROM generaljournalaccountentry a JOIN gje h ON a.generaljournalentry = h.recid
       WHERE h.subledgervoucherdataareaid = 'C1'
         AND h.subledgervoucherdataareaid NOT IN ('CX', 'CY')),
paid AS (SELECT j.journalnum, v.voucher, round(sum(v.amountmst), 2)::DECIMAL(18,2) AS value
         FROM ljt j JOIN vt v ON j.vendtransid = v.recid
         WHERE j.voucher LIKE 'PV%' AND v.closed < TIMESTAMP '2025-03-31'
         GROUP BY j.journalnum, v.voucher),
ib AS (SELECT invoice, accountnum, round(sum(amountmst), 2)::DECIMAL(18,2) AS value FROM vt
       WHERE closed < TIMESTAMP '2025-03-31' AND coalesce(invoice, '') <> ''
       GROUP BY invoice, accountnum HAVING sum(amountmst) <> 0),
t1 AS (SELECT v.voucher, sum(v.amountmst) AS value, min(v.transdate)::DATE AS transdate,
              min(v.approveddate)::DATE AS approveddate, min(v.invoice) AS invoice,
              min(v.accountnum) AS accountnum, min(v.dataareaid) AS dataareaid,
              min(v.duedate)::DATE AS duedate, min(v.lastsettledate)::DATE AS settledate
       FROM vt v JOIN gje h ON v.voucher = h.subledgervoucher
                            AND v.dataareaid = h.subledgervoucherdataareaid
                 JOIN generaljournalaccountentry a ON a.generaljournalentry = h.recid
                 JOIN ib ON ib.invoice = v.invoice
       WHERE v.dataareaid = 'C1' AND v.dataareaid NOT IN ('CX', 'CY')
         AND h.accountingdate::DATE > v.A AND (v.S = DATE '2025-03-31' OR v.A > DATE '2025-03-31')
         AND v.accountingevent = 0
         AND v.voucher NOT IN (SELECT voucher FROM paid WHERE voucher IS NOT NULL)
       GROUP BY v.voucher HAVING sum(v.amountmst) <> 0),
t2 AS (SELECT v.voucher, sum(v.amountmst) AS value, min(v.transdate)::DATE AS transdate,
              min(v.approveddate)::DATE AS approveddate, min(v.invoice) AS invoice,
              min(v.accountnum) AS accountnum, min(v.dataareaid) AS dataareaid,
              min(v.duedate)::DATE AS duedate, min(v.lastsettledate)::DATE AS settledate
       FROM vt v JOIN ib ON ib.invoice = v.invoice
       WHERE v.dataareaid = 'C1' AND (v.S <= DATE '2025-03-31' OR v.A > DATE '2025-03-31')
         AND v.accountingevent = 0
         AND v.voucher NOT IN (SELECT voucher FROM paid WHERE voucher IS NOT NULL)
         AND v.voucher NOT IN (SELECT voucher FROM t1)
       GROUP BY v.voucher HAVING sum(v.amountmst) <> 0),
t3 AS (SELECT v.voucher, sum(v.amountmst) AS value, min(v.transdate)::DATE AS transdate,
              min(v.approveddate)::DATE AS approveddate, min(v.invoice) AS invoice,
              min(v.accountnum) AS accountnum, min(v.dataareaid) AS dataareaid,
              min(v.duedate)::DATE AS duedate, min(v.lastsettledate)::DATE AS settledate
       FROM vt v
       WHERE (v.S >= DATE '2025-03-31' OR v.A > DATE '2025-03-31')
         AND v.transdate <= TIMESTAMP '2025-03-31' AND v.accountingevent = 0
         AND v.voucher NOT IN (SELECT voucher FROM paid WHERE voucher IS NOT NULL)
         AND v.voucher NOT IN (SELECT voucher FROM t1)
         AND v.voucher NOT IN (SELECT voucher FROM t2)
       GROUP BY v.voucher HAVING sum(v.amountmst) <> 0),
t4 AS (SELECT v.voucher, sum(v.amountmst) AS value, min(v.transdate)::DATE AS transdate,
              min(v.approveddate)::DATE AS approveddate, min(v.invoice) AS invoice,
              min(v.accountnum) AS accountnum, min(v.dataareaid) AS dataareaid,
              min(v.duedate)::DATE AS duedate, min(v.lastsettledate)::DATE AS settledate
       FROM vt v
       WHERE v.A > DATE '2025-03-31'
         AND v.voucher NOT IN (SELECT voucher FROM t1)
         AND v.voucher NOT IN (SELECT voucher FROM t2)
         AND v.voucher NOT IN (SELECT voucher FROM t3)
       GROUP BY v.voucher HAVING sum(v.amountmst) <> 0),
tiers AS (SELECT *, 1 AS tier FROM t1 UNION ALL SELECT *, 2 FROM t2
          UNION ALL SELECT *, 3 FROM t3 UNION ALL SELECT *, 4 FROM t4)
"""

LEDGER_LINES_SQL = f"WITH {PAYABLES_INPUTS_SQL} SELECT * FROM ll"
PAID_VOUCHERS_SQL = f"WITH {PAYABLES_INPUTS_SQL} SELECT * FROM paid"
INVOICE_BALANCES_SQL = f"WITH {PAYABLES_INPUTS_SQL} SELECT * FROM ib"
VOUCHER_TIERS_SQL = f"WITH {PAYABLES_INPUTS_SQL} SELECT * FROM tiers"
TIER_SQL = {k: f"WITH {PAYABLES_INPUTS_SQL} SELECT * FROM t{k}" for k in (1, 2, 3, 4)}

VENDOR_VOUCHERS_SQL = """
SELECT DISTINCT rtrim(l.dataareaid) AS dataareaid, rtrim(l.voucher) AS voucher
FROM ledgerjournaltrans l JOIN ledgerjournaltable j
  ON l.journalnum = j.journalnum AND rtrim(l.dataareaid) = rtrim(j.dataareaid)
WHERE l.accounttype = 2 AND j.journaltype = 2 AND rtrim(l.voucher) LIKE 'PZ%'
  AND rtrim(l.dataareaid) NOT IN ('CX', 'CY')
"""

UNAPPROVED_INVOICES_SQL = f"""
WITH {PAYABLES_INPUTS_SQL},
dims AS (SELECT voucher, ledgerdimensionname, max(purchidrange) AS purchidrange,
                min(dataareaid) AS dataareaid FROM ljt GROUP BY voucher, ledgerdimensionname),
vend AS (SELECT rtrim(accountnum) AS accountnum, rtrim(dataareaid) AS dataareaid,
                accountnum AS raw_account, party FROM vendtable)
SELECT l.dataareaid, l.voucher, min(l.accountdate) AS trans_date,
       max(l.documentdate) AS doc_date, min(v.approveddate) AS approved_date,
       v.duedate AS due_date,
       min(ltrim(vd.raw_account) || ' - ' || d.ledgerdimensionname) AS vendor,
       min(ltrim(v.invoice)) AS supplier_invoice,
       sum(l.amountcur)::DECIMAL(38,2) AS amount_cur, min(l.currencycode) AS currency,
       sum(l.amountmst)::DECIMAL(38,2) AS amount_mst, min(d.purchidrange) AS purchase_orders
FROM ll l
JOIN tiers v ON l.voucher = v.voucher AND l.dataareaid = v.dataareaid
JOIN vend vd ON v.accountnum = vd.accountnum AND v.dataareaid = vd.dataareaid
LEFT JOIN dirpartytable p ON p.recid = vd.party AND p.languageid = 'en-gb'
JOIN dims d ON d.voucher = l.voucher AND d.dataareaid = l.dataareaid
WHERE l.ledgeraccount LIKE '%2101%' AND l.accountdate <= DATE '2025-03-31'
  AND l.dataareaid = 'C1' AND l.voucher LIKE 'PZ%' AND v.duedate <= DATE '2025-04-30'
GROUP BY l.dataareaid, l.voucher, v.duedate
HAVING sum(l.amountmst) <> 0
"""
