"""Row filters and small lookups over vendor transactions and ledger lines.

These are the predicate shapes the loads and the payables report rely on:
comparisons combined with AND/OR under SQL NULL logic, IN and NOT IN lists,
LIKE patterns whose wildcards stay active, presence checks, an optional
filter that a parameter switches off, and the two forms of anti-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import rtrim_spaces
from ..sources.lake import read_source

CUTOFF = dt.date(2025, 3, 31)
EXCLUDED = ("CX", "CY")
ACCOUNT_PATTERN_TEXT = "2101_0"
ALL = "all"


def filter_in_list(df: DataFrame, c: Column, values: Sequence, negate: bool = False) -> DataFrame:
    cond = c.isin(list(values))
    return df.where(~cond if negate else cond)


def filter_pattern(df: DataFrame, c: Column, text: str) -> DataFrame:
    """Rows whose value contains ``text`` as a LIKE pattern (``_`` and ``%`` stay active)."""
    return df.where(c.like(f"%{text}%"))


def filter_optional(df: DataFrame, c: Column, value: str | None) -> DataFrame:
    """Equality filter that ``None`` or ``all`` switches off."""
    if value is None or value.strip().lower() == ALL:
        return df
    return df.where(c == F.lit(value))


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              null_aware: bool = False) -> DataFrame:
    """Left rows matching no right key.

    The plain form ignores NULL right keys.  The null-aware form follows SQL
    ``NOT IN``: one NULL on the right empties the result.  It is built from a
    scalar subquery (does the right side hold a NULL?) and a shuffled anti
    join, so the right side is never broadcast whatever its size.
    """
    keys = right.select(F.col(right_key).alias("__k"))
    out = left.join(keys.where(F.col("__k").isNotNull()), F.col(left_key) == F.col("__k"),
                    "left_anti")
    if null_aware:
        has_null = keys.select(F.coalesce(F.max(F.col("__k").isNull()), F.lit(False))).scalar()
        out = out.where(~has_null)
    return out


def _vendtrans(spark, data_dir):
    return read_source(spark, data_dir, "vendtrans")


def open_at_cutoff_filter(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
                          ) -> DataFrame:
    """Transactions dated by the cut-off, unsettled at it or approved after it."""
    T = F.lit(cutoff).cast("date")
    vt = _vendtrans(spark, data_dir)
    cond = (((F.to_date("lastsettledate") >= T) | (F.to_date("approveddate") > T))
            & (F.col("transdate") <= T.cast("timestamp_ntz")))
    return vt.where(cond).select("recid")


def company_exclusion_filter(spark: SparkSession, data_dir: str,
                             excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """Transactions outside the excluded companies (right-trimmed, case-sensitive)."""
    vt = _vendtrans(spark, data_dir)
    return filter_in_list(vt, rtrim_spaces(F.col("dataareaid")), excluded, negate=True).select(
        "recid", "dataareaid")


def ledger_account_match(spark: SparkSession, data_dir: str,
                         text: str = ACCOUNT_PATTERN_TEXT) -> DataFrame:
    """Ledger lines whose account matches ``%text%`` as a LIKE pattern."""
    lines = read_source(spark, data_dir, "generaljournalaccountentry")
    return filter_pattern(lines, F.col("ledgeraccount"), text).select("recid", "ledgeraccount")


def missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a NULL or empty invoice number."""
    vt = _vendtrans(spark, data_dir)
    state = F.when(F.col("invoice").isNull(), "null").when(F.col("invoice") == "", "empty")
    return vt.select("recid", state.alias("state")).where(F.col("state").isNotNull())


OPTIONAL_CALLS = ("C2", ALL)


def optional_company_filter(spark: SparkSession, data_dir: str,
                            params: Sequence[str | None] = OPTIONAL_CALLS) -> DataFrame:
    """One call per parameter; ``all`` keeps every row."""
    vt = _vendtrans(spark, data_dir).select("recid", "dataareaid")
    outs = [filter_optional(vt, F.col("dataareaid"), p).select(
        F.lit(p if p is not None else ALL).alias("param"), "recid") for p in params]
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` transactions with the smallest record id (a top-n, not a sample)."""
    return _vendtrans(spark, data_dir).orderBy("recid").limit(n)


def unpaid_transactions_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions no journal line references: plain anti join and SQL NOT IN."""
    vt = _vendtrans(spark, data_dir).select("recid")
    jl = read_source(spark, data_dir, "ledgerjournaltrans").select("vendtransid")
    anti = anti_join(vt, jl, "recid", "vendtransid").select(F.lit("anti").alias("form"), "recid")
    not_in = anti_join(vt, jl, "recid", "vendtransid", null_aware=True).select(
        F.lit("not_in").alias("form"), "recid")
    return anti.unionByName(not_in)


# DuckDB SQL stating what the jobs above return, used as test oracles.

OPEN_AT_CUTOFF_SQL = """
SELECT recid FROM vendtrans
WHERE (lastsettledate::DATE >= DATE '2025-03-31' OR approveddate::DATE > DATE '2025-03-31')
  AND transdate <= TIMESTAMP '2025-03-31'
"""
COMPANY_EXCLUSION_SQL = "SELECT recid, dataareaid FROM vendtrans WHERE rtrim(dataareaid) NOT IN ('CX', 'CY')"
LEDGER_ACCOUNT_MATCH_SQL = ("SELECT recid, ledgeraccount FROM generaljournalaccountentry "
                            "WHERE ledgeraccount LIKE '%2101_0%'")
MISSING_INVOICES_SQL = """
SELECT recid, CASE WHEN invoice IS NULL THEN 'null' ELSE 'empty' END AS state FROM vendtrans
WHERE invoice IS NULL OR invoice = ''
"""
OPTIONAL_COMPANY_SQL = """
SELECT 'C2' AS param, recid FROM vendtrans WHERE dataareaid = 'C2'
UNION ALL SELECT 'all', recid FROM vendtrans
"""
PREVIEW_ROWS_SQL = "SELECT * FROM vendtrans ORDER BY recid LIMIT 10"
UNPAID_NOT_IN_SQL = """
SELECT 'anti' AS form, recid FROM vendtrans v
WHERE NOT EXISTS (SELECT 1 FROM ledgerjournaltrans j WHERE j.vendtransid = v.recid)
UNION ALL
SELECT 'not_in', recid FROM vendtrans WHERE recid NOT IN (SELECT vendtransid FROM ledgerjournaltrans)
"""
