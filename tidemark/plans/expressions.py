"""Column expressions the loads and the report use, each run over a table.

String clean-up, money rounding, hashes, time shifts and local-time labels
are all built-in Spark functions, kept inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.hashing import murmur3_32, xx64
from ..functions.money import round_cents
from ..functions.text import lower_unicode, ltrim_spaces, prefix, rtrim_spaces
from ..functions.timefn import day_start, round_to_second, run_label, shift_minutes, \
    shift_seconds, text_label, to_london
from ..sources.lake import read_source

ACCOUNT_PREFIX_LENGTH = 3


def text_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor account and party name clean-up: case, trims and a prefix."""
    v = read_source(spark, data_dir, "vendtable")
    p = read_source(spark, data_dir, "dirpartytable").select(F.col("recid").alias("party"),
                                                              F.col("name"))
    j = v.join(p, "party", "left")
    a = F.col("accountnum")
    return j.select("recid", F.lower(a).alias("account_lower"),
                    ltrim_spaces(a).alias("account_ltrim"), rtrim_spaces(a).alias("account_rtrim"),
                    prefix(a, ACCOUNT_PREFIX_LENGTH).alias("account_prefix"),
                    lower_unicode(F.col("name")).alias("name_lower"))


def amount_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger header: exact sum, sum of rounded lines, rounded sum, absolute sum."""
    lines = read_source(spark, data_dir, "generaljournalaccountentry")
    amt = F.col("accountingcurrencyamount")
    s = lines.groupBy("generaljournalentry").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amt).cast(DecimalType(38, 6)).alias("sum_exact"),
        F.sum(round_cents(amt, 38)).cast(DecimalType(38, 2)).alias("sum_of_rounded"))
    return s.select("generaljournalentry", "lines", "sum_exact", "sum_of_rounded",
                    round_cents(F.col("sum_exact"), 38).alias("rounded_sum"),
                    F.abs("sum_exact").cast(DecimalType(38, 6)).alias("abs_sum"))


def hash_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of the voucher, xxHash64 and MurmurHash3 (seed 42) of the record id."""
    vt = read_source(spark, data_dir, "vendtrans")
    return vt.select("recid", F.md5(F.col("voucher")).alias("voucher_md5"),
                     xx64(F.col("recid")).alias("recid_xx64"),
                     murmur3_32(F.col("recid")).alias("recid_m3"))


def local_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run start times in London wall-clock time, and the labels derived from them."""
    log = read_source(spark, data_dir, "run_log")
    london = to_london(F.col("starttime"))
    return log.select("log_id", london.alias("london"), text_label(london).alias("london_text"),
                      run_label(london).alias("run_label"))


LOOKBACK_MINUTES = 90


def date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback shift, interval closing, whole seconds and midnight of run starts."""
    log = read_source(spark, data_dir, "run_log")
    s = F.col("starttime")
    return log.select("log_id", shift_minutes(s, -LOOKBACK_MINUTES).alias("minus_90m"),
                      shift_seconds(s, -1).alias("minus_1s"),
                      round_to_second(s).alias("whole_second"), day_start(s).alias("day_start"))


# DuckDB SQL stating what the jobs above return, used as test oracles.

TEXT_NORMALISATION_SQL = """
SELECT v.recid, lower(v.accountnum) AS account_lower, ltrim(v.accountnum, ' ') AS account_ltrim,
       rtrim(v.accountnum, ' ') AS account_rtrim, substr(v.accountnum, 1, 3) AS account_prefix,
       lower(p.name) AS name_lower
FROM vendtable v LEFT JOIN dirpartytable p ON p.recid = v.party
"""

AMOUNT_ROUNDING_SQL = """
SELECT generaljournalentry, count(*) AS lines, sum(accountingcurrencyamount) AS sum_exact,
       sum(round(accountingcurrencyamount, 2))::DECIMAL(38,2) AS sum_of_rounded,
       round(sum(accountingcurrencyamount), 2)::DECIMAL(38,2) AS rounded_sum,
       abs(sum(accountingcurrencyamount)) AS abs_sum
FROM generaljournalaccountentry GROUP BY generaljournalentry
"""

DATE_SHIFTS_SQL = """
SELECT log_id, starttime - INTERVAL 90 MINUTE AS minus_90m, starttime - INTERVAL 1 SECOND AS minus_1s,
       date_trunc('second', starttime + INTERVAL 500 MILLISECOND) AS whole_second,
       date_trunc('day', starttime) AS day_start
FROM run_log
"""
