"""Profiling and data-quality jobs over the replicated customer feed.

Every job is one aggregation plan over the whole feed.  The feed has hot keys
(one ``id`` carries a large share of all rows), so grouping is done with
partial aggregation before the shuffle: a hot key ships one partial row per
input partition, never its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.hashing import md5_prefix_number, portable_surrogate
from ..functions.text import company_code
from ..functions.timefn import ts_lit
from .curated import current_state, read_feed

FEED_COLUMNS = ["id", "recid", "isdelete", "sinkcreatedon", "sinkmodifiedon", "recversion",
                "partition", "dataareaid", "accountnum", "name", "email", "custgroup",
                "creditlimit", "note", "landed_at"]
BUSINESS = ["dataareaid", "accountnum", "name", "email", "custgroup", "creditlimit", "isdelete"]


def duplicate_keys(spark: SparkSession, data_dir: str, keys=("id", "sinkmodifiedon")) -> DataFrame:
    """Key values occurring in two or more feed rows, with their counts."""
    return (read_feed(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def hash_collisions(spark: SparkSession, data_dir: str, hex_digits: int = 8) -> DataFrame:
    """Distinct ids whose short MD5 hash is shared with another id."""
    ids = read_feed(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct()
    hashed = ids.withColumn("hash_value", md5_prefix_number(F.col("id"), hex_digits))
    shared = hashed.groupBy("hash_value").agg(F.count(F.lit(1)).alias("keys_sharing")).where(
        F.col("keys_sharing") > 1)
    return hashed.join(shared, "hash_value").select("hash_value", "id", "keys_sharing")


def row_fingerprints(spark: SparkSession, data_dir: str, business=tuple(BUSINESS)) -> DataFrame:
    """Per id: feed rows and distinct business versions (NULL equals NULL)."""
    per_version = read_feed(spark, data_dir).groupBy("id", *business).agg(
        F.count(F.lit(1)).alias("n"))
    return per_version.groupBy("id").agg(F.sum("n").alias("rows"),
                                         F.count(F.lit(1)).alias("versions"))


def distinct_entity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct ids (NULL counts as one value) and total rows."""
    per_id = read_feed(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.count(F.lit(1)).alias("keys"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))


def approx_key_profile(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Rows and estimated distinct ids per company and change day.

    An HLL sketch (``hll_sketch_agg``) is built per group on each partition and
    merged after the shuffle, so memory per group is bounded by ``2**lg_k``
    registers whatever the number of ids.  Small groups are held as exact
    coupon lists, so they come out exact; with ``lg_k = 14`` the relative
    standard error of large groups is below 1%.
    """
    feed = read_feed(spark, data_dir)
    return feed.groupBy(company_code(F.col("dataareaid")).alias("company"),
                        F.to_date("sinkmodifiedon").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("approx_keys"))


def feed_profile_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, deletes and credit-limit sum and average per stored company value."""
    feed = read_feed(spark, data_dir)
    prof = feed.groupBy("dataareaid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("isdelete") == 1).alias("deletes"),
        F.count("creditlimit").alias("with_limit"),
        F.sum("creditlimit").cast(DecimalType(38, 6)).alias("limit_sum"),
    )
    avg = F.when(F.col("with_limit") > 0, F.round(
        F.col("limit_sum").cast(DecimalType(38, 10)) / F.col("with_limit"), 6))
    return prof.withColumn("limit_avg", avg.cast(DecimalType(38, 6)))


def distinct_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct combination of feed columns other than landed_at."""
    return read_feed(spark, data_dir).drop("landed_at").dropDuplicates()


# Credit-limit bands: lower bounds of small, medium and large.
BAND_SMALL_FROM, BAND_MEDIUM_FROM, BAND_LARGE_FROM = 0, 10000, 50000


def credit_band(c) -> F.Column:
    return (F.when(c.isNull(), "none").when(c == 0, "zero")
            .when((c > BAND_SMALL_FROM) & (c < BAND_MEDIUM_FROM), "small")
            .when((c >= BAND_MEDIUM_FROM) & (c < BAND_LARGE_FROM), "medium")
            .when(c >= BAND_LARGE_FROM, "large").otherwise("negative"))


def credit_limit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entities counted per credit-limit band."""
    cur = current_state(read_feed(spark, data_dir))
    return cur.groupBy(credit_band(F.col("creditlimit")).alias("band")).agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("creditlimit").cast(DecimalType(38, 6)).alias("limit_sum"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per year, month and day of landing."""
    feed = read_feed(spark, data_dir)
    return feed.groupBy(F.year("landed_at").alias("year"), F.month("landed_at").alias("month"),
                        F.dayofmonth("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))


def portable_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct id, a 60-bit surrogate from the MD5 of its text."""
    ids = read_feed(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct()
    return ids.withColumn("dwh_id", portable_surrogate(F.col("id")))


LANDING_SINCE = dt.datetime(2025, 6, 15)


def landing_batch_counts(spark: SparkSession, data_dir: str,
                         since: dt.datetime = LANDING_SINCE) -> DataFrame:
    """Rows per landed snapshot newer than ``since``; the filter reaches the scan."""
    feed = read_feed(spark, data_dir).where(F.col("landed_at") > ts_lit(since))
    return feed.groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB SQL stating what the jobs above return, used as test oracles.

DUPLICATE_KEYS_SQL = """
SELECT id, sinkmodifiedon, count(*) AS occurrences FROM custtable_feed
GROUP BY id, sinkmodifiedon HAVING count(*) > 1
"""

HASH_COLLISIONS_SQL = """
WITH h AS (SELECT DISTINCT id, ('x' || substr(md5(id), 1, 8))::BIT::UBIGINT AS hash_value
           FROM custtable_feed WHERE id IS NOT NULL),
s AS (SELECT hash_value, count(*) AS keys_sharing FROM h GROUP BY 1 HAVING count(*) > 1)
SELECT h.hash_value, h.id, s.keys_sharing FROM h JOIN s USING (hash_value)
"""

ROW_FINGERPRINTS_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT (dataareaid, accountnum, name, email, custgroup, creditlimit, isdelete))
         AS versions
FROM custtable_feed GROUP BY id
"""

DISTINCT_ENTITY_COUNT_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT id FROM custtable_feed)) AS keys,
       (SELECT count(*) FROM custtable_feed) AS rows
"""

FEED_PROFILE_SQL = """
SELECT dataareaid, count(*) AS rows, count(*) FILTER (WHERE isdelete = 1) AS deletes,
       count(creditlimit) AS with_limit, sum(creditlimit) AS limit_sum,
       CASE WHEN count(creditlimit) > 0
            THEN round(sum(creditlimit)::DECIMAL(38,10) / count(creditlimit), 6)::DECIMAL(38,6) END
         AS limit_avg
FROM custtable_feed GROUP BY dataareaid
"""

DISTINCT_FEED_ROWS_SQL = """
SELECT DISTINCT id, recid, isdelete, sinkcreatedon, sinkmodifiedon, recversion, partition,
       dataareaid, accountnum, name, email, custgroup, creditlimit, note FROM custtable_feed
"""

CREDIT_LIMIT_BANDS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT * FROM custtable_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sinkmodifiedon DESC NULLS LAST,
            landed_at DESC NULLS LAST, recversion DESC NULLS LAST) = 1)
  WHERE isdelete IS DISTINCT FROM 1)
SELECT CASE WHEN creditlimit IS NULL THEN 'none' WHEN creditlimit = 0 THEN 'zero'
            WHEN creditlimit > 0 AND creditlimit < 10000 THEN 'small'
            WHEN creditlimit >= 10000 AND creditlimit < 50000 THEN 'medium'
            WHEN creditlimit >= 50000 THEN 'large' ELSE 'negative' END AS band,
       count(*) AS entities, sum(creditlimit) AS limit_sum
FROM cur GROUP BY 1
"""

DATE_PARTS_SQL = """
SELECT year(landed_at)::INT AS year, month(landed_at)::INT AS month, day(landed_at)::INT AS day,
       count(*) AS rows FROM custtable_feed GROUP BY 1, 2, 3
"""

PORTABLE_KEYS_SQL = """
SELECT DISTINCT id, ('x' || substr(md5(id), 1, 15))::BIT::UBIGINT::BIGINT AS dwh_id
FROM custtable_feed WHERE id IS NOT NULL
"""

LANDING_BATCH_COUNTS_SQL = """
SELECT landed_at, count(*) AS rows FROM custtable_feed
WHERE landed_at > TIMESTAMP '2025-06-15' GROUP BY landed_at
"""
