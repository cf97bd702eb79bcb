"""Type-2 history by change time, with every change that a feed holds.

A load run keeps only the newest row per key, so changes between two runs leave no trace in
its history.  Here each change takes the place that its own time gives it, whenever it landed.

Versions follow from neighbouring rows of a key.  As one key may hold a large share of the
feed, rows are compared within a key's hours, and one summary row per hour carries the state
from one hour to the next; no task sorts all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefn import VALID_FROM_INITIAL, VALID_TO_OPEN, ts_lit
from ..operators.prepare import latest_per_key
from ..spec import VALID_FLAG, VALID_FROM, VALID_TO
from .curated import read_feed


def change_versions(rows: DataFrame, key: str, changed_at: str, tracked: Sequence[str],
                    deleted: Column) -> DataFrame:
    """One row for each run of equal ``tracked`` values of a key, in order of ``changed_at``.

    ``rows`` has one row per key and change time, neither of them NULL.  A deleted row ends
    the open version and starts none.  NULL equals NULL.  ``changes`` counts a version's rows.
    """
    state = F.when(~F.coalesce(deleted, F.lit(False)), F.struct(*tracked))
    rows = rows.select(F.col(key).alias("key"), F.col(changed_at).alias("at"), state.alias("state"),
                       F.date_trunc("HOUR", changed_at).alias("hour")).checkpoint()
    in_hour = Window.partitionBy("key", "hour").orderBy("at")
    by_hour = Window.partitionBy("key").orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)

    hours = rows.groupBy("key", "hour").agg(F.count("*").alias("n"),
                                            F.max_by("state", "at").alias("last_state"))
    hours = hours.select("key", "hour", F.lag("last_state").over(by_hour).alias("carried"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("key")).alias("rows_of_key"))
    place = F.row_number().over(in_hour)
    placed = rows.select("*", place.alias("place"), F.lag("state").over(in_hour).alias("previous"))
    turns = (placed.join(hours, ["key", "hour"])
             .withColumn("previous", F.when(F.col("place") == 1, F.col("carried"))
                         .otherwise(F.col("previous")))
             .where(~F.col("state").eqNullSafe(F.col("previous")))
             .select("key", "hour", "at", "state", "rows_of_key",
                     (F.col("before") + F.col("place")).alias("place")).checkpoint())

    # The next turn ends a version: in the same hour, or the first of a later one.
    firsts = turns.groupBy("key", "hour").agg(F.min(F.struct("at", "place")).alias("first"))
    firsts = firsts.select("key", "hour", F.lead("first").over(by_hour).alias("later"),
                           (F.row_number().over(by_hour) == 1).alias("first_hour"))
    following = F.lead(F.struct("at", "place")).over(in_hour)
    ended = turns.select("*", following.alias("following"),
                         (F.row_number().over(in_hour) == 1).alias("first_turn")
                         ).join(firsts, ["key", "hour"])
    end = F.coalesce("following", "later")
    initial = F.col("first_hour") & F.col("first_turn")
    return ended.where(F.col("state").isNotNull()).select(
        F.col("key").alias(key), *[F.col("state")[c].alias(c) for c in tracked],
        F.when(initial, ts_lit(VALID_FROM_INITIAL)).otherwise(F.col("at")).alias(VALID_FROM),
        F.coalesce(end["at"] - F.expr("INTERVAL '0.000001' SECOND"), ts_lit(VALID_TO_OPEN))
        .alias(VALID_TO),
        end.isNull().cast("tinyint").alias(VALID_FLAG),
        (F.coalesce(end["place"], F.col("rows_of_key") + 1) - F.col("place")).alias("changes"))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's group and credit limit, late changes included."""
    feed = read_feed(spark, data_dir).where("id IS NOT NULL AND sinkmodifiedon IS NOT NULL")
    rows = latest_per_key(feed, ["id", "sinkmodifiedon"], ["landed_at"])
    return change_versions(rows, "id", "sinkmodifiedon", ["custgroup", "creditlimit"],
                           F.col("isdelete") == 1)


CUSTOMER_CHANGE_HISTORY_SQL = """
WITH counted AS (
  SELECT id, sinkmodifiedon AS changed, custgroup, creditlimit, coalesce(isdelete, 0) = 1 AS gone
  FROM custtable_feed WHERE id IS NOT NULL AND sinkmodifiedon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, sinkmodifiedon ORDER BY
    landed_at DESC, recid DESC NULLS LAST, isdelete DESC NULLS LAST,
    sinkcreatedon DESC NULLS LAST, recversion DESC NULLS LAST, "partition" DESC NULLS LAST,
    dataareaid DESC NULLS LAST, accountnum DESC NULLS LAST, name DESC NULLS LAST,
    email DESC NULLS LAST, custgroup DESC NULLS LAST, creditlimit DESC NULLS LAST,
    note DESC NULLS LAST) = 1),
turned AS (
  SELECT *, coalesce(lag(gone) OVER w, true) AS was_gone,
         gone OR coalesce(lag(gone) OVER w, true)
              OR custgroup IS DISTINCT FROM lag(custgroup) OVER w
              OR creditlimit IS DISTINCT FROM lag(creditlimit) OVER w AS turn
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY changed)),
numbered AS (
  SELECT *, count(*) FILTER (turn) OVER (PARTITION BY id ORDER BY changed) AS version FROM turned),
versions AS (
  SELECT id, version, bool_or(gone) AS gone, min(changed) AS started, count(*) AS changes,
         arg_min(struct_pack(g := custgroup, c := creditlimit), changed) AS held
  FROM numbered GROUP BY id, version),
ended AS (
  SELECT *, lead(started) OVER (PARTITION BY id ORDER BY version) AS ends FROM versions)
SELECT id, held.g AS custgroup, held.c AS creditlimit,
       CASE WHEN row_number() OVER (PARTITION BY id ORDER BY version) = 1
            THEN TIMESTAMP '1900-01-01' ELSE started END AS validfromdate,
       coalesce(ends - INTERVAL 1 MICROSECOND, TIMESTAMP '2099-12-31 23:59:59') AS validtodate,
       CASE WHEN ends IS NULL THEN 1 ELSE 0 END AS validflag, changes
FROM ended WHERE NOT gone
"""
