"""Approximate nearest neighbours with cross-polytope hashing.

A pseudo-random rotation (sign flips and Hadamard transforms) turns each unit vector, and
its largest coordinate names the signed axis it is nearest to: its bucket.  Several tables
use different rotations.  A query looks into the buckets of its nearest axes in every table
and ranks what it finds by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TABLES = 16
PROBES = 8
SEED = 17
# Rows of one bucket that are compared in one group; larger buckets are split.
GROUP_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(len(x), -1)
        step *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """For each vector, its ``count`` nearest signed axes after the table's rotation.

    Axis i is numbered 2i for its positive and 2i + 1 for its negative side.
    """
    width = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([SEED, table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    sides = np.stack([turned, -turned], axis=2).reshape(len(vectors), -1)
    return np.argsort(-sides, axis=1, kind="stable")[:, :count]


def _buckets(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``vectors`` once for each table and probed axis, as ``bucket``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, same in rows.groupby(rows["vector"].map(len)):
                x = np.stack(same["vector"].to_numpy()).astype(np.float64)
                for table in range(tables):
                    for axes in nearest_axes(x, table, probes).T:
                        yield same.assign(bucket=(len(x[0]) * tables + table) * 2**24 + axes)

    return vectors.mapInPandas(hashed, "vec_id long, vector array<double>, bucket long")


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows with an id and a finite vector of some length above zero."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col(vec_id).alias("vec_id"), x.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _search(stored: DataFrame, probed: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` nearest ``stored`` rows in the buckets of each ``probed`` one."""
    stored = stored.withColumn("is_query", F.lit(False))
    probed = probed.withColumn("is_query", F.lit(True))
    # One row per bucket says into how many groups its points and its queries are dealt.
    sizes = (stored.union(probed).groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("is_query")) / GROUP_ROWS).alias("point_parts"),
        F.ceil(F.count_if("is_query") / GROUP_ROWS).alias("query_parts"))
        .where("point_parts > 0 AND query_parts > 0").checkpoint())

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(F.broadcast(sizes), "bucket").select(
            "bucket", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
            "is_query", "vec_id", "vector")

    groups = dealt(stored, "point_parts", "query_parts").unionByName(
        dealt(probed, "query_parts", "point_parts"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, found = group[group["is_query"]], group[~group["is_query"]]
        out = []
        if len(found):
            ids, x = found["vec_id"].to_numpy(), np.stack(found["vector"].to_numpy())
            for query, q in zip(asks["vec_id"], asks["vector"]):
                score = np.sqrt(((x - q) ** 2).sum(axis=1))
                best = np.lexsort((ids, score))[:k + 1]
                out.append(pd.DataFrame({"leader": query, "vec_id": ids[best],
                                         "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["leader", "vec_id", "score"])

    by_score = Window.partitionBy("leader").orderBy("score", "vec_id")
    return (groups.groupBy("bucket", "point_parts", "query_parts")
            .applyInPandas(compare, "leader long, vec_id long, score double")
            .groupBy("leader", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("turn", F.row_number().over(by_score)).where(F.col("turn") <= k + 1)
            .drop("turn"))


def nearest(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id",
            vector: str = "embedding", k: int = 10, tables: int = TABLES,
            probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    The score is the Euclidean distance; ties go to the smaller id and a query is not its
    own neighbour.  Vectors that are NULL, zero or not finite take no part, and only
    vectors of equal length are compared.
    """
    rows = usable(vectors, vec_id, vector)
    # Of equal vectors, k + 1 ids are all that any query can return.
    twins = Window.partitionBy("vector").orderBy("vec_id")
    points = (rows.distinct().withColumn("turn", F.row_number().over(twins))
              .where(F.col("turn") <= k + 1).drop("turn").checkpoint())
    asked = usable(queries, vec_id, vector).distinct().checkpoint()
    # Queries with the same vector are answered once.
    leaders = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select(
        "vec_id", "vector")

    found = _search(_buckets(points, tables, 1), _buckets(leaders, tables, probes), k).checkpoint()
    # A query counts itself, so it needs k + 1 rows.  The few whose buckets hold fewer are
    # compared with every vector of their length.
    counts = found.groupBy(F.col("leader").alias("vec_id")).agg(F.count("*").alias("n"))
    short = leaders.join(counts, "vec_id", "left").where(F.coalesce("n", F.lit(0)) <= k).drop("n")
    length = F.size("vector").cast("long").alias("bucket")
    best = found.union(_search(points.select("vec_id", "vector", length),
                               short.select("vec_id", "vector", length), k))
    led = asked.join(leaders.withColumnRenamed("vec_id", "leader"), "vector").select(
        F.col("vec_id").alias("query_id"), "leader")
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (led.join(best, "leader").where("query_id <> vec_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
