"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger_only`` is the large star, over all neighbours but linking only those greater
    than the node; otherwise the small star links the smaller ones and the node itself.
    """
    if larger_only:
        seen = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    roots = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    linked = seen.join(roots, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return (linked.select(F.col("v").alias("u"), F.col("root").alias("v"))
            .union(roots.select("u", F.col("root").alias("v")))
            .where("u <> v"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is its smallest node.

    The two stars alternate until the edges no longer change, which takes a number of
    rounds logarithmic in the longest path.  Each round's edges are written to the shared
    folder, so the next one joins tables of known size; only counts and sums reach this
    process.
    """
    folder = work_dir(edges.sparkSession, "components")
    edges = _written(edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
                     .where("u <> v").distinct(), f"{folder}/0")
    # Equal counts and checksums of two rounds mean that every edge points at its root.
    state, before, turn = _summary(edges), None, 0
    while state != before and state[0]:
        turn += 1
        edges = _written(_star(_star(edges, True).distinct(), False).distinct(),
                         f"{folder}/{turn}")
        state, before = _summary(edges), state
    children = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return children.union(edges.select(F.col("v"), F.col("v"))).distinct()


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
