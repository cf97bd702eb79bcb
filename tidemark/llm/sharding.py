"""Resharding that moves the fewest bytes.

How many bytes each old shard sends to each new one is a minimum-cost flow from the old
sizes to the new capacities, where a byte that stays costs nothing.  Rows then follow the
plan in the order of a hash, and only shards that lose or gain rows are written anew.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Text that one task numbers and writes at a time.
PIECE_BYTES = 32 << 20
_HASH_BITS = 63


def plan_transfers(sizes: dict[int, int], capacities: dict[int, int]
                   ) -> dict[tuple[int, int], int]:
    """Bytes that go from each old shard to each new one, moving as few as possible.

    The capacities must hold all sizes.  Flow is sent along shortest paths by cost until
    every old shard is empty; potentials keep the costs of reversed flow non-negative.
    """
    source, sink = ("source",), ("sink",)
    room: dict = defaultdict(dict)
    cost: dict = defaultdict(dict)

    def connect(a, b, amount: int, price: int) -> None:
        room[a][b], cost[a][b] = amount, price
        room[b][a], cost[b][a] = 0, -price

    hub = ("moves",)  # every move costs the same, so all pass through one node
    everything = sum(sizes.values())
    for old, size in sizes.items():
        connect(source, ("old", old), size, 0)
        connect(("old", old), hub, size, 1)
        if old in capacities:
            connect(("old", old), ("new", old), size, 0)
    for new, capacity in capacities.items():
        connect(hub, ("new", new), capacity, 0)
        connect(("new", new), sink, capacity, 0)

    level: dict = defaultdict(int)
    while True:
        best, came, queue = {source: 0}, {}, [(0, source)]
        while queue:
            so_far, node = heapq.heappop(queue)
            if so_far > best[node]:
                continue
            for other, amount in room[node].items():
                total = so_far + cost[node][other] + level[node] - level[other]
                if amount and total < best.get(other, total + 1):
                    best[other], came[other] = total, node
                    heapq.heappush(queue, (total, other))
        if sink not in best:
            break
        for node in list(room):
            level[node] += best.get(node, best[sink])
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        amount = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= amount
            room[b][a] += amount
        everything -= amount
    if everything:
        raise ValueError(f"the capacities are {everything} bytes short")

    stay = {i: room[("new", i)][("old", i)] for i in sizes if i in capacities}
    plan = {(i, i): n for i, n in stay.items() if n}
    arriving = [[j, room[("new", j)][hub]] for j in capacities]
    for old in sizes:  # split what went through the hub among its receivers, in order
        leaving = room[hub][("old", old)]
        while leaving:
            while not arriving[0][1]:
                arriving.pop(0)
            amount = min(leaving, arriving[0][1])
            plan[old, arriving[0][0]] = amount
            leaving -= amount
            arriving[0][1] -= amount
    return plan


def equal_capacities(total: int, shards: int) -> dict[int, int]:
    return {i: total * (i + 1) // shards - total * i // shards for i in range(shards)}


def reshard(rows: DataFrame, old_shard: str, size: Column, shards: int, path: str,
            piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards of equal size and return the new layout.

    The result has the columns of ``rows`` with ``shard`` and ``slot``, a gapless position
    in the shard.  Shards that change are written to ``path``, which must not exist, and read
    back; those that neither lose nor gain rows stay where they are.  A row is never split,
    so a shard may miss its capacity by half a row for each old shard it takes from.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c != old_shard]
    turn = F.shiftrightunsigned(F.xxhash64(*columns), 1)  # the order of rows in every shard
    light = rows.select(F.col(old_shard).alias("old"), turn.alias("turn"),
                        size.cast("long").alias("size")).checkpoint()
    sizes = {r["old"]: r["size"] for r in light.groupBy("old").agg(F.sum("size").alias("size"))
             .collect()}
    total = sum(sizes.values())
    plan = plan_transfers(sizes, equal_capacities(total, shards))
    bits = max(1, ceil(log2(max(1, total) / shards / piece_bytes)))

    # Where a row lies in its old shard, in bytes: sums of pieces, then of rows in a piece.
    piece = F.shiftright("turn", _HASH_BITS - bits)
    in_piece = Window.partitionBy("old", "piece").orderBy("turn")
    pieces = light.withColumn("piece", piece).groupBy("old", "piece").agg(
        F.sum("size").alias("bytes"))
    starts = pieces.withColumn("start", F.sum("bytes").over(
        Window.partitionBy("old").orderBy("piece")) - F.col("bytes")).drop("bytes")
    cuts, at = defaultdict(list), defaultdict(int)
    for (old, new), amount in sorted(plan.items()):
        cuts[old].append((at[old], new))
        at[old] += amount
    schema = "old int, cuts array<struct<at:long,shard:int>>"
    wanted = spark.createDataFrame([(o, c) for o, c in cuts.items()], schema)
    middle = F.col("start") + F.sum("size").over(in_piece) - F.col("size") / 2
    bounds = (light.withColumn("piece", piece).join(F.broadcast(starts), ["old", "piece"])
              .withColumn("middle", middle).join(F.broadcast(wanted), "old")
              .withColumn("shard", F.element_at(
                  F.filter("cuts", lambda c: c["at"] <= F.col("middle")), -1)["shard"])
              .groupBy("old", "shard").agg(F.min("turn").alias("from"))
              .groupBy("old").agg(F.array_sort(F.collect_list(F.struct("from", "shard")))
                                  .alias("bounds"))).checkpoint()

    def placed(table: DataFrame, old: str) -> DataFrame:
        named = bounds.withColumnRenamed("old", "_old")
        return (table.join(F.broadcast(named), F.col(old) == F.col("_old"))
                .withColumn("shard", F.element_at(F.filter(
                    "bounds", lambda b: b["from"] <= F.col("turn")), -1)["shard"])
                .withColumn("piece", piece).drop("bounds", "_old"))

    counts = placed(light, "old").groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = counts.select(
        "shard", "piece", (F.sum("rows").over(Window.partitionBy("shard").orderBy("piece"))
                           - F.col("rows")).alias("before"))
    order = Window.partitionBy("shard", "piece").orderBy("turn", old_shard)
    layout = (placed(rows.withColumn("turn", turn), old_shard)
              .join(F.broadcast(before), ["shard", "piece"])
              .withColumn("slot", F.col("before") + F.row_number().over(order) - 1))
    touched = {i for move in plan if move[0] != move[1] for i in move}
    changed = F.col("shard").isin(sorted(touched))
    layout.where(changed).select(*columns, "shard", "slot").write.partitionBy("shard").parquet(path)
    written = spark.read.schema(layout.select(*columns, "slot", "shard").schema).parquet(path)
    return written.select(*columns, "shard", "slot").union(
        layout.where(~changed).select(*columns, "shard", "slot"))


def number_files(rows: DataFrame, path: Column, output: str) -> DataFrame:
    """``rows`` with the number of the file that each lies in, by file name from 0."""
    files = sorted(r[0] for r in rows.select(path.alias("file")).distinct().collect())
    numbers = rows.sparkSession.createDataFrame(list(enumerate(files)), f"{output} int, _file string")
    return rows.withColumn("_path", path).join(
        F.broadcast(numbers), F.col("_path") == F.col("_file")).drop("_path", "_file")
