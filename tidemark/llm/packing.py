"""Packing token sequences of any length into windows of a fixed number of tokens.

Documents longer than a window fill windows of their own; what remains of each is a piece
shorter than a window.  Combinations of few lengths that fill a window exactly are enumerated,
and non-negative least squares finds how often to use each so that together they take up the
histogram of lengths.  The counts are rounded to what is there.  Pieces left over are laid end
to end and cut where a window is full, so nothing is padded but whole documents stay whole
where the combinations allow.  Only the histogram, one number per length, leaves the executors.

Documents without tokens take no part.  Equal documents are packed each for itself.  NULL ids
count as no tokens, extra columns are dropped, and no documents give no pieces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
ID_BYTES = 4
SWEEPS = 40
# Pieces of one length that a single task numbers.
GROUP_PIECES = 100_000
PLAN = ("length int, from_rank long, to_rank long, per int, first_sequence long, first_offset int, "
        "position long")


def combinations(lengths, window: int) -> list[tuple[int, int, int]]:
    """``(length, repeats, other)`` that fill a window: one length repeated and at most one more."""
    known, found = set(lengths), []
    for length in sorted(known):
        for repeats in range(1, window // length + 1):
            other = window - repeats * length
            if other == 0 or other in known and other != length and (repeats > 1 or length < other):
                found.append((length, repeats, other))
    return found


def least_squares(found: list[tuple[int, int, int]], histogram: Mapping[int, int],
                  sweeps: int = SWEEPS) -> list[float]:
    """Non-negative uses of each combination whose lengths come closest to the histogram.

    Solved one combination at a time, against what the others leave over.
    """
    left = {0: 0.0} | {length: float(n) for length, n in histogram.items()}
    uses = [0.0] * len(found)
    for _ in range(sweeps):
        moved = 0.0
        for i, (length, repeats, other) in enumerate(found):
            gain = repeats * left[length] + left[other]
            step = max(-uses[i], gain / (repeats * repeats + (other > 0)))
            if step:
                uses[i] += step
                left[length] -= repeats * step
                if other:
                    left[other] -= step
                moved = max(moved, abs(step))
        if moved < 0.5:
            break
    return uses


def plan_windows(histogram: Mapping[int, int], window: int = WINDOW_TOKENS
                 ) -> tuple[list[tuple], int, int]:
    """Where the pieces of each length go, by their rank among pieces of that length.

    Returns rows of ``PLAN``, the number of sequences that combinations fill, and the number of
    tokens left over.  A row with a ``position`` lays its pieces end to end from there.
    """
    found = combinations(histogram, window)
    uses = least_squares(found, histogram)
    left, used, rows, sequences = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    by_use = sorted(range(len(found)), key=lambda i: (-uses[i], found[i]))
    # Rounded first; then every combination takes what still fills whole windows.
    for wanted in (lambda i: round(uses[i]), lambda i: 1 << 62):
        for i in by_use:
            length, repeats, other = found[i]
            n = min(wanted(i), left[length] // repeats, left[other] if other else 1 << 62)
            if n <= 0:
                continue
            for part, per, offset in ((length, repeats, 0), (other, 1, repeats * length)):
                if part:
                    rows.append((part, used[part], used[part] + n * per, per, sequences, offset, None))
                    used[part] += n * per
                    left[part] -= n * per
            sequences += n
    position = 0
    for length, n in sorted(left.items(), reverse=True):
        if n:
            rows.append((length, used[length], used[length] + n, 1, 0, 0, position))
            position += n * length
    return rows, sequences, position


def last_sequences(tokens: int, window: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the sequences after the last full window: powers of two, none padded."""
    start, found = tokens - tokens % window, []
    for bit in reversed(range(window.bit_length())):
        if (tokens - start) >> bit & 1:
            found.append((start, start + (1 << bit)))
            start += 1 << bit
    return found


def number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``rank`` among those of the same length, from 0.

    A common length is dealt over many tasks: each numbers a part, from where the parts before
    it end.
    """
    parts = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "checksum"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "checksum")
    return dealt.withColumn("rank", F.row_number().over(within) - 1).join(
        first, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first")).drop(
        "part", "first")


def pack(encoded: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pack documents (``doc_id``, ``ids`` as 32-bit integers in one binary value) into windows.

    ``encoded`` should be a stored table, as it is read several times.  Returns one row per
    piece: doc_id, start and length in its document, ids, doc_tokens, sequence_id and offset.
    """
    spark = encoded.sparkSession
    tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))
    pieces = encoded.select("doc_id", "ids", tokens.alias("doc_tokens")).where(
        "doc_tokens > 0").select("*", F.explode(starts).alias("start"))
    length = F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).cast("int")

    def part(of, at, size):
        return F.substring(of, (at * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))

    pieces = pieces.select("doc_id", "start", length.alias("length"), "doc_tokens",
                           part(F.col("ids"), F.col("start"), length).alias("ids"))
    counted = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    rows, sequences, over = plan_windows({r["length"]: r["n"] for r in counted}, window)
    plan = spark.createDataFrame(rows, PLAN)
    ranked = number_pieces(pieces.withColumn("checksum", F.crc32("ids")))
    # The plan has at most a few rows per combination of lengths, however many documents.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (
        ranked["rank"] >= plan["from_rank"]) & (ranked["rank"] < plan["to_rank"])).drop(plan["length"])
    turn = F.col("rank") - F.col("from_rank")
    whole = F.struct((F.col("first_sequence") + F.floor(turn / F.col("per"))).alias("sequence_id"),
                     (F.col("first_offset") + turn % F.col("per") * F.col("length")).alias("offset"),
                     F.lit(0).cast("long").alias("skip"), F.col("length").cast("long").alias("size"))
    # Left-over pieces are cut where the sequences that they are laid across begin and end.
    at = F.col("position") + turn * F.col("length")
    until, full = at + F.col("length"), over // window
    first = F.floor(at / window)
    spans = F.array(*[F.struct((F.lit(sequences) + n).alias("id"), (n * window).alias("start"),
                               F.when(n < full, (n + 1) * window).otherwise(0).alias("end"))
                      for n in (first, first + 1)],
                    *[F.struct(F.lit(sequences + full + i).cast("long").alias("id"),
                               F.lit(a).cast("long").alias("start"), F.lit(b).cast("long").alias("end"))
                      for i, (a, b) in enumerate(last_sequences(over, window))])
    cut = F.transform(F.filter(spans, lambda s: F.greatest(s["start"], at) < F.least(s["end"], until)),
                      lambda s: F.struct(
                          s["id"].alias("sequence_id"),
                          (F.greatest(s["start"], at) - s["start"]).alias("offset"),
                          F.greatest(s["start"] - at, F.lit(0)).alias("skip"),
                          (F.least(s["end"], until) - F.greatest(s["start"], at)).alias("size")))
    found = placed.select("doc_id", "start", "doc_tokens", "ids", F.explode(
        F.when(F.col("position").isNull(), F.array(whole)).otherwise(cut)).alias("p"))
    return found.select("doc_id", (F.col("start") + F.col("p.skip")).alias("start"),
                        F.col("p.size").alias("length"),
                        part(F.col("ids"), F.col("p.skip"), F.col("p.size")).alias("ids"),
                        "doc_tokens", "p.sequence_id", "p.offset")
