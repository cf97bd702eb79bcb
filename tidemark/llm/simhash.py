"""SimHash near-duplicate detection with multi-index hashing.

Each text becomes a 64-bit fingerprint: the majority vote, bit by bit, of the hashes of its
word shingles.  Fingerprints are cut into segments; a pair within the distance limit must
agree closely in at least one of them, so only small Hamming balls around each segment are
looked up, and the full distance is checked for what they return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components

BITS = 64
SEED = 42
# Bits set in each byte value, lowest first, to turn counts of bytes into counts of bits.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_AT = np.arange(8, dtype=np.int64) * 256
# Shingles hashed at a time, which bounds memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space; repeated shingles count each
    time.  A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words_per_shingle, len(words))
    starts, ends = (ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])], dtype="<u8")
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(),
                           minlength=8 * 256).reshape(8, 256)
        ones += (seen @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, words_per_shingle: int = 3) -> Column:
    """The 64-bit fingerprint of each text; NULL counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return hashed(text)


def hamming_ball(bits: int, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    return [sum(1 << b for b in flips)
            for r in range(radius + 1) for flips in combinations(range(bits), r)]


def near_fingerprints(prints: DataFrame, column: str, max_bits: int = 3,
                      segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    With m segments, a pair within k bits differs by at most k // m bits in one of them.
    Two segments of 32 bits keep each lookup selective for billions of fingerprints.
    """
    width = BITS // segments
    mask = (1 << width) - 1
    ball = hamming_ball(width, max_bits // segments)
    whole = F.col(column)
    parts = [F.struct(F.lit(i).alias("segment"),
                      F.shiftrightunsigned(whole, i * width).bitwiseAND(F.lit(mask)).alias("key"))
             for i in range(segments)]
    rows = prints.select(whole, F.explode(F.array(*parts)).alias("part"))
    table = rows.select(F.col("part.segment"), F.col("part.key"), whole.alias("b"))
    probes = rows.select(F.col("part.segment").alias("segment"), whole.alias("a"),
                         F.explode(F.array(*map(F.lit, ball))).alias("flip"), "part.key"
                         ).select("segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "a")
    return (probes.join(table, ["segment", "key"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and its group's ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer, and
    a group holds all that links connect; its id is the smallest document id.  Equal
    fingerprints are collapsed first, so copies never meet pairwise.  Rows without an id
    keep their fingerprint and take the group's id like any other.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"),
                         simhash(F.col(text), words_per_shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_fingerprints(distinct, "fingerprint", max_bits)
    groups = connected_components(links, "a", "b")
    # Few fingerprints have a near neighbour, so the groups are joined to them alone.
    named = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
