"""Benchmark decontamination: which documents contain which test items.

A short item inside a long document has a tiny Jaccard similarity to it, so the search is
for containment.  Items are partitioned by size, and each keeps as its sketch the shingles
with the lowest hashes, enough of them that a document holding the required share of the
item must hold one of the sketch.  Documents that hit a sketch are verified on all
shingles.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORDS_PER_SHINGLE = 5
MIN_CONTAINMENT = 0.8
# Tables of at most this many (shingle hash, id) rows are sent to every executor: 32 MB.
# Larger ones are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; NULL text has none."""
    cut = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(cut, "")


def shingles_of(words: Column, size: int, width: int) -> Column:
    """Each run of ``size`` words as a struct of ``width`` fields, of which the rest is NULL."""
    runs = F.greatest(F.size(words) - F.lit(size - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(words, i + 1, runs if i < size else F.lit(0)).alias(f"w{i}")
                          for i in range(width)])


def own_shingles(width: int) -> Callable[[Column], Column]:
    """An item's shingles of ``width`` words; an item of fewer words is one shingle as a whole."""
    def runs(words: Column) -> Column:
        return F.coalesce(*[F.when(F.least(F.size(words), F.lit(width)) == size,
                                   shingles_of(words, size, width)) for size in range(1, width + 1)])
    return runs


def all_shingles(sizes: Sequence[int], width: int) -> Callable[[Column], Column]:
    """A document's runs of every length in ``sizes``."""
    def runs(words: Column) -> Column:
        found = [shingles_of(words, size, width) for size in sizes]
        return F.concat(*found) if len(found) > 1 else found[0]
    return runs


def shingle_rows(rows: DataFrame, keys: list[str], text: str, width: int,
                 runs: Callable[[Column], Column]) -> DataFrame:
    """``keys`` and a 64-bit ``shingle`` for every shingle of every text."""
    words = rows.select(*keys, words_of(F.col(text)).alias("words"))
    exploded = words.select(*keys, F.explode(runs(F.col("words"))).alias("run"))
    return exploded.select(*keys, F.xxhash64(*[F.col("run").getField(f"w{i}") for i in range(width)])
                           .alias("shingle"))


def small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` with a broadcast hint only if its counted rows are few enough."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def sketch_items(shingles: DataFrame, containment: float) -> DataFrame:
    """The lowest-hashed shingles of each item, as many as its size class needs.

    ``shingles`` has distinct ``(item_id, item_hash, shingle, item_size)``.  Class c holds items of up
    to 2^c shingles.  Of an item with n shingles a match may lack at most
    (1 - containment) * n, so one more than its class allows always leaves a hit.
    """
    size_class = F.ceil(F.log2(F.col("item_size")))
    need = F.floor(F.pow(F.lit(2.0), size_class) * (1 - containment) + 1e-9) + 1
    lowest = F.row_number().over(Window.partitionBy("item_id", "item_hash").orderBy("shingle"))
    return (shingles.withColumn("turn", lowest).where(F.col("turn") <= need)
            .select("item_id", "item_hash", "shingle"))


def find_contained(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                   item_id: str = "item_id", text: str = "text",
                   words_per_shingle: int = WORDS_PER_SHINGLE,
                   containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item that a document contains.

    Containment is the share of the item's distinct shingles that occur in the document.
    Items without words are contained in nothing.  An item of fewer words than a shingle counts
    as a whole, wherever a document holds its words in a row.  Texts that share an id, or have none, are
    compared each on its own; their ids get one row with the highest share.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("doc_hash"),
                       F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.xxhash64(text).alias("item_hash"),
                         F.col(text).alias("text"))
    one_doc, one_item = ["doc_id", "doc_hash"], ["item_id", "item_hash"]
    per_item = shingle_rows(items, one_item, "text", words_per_shingle,
                            own_shingles(words_per_shingle)).distinct()
    # Documents are only cut into the lengths that items need.
    length = F.least(F.size(words_of(F.col("text"))), F.lit(words_per_shingle))
    sizes = sorted(r[0] for r in items.select(length).distinct().collect() if r[0])
    per_doc = all_shingles(sizes or [words_per_shingle], words_per_shingle)
    wanted = per_item.withColumn(
        "item_size", F.count("*").over(Window.partitionBy(*one_item))).checkpoint()
    n_wanted = wanted.count()

    # Candidates: documents that hold a shingle of some sketch.
    sketch = small(sketch_items(wanted, containment).select("shingle").distinct(), n_wanted)
    hits = (shingle_rows(docs, one_doc, "text", words_per_shingle, per_doc)
            .join(sketch, "shingle", "left_semi").select("doc_hash").distinct().checkpoint())

    # Verification: all shingles of the candidates against all shingles of the items.
    suspects = docs.join(small(hits, hits.count()), "doc_hash", "left_semi")
    found = (shingle_rows(suspects, one_doc, "text", words_per_shingle, per_doc)
             .join(small(wanted, n_wanted), "shingle")
             .groupBy(*one_doc, *one_item, "item_size")
             .agg(F.count_distinct("shingle").alias("shared")))
    return (found.withColumn("containment", F.col("shared") / F.col("item_size"))
            .where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
