"""Groups, leaks, shards, neighbours, quality and the pipeline against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import components, decontaminate, neighbours, quality, sharding, simhash


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(9001, None), (9002, ""), (9003, "One"), (9004, "one two"),
                                 (9005, "ONE two"), (None, "one")], docs.schema)
    found = simhash.near_duplicates(docs.union(odd)).toPandas()
    rows = docs.union(odd).where("doc_id IS NOT NULL").collect()
    prints = {r["doc_id"]: _plain_fingerprint(r["text"]) for r in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed, root[a] = changed or best < root[a], min(best, root[a])
    found = found[found["doc_id"].notna()].astype({"doc_id": int})
    assert {d: p % 2**64 for d, p in zip(found["doc_id"], found["fingerprint"])} == prints
    assert dict(zip(found["doc_id"], found["component_id"])) == root


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(900, 950), (950, 900), (5, 5)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components.connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 950: 900}
    assert components.connected_components(edges.limit(0), "a", "b").count() == 0


def test_contained_items_equal_plain_search(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:20])), (2, " ".join(words[30:50])), (3, "w1 w2"), (4, None), (5, "")]
    docs = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[:16])), (4, "W1, w2!"),
            (5, None), (6, ""), (None, "x " * 5000 + " ".join(words[30:50]))]
    found = decontaminate.find_contained(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    # Of item 1's 16 shingles, document 2 holds 13 (0.81) and document 3 holds 12 (0.75).
    # Item 3 is shorter than a shingle and counts wherever its two words follow each other.
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {
        (1, 1), (1, 2), (2, 1), (None, 2)} | {(doc, 3) for doc in (1, 2, 3, 4)}


def test_short_items_inside_long_documents(spark):
    # Items and documents here are made up for the test.
    pick = random.Random(8)
    texts = [" ".join(pick.choices("abcde", k=pick.choice([0, 1, 3, 9, 400]))) for _ in range(60)]
    items = [" ".join(pick.choices("abcde", k=n)) for n in (1, 2, 3, 3, 4, 4, 5, 5)] + ["B, a! c d", "z a"]
    found = decontaminate.find_contained(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    plain = [i.lower().replace(",", "").replace("!", "") for i in items]
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(plain)
        if f" {item} " in f" {text} "}


def test_texts_that_share_an_id_are_compared_each_on_its_own(spark):
    words = [f"w{i}" for i in range(60)]
    first, second = " ".join(words[:20]), " ".join(words[30:50])
    items = [(1, first), (1, second), (None, first), (None, second)]
    docs = [(1, first), (2, " ".join(words[:12])), (2, " ".join(words[8:20])), (None, second)]
    found = decontaminate.find_contained(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    # The two halves that share id 2 hold the item only together.
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(d, i, 1.0) for d in (1, None) for i in (1, None)], key=str)


def test_transfers_move_the_fewest_bytes():
    plan = sharding.plan_transfers({0: 100, 1: 20, 5: 30}, {0: 50, 1: 50, 2: 50})
    assert sum(plan.values()) == 150 and plan[0, 0] == 50 and plan[1, 1] == 20
    assert sum(n for (a, b), n in plan.items() if a != b) == 80


def test_shards_are_whole_equal_and_gapless(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").withColumn(
        "old", F.when(F.col("doc_id") % 3 == 0, 7).otherwise(1))
    size = F.octet_length("text").cast("long") + 1
    layout = sharding.reshard(docs, "old", size, 4, f"{scratch}/s", piece_bytes=50_000)
    found = layout.withColumn("size", size).toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in docs.select("doc_id").collect())
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() - sums.min() <= 2 * found["size"].max()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_neighbours_recall(spark, sf01):
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").union(
        spark.createDataFrame([(9001, None), (9002, [0.0] * 64), (9003, [float("nan")] * 64),
                               (9004, [1.0, 2.0])], "vec_id long, embedding array<float>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    rows = vectors.where("vec_id < 9000").toPandas()
    x, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    hits = 0
    for query, group in found.groupby("query_id"):
        far = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        far[ids == query] = np.inf
        hits += len(set(ids[np.argsort(far)[:10]]) & set(group["vec_id"]))
        assert list(group.sort_values("rank")["rank"]) == list(range(1, 11))
    assert hits / len(found) >= 0.9 and found["vec_id"].max() < 9000


def test_queries_with_sparse_buckets_get_all_neighbours(spark):
    """Few vectors leave most buckets empty; every query still gets k rows, or all there are."""
    x = np.random.default_rng(5).normal(size=(14, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(50, [1.0, 2.0]), (51, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors, tables=2, probes=1).toPandas()
    for i in range(14):
        far = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        expected = [j for j in np.argsort(far) if j != i][:10]
        assert list(found[found["query_id"] == i].sort_values("rank")["vec_id"]) == expected
    assert list(found[found["query_id"] == 50]["vec_id"]) == [51]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_quality_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    hidden = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    scored = quality.score_quality(docs, labels.where(~hidden)).join(labels.where(hidden), "doc_id")
    right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
    assert quality.score_quality(docs.limit(5), labels.limit(0)).where("score IS NULL").count() == 5


def test_pipeline_on_odd_rows(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, "no id here at all", None, None, None),
                                 (1, None, None, None, None), (2, "12 34", "en", None, 5)], docs.schema)
    docs.union(odd).union(docs.limit(3)).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch).toPandas()
    assert kept["exact"].all() and kept["doc_id"].is_unique and kept["doc_id"].isna().sum() == 1
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_documents_without_language_labels_stay(spark, sf001):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, sf001).collect()
    assert [tuple(r) for r in kept] == [(1, "some words", None)]


def test_quality_is_scored_after_observed_queries(spark, sf001):
    """A session that has observed metrics cannot be sent to executors with a fitted model."""
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    docs, labels = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels")]
    scores = quality.score_quality(docs, labels)
    assert seen.get == {"n": 3} and scores.where("score BETWEEN 0 AND 1").count() == docs.count()
