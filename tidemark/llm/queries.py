"""Each operator of this package applied to its whole table.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, collocations, decontaminate, language, neighbours, packing, pii, \
    quality, records, sharding, simhash, whitening, wrappers
from tidemark.llm.workers import prepare_workers
from tidemark.session import table_path, work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PACKED_END_ID = 1
SHARDS = 8


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return "file://" + os.path.abspath(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    training = language.in_training_fold(F.col("doc_id"))
    model = language.learn_languages(docs.where(training))
    found = docs.withColumn("found", language.detect_language(model, "text"))
    return found.select("doc_id", (~training).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = wrappers.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text",
                        F.char_length("text").cast("long").alias("n_chars"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coder = bpe.load_bpe(spark, tokenizer_path(BYTE_TOKENIZER))
    decoded = docs.select("doc_id", bpe.round_trip(coder, "text").alias("trip")).select(
        "doc_id", "trip.*")
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they hold."""
    return decontaminate.find_contained(_table(spark, data_dir, "documents"),
                                        _table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from the files they lie in into eight shards of equal bytes."""
    docs = _table(spark, data_dir, "documents")
    placed = sharding.number_files(docs, F.col("_metadata.file_path"), "old_shard").select(
        "doc_id", "text", "old_shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    layout = sharding.reshard(placed, "old_shard", size, SHARDS, work_dir(spark, "shards"))
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return layout.select("doc_id", size.alias("size"), F.crc32(content).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets of every document: counts, a digest and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_spans(docs, pii.learn_proposals(docs))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*pii.PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}")
              for kind in pii.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(pii.written(fixed), 256).alias("base_sha256"),
                        pii.written(F.col("spans")).alias("spans"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as binary token records: where each begins and a checksum of its ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    definition = spark.read.text(tokenizer_path(WORD_TOKENIZER), wholetext=True).first()[0]
    path = work_dir(spark, "records")
    records.write_texts(records.in_order(docs, "doc_id", "text"), "doc_id", "text", definition,
                        END_ID, f"{path}/data")
    records.index_records(spark, f"{path}/data").write.parquet(f"{path}/index")
    index = records.ids_before(spark.read.parquet(f"{path}/index"))
    return index.select(F.col("record_id").alias("doc_id"), "start",
                        F.col("n_ids").alias("n_tokens"), "ids_crc32")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, and whether to keep it."""
    scored = quality.score_quality(_table(spark, data_dir, "documents"),
                                   _table(spark, data_dir, "labels"))
    return scored.withColumn("keep", F.coalesce(F.col("score") >= 0.5, F.lit(True)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents in sequences of at most 2048: one row per piece of a document."""
    docs = _table(spark, data_dir, "documents")
    definition = spark.read.text(tokenizer_path(WORD_TOKENIZER), wholetext=True).first()[0]
    path = work_dir(spark, "packing")
    docs.select("doc_id", records.encode_words(definition, "text", PACKED_END_ID).alias("ids")) \
        .write.parquet(path)
    pieces = packing.pack(spark.read.parquet(path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in whitened components, one row per component.

    Entries are taken as whole numbers of 1/1024 above a fixed base, so sums are exact.
    """
    vectors = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = vectors.select("vec_id", whole.alias("x"))
    fit = whitening.fit_whitening(rows, "x")
    found = rows.select("vec_id", fit.deviation("x").alias("far"), F.posexplode(fit.apply("x")))
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return found.select("vec_id", (F.col("pos") + 1).alias("component"),
                        F.lit(fit.rows).cast("long").alias("n"),
                        F.col("far").try_cast("long").alias("deviation"),
                        F.col("col").alias("whitened"), F.get(explained, "pos").alias("explained"),
                        F.lit(fit.identity_error).alias("identity_error"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
