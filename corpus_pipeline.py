"""A corpus from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept.  ``run`` writes every stage's result before the next one reads it, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, language, pii, simhash
from tidemark.llm.queries import BYTE_TOKENIZER, tokenizer_path
from tidemark.llm.workers import prepare_workers
from tidemark.session import table_path, work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key``: the id, or for documents without one a number from the text.

    Those numbers lie above any id in use, so a document with an id comes first.
    """
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    return docs.withColumn("_key", F.coalesce(F.col("doc_id"), unnamed))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without any letter go.

    Where no document has a label to learn from, ``lang`` stays as it is.
    """
    prepare_workers(spark)
    model = language.learn_languages(docs)
    if not model.samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Declared so, the filter uses the result instead of parsing every text once more.
    detect = language.language_detector(model).asNondeterministic()
    found = docs.withColumn("_found", detect("text"))
    return (found.where(F.col("_found.lang") != language.UNKNOWN)
            .withColumn("lang", F.col("_found.lang")).drop("_found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    prepare_workers(spark)
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, doc_id="_key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    prepare_workers(spark)
    keyed = _keyed(docs)
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = decontaminate.find_contained(keyed, items, doc_id="_key").select(
        F.col("doc_id").alias("_key")).distinct().checkpoint()
    return keyed.join(decontaminate.small(leaks, leaks.count()), "_key", "left_anti").drop("_key")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    prepare_workers(spark)
    found = pii.find_spans(docs, pii.learn_proposals(docs), output="_spans")
    return (found.withColumn("text", pii.redact(F.col("text"), F.col("_spans"))).drop("_spans")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives back the text exactly."""
    prepare_workers(spark)
    coder = bpe.load_bpe(spark, tokenizer_path(BYTE_TOKENIZER))
    trip = docs.withColumn("_trip", bpe.round_trip(coder, "text"))
    ids = F.col("_trip.ids")
    return trip.select("doc_id", "lang", "source", ids.alias("token_ids"),
                       (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                       (F.col("_trip.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("redact_personal_data", redact_personal_data),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    prepare_workers(spark)
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
