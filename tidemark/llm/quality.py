"""Document quality by co-training two views.

One classifier sees only the text's make-up, the other only what is known about the
document.  Over a few rounds each labels the documents it is sure of for the other.  A last
step, fitted on labels neither has seen, weighs both views into one calibrated score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 3
SURE = 0.95
# At most this many labelled documents are trained on; unlabelled ones all take part.
SAMPLE_DOCS = 20_000
TEXT_VIEW = ("letters", "capitals", "digits", "signs", "word_length", "variety", "repeats",
             "line_variety")


def text_view(text: Column) -> Column:
    """What a whole text is made of, as shares and averages; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words = F.split(text, r"\s+")
    lines = F.split(text, "\n")
    count = F.size(words).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return F.struct(
        share(r"\p{L}").alias("letters"), share(r"\p{Lu}").alias("capitals"),
        share("[0-9]").alias("digits"), share(r"[^\p{L}\p{N}\s.,]").alias("signs"),
        (chars / count).alias("word_length"),
        (F.size(F.array_distinct(words)) / F.sqrt(count)).alias("variety"),
        (F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) / count).alias("repeats"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("line_variety"))


def _classifier(inputs: list[str], view: str, label: str) -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol=f"{view}_features", numFeatures=256)
        if view == "page" else VectorAssembler(inputCols=inputs, outputCol=f"{view}_features"),
        LogisticRegression(featuresCol=f"{view}_features", labelCol=label, regParam=1e-3,
                           maxIter=50)])


def _probability(model: LogisticRegressionModel, features: str) -> Column:
    """The chance of class 1, from the fitted coefficients alone.

    A fitted model also holds its training session, which cannot always be sent to executors.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    terms = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(model.intercept)), lambda a, b: a + b)))


def _scored(rows: DataFrame, fitted: PipelineModel, view: str) -> DataFrame:
    """``rows`` with ``<view>_says``, the chance of good quality that a view sees."""
    features, model = fitted.stages
    return features.transform(rows).withColumn(
        f"{view}_says", _probability(model, f"{view}_features")).drop(f"{view}_features")


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
                  label: str = "quality", rounds: int = ROUNDS, sure: float = SURE,
                  sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; the score is the chance of good quality.

    ``labels`` holds 0 or 1 in ``label``; a document labelled more than once takes the
    rounded mean.  Without labels of both classes every score is NULL.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(
        F.col(doc_id).alias("labelled_id")).agg(F.round(F.avg(label)).alias("label"))
    page = [f"page_{i}" for i in range(len(metadata))]
    views = docs.select(F.col(doc_id).alias("doc_id"), text_view(F.col(text)).alias("text_view"),
                        *[F.col(m).alias(p) for m, p in zip(metadata, page)])
    views = views.select("doc_id", "text_view.*", *page).checkpoint()

    turn = F.xxhash64("doc_id", *TEXT_VIEW)
    joined = views.join(known, F.col("doc_id") == F.col("labelled_id"), "left").withColumn(
        "turn", turn)
    labelled = joined.where("label IS NOT NULL").orderBy("turn").limit(sample_docs)
    labelled = labelled.checkpoint()
    held_out = F.pmod("turn", F.lit(4)) == 0
    train, check = labelled.where(~held_out), labelled.where(held_out)
    if min(x.select("label").distinct().count() for x in (train, check)) < 2:
        return views.select("doc_id", F.lit(None).cast("double").alias("score"))

    # Each view learns from the labels and from what the other view was sure of last round.
    pool = joined.where("label IS NULL").checkpoint()
    for_text = for_page = train
    for _ in range(rounds):
        by_text = _classifier(list(TEXT_VIEW), "text", "label").fit(for_text)
        by_page = _classifier(page, "page", "label").fit(for_page)
        guessed = _scored(_scored(pool, by_text, "text"), by_page, "page").checkpoint()

        def told(view: str) -> DataFrame:
            says = F.col(f"{view}_says")
            return guessed.where((says >= sure) | (says <= 1 - sure)).withColumn(
                "label", F.round(says)).select(*train.columns)

        for_text, for_page = train.union(told("page")), train.union(told("text"))

    def both(rows: DataFrame) -> DataFrame:
        seen = _scored(_scored(rows, by_text, "text"), by_page, "page")
        odds = [F.log((F.col(f"{v}_says") + 1e-6) / (1 - F.col(f"{v}_says") + 1e-6)).alias(f"{v}_odds")
                for v in ("text", "page")]
        return VectorAssembler(inputCols=["text_odds", "page_odds"], outputCol="odds").transform(
            seen.select("*", *odds))

    weigh = LogisticRegression(featuresCol="odds", labelCol="label").fit(both(check))
    return both(views).select("doc_id", _probability(weigh, "odds").alias("score"))
