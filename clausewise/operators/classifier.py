"""Clause categories learned from human reviews.

Review labels are normalised (lower case, trimmed, spaces to '_'); exact
repeat reviews count once, and an element takes its most frequent label (a
tie leaves it unlabelled). A Spark ML pipeline learns from the clause text
alone: lower-cased letter runs plus their five-letter prefixes (a crude stem,
so 'indemnify' and 'indemnification' share a feature), hashed into binary
term features, and a multinomial naive Bayes model, which trains in a single
aggregation pass. Elements with ``element_id % 5 == 0`` are
held out to measure accuracy; the fitted model is saved for scoring new
elements.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 18
PREFIX_LETTERS = 5
SMOOTHING = 0.5


def review_labels(reviews: DataFrame) -> DataFrame:
    """(element_id, label): each reviewed element's most frequent normalised label, ties dropped."""
    norm = F.regexp_replace(F.trim(F.lower(F.col("label"))), " ", "_")
    distinct = reviews.distinct().where(F.col("label").isNotNull()).select("element_id", norm.alias("label"))
    votes = distinct.groupBy("element_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("element_id").agg(F.max("n").alias("top"))
    winners = votes.join(best, "element_id").where(F.col("n") == F.col("top"))
    counted = winners.groupBy("element_id").agg(F.count(F.lit(1)).alias("k"), F.first("label").alias("label"))
    return counted.where(F.col("k") == 1).select("element_id", "label")


def clause_texts(elements: DataFrame) -> DataFrame:
    """One row per element id with non-blank text (repeats of an element are copies)."""
    kept = elements.where(F.length(F.trim(F.col("content_text"))) > 0)
    return kept.groupBy("element_id").agg(F.any_value("content_text").alias("content_text"))


def _pipeline() -> Pipeline:
    terms = f"concat(_tok, transform(_tok, t -> concat('~', substr(t, 1, {PREFIX_LETTERS}))))"
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="content_text", outputCol="_tok", pattern=r"\p{L}+", gaps=False, toLowercase=True),
            SQLTransformer(statement=f"SELECT *, {terms} AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep"),
            NaiveBayes(featuresCol="features", labelCol="_y", smoothing=SMOOTHING, modelType="multinomial"),
        ]
    )


def train(elements: DataFrame, reviews: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on labelled training elements; returns (model, labelled texts, label names)."""
    labelled = clause_texts(elements).join(review_labels(reviews), "element_id")
    training = labelled.where(F.pmod(F.col("element_id"), F.lit(HOLDOUT_MODULUS)) != 0)
    model = _pipeline().fit(training)
    return model, labelled, training


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(element_id, predicted) for every text row."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    labels = F.array(*[F.lit(x) for x in indexer.labelsArray[0]])
    scored = model.transform(texts.withColumn("label", F.lit(None).cast("string")))
    return scored.select("element_id", F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"))


def holdout_accuracy(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """(held_out, correct, accuracy) on labelled elements with element_id % 5 == 0."""
    held = labelled.where(F.pmod(F.col("element_id"), F.lit(HOLDOUT_MODULUS)) == 0)
    pred = predict(model, held.select("element_id", "content_text")).join(held.select("element_id", "label"), "element_id")
    return pred.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("held_out")))


def review_agreement(reviews: DataFrame) -> DataFrame:
    """Per label: elements reviewed by two or more reviewers that carry the label, and how many all agree.

    Labels are normalised as for training; exact repeat reviews count once and
    null labels are ignored. ``agreement`` is agreed / reviewed_elements.
    """
    norm = F.regexp_replace(F.trim(F.lower(F.col("label"))), " ", "_")
    votes = reviews.distinct().where(F.col("label").isNotNull()).select("element_id", "reviewer", norm.alias("label"))
    per_element = votes.groupBy("element_id").agg(
        F.count_distinct("reviewer").alias("_reviewers"), F.count_distinct("label").alias("_labels")
    ).where(F.col("_reviewers") >= 2)
    labelled = votes.select("element_id", "label").distinct().join(per_element, "element_id")
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviewed_elements"),
        F.count_if(F.col("_labels") == 1).alias("agreed"),
    ).withColumn("agreement", F.col("agreed") / F.col("reviewed_elements"))
