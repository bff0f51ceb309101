"""How users rate answers, by type of question and by the documents that the answers drew on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating from 1 to 5 that each rater gave each question: ``query_id``, ``rating``, ``question_type``."""
    valid = ratings.filter(F.col("rating").between(1, 5))
    latest = F.max_by(F.struct("rating", "question_type"), F.struct("rated_at", "rating_id")).alias("r")
    return valid.groupBy("query_id", "rater").agg(latest).select("query_id", "r.*")


def answer_feedback(ratings: DataFrame, hits: DataFrame) -> DataFrame:
    """Questions, ratings and their mean per ``question_type`` and per ``document`` among the questions' ``hits``.

    Types are compared without case and outer spaces, document names exactly; null is a value of its own in both. A
    rating counts once for each document, and for none if its question had no hits.
    """
    # first summed per question, so that a document behind many questions sends few rows
    sums = [F.count("*").alias("n"), F.sum("rating").alias("total")]
    counted = counted_ratings(ratings).withColumn("value", F.lower(F.trim("question_type")))
    by_type = counted.groupBy("value", "query_id").agg(*sums)
    documents = hits.select("query_id", F.col("document_name").alias("value")).distinct()
    by_document = counted.groupBy("query_id").agg(*sums).join(documents, "query_id")
    each = by_type.withColumn("dimension", F.lit("question_type")).unionByName(by_document.withColumn("dimension", F.lit("document")))
    return each.groupBy("dimension", "value").agg(
        F.count("*").alias("questions"), F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
