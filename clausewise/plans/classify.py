"""Train the clause classifier from reviews and label every extracted clause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausewise.operators import classifier
from clausewise.session import work_dir
from clausewise.sources.tables import read_table


def train_clause_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save the model and its held-out accuracy, and return (element_id, predicted)."""
    out = work_dir(spark, "clause-classifier")
    elements = read_table(spark, tables_dir, "contract_elements")
    model, labelled, _ = classifier.train(elements, read_table(spark, tables_dir, "clause_reviews"))
    model.write().overwrite().save(f"{out}/model")
    classifier.holdout_accuracy(model, labelled).write.mode("overwrite").parquet(f"{out}/holdout_accuracy")
    predictions = classifier.predict(model, classifier.clause_texts(elements))
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def review_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How consistently reviewers label clauses, per label."""
    return classifier.review_agreement(read_table(spark, tables_dir, "clause_reviews"))
