"""Supplied models and the data-quality rules table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clausewise.operators import models, quality
from clausewise.plans.retrieval import answer_table
from clausewise.sources.tables import read_table


def test_generator_called_once_per_answered_question_and_failures_kept(spark, sf001):
    questions = read_table(spark, sf001, "questions")
    index = read_table(spark, sf001, "index_chunks")
    calls = spark.sparkContext.accumulator(0)

    def generator(messages, max_tokens, temperature):
        calls.add(1)
        assert max_tokens == 600 and temperature == 0.1
        if "indemn" in messages[1]["content"].lower().split("contract excerpts")[0]:
            raise RuntimeError("model unavailable")
        return "ok"

    result, sources = answer_table(questions, index, generator)
    rows = result.collect()
    answered = [r for r in rows if r["status"] in ("answered", "model_error")]
    assert calls.value == len(answered)
    failed = [r for r in rows if r["status"] == "model_error"]
    assert failed and all(r["error"] == "model unavailable" and r["answer"] is None for r in failed)
    with_sources = {r["query_id"] for r in sources.select("query_id").distinct().collect()}
    assert {r["query_id"] for r in failed} <= with_sources


def test_stand_in_embedder_is_unit_length(spark, sf001):
    chunks = read_table(spark, sf001, "index_chunks").limit(50)
    questions = read_table(spark, sf001, "questions").limit(20)
    vecs = models.embed_texts(chunks, questions, models.hashing_embedder(64))
    norms = vecs.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r["n"] - 1.0) < 1e-5 or r["n"] == 0.0 for r in norms)


def test_extractor_failure_becomes_error_row(spark):
    docs = spark.createDataFrame([("a", ["This Lease Agreement is made by A and B."]), ("b", ["boom"])], "path string, clauses array<string>")

    def extractor(clauses):
        if clauses == ["boom"]:
            raise ValueError("bad document")
        return models.pattern_extractor(clauses)

    got = {r["path"]: r for r in models.extract_fields_with(docs, extractor).collect()}
    assert (got["a"]["party_1_name"], got["a"]["party_2_name"], got["a"]["contract_type"]) == ("A", "B", "Lease Agreement")
    assert got["b"]["error"] == "bad document"


def test_trained_classifier_can_replace_the_clause_rules(spark, sf001):
    from clausewise.operators import classifier
    from clausewise.plans import extraction

    model, labelled, _ = classifier.train(read_table(spark, sf001, "contract_elements"), read_table(spark, sf001, "clause_reviews"))
    labels = {r["label"] for r in labelled.select("label").distinct().collect()}
    by_model = extraction.classify_clauses(spark, sf001, model)
    by_rules = extraction.classify_clauses(spark, sf001)
    assert by_model.count() == by_rules.count()
    assert {r["element_type"] for r in by_model.select("element_type").distinct().collect()} <= labels
