"""The operators applied to a folder of tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.llm import (
    fingerprints,
    language,
    lexicon,
    licenses,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    secrets,
    urls,
)
from clausewise.sources.tables import materialize

#: Hosts and paths whose pages are wanted or not.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from three quarters of them.

    The quarter with ``held_out`` true was never seen in training, so its labels
    measure the model. ``rejected`` marks texts whose language stays unclear.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when the document is first due."""
    docs = _table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), "sizes")
    return (
        mixing.mix(sized, F.col("words"))
        .select("doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position"))
        .sort(F.col("position").asc_nulls_last(), "doc_id")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(docs, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(materialize(pieces, "pieces"), ["doc_id", "piece", "ids_crc32"])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left of every document once repeated lines are gone."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of copies and near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness to those and to the next document."""
    return fingerprints.fingerprint_neighbours(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that every document is, and the licences its lines give notice of."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, licenses.known_licenses(spark))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets, and how many of each known kind."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(shape.kind) for shape in secrets.SHAPES),
        F.sha2(secrets.listed(F.col("known")), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is wanted, by rule or else by its likeness to those that rules allow."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    frequent = lexicon.compile_lexicon(lexicon.frequent_words(docs), tokenizer)
    coded = lexicon.decode(lexicon.encode(docs, tokenizer, frequent), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
