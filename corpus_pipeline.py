"""From raw documents to packed training sequences, one stage at a time.

``run(spark, tables_dir)`` applies the stages to ``{tables_dir}/documents.parquet``.
Every stage is written as Parquet and read again by the next, so a lost executor
or a failed stage costs no more than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.llm import language, lines, mixing, near_duplicates, packing
from clausewise.sources.tables import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    known = language.identify(docs, language.train(docs))
    return known.filter(~F.col("language.rejected")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines found in three or more documents, except in the newest of them."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares and the documents into training order; some come more than once."""
    return mixing.in_training_order(mixing.mix(docs, mixing.word_count(F.col("text"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(docs.select("doc_id", "text"), tokenizer, id_bytes=2).drop("text")
    return packing.pack(materialize(pieces, "pieces"), ["doc_id", "piece"])


STAGES = [
    ("language", keep_identified),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
