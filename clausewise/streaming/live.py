"""Streams over arriving extracted elements and questions.

* ``clean_stream``: the silver cleaning per micro-batch, appending clean rows
  and the batch's expectation counts.
* ``index_stream``: builds chunks per micro-batch and upserts them by
  ``chunk_id`` into a live index kept as batch deltas; the current index is
  the latest delta row per chunk. Text vectors are made once per chunk text.
* ``answer_stream``: answers arriving questions against a fixed index,
  appending answers and sources; a batch already written is skipped, so a
  supplied generator is never called twice for the same question.

Sources are Parquet folders read with a declared schema; rows are cleaned
one by one, so late rows need no watermark or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clausewise.operators import chunks as chunk_ops
from clausewise.operators import silver, textsearch
from clausewise.schemas import CHUNK_COLUMNS
from clausewise.streaming import sinks


def _start(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def source_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source_dir)


def clean_stream(spark: SparkSession, source: DataFrame, clean_dir: str, counts_dir: str, checkpoint_dir: str) -> None:
    """Append cleaned rows and per-batch expectation counts until the source is drained."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sinks.batch_done(spark, clean_dir, batch_id) and sinks.batch_done(spark, counts_dir, batch_id):
            return
        rows = silver.clean_elements(batch).persist()
        sinks.write_batch(rows, clean_dir, batch_id)
        sinks.write_batch(silver.expectation_counts(rows, silver.SILVER_EXPECTATIONS), counts_dir, batch_id)
        rows.unpersist()

    _start(source, handle, checkpoint_dir)
    if sinks.has_batches(spark, clean_dir):
        sinks.register(spark, "contract_elements_clean", clean_dir, "silver", silver.SILVER_COMMENT)


def stream_expectation_totals(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Expectation counts summed over all written batches."""
    counts = sinks.read_batches(spark, counts_dir, "expectation string, rows_checked bigint, violations bigint")
    return counts.groupBy("expectation").agg(
        F.sum("rows_checked").cast("bigint").alias("rows_checked"), F.sum("violations").cast("bigint").alias("violations")
    )


def index_stream(spark: SparkSession, source: DataFrame, deltas_dir: str, vectors_dir: str, checkpoint_dir: str) -> None:
    """Upsert each batch's chunks into the live index; vectors only for new chunk texts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sinks.batch_done(spark, deltas_dir, batch_id) and sinks.batch_done(spark, vectors_dir, batch_id):
            return
        built = chunk_ops.build_chunks(batch).persist()
        sinks.write_batch(built, deltas_dir, batch_id)
        texts = built.select("chunk_id", F.sha2(F.col("chunk_text"), 256).alias("text_hash"), "chunk_text")
        if sinks.has_batches(spark, vectors_dir):
            done = sinks.read_batches_with_id(spark, vectors_dir).where(F.col(sinks.BATCH_COLUMN) != batch_id)
            texts = texts.join(done.select("chunk_id", "text_hash").distinct(), ["chunk_id", "text_hash"], "left_anti")
        vectors = textsearch.term_counts(texts, "chunk_id", "chunk_text").join(texts.select("chunk_id", "text_hash"), "chunk_id")
        sinks.write_batch(vectors, vectors_dir, batch_id)
        built.unpersist()

    _start(source, handle, checkpoint_dir)


def current_index(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """The live index: per chunk id, its row from the latest batch that carried it."""
    schema = "chunk_id bigint, chunk_text string, document_name string, page_id int, element_type string, confidence_score double"
    if not sinks.has_batches(spark, deltas_dir):
        return spark.createDataFrame([], schema)
    deltas = sinks.read_batches_with_id(spark, deltas_dir)
    values = [c for c in CHUNK_COLUMNS if c != "chunk_id"]
    latest = deltas.groupBy("chunk_id").agg(F.max_by(F.struct(*values), F.col(sinks.BATCH_COLUMN)).alias("_v"))
    return latest.select("chunk_id", *[F.col(f"_v.{c}").alias(c) for c in values])


def answer_stream(
    spark: SparkSession,
    source: DataFrame,
    index: DataFrame,
    chunk_terms: DataFrame,
    answers_dir: str,
    sources_dir: str,
    checkpoint_dir: str,
    generator=None,
) -> None:
    """Answer each batch of questions and append answers and sources."""
    from clausewise.plans.retrieval import answer_table

    hits_dir = f"{answers_dir.rstrip('/')}_hits"
    # The index is fixed for the run, so its vectors are weighed once.
    prepared = textsearch.prepare_index(index, chunk_terms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sinks.batch_done(spark, answers_dir, batch_id) and sinks.batch_done(spark, sources_dir, batch_id):
            return
        questions = batch.persist()
        sinks.write_batch(textsearch.search_text(questions, index, chunk_terms, prepared=prepared), hits_dir, batch_id)
        hits = spark.read.parquet(sinks.batch_path(hits_dir, batch_id))
        result, found = answer_table(questions, index, generator, chunk_terms, found=hits)
        sinks.write_batch(found, sources_dir, batch_id)
        sinks.write_batch(result, answers_dir, batch_id)
        questions.unpersist()

    _start(source, handle, checkpoint_dir)
