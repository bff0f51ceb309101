"""Incremental ingest of a landing folder into the bronze table of raw files.

The folder is read with Spark's file stream source in ``binaryFile`` format
with a declared schema. The source's checkpoint remembers every path it has
listed, so a restart reads only files not yet seen, and a later rewrite of
an ingested path is never read again. Files present before the first run are
ingested too (the source's default). ``maxFileAge`` is set far out so that a
file's age never makes the source forget or skip it.

Each micro-batch is written to its own folder (see ``sinks``), so the stream
is exactly-once across failures and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.functions.text import document_name
from clausewise.schemas import BINARY_FILE
from clausewise.streaming import sinks

BRONZE_COMMENT = "Raw contract files ingested incrementally from the landing folder"

# Age beyond which the file source would ignore files; far beyond any contract's age.
MAX_FILE_AGE = "36500d"

# Spark lists files in up to 10,000 tasks, one for each folder or file, and each sends some kilobytes to the driver besides its list.
LISTING_TASKS_PER_CORE = 4


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List files in a few tasks per core meanwhile, unless the session sets their number itself."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file source reports it (scheme included, no trailing slash)."""
    fs, hpath = sinks._fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of (path, modification_time, length, content).

    ``path`` is relative to ``landing_dir``'s root, so it reads as the path
    the file had in the landing area.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = qualified(spark, landing_dir)
    raw = reader.load(landing_dir)
    rel = F.when(F.col("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})")).otherwise(F.col("path"))
    name = document_name(F.col("path"))
    return raw.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith(".")).select(
        rel.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").cast("bigint").alias("length"),
        "content",
    )


def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> int | None:
    """Drain every file not yet ingested into ``bronze_dir``; returns the last batch id, if any."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, bronze_dir, batch_id)

    with few_listing_tasks(spark):
        query = (
            landing_stream(spark, landing_dir, max_files_per_trigger)
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    progress = query.lastProgress
    if sinks.has_batches(spark, bronze_dir):
        sinks.register(spark, "contract_files_bronze", bronze_dir, "bronze", BRONZE_COMMENT)
    return progress["batchId"] if progress else None


def bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze rows written so far (path, modification_time, length, content)."""
    return sinks.read_batches(spark, bronze_dir, "path string, modification_time timestamp, length bigint, content binary").select(
        "path", "modification_time", "length", "content"
    )
