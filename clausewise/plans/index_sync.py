"""Versioned clause search index kept in step with its source chunks.

Parquet has no MERGE, and Spark cannot safely overwrite a folder it is
reading, so every sync writes a new version folder ``v=N`` holding the
synced chunks and their text vectors, then commits it by creating a
``_COMMITTED`` marker. Readers use the highest committed version, so the old
version stays readable until the new one is complete. Text vectors are
carried over for unchanged texts and computed only for inserted chunks and
chunks whose text changed. A sync that finds nothing to change writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.operators import chunks as chunk_ops
from clausewise.operators import textsearch
from clausewise.schemas import CHUNK_COLUMNS
from clausewise.streaming.sinks import _fs_path

MARKER = "_COMMITTED"


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, pattern = _fs_path(spark, f"{root.rstrip('/')}/v=*/{MARKER}")
    found = fs.globStatus(pattern) or []
    return sorted(int(str(s.getPath().getParent().getName()).split("=", 1)[1]) for s in found)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def read_index(spark: SparkSession, root: str, version: int | None = None) -> tuple[DataFrame, DataFrame] | None:
    """(chunks, vectors) of a committed version (default: the current one)."""
    v = current_version(spark, root) if version is None else version
    if v is None:
        return None
    base = version_dir(root, v)
    return spark.read.parquet(f"{base}/chunks"), spark.read.parquet(f"{base}/vectors")


def _commit(spark: SparkSession, root: str, version: int, chunks: DataFrame, vectors: DataFrame) -> None:
    base = version_dir(root, version)
    chunks.write.mode("overwrite").parquet(f"{base}/chunks")
    vectors.write.mode("overwrite").parquet(f"{base}/vectors")
    fs, marker = _fs_path(spark, f"{base}/{MARKER}")
    fs.create(marker, True).close()


def publish(spark: SparkSession, root: str, chunks: DataFrame) -> int:
    """Write ``chunks`` and their vectors as the next version; returns its number."""
    v = (current_version(spark, root) or 0) + 1
    rows = chunks.select(*CHUNK_COLUMNS)
    _commit(spark, root, v, rows, textsearch.embed_chunks(rows))
    return v


def sync(spark: SparkSession, root: str, source: DataFrame) -> DataFrame:
    """Sync the index at ``root`` to ``source`` chunks; returns the per-chunk actions.

    The actions are computed against the current version and written with the
    new version, so the returned frame stays valid after the commit.
    """
    current = read_index(spark, root)
    if current is None:
        schema = "chunk_id bigint, chunk_text string, document_name string, page_id int, element_type string, confidence_score double"
        old_chunks = spark.createDataFrame([], schema)
        old_vectors = spark.createDataFrame([], "chunk_id bigint, bucket int, tf int")
    else:
        old_chunks, old_vectors = current
    v = (current_version(spark, root) or 0) + 1
    base = version_dir(root, v)
    changes_dir = f"{base}/changes"
    chunk_ops.index_changes(old_chunks, source.select(*CHUNK_COLUMNS)).write.mode("overwrite").parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)
    if current is not None and changes.where(F.col("action") != "keep").limit(1).count() == 0:
        return changes.drop("text_changed")
    synced = changes.where(F.col("action") != "delete").select(*CHUNK_COLUMNS)
    carried = old_vectors.join(changes.where((F.col("action") != "delete") & ~F.col("text_changed")).select("chunk_id"), "chunk_id", "left_semi")
    fresh = textsearch.embed_chunks(changes.where(F.col("text_changed")).select("chunk_id", "chunk_text"))
    _commit(spark, root, v, synced, carried.unionByName(fresh))
    return changes.drop("text_changed")
