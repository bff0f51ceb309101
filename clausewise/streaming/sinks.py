"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes to its own folder ``{table}/batch_id={N}`` with
overwrite, followed by a ``_SUCCESS`` marker. A batch replayed after a
failure rewrites the same folder, so it can neither lose nor repeat rows,
and a batch whose folder is complete can be skipped outright. Readers see
the table as Parquet partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausewise.sources.tables import register_table

BATCH_COLUMN = "batch_id"


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def batch_done(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` was written completely before."""
    return exists(spark, f"{batch_path(table_dir, batch_id)}/_SUCCESS")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def has_batches(spark: SparkSession, table_dir: str) -> bool:
    """Whether at least one batch holding data files was written."""
    fs, hpath = _fs_path(spark, f"{table_dir.rstrip('/')}/{BATCH_COLUMN}=*/*.parquet")
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All complete batches of a table, without the batch column."""
    if not has_batches(spark, table_dir):
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).drop(BATCH_COLUMN)


def read_batches_with_id(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All batches of a table with their ``batch_id`` column."""
    if not has_batches(spark, table_dir):
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return spark.read.parquet(table_dir)


def register(spark: SparkSession, name: str, table_dir: str, layer: str | None, comment: str | None) -> None:
    """Register the batch folders as catalog table ``name``, with every batch written so far."""
    register_table(spark, name, table_dir, layer, comment)
    spark.catalog.recoverPartitions(name)
