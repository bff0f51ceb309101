"""Reading the input tables and writing named, tagged output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clausewise.schemas import INPUT_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    A missing column is an error: the declared schema is the contract between
    the producer of a table and the operators that read it.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``, conformed to its declared schema if it has one."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = INPUT_TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(
    df: DataFrame,
    name: str,
    location: str,
    layer: str | None = None,
    comment: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``location`` and register it as table ``name``.

    The table carries ``comment`` and a ``quality`` property holding the layer
    tag (bronze, silver, gold). Returns the table as read back, so later steps
    read the written files instead of recomputing the plan.
    """
    spark = df.sparkSession
    df.write.mode(mode).parquet(location)
    register_table(spark, name, location, layer, comment)
    return spark.read.parquet(location)


def register_table(
    spark: SparkSession, name: str, location: str, layer: str | None = None, comment: str | None = None
) -> None:
    """Point catalog table ``name`` at the Parquet files under ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = [f"CREATE TABLE {name} USING parquet LOCATION {_sql_string(location)}"]
    if comment:
        parts.append(f"COMMENT {_sql_string(comment)}")
    if layer:
        parts.append(f"TBLPROPERTIES ('quality' = {_sql_string(layer)})")
    spark.sql(" ".join(parts))


def table_layer(spark: SparkSession, name: str) -> str | None:
    """The layer tag of a registered table, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    props = {r["key"]: r["value"] for r in rows}
    return props.get("quality")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate result that several later steps
    read, computing it exactly once.
    """
    from clausewise.session import work_dir

    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
