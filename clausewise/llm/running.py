"""Running totals inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, groups: list[str], value: Column, order: list[str], blocks: int = 1024) -> DataFrame:
    """Add ``_before``, the sum of ``value`` over the group's earlier rows, and ``_total``, the group's sum.

    The rows of a group are ordered by block (a hash of the ``order`` columns)
    and then by these columns. Each block is summed on its own and starts where
    the blocks before it end, so a group with a third of all rows is spread over
    ``blocks`` parts. Null group values form a group of their own. ``df`` is read
    twice and must give the same rows both times.
    """
    rows = df.select(
        "*",
        F.struct(*groups).alias("_group"),
        F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("_block"),
        value.cast("long").alias("_value"),
    )
    sums = rows.groupBy("_group", "_block").agg(F.sum("_value").alias("_sum"))
    group = Window.partitionBy("_group")
    starts = sums.select(
        "_group",
        "_block",
        (F.sum("_sum").over(group.orderBy("_block")) - F.col("_sum")).alias("_start"),
        F.sum("_sum").over(group).alias("_total"),
    )
    inside = F.sum("_value").over(
        Window.partitionBy("_group", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(starts, ["_group", "_block"])
        .withColumn("_before", F.col("_start") + inside - F.col("_value"))
        .drop("_group", "_block", "_value", "_start")
    )
