"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausewise.sources.tables import materialize


def _toward_least(pairs: DataFrame, only_later: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself."""
    if only_later:
        pairs = pairs.union(pairs.select("b", "a"))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = pairs.join(least, "a")
    if only_later:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node ``root`` of its component, for every node of ``links`` but the roots.

    ``links`` has two columns of the same type; loops and nulls are ignored. Each
    step links nodes to ever lesser ones, so long chains shrink fast, and is
    written out, so a lost executor costs one step. No component is gathered
    in one place.
    """
    one, other = links.columns
    pairs = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    pairs = materialize(pairs.filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        pairs = materialize(_toward_least(_toward_least(pairs, True), False), "links")
