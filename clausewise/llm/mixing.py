"""Mixing sources to target shares along a curriculum.

Every source has a weight that changes over the run. Its schedule is integrated
to a cumulative demand for words; the demand is inverted at each document's
place in its source to find when in training the document is due, and the
documents are range-sorted by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausewise.llm.running import running_total

SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Words each source gives to the mix, from rows of ``source`` and ``source_size``, one per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    They share the words of all sources by weight; no target exceeds
    ``most_repeats`` times its source, and what that leaves over is shared again
    by weight among the others. A source without words has target 0.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    most = most_repeats * F.col("source_size")
    weighed = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    levels = weighed.withColumn("full_at", most / F.col("weight")).select(
        "*",
        F.row_number().over(filling).alias("turn"),
        (
            (F.sum("source_size").over(everything) - F.sum(most).over(filling) + most)
            / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        ).alias("level"),
    )
    first_open = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("turn", "level"))).over(everything)
    share = F.least(most.cast("double"), F.coalesce(first_open["level"], F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", "weight", share.alias("target"))


def progress(demand: Column, first: Column, last: Column) -> Column:
    """When a source has given the share ``demand`` of its words, if its weight runs evenly from ``first`` to ``last``."""
    rise = last - first
    return F.when(rise == 0, demand).otherwise((F.sqrt(first * first + rise * (first + last) * demand) - first) / rise)


def mix(df: DataFrame, size: Column, source: str = "source", key: str = "doc_id", most_repeats: int = 3) -> DataFrame:
    """Plan the mix: each row with ``size``, ``source_size``, ``target``, ``taken`` and its ``copies``.

    A source is read in a fixed shuffled order, again from the start when its
    target exceeds its size, until its target is met; the last document may be
    taken in part. ``copies`` lists, for each time the document is taken, the
    words taken and the position in training from 0 to 1; ``taken`` is the sum of
    the words. The weight of a source runs from 1 to its own weight, so that
    heavier sources grow towards the end. Null sources are one source; texts
    without words are never taken. ``df`` must give the same rows each time it is read.
    """
    names = ["size", "source_size", "target", "taken", "copies"]
    rows = df.drop(*names).withColumn("size", size)
    placed = running_total(rows, [source], F.col("size"), [key, "size"]).withColumnRenamed("_total", "source_size")
    sizes = rows.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    goals = source_targets(sizes, most_repeats).select(
        F.struct("source").alias("_source"), F.col("weight").alias("_weight"), "target"
    )
    budget, whole = F.round("target").cast("long"), F.col("source_size")

    def copy(turn: Column) -> Column:
        start = turn * whole + F.col("_before")
        return F.struct(
            F.least(F.col("size"), budget - start).alias("words"),
            progress(F.try_divide(start, budget), F.lit(1.0), F.col("_weight")).alias("position"),
        )

    turns = F.sequence(F.lit(0).cast("long"), F.floor(budget / F.greatest(whole, F.lit(1))).cast("long"))
    copies = F.filter(F.transform(turns, copy), lambda c: c["words"] > 0)
    return (
        placed.withColumn("_source", F.struct(F.col(source).alias("source")))
        .join(goals, "_source")
        .withColumn("copies", copies)
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]))
        .select(*[c for c in df.columns if c not in names], *names)
    )


def in_training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of the mix, whole and once per copy, range-sorted by their position in training.

    A copy of which less than half is taken is left out, so each source stays
    within half a document of its target.
    """
    return (
        mixed.withColumn("_copy", F.explode("copies"))
        .filter(F.col("_copy.words") * 2 >= F.col("size"))
        .sort("_copy.position", *columns[:1])
        .select(*columns)
    )
