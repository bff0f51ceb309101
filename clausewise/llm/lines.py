"""Removing lines that repeat across documents, with a growing index of line hashes.

The index is a set of runs sorted by line hash. Each batch of documents adds a
run; when a level holds enough runs they are merged into one run of the next
level. Documents are cleaned by an anti-join of their lines with the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.session import work_dir

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hash(key: Column) -> Column:
    """128 bits of a key, so that different lines keep different hashes at any size of corpus."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _id(key: str) -> Column:
    """The document's id; a missing one counts as the smallest."""
    return F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))


class LineIndex:
    """Levelled sorted runs of line hashes with their number of documents and largest document id."""

    def __init__(self, spark: SparkSession, shortest: int = 20, runs_per_level: int = 4) -> None:
        self.spark, self.shortest, self.runs_per_level = spark, shortest, runs_per_level
        self.folder = work_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def runs(self) -> DataFrame:
        """All runs merged: one row per line hash."""
        paths = [p for level in self.levels for p in level]
        return _merged(self.spark.read.schema(RUN).parquet(*paths)) if paths else self.spark.createDataFrame([], RUN)

    def add(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> None:
        """Add a batch of documents that the index does not hold yet."""
        keys = F.filter(F.transform(_lines(F.col(text)), line_key), lambda k: F.char_length(k) >= self.shortest)
        lines = docs.select(_id(key).alias("last"), F.explode(F.array_distinct(keys)).alias("key"))
        self._write(_merged(lines.select(_hash(F.col("key")).alias("line"), F.lit(1).cast("long").alias("documents"), "last")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(_merged(self.spark.read.schema(RUN).parquet(*full)), level + 1)
            level += 1

    def clean(self, docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 3) -> DataFrame:
        """Drop lines found in at least ``documents`` documents, except in the largest id that holds them.

        Adds ``kept_text``, ``n_lines`` and ``n_dropped``. Lines shorter than the
        index's shortest key always stay. A null text is one empty line. Rows with
        equal id and text are one document each, cleaned alike. Documents that the
        index does not hold lose the lines that are repeated in it.
        """
        names = ["kept_text", "n_lines", "n_dropped"]
        rows = docs.drop(*names).withColumn("_row", F.struct(_id(key).alias("id"), F.xxhash64(F.col(text)).alias("text")))
        repeated = self.runs().filter(F.col("documents") >= documents).select("line", "last")
        each = rows.select("_row", F.posexplode(_lines(F.col(text))).alias("place", "string"))
        each = each.select("_row", "place", line_key(F.col("string")).alias("key"))
        # a short line is told apart by its place, so that no join key gathers them
        line = F.when(F.char_length("key") >= self.shortest, _hash(F.col("key"))).otherwise(
            F.struct(F.xxhash64("_row", "place").alias("a"), F.xxhash64("place", "_row").alias("b"))
        )
        each = each.select("_row", "place", line.alias("line")).alias("each")
        held = (F.col("each.line") == F.col("repeated.line")) & (F.col("each._row.id") != F.col("repeated.last"))
        stay = each.join(repeated.alias("repeated"), held, "left_anti")
        places = stay.groupBy("_row").agg(F.array_sort(F.collect_set("place")).alias("_stay"))
        lines, kept = _lines(F.col(text)), F.coalesce("_stay", F.array().cast("array<int>"))

        def join(split: Column) -> Column:  # a lambda's argument, so the text is split once and not for each line
            return F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")

        return (
            rows.join(places, "_row", "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size(kept))
            .withColumn(
                "kept_text",
                F.when(F.col("n_dropped") == 0, F.coalesce(text, F.lit(""))).otherwise(
                    F.get(F.transform(F.array(lines), join), F.lit(0))
                ),
            )
            .drop("_row", "_stay")
        )


RUN = "line struct<a: long, b: long>, documents long, last long"


def _merged(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 3, batches: int = 4
) -> DataFrame:
    """Index all documents in ``batches`` ranges of ids, then clean them all; see ``LineIndex.clean``."""
    index = LineIndex(docs.sparkSession)
    cuts = docs.select(F.percentile_approx(_id(key), [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:], strict=False):
        part = docs if low is None else docs.filter(F.col(key) > low)
        if high is not None:
            part = part.filter((F.col(key) <= high) | (F.col(key).isNull() if low is None else F.lit(False)))
        index.add(part, text, key)
    return index.clean(docs, text, key, documents)
