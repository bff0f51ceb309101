"""Dense nearest-neighbour search over embedding vectors.

Exact search scores every (question, index row) pair: the question vectors
are a small table of checked size, broadcast to the index, and each task
keeps only its best k rows per question before the shuffle (Spark's partial
``WindowGroupLimit``).

Approximate search (an inverted-file index) assigns every index vector to the
nearest of a set of centroids and scores a question only against the rows of
its closest cells. The number of probed cells is calibrated on a sample of
questions against exact search, so the recall target holds by measurement
rather than by assumption. Every returned score is the exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausewise.operators.densesearch import dense_hits
from clausewise.sources.tables import materialize

# Largest question table broadcast to the index side.
MAX_BROADCAST_QUESTIONS = 100_000

# Rows that a task compares with all centroids at once.
ROWS_AT_ONCE = 256


def _as_double(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def _norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def prepare(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, v, norm, dim) for rows whose vector is non-null with no null element."""
    v = _as_double(F.col(vec_col))
    valid = F.col(vec_col).isNotNull() & ~F.exists(F.col(vec_col), lambda x: x.isNull())
    return vectors.where(valid).select(F.col(id_col).alias("id"), v.alias("v")).select(
        "id", "v", _norm(F.col("v")).alias("norm"), F.size("v").alias("dim")
    )


def _cosine(qv: Column, qn: Column, cv: Column, cn: Column) -> Column:
    return F.when((qn == 0) | (cn == 0), F.lit(0.0)).otherwise(_dot(qv, cv) / (qn * cn))


def _checked_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_QUESTIONS) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def exact_search(questions: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """Top-k cosine matches per question: (query_vec_id, rank, vec_id, score).

    Both inputs are ``prepare``d frames. Index rows of another length than the
    question are skipped; a zero vector scores 0; ties go to the smaller id.
    """
    q = questions.select(F.col("id").alias("qid"), F.col("v").alias("qv"), F.col("norm").alias("qn"), F.col("dim").alias("qd"))
    pairs = index.join(_checked_broadcast(q), F.col("dim") == F.col("qd"))
    scored = pairs.select("qid", "id", _cosine(F.col("qv"), F.col("qn"), F.col("v"), F.col("norm")).alias("score"))
    order = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("id").asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("qid").alias("query_vec_id"), F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score"
    )


def _unit(v: Column, n: Column) -> Column:
    return F.when(n > 0, F.transform(v, lambda x: x / n)).otherwise(v)


def build_cells(index: DataFrame, n_cells: int, seed: int = 7, iterations: int = 2) -> DataFrame:
    """Centroids of an inverted-file index: (cell, c) unit vectors, from spherical k-means.

    Seeds are the index rows with the smallest hash of their id; each round
    assigns rows to the nearest centroid and averages per cell. The centroid
    table has ``n_cells`` rows, a size chosen by the caller, so it is broadcast.
    """
    units = index.select("id", "dim", _unit(F.col("v"), F.col("norm")).alias("u"))
    seeds = units.orderBy(F.xxhash64(F.col("id"), F.lit(seed))).limit(n_cells)
    cells = seeds.select(F.row_number().over(Window.orderBy("id")).alias("cell"), F.col("u").alias("c"), F.col("dim").alias("cdim"))
    cells = cells.cache()
    for _ in range(iterations):
        assigned = assign_cells(units, cells, 1).select("cell", "u")
        sums = assigned.select("cell", F.posexplode("u").alias("pos", "x")).groupBy("cell", "pos").agg(F.sum("x").alias("s"))
        rebuilt = sums.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("ps")).select(
            "cell", F.transform("ps", lambda p: p["s"]).alias("c")
        )
        rebuilt = rebuilt.select("cell", _unit(F.col("c"), _norm(F.col("c"))).alias("c"), F.size("c").alias("cdim"))
        new_cells = rebuilt.cache()
        new_cells.count()
        cells.unpersist()
        cells = new_cells
    return cells


def assign_cells(rows: DataFrame, cells: DataFrame, probes: int) -> DataFrame:
    """The ``probes`` nearest cells of each row (by cosine to the unit centroids), nearest first in ``probe``.

    The centroids, ``n_cells`` at most, are sent to every task, which compares a few hundred rows with them at a time.
    """
    key = "u" if "u" in rows.columns else "v"
    by_length: dict[int, tuple[list, list]] = {}
    for cell, c in cells.select("cell", "c").orderBy("cell").collect():
        numbers, centroids = by_length.setdefault(len(c), ([], []))
        numbers.append(cell)
        centroids.append(c)
    known = {size: (np.array(numbers), np.array(centroids).T) for size, (numbers, centroids) in by_length.items()}

    def nearest(vectors: pd.Series) -> pd.Series:
        found: list = [[]] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size, (numbers, centroids) in known.items():
            places = np.flatnonzero(sizes == size)
            for start in range(0, len(places), ROWS_AT_ONCE):
                some = places[start : start + ROWS_AT_ONCE]
                near = np.stack(vectors.iloc[some].to_list()) @ centroids
                order = near.argmax(axis=1)[:, None] if probes == 1 else np.argsort(-near, axis=1, kind="stable")[:, :probes]
                for place, listed in zip(some, numbers[order], strict=True):
                    found[place] = listed
        return pd.Series(found, dtype=object)

    assigned = rows.select("*", F.posexplode(F.pandas_udf(nearest, "array<int>")(F.col(key))).alias("_at", "cell"))
    # an id that comes twice counts once
    return assigned.withColumn("probe", F.col("_at") + 1).drop("_at").dropDuplicates(["id", "probe"])


def approx_search(
    questions: DataFrame,
    index: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    sample_questions: int = 256,
    n_cells: int | None = None,
) -> DataFrame:
    """Approximate top-k cosine matches per question through probed cells.

    The number of probed cells is the smallest power of two whose recall on
    ``sample_questions`` questions reaches ``target_recall`` against exact search.
    """
    n_index = index.count()
    cells_n = n_cells or max(1, min(4096, int(math.sqrt(max(n_index, 1)))))
    cells = build_cells(index, cells_n)
    index_cells = materialize(assign_cells(index, cells, 1).select("id", "v", "norm", "dim", F.col("cell")), "index-cells")

    sample = questions.orderBy(F.xxhash64("id")).limit(sample_questions).cache()
    truth = dense_hits(sample.select(F.col("id").alias("query_id"), F.lit(k).alias("k"), "v"), index.select("id", "v"), decimals=12)
    truth = truth.select(F.col("query_id").alias("id"), F.col("chunk_id").alias("hit"))
    sample_probes = assign_cells(sample, cells, cells_n).select("id", "cell", "probe")
    # Probe position of the cell of each exact hit: recall at every probe width in one pass.
    hit_cells = truth.join(index_cells.select(F.col("id").alias("hit"), "cell"), "hit").join(sample_probes, ["id", "cell"])
    by_probe = sorted((r["probe"], r["n"]) for r in hit_cells.groupBy("probe").agg(F.count(F.lit(1)).alias("n")).collect())
    n_truth = sum(n for _, n in by_probe)
    probes = cells_n
    if n_truth:
        found, p = 0, 1
        for probe, n in by_probe:
            found += n
            if found >= target_recall * n_truth:
                p = probe
                break
        probes = min(cells_n, 1 << max(0, (p - 1).bit_length()))

    q_probe = assign_cells(questions, cells, probes).select(
        F.col("id").alias("qid"), F.col("v").alias("qv"), F.col("norm").alias("qn"), F.col("dim").alias("qd"), "cell"
    )
    pairs = index_cells.join(_checked_broadcast(q_probe), "cell").where(F.col("dim") == F.col("qd"))
    scored = pairs.select("qid", "id", _cosine(F.col("qv"), F.col("qn"), F.col("v"), F.col("norm")).alias("score"))
    order = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("id").asc())
    result = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("qid").alias("query_vec_id"), F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score"
    ).cache()

    # Questions whose probed cells held fewer than k usable rows are answered exactly.
    usable = index.groupBy("dim").agg(F.count(F.lit(1)).alias("_avail"))
    expected = questions.join(F.broadcast(usable), "dim", "left").select(
        F.col("id").alias("query_vec_id"), F.least(F.coalesce(F.col("_avail"), F.lit(0)), F.lit(k)).alias("_want")
    )
    got = result.groupBy("query_vec_id").agg(F.count(F.lit(1)).alias("_got"))
    short = expected.join(got, "query_vec_id", "left").where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_want"))
    short_questions = questions.join(short.select(F.col("query_vec_id").alias("id")), "id", "left_semi")
    if short_questions.limit(1).count() == 0:
        return result
    exact = exact_search(short_questions, index, k)
    return result.join(short.select("query_vec_id"), "query_vec_id", "left_anti").unionByName(exact)
