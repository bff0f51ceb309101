"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt into shards of a fixed size. Each shard has a hierarchical graph
stored as flat neighbour arrays; every query walks every shard's graph, and
the shards' results are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausewise.sources.tables import materialize

LINKS = 16
CONSIDERED = 48
INDEX = "dim int, shard int, vectors binary, levels binary, links binary, members array<array<long>>"


def _diverse(distances: np.ndarray, between: np.ndarray, most: int) -> list[int]:
    """Places of up to ``most`` candidates, nearest first, each nearer to the new vector than to any chosen one.

    Free places are filled with the nearest of the rest.
    """
    chosen: list[int] = []
    closer = between < distances[:, None]
    shaded = np.zeros(len(distances), dtype=bool)
    for i in range(len(distances)):
        if not shaded[i]:
            chosen.append(i)
            if len(chosen) == most:
                return chosen
            shaded |= closer[:, i]
    rest = [i for i in range(len(distances)) if i not in set(chosen)]
    return chosen + rest[: most - len(chosen)]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Insert the vectors one by one; returns each vector's top level and the links, level by level.

    ``links[level, i]`` holds the neighbours of vector ``i``, -1 where there is none. A new
    vector finds its neighbours among the earlier ones exactly, as the shard is small.
    """
    n = len(vectors)
    rng = np.random.default_rng(seed)
    levels = np.minimum((-np.log(1 - rng.random(n)) / math.log(LINKS)).astype(np.int64), 8)
    if n:
        levels[0] = levels.max()
    links = np.full((int(levels.max(initial=0)) + 1, n, 2 * LINKS), -1, dtype=np.int32)
    norms = (vectors * vectors).sum(1)
    for i in range(1, n):
        row = norms[:i] - 2 * vectors[:i] @ vectors[i] + norms[i]
        for level in range(levels[i] + 1):
            there = np.flatnonzero(levels[:i] >= level) if level else np.arange(i)
            d = row[there]
            if len(d) > CONSIDERED:
                part = np.argpartition(d, CONSIDERED)[:CONSIDERED]
                there, d = there[part], d[part]
            order = np.argsort(d, kind="stable")
            there, d = there[order], d[order]
            own = there[_diverse(d, _squares(vectors[there], vectors[there]), LINKS)]
            links[level, i, : len(own)] = own
            for j in own:
                listed = links[level, j]
                free = np.flatnonzero(listed < 0)
                if len(free):
                    listed[free[0]] = i
                    continue
                near = np.append(listed, i)
                d = _squares(vectors[j : j + 1], vectors[near])[0]
                order = np.argsort(d, kind="stable")
                near, d = near[order], d[order]
                listed[:] = near[_diverse(d, _squares(vectors[near], vectors[near]), 2 * LINKS)]
    return levels, links


def walk_graph(query: np.ndarray, vectors: np.ndarray, levels: np.ndarray, links: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` vectors found nearest to the query, in no order."""
    if len(vectors) <= width:
        return np.arange(len(vectors))

    def distances(places: np.ndarray) -> np.ndarray:
        gap = vectors[places] - query
        return np.einsum("ij,ij->i", gap, gap)

    at = 0
    nearest = float(distances(np.array([0]))[0])
    for level in range(len(links) - 1, 0, -1):
        while True:
            around = links[level, at]
            around = around[around >= 0]
            if not len(around):
                break
            d = distances(around)
            best = int(d.argmin())
            if d[best] >= nearest:
                break
            at, nearest = int(around[best]), float(d[best])
    seen = np.zeros(len(vectors), dtype=bool)
    seen[at] = True
    open_, kept = [(nearest, at)], [(-nearest, at)]
    while open_:
        near, at = heapq.heappop(open_)
        if near > -kept[0][0] and len(kept) >= width:
            break
        around = links[0, at]
        around = around[around >= 0]
        around = around[~seen[around]]
        if not len(around):
            continue
        seen[around] = True
        for d, place in zip(distances(around).tolist(), around.tolist(), strict=True):
            if len(kept) < width:
                heapq.heappush(kept, (-d, place))
            elif d < -kept[0][0]:
                heapq.heapreplace(kept, (-d, place))
            else:
                continue
            heapq.heappush(open_, (d, place))
    return np.array([place for _, place in kept])


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(df: DataFrame, vector: str, key: str, most_copies: int, shard_rows: int = 4096) -> DataFrame:
    """One row per shard with its graph. Equal vectors are one node with its ``most_copies`` least keys."""
    rows = df.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    turn = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    nodes = rows.withColumn("turn", turn).filter(F.col("turn") <= most_copies).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = materialize(nodes.withColumn("dim", F.size("v")), "nodes")
    shards = nodes.groupBy("dim").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = nodes.join(F.broadcast(shards), "dim").withColumn("shard", F.pmod(F.xxhash64("v"), F.col("shards")).cast("int"))

    def build(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.assign(least=[ids[0] for ids in nodes["ids"]]).sort_values("least")
        vectors = np.stack(nodes["v"].to_list()).astype(np.float32)
        levels, links = build_graph(vectors)
        row = (*map(int, key), vectors.tobytes(), levels.astype(np.int8).tobytes(), links.tobytes(), nodes["ids"].to_list())
        return pd.DataFrame([row], columns=["dim", "shard", "vectors", "levels", "links", "members"])

    return dealt.groupBy("dim", "shard").applyInPandas(build, INDEX)


def nearest(
    df: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", key: str = "vec_id", width: int = 96, block: int = 20000
) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of the ``k`` rows of ``df`` found nearest to each query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key.
    A query's own row is no candidate. Vectors that are null, all zero or hold null or
    non-finite components take no part, and vectors are compared only with those of
    their length. Queries come in blocks, so no task holds more than one shard
    and ``block`` queries.
    """
    index = materialize(build_index(df, vector, key, k + 1), "graph")
    asked = queries.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("v"))
    asked = materialize(asked.dropDuplicates(["query_id"]), "queries")
    blocks = max(1, -(-asked.count() // block))
    shards = index.select("dim", "shard").toDF("dim", "shard")
    asked = asked.withColumns({"dim": F.size("v"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")})
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    graphs = index.withColumn("block", F.explode(every))
    asked = asked.join(shards, "dim")

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(graph) and len(asked):
            g = graph.iloc[0]
            levels = np.frombuffer(g["levels"], np.int8)
            vectors = np.frombuffer(g["vectors"], np.float32).reshape(len(levels), -1)
            links = np.frombuffer(g["links"], np.int32).reshape(-1, len(levels), 2 * LINKS)
            for query_id, v in zip(asked["query_id"], asked["v"], strict=True):
                query = np.asarray(v, dtype=np.float32)
                places = walk_graph(query, vectors, levels, links, width)
                gap = vectors[places].astype(np.float64) - query.astype(np.float64)
                exact = np.sqrt((gap * gap).sum(axis=1))
                hits = []
                for i in np.argsort(exact, kind="stable"):
                    if len(hits) >= k and exact[i] > hits[k - 1][0]:
                        break
                    hits += [(float(exact[i]), int(m)) for m in g["members"][places[i]] if m != query_id]
                    hits.sort()
                found += [(query_id, m, d) for d, m in hits[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    by = ["dim", "shard", "block"]
    hits = asked.groupBy(*by).cogroup(graphs.groupBy(*by)).applyInPandas(
        lambda a, g: search(g, a), "query_id long, id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
