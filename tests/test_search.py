"""Search, ranking and index sync against brute-force statements of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

from pyspark.sql import functions as F

from clausewise.functions.text import STOP_WORDS
from clausewise.operators import  vectorsearch
from clausewise.plans import index_sync
from clausewise.session import work_dir

TOKEN = re.compile(r"[^\W_]+")


def buckets(text):
    out = {}
    for tok in TOKEN.findall(text.lower()):
        if tok in STOP_WORDS:
            continue
        b = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 1048576
        out[b] = out.get(b, 0) + 1
    return out


def brute_force(questions, chunks, default_k=5):
    n = len(chunks)
    tfs = {cid: buckets(t) for cid, t in chunks}
    df = {}
    for v in tfs.values():
        for b in v:
            df[b] = df.get(b, 0) + 1
    idf = {b: math.log((n + 1) / (d + 1)) + 1 for b, d in df.items()}
    cvec = {cid: {b: c * idf[b] for b, c in v.items()} for cid, v in tfs.items()}
    out = []
    for qid, text, k in questions:
        if text is None or text == "":
            continue
        k = default_k if k is None else k
        if k < 1:
            continue
        q = {b: c * idf[b] for b, c in buckets(text).items() if b in idf}
        qn = math.sqrt(sum(w * w for w in q.values()))
        scored = []
        for cid, v in cvec.items():
            cn = math.sqrt(sum(w * w for w in v.values()))
            dot = sum(w * v.get(b, 0.0) for b, w in q.items())
            scored.append((0.0 if qn == 0 or cn == 0 else round(dot / (qn * cn), 6), cid))
        scored.sort(key=lambda s: (-s[0], s[1]))
        out += [(qid, r + 1, cid, s) for r, (s, cid) in enumerate(scored[:k])]
    return out


def test_approx_vectors_recall(spark, sf001):
    from clausewise.sources.tables import read_table

    emb = vectorsearch.prepare(read_table(spark, sf001, "embeddings"), "vec_id", "embedding")
    q, idx = emb.where(F.col("id") < 100), emb.where(F.col("id") >= 100)
    exact = {(r[0], r[2]) for r in vectorsearch.exact_search(q, idx, 10).collect()}
    approx = vectorsearch.approx_search(q, idx, 10).collect()
    assert len(approx) == len(exact)
    recall = len(exact & {(r[0], r[2]) for r in approx}) / len(exact)
    assert recall >= 0.9


def test_cells_are_assigned_without_a_row_per_pair(spark):
    random.seed(13)
    rows = [(i, [random.gauss(0, 1) for _ in range(4)]) for i in range(50)] + [(50, [1.0, 2.0])]
    index = vectorsearch.prepare(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    cells = spark.createDataFrame([(c + 1, rows[c][1]) for c in range(9)], "cell int, c array<double>")
    assigned = vectorsearch.assign_cells(index, cells, 3)
    assert "Join" not in assigned._jdf.queryExecution().executedPlan().toString()
    want = set()
    for i, v in rows[:50]:
        near = sorted(range(9), key=lambda c: -sum(a * b for a, b in zip(v, rows[c][1], strict=True)))
        want |= {(i, c + 1, n + 1) for n, c in enumerate(near[:3])}
    assert {tuple(r) for r in assigned.select("id", "cell", "probe").collect()} == want


def test_index_sync_versions(spark):
    root = work_dir(spark, "sync-test")
    cols = "chunk_id long, chunk_text string, document_name string, page_id int, element_type string, confidence_score double"
    v1 = spark.createDataFrame([(1, "alpha", "d", 1, "t", 0.9), (2, "b", "d", 1, "t", float("nan")), (3, "c", "d", 1, "t", 0.7)], cols)
    index_sync.publish(spark, root, v1)
    src = spark.createDataFrame([(1, "alpha", "d", 1, "t", 0.9), (2, "b", "d", 1, "t", float("nan")), (3, "c2", "d", 1, "t", 0.7), (4, "new", "d", 2, "t", 0.8)], cols)
    actions = {r["chunk_id"]: r["action"] for r in index_sync.sync(spark, root, src).collect()}
    assert actions == {1: "keep", 2: "keep", 3: "update", 4: "insert"}
    assert index_sync.current_version(spark, root) == 2
    chunks, vectors = index_sync.read_index(spark, root)
    assert sorted(r["chunk_id"] for r in chunks.collect()) == [1, 2, 3, 4]
    assert {r["chunk_id"] for r in vectors.collect()} == {1, 2, 3, 4}
    again = index_sync.sync(spark, root, src)
    assert {r["action"] for r in again.collect()} == {"keep"}
    assert index_sync.current_version(spark, root) == 2
    gone = index_sync.sync(spark, root, src.where("chunk_id <> 1"))
    assert {r["chunk_id"]: r["action"] for r in gone.collect()}[1] == "delete"
