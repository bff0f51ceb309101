"""Fingerprints, neighbour search and URL filtering on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clausewise.llm import fingerprints, neighbours, urls


def test_fingerprints_tell_edited_texts_from_others(spark):
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(150)) for _ in range(30)]
    texts[7] = texts[6]
    texts += [None, "", "tiny"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in fingerprints.fingerprint_neighbours(df).collect()}
    assert len(found) == 33
    assert all(found[i].near_edited > 0.5 for i in range(30))
    assert found[6].near_next == 1 and found[6].fingerprint == found[7].fingerprint
    assert all(found[i].near_next < 0.2 for i in range(29) if i != 6)
    assert found[30].near_next == 1 and found[30].n_chars == 0


def test_every_text_has_a_fingerprint():
    draw, rarity = random.Random(5), np.arange(256)
    texts = ["ha " * 50, "-" * 200, "ha " * 5000]
    texts += [" ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(30))[: 128 + i % 40] for i in range(300)]
    found = [fingerprints.filters(text, rarity) for text in texts]
    assert all(f.any() for f in found)
    assert fingerprints.likeness(found[0], found[1]) < 0.2 and fingerprints.likeness(found[0], found[2]) == 1


def test_entropy_changes_with_the_bytes_that_enter_and_leave():
    data = np.frombuffer(random.Random(1).randbytes(40) * 3 + b"a" * 50, dtype=np.uint8)
    direct = [
        fingerprints.TERMS[np.bincount(data[i : i + fingerprints.WIDTH])].sum() for i in range(len(data) - fingerprints.WIDTH + 1)
    ]
    assert fingerprints.entropy_levels(data).tolist() == direct


@pytest.mark.parametrize("count", [6, 700])
def test_nearest_vectors(spark, count):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(count, 8)).astype(np.float32)
    vectors[count // 2 :: 2] = vectors[1]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [None, *[1.0] * 7], [math.inf, *[1.0] * 7]]
    df = spark.createDataFrame([*rows, *((5000 + i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.filter(F.col("vec_id") % 5 == 0), k=10).collect()
    exact, same = 0, vectors.astype(np.float64)
    for q in range(0, count, 5):
        d = np.sqrt(((same - same[q]) ** 2).sum(axis=1))
        best = sorted((d[i], i) for i in range(count) if i != q)[:10]
        got = sorted((r.rank, r.score, r.vec_id) for r in found if r.query_id == q)
        assert len(got) == len(best)
        exact += len({i for _, _, i in got} & {i for _, i in best}) / len(best)
    assert exact / len(range(0, count, 5)) >= 0.95
    assert all(r.query_id < count and r.vec_id < count for r in found)


def test_urls_go_by_the_longest_rule_and_else_by_the_models(spark):
    rules = {"bad.test/": "block", "bad.test/ok/": "allow", "good.test/": "allow"}
    rows = [(i, f"http://shop{i}.bad.test/cheap-pills-{i}") for i in range(60)]
    rows += [(100 + i, f"http://city{i}.good.test/library/{i}") for i in range(60)]
    rows += [
        (200, "https://A.BAD.test/ok/x?y#z"),
        (201, "http://notbad.test/library/7"),
        (202, "http://else.test/cheap-pills-5"),
        (203, None),
        (204, "no scheme"),
        (205, "http://bad.test?x"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string").withColumn("path", F.lit("clash"))
    found = {r.page_id: r for r in urls.judge_urls(df, rules).collect()}
    assert len(found) == len(rows)
    assert (found[200].host, found[200].path, found[200].rule, found[200].verdict) == ("a.bad.test", "/ok/x", "bad.test/ok/", "allow")
    assert found[201].rule is None and found[201].score > found[202].score
    assert found[202].verdict == "block" and found[205].rule is None
    assert (found[203].host, found[203].path, found[204].host) == ("", "", "")
    assert {r.verdict for r in urls.judge_urls(df.limit(0), rules).collect()} == set()
