"""Inputs on which work could grow faster than the data: near copies without number, unbroken strings, empty sources."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clausewise.llm import mixing, near_duplicates, secrets


def numbers(values: list[int]) -> bytes:
    return np.array(values, "<u4").tobytes()


def test_common_bits_match_sets():
    draw = random.Random(3)
    held = [draw.sample(range(60), draw.randint(0, 40)) for _ in range(30)]
    bits = near_duplicates.shingle_bits([numbers(h) for h in held])
    for i, a in enumerate(held):
        for j, b in enumerate(held):
            if i != j:
                assert np.bitwise_count(bits[i] & bits[j]).sum() == len(set(a) & set(b))


def test_near_copies_give_a_link_per_group_joined():
    """Two hundred made-up texts, each near to all others, and one that is near to none."""
    base = list(range(100))
    rows = pd.DataFrame({"text_key": [bytes([i]) for i in range(201)]})
    rows["root"] = rows["text_key"]
    rows["shingles"] = [numbers([*base[:50], 1000 + i, *base[50:]]) for i in range(200)] + [numbers(base[:60])]
    found = near_duplicates.joining_links(rows, 0.8)
    assert len(found) == 199
    assert bytes([200]) not in {*found["one"], *found["other"]}


def test_links_grow_in_line_with_a_group_of_near_copies(spark):
    """Made-up edited copies of one text, about half of them near to each other: few rows come of many texts."""
    draw = random.Random(9)
    words = [f"word{i}" for i in range(300)]
    texts = []
    for i in range(400):
        copy = list(words)
        for place in draw.sample(range(300), 5):
            copy[place] = f"edit{i}x{place}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    described = rows.select(F.pandas_udf(near_duplicates._sequences, "text_key binary, shingles binary")("text").alias("d")).select("d.*").cache()
    sketched = rows.select(F.pandas_udf(near_duplicates._sketched, "text_key binary, number long, sketches array<long>")("text").alias("d")).select("d.*")
    members = sketched.select("text_key", "number", F.col("text_key").alias("root"), F.explode("sketches").alias("sketch"))
    assert near_duplicates.remaining_candidates(members, described, 0.8).count() < 10 * len(texts)


def test_sources_without_words_take_no_part(spark):
    rows = [(1, "a b c d", "x"), (2, "e f", "x"), (3, None, "y"), (4, " \n", "y"), (5, "g h i", None), (6, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in mixing.mix(docs, mixing.word_count(F.col("text"))).collect()}
    assert len(found) == 6
    assert [found[i].taken for i in (3, 4, 6)] == [0, 0, 0]
    assert abs(sum(r.taken for r in found.values()) - 9) <= 2  # targets are rounded
    empty = docs.filter("source = 'y'")
    assert {r.taken for r in mixing.mix(empty, mixing.word_count(F.col("text"))).collect()} == {0}


def highest_entropy(string: str) -> float:
    def entropy(part: str) -> float:
        return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())

    return max((entropy(string[i : i + 20]) for i in range(len(string) - 19)), default=0.0)


def test_window_entropy_of_strings_longer_than_a_piece(spark):
    draw = random.Random(2)
    strings = ["a" * n + "".join(draw.choices("abcdefgh0123", k=30)) + "b" * 40 for n in (0, 470, 481, 490, 499, 500, 980)] + ["", "abc"]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    found = {r.s: r.e for r in df.select("s", secrets.window_entropy(F.col("s")).alias("e")).collect()}
    for string in strings:
        assert abs(found[string] - highest_entropy(string)) < 1e-9


def test_an_unbroken_string_of_a_million_characters(spark):
    """Made-up text like an embedded image."""
    text = "".join(random.Random(4).choices("GHIJKLghijkl0123456789+/", k=1_000_000))
    began = time.monotonic()
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [(s["start"], s["end"]) for s in found["random"]] == [(0, len(text))]
    assert time.monotonic() - began < 60
