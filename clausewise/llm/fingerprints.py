"""Similarity digests of documents from their improbable features.

A feature is a window of 32 bytes. Windows are ranked by how rare their entropy
is in the corpus; a window that is the rarest in many of the stretches around it is
selected. Selected features go into Bloom filters, a new one after every 128
features, and two digests are compared by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausewise.llm.arrays import GOLDEN, mix
from clausewise.sources.tables import materialize

WIDTH = 32
SHORT_WIDTH, SHORT = 5, 128
STRETCH, WINS = 64, 16
BITS, PER_FILTER, HASHES = 2048, 128, 5
BLOCK = 1 << 19
#: count * log2(count) for a byte that occurs so often in a window, in steps that fit one byte
TERMS = np.array([0, *(round(1.5 * c * np.log2(c)) for c in range(1, WIDTH + 1))], dtype=np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """A level for each window, 0 for the highest entropy, from counts that change as bytes enter and leave."""
    n = len(data) - WIDTH + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int32)
    back, ahead = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for lag in range(1, WIDTH):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        back[lag:] += same
        ahead[:-lag] += same
    gain = TERMS[1:] - TERMS[:-1]
    steps = np.empty(n, dtype=np.int32)
    steps[0] = TERMS[np.bincount(data[:WIDTH])].sum()
    steps[1:] = gain[back[WIDTH:] - 1] - gain[ahead[: n - 1] - 1]
    return np.cumsum(steps)


def selected_features(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in text order; short texts give all their windows of 5 bytes.

    Where no window is the rarest in ``WINS`` stretches, those that are it most often are selected, each once.
    """
    if len(data) < SHORT:
        width = min(SHORT_WIDTH, len(data))
        windows = np.lib.stride_tricks.sliding_window_view(data, width) if width else np.zeros((0, 0), np.uint8)
        padded = np.zeros((len(windows), 8), dtype=np.uint8)
        padded[:, :width] = windows
        return mix(padded.view(np.uint64)[:, 0] + GOLDEN)
    rank = rarity[entropy_levels(data)].astype(np.int64) << 32 | np.arange(len(data) - WIDTH + 1)
    least, width = rank, 1
    while 2 * width <= min(STRETCH, len(rank)):
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    wins = np.bincount(least & 0xFFFFFFFF, minlength=len(rank))
    places = np.flatnonzero(wins >= min(WINS, wins.max()))
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, WIDTH)[places]).view(np.uint64)
    h = np.zeros(len(places), dtype=np.uint64)
    for i in range(windows.shape[1]):
        h = mix(h * GOLDEN + windows[:, i])
    return h if wins.max() >= WINS else np.unique(h)


def filters(text: str, rarity: np.ndarray) -> np.ndarray:
    """The chained Bloom filters of a text, one row of bits each; an empty text has none."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    parts = [selected_features(data[i : i + BLOCK], rarity) for i in range(0, len(data), BLOCK)]
    h = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    out = np.zeros((-(-len(h) // PER_FILTER), BITS), dtype=bool)
    row = np.arange(len(h)) // PER_FILTER
    for i in range(HASHES):
        out[row, (h >> np.uint64(11 * i)) % np.uint64(BITS)] = True
    return out


def digest(bits: np.ndarray) -> str:
    return base64.b64encode(np.packbits(bits)).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: for each filter of the shorter digest, the bits shared with its best match beyond chance.

    Equal digests score 1; an empty text is like an empty text only.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    ones, others = a.sum(axis=1, dtype=np.float32), b.sum(axis=1, dtype=np.float32)
    best = np.zeros(len(a), dtype=np.float32)
    b32 = b.astype(np.float32).T
    for i in range(len(a)):
        chance = ones[i] * others / BITS
        best[i] = ((a[i].astype(np.float32) @ b32 - chance) / np.maximum(np.minimum(ones[i], others) - chance, 1)).max()
    return float(np.clip((best * ones).sum() / ones.sum(), 0, 1))


def entropy_rarity(df: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of every entropy level over all windows of all texts, 0 for the rarest.

    Keep it with stored digests: only digests made with the same ranks compare.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for value in batch["text"].dropna():
                data = np.frombuffer(value.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                for i in range(0, len(data), BLOCK):
                    total += np.bincount(entropy_levels(data[i : i + BLOCK]), minlength=256)
        yield pd.DataFrame({"level": np.arange(256), "windows": total})

    counted = df.select(F.col(text).alias("text")).mapInPandas(count, "level int, windows long")
    rows = counted.groupBy("level").agg(F.sum("windows").alias("windows")).collect()
    windows = np.zeros(256, dtype=np.int64)
    for r in rows:
        windows[r["level"]] = r["windows"]
    return np.argsort(np.lexsort((np.arange(256), windows)))


RESULT = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare(text: str, own: np.ndarray, following: str, next_filters: np.ndarray, rarity: np.ndarray) -> tuple:
    swapped = len(text) // 4
    edited = text[: len(text) - swapped] + following[:swapped]
    changed = filters(edited, rarity)
    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), sha, digest(own), digest(changed), likeness(own, changed), likeness(own, next_filters)


def fingerprint_neighbours(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next document's.

    The next document is the one with the next larger ``key``; the last is followed by
    the first. The edited version has the text's last quarter replaced by the start of the next
    document. A null text is an empty one and a null key comes first. Texts are
    shuffled once: each task walks a sorted range of keys, and the documents at the
    ends of the ranges, two for each task, are compared afterwards.
    """
    rarity = entropy_rarity(df, text)
    kind = df.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in RESULT.split(", ")]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first = None, None
        for batch in batches:
            out = []
            for k, value in zip(batch["key"], batch["text"], strict=True):
                value = value or ""
                own = filters(value, rarity)
                if held is not None:
                    out.append((held[0], *_compare(held[1], held[2], value, own, rarity), first, None))
                    first = None
                else:
                    first = value
                held = (k, value, own)
            yield frame(out)
        if held is not None:
            yield frame([(held[0], *[None] * len(names), first, held[1])])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["key", *names, "first_text", "last_text"])
        return out.astype({"key": "object", "n_chars": "Int64"})

    def join_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, value, following in zip(batch["key"], batch["last_text"], batch["next_text"], strict=True):
                both = filters(value, rarity), filters(following, rarity)
                out.append((k, *_compare(value, both[0], following, both[1], rarity)))
            yield pd.DataFrame(out, columns=["key", *names]).astype({"key": "object"})

    ordered = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    walked = materialize(ordered.mapInPandas(walk, f"key {kind}, {RESULT}, first_text string, last_text string"), "walked")
    inside = walked.filter(F.col("last_text").isNull()).select("key", *names)
    # the start of a range is its first text; a range of one document is start and end at once
    line = Window.orderBy("key", F.col("last_text").isNotNull())
    ends = walked.filter(F.col("first_text").isNotNull() | F.col("last_text").isNotNull())
    following = F.first("first_text", ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))
    start = F.first("first_text", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.withColumn("next_text", F.coalesce(following, start)).filter(F.col("last_text").isNotNull())
    joined = ends.select("key", "last_text", "next_text").mapInPandas(join_ends, f"key {kind}, {RESULT}")
    return inside.union(joined).withColumnRenamed("key", key)
