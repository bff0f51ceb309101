"""Near-duplicate documents by order min-hashing and banded alignment.

A text is a sequence of five-word shingles, each labelled with its occurrence.
Every sketch draws the few shingles with the least hash values and keeps them in
text order, so texts share a sketch when they share shingles in the same
order. Texts with a common sketch are candidates; a candidate counts only if the
shingles of both texts align within a narrow band.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausewise.llm.arrays import GOLDEN, blocks, code_points, mix, powers
from clausewise.llm.components import connected_components
from clausewise.sources.tables import materialize

WORDS = 5
DRAWN = 4
SKETCHES = 20
BASE = 0x2545F4914F6CDD1D
BLOCK = 1 << 20
BITMAP = 1 << 27
SLOTS, PARTS = 1 << 22, 64
#: Texts whose numbers of shingles differ by less than this factor are in one range of lengths.
RANGE = 1.05


@functools.cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, count), powers(pow(BASE, -1, 2**64), count)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word of the texts, and the text it is in."""
    lower = [t.lower() for t in texts]
    codes = code_points("\n".join(lower) + "\n")
    inside = _word_characters()[codes]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    first, end = edge[::2], edge[1::2]
    up, down = _powers(1 << int(len(codes)).bit_length())
    sums = np.cumsum(codes * up[: len(codes)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix((sums[end - 1] - before) * down[first] + (end - first).astype(np.uint64))
    starts = np.cumsum([0, *(len(t) + 1 for t in lower[:-1])])
    return hashes, np.searchsorted(starts, first, side="right") - 1


def text_keys(words: np.ndarray, text: np.ndarray, count: int) -> list[bytes | None]:
    """16 bytes that tell the word sequence of each text from any other; None for a text without words."""
    number = np.bincount(text, minlength=count)
    first = np.cumsum(number) - number
    place = np.arange(len(words)) - first[text]
    up = _powers(1 << max(1, int(number.max(initial=0))).bit_length())
    some = number > 0
    halves = []
    for p in up:
        half = np.zeros(count, dtype=np.uint64)
        if some.any():
            half[some] = np.add.reduceat(words * p[place], first[some])
        halves.append(mix(half + number.astype(np.uint64)))
    both = np.stack(halves, axis=1).astype("<u8").tobytes()
    return [both[16 * i : 16 * i + 16] if some[i] else None for i in range(count)]


def shingles(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words inside each text, repeated ones told apart by their occurrence."""
    m = len(words) - WORDS + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(m, dtype=np.uint64)
    for i in range(WORDS):
        h = h * GOLDEN + words[i : i + m]
    whole = text[:m] == text[WORDS - 1 :]
    h, text = mix(h[whole]), text[:m][whole]
    keys = h ^ mix(text.astype(np.uint64) * GOLDEN + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if same.any():
        repeated = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
        inner = repeated[np.argsort(keys[repeated], kind="stable")]
        new = np.insert(keys[inner[1:]] != keys[inner[:-1]], 0, True)
        since = np.arange(len(inner)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        h = h.copy()
        h[inner] = np.where(since > 0, mix(h[inner] + since.astype(np.uint64) * GOLDEN), h[inner])
    return h, text


def sketches(h: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """``SKETCHES`` hashes per text (0: none), each of the ``DRAWN`` least shingles in text order.

    Texts with fewer shingles get none: they can only be near to an equal text.
    """
    out = np.zeros((count, SKETCHES), dtype=np.uint64)
    number = np.bincount(text, minlength=count)
    # the least values all lie in the lowest part of the range, but for one text in 10 ** 15
    part = np.minimum(1.0, 12 * DRAWN / np.maximum(number, 1))
    limit = np.where(part < 1, (part * 2.0**63).astype(np.uint64) * np.uint64(2), np.uint64(2**64 - 1))[text]
    factors = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    for band, factor in enumerate(factors):
        value = h * factor
        low = np.flatnonzero(value <= limit)
        low = low[np.lexsort((value[low], text[low]))]
        found = np.bincount(text[low], minlength=count)
        enough = np.flatnonzero(found >= DRAWN)
        if not len(enough):
            continue
        first = (np.cumsum(found) - found)[enough]
        drawn = h[np.sort(low[first[:, None] + np.arange(DRAWN)], axis=1)]
        key = np.full(len(enough), np.uint64(band + 1))
        for i in range(DRAWN):
            key = mix(key * GOLDEN + drawn[:, i])
        out[enough, band] = key | np.uint64(1)
    return out


def _described(series: pd.Series) -> Iterator[tuple[list[bytes | None], np.ndarray, np.ndarray]]:
    """Keys, shingle hashes and the text each shingle is in, for one block of texts after the other."""
    for _, texts in blocks([t or "" for t in series], BLOCK):
        words, text = word_hashes(texts)
        yield text_keys(words, text, len(texts)), *shingles(words, text)


def _sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in batches:
        keys, number, drawn = [], [], []
        for block, h, text in _described(series):
            keys += block
            number += np.bincount(text, minlength=len(block)).tolist()
            drawn += [row[row > 0].astype(np.int64) for row in sketches(h, text, len(block))]
        yield pd.DataFrame({"text_key": keys, "number": number, "sketches": drawn})


def _sequences(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in batches:
        keys, parts = [], []
        for block, h, text in _described(series):
            keys += block
            cuts = np.searchsorted(text, np.arange(len(block) + 1))
            short = (h >> np.uint64(32)).astype("<u4")
            parts += [short[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pd.DataFrame({"text_key": keys, "shingles": parts})


def aligned_similarity(one: bytes, other: bytes, least: float) -> float:
    """Shingles aligned in order, as a share of the shingles of both texts; 0 if that cannot reach ``least``.

    Two texts that similar differ by few shingles, so no aligned pair lies
    further from the diagonal than that number.
    """
    a, b = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4")
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
    near = np.abs(in_a - in_b) <= total - 2 * needed
    in_a, in_b = in_a[near], in_b[near]
    if len(in_a) < needed:
        return 0.0
    ends: list[int] = []  # the least place in b at which an aligned run of each length can end
    for place in in_b[np.argsort(in_a)].tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect.bisect_left(ends, place)] = place
    return len(ends) / (total - len(ends))


def _similarity(one: Column, other: Column, least: float) -> Column:
    @F.pandas_udf("double")
    def align(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([aligned_similarity(x, y, least) for x, y in zip(a, b, strict=True)], dtype="float64")

    return align(one, other)


def _alike_in_length(one: Column, other: Column, least: float) -> Column:
    """Whether texts with so many shingles can be as similar as ``least``."""
    return F.least(one, other) * (1 + least) >= (one + other) * least


def _among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and few others.

    ``keys`` are told by a bitmap that is broadcast; its size is fixed, at most 16 MB. So rows without
    a partner need not be shuffled to find that out.
    """

    def slot() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(BITMAP))

    bits = keys.select(F.bitmap_bucket_number(slot()).alias("_part"), F.bitmap_bit_position(slot()).alias("_place"))
    bits = bits.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    held = rows.withColumn("_part", F.bitmap_bucket_number(slot())).join(F.broadcast(bits), "_part")
    place = F.bitmap_bit_position(slot())
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return held.filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def _shared_sketches(members: DataFrame) -> DataFrame:
    """The members of sketches that texts of several groups share, with the number ``holders`` of such texts."""
    root = F.xxhash64("root")
    counts = members.groupBy("sketch").agg(F.count("*").alias("holders"), F.min(root).alias("_least"), F.max(root).alias("_most"))
    counts = materialize(counts.filter("_least != _most").select("sketch", "holders"), "sketch-counts")
    return _among(members, counts, "sketch").join(counts, "sketch")


def _to_centres(shared: DataFrame, least: float) -> DataFrame:
    """Pair the holders of every sketch with its centre: the text whose sketches are shared most widely.

    An original is the centre of its edited copies. There are at most as many pairs as holders.
    """
    spread = shared.groupBy("text_key").agg(F.sum("holders").alias("spread"))
    centre = F.max_by(F.struct("text_key", "number", "root"), F.struct("spread", "text_key")).alias("centre")
    centres = shared.join(spread, "text_key").groupBy("sketch").agg(centre)
    pairs = shared.join(centres, "sketch").filter(F.col("root") != F.col("centre.root"))
    pairs = pairs.filter(_alike_in_length(F.col("number"), F.col("centre.number"), least))
    return pairs.select(F.col("text_key").alias("one"), F.col("centre.text_key").alias("other"))


def _all_pairs(shared: DataFrame, least: float) -> DataFrame:
    """Pair the holders of every sketch with each other, unless they are in one group already."""
    groups = shared.groupBy("sketch", "root").agg(F.collect_list(F.struct("text_key", "number")).alias("texts"))
    held = F.array_sort(F.collect_list(F.struct("root", "texts")))
    each = groups.groupBy("sketch").agg(held.alias("held")).select(F.posexplode("held").alias("place", "one"), "held")
    pairs = each.select("one", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("other"))
    pairs = pairs.select(F.explode("one.texts").alias("a"), "other").select("a", F.explode("other.texts").alias("b"))
    pairs = pairs.filter(_alike_in_length(F.col("a.number"), F.col("b.number"), least))
    return pairs.select(F.col("a.text_key").alias("one"), F.col("b.text_key").alias("other"))


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often shingles occur in ``texts``, up to 255, in a table of fixed size in which some share a slot."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.uint8)
        for batch in batches:
            slots, seen = np.unique(np.frombuffer(b"".join(batch["shingles"]), "<u4") % SLOTS, return_counts=True)
            total[slots] = np.minimum(total[slots] + seen, 255)
        parts = total.reshape(PARTS, -1)
        yield pd.DataFrame({"part": np.arange(PARTS), "seen": [p.tobytes() for p in parts]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLOTS // PARTS, dtype=np.int64)
        for seen in rows["seen"]:
            total += np.frombuffer(seen, np.uint8)
        return pd.DataFrame({"part": rows["part"][:1], "seen": [np.minimum(total, 255).astype(np.uint8).tobytes()]})

    kind = "part int, seen binary"
    merged = texts.select("shingles").mapInPandas(add, kind).groupBy("part").applyInPandas(merge, kind).collect()
    return np.frombuffer(b"".join(r["seen"] for r in sorted(merged)) or bytes(SLOTS), np.uint8)


def rarest_shingles(shingles: bytes, frequencies: np.ndarray, least: float) -> np.ndarray:
    """Keys of which any two texts as similar as ``least`` have one in common.

    Such texts share so many shingles that, with those of both in one order, one is among the
    first few of each. The order starts with the rarest, so a passage that many texts
    share gives no keys unless it alone makes them similar. How many are needed depends on the
    lengths of both, so there are keys for every range of lengths that the other may have.
    """
    held = np.frombuffer(shingles, "<u4")
    number = len(held)
    seen = frequencies[held % SLOTS].astype(np.uint64)
    ranked = np.unique(seen << np.uint64(32) | held)
    alone = np.searchsorted(ranked, np.uint64(2) << np.uint64(32))  # no other text has these
    own = int(np.log(number) / np.log(RANGE))
    keys = []
    for other in range(int(np.log(number * least) / np.log(RANGE)) - 1, int(np.log(number / least) / np.log(RANGE)) + 2):
        shortest = max(RANGE**other * (1 - 1e-9), number * least)
        needed = int(np.ceil(least * (number + shortest) / (1 + least) - 1e-6))
        first = ranked[alone : max(len(ranked) - needed + 1, 0)] & np.uint64(2**32 - 1)
        lengths = np.uint64(min(own, other) + 1 << 16 | max(own, other) + 1)
        keys.append(mix(first * GOLDEN + lengths))
    return np.concatenate(keys).astype(np.int64)


def _by_rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """``texts`` with ``rarest_shingles`` in place of sketches."""
    frequencies = _frequencies(texts)

    @F.pandas_udf("array<long>")
    def keys(series: pd.Series) -> pd.Series:
        return pd.Series([rarest_shingles(s, frequencies, least) for s in series], dtype="object")

    return texts.select("text_key", "number", "root", F.explode(keys("shingles")).alias("sketch"))


def shingle_bits(shingles: list[bytes]) -> np.ndarray:
    """One row of bits per text, one bit for each shingle that several of the texts have."""
    held = np.frombuffer(b"".join(shingles), "<u4")
    owner = np.repeat(np.arange(len(shingles)), [len(s) // 4 for s in shingles])
    _, number, times = np.unique(held, return_inverse=True, return_counts=True)
    shared = times[number] > 1
    owner, number = owner[shared], (np.cumsum(times > 1) - 1)[number[shared]].astype(np.uint64)
    bits = np.zeros((len(shingles), int(number.max(initial=np.uint64(0))) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, number // np.uint64(64)), np.uint64(1) << number % np.uint64(64))
    return bits


def joining_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that join all groups (``root``) of which two texts in ``rows`` are near; one link for each joining."""
    shingles, keys = rows["shingles"].tolist(), rows["text_key"].tolist()
    number, bits = np.array([len(s) // 4 for s in shingles]), shingle_bits(shingles)
    group = np.unique(rows["root"].tolist(), return_inverse=True)[1]
    links = []
    for i in range(len(rows)):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        common = np.bitwise_count(bits[others] & bits[i]).sum(axis=1)
        for j in others[common >= least * (number[i] + number[others]) / (1 + least) - 1e-3].tolist():
            if group[i] != group[j] and aligned_similarity(shingles[i], shingles[j], least) >= least:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["one", "other"])


def _crowded_links(shared: DataFrame, texts: DataFrame, least: float, block: int = 512) -> DataFrame:
    """Links between the groups of texts that hold common keys, found in blocks without writing out their pairs.

    Texts that such keys connect are compared with each other: every block of about ``block`` texts meets every other block
    in one task, so a text travels once for each block, not for each text.
    """
    first = F.min("text_key").over(Window.partitionBy("sketch")).alias("first")
    connected = connected_components(shared.select("text_key", first).distinct()).select(F.col("node").alias("text_key"), F.col("root").alias("cluster"))
    held = shared.select("text_key", "root").distinct().join(connected, "text_key", "left")
    held = materialize(held.withColumn("cluster", F.coalesce("cluster", "text_key")), "crowded")
    sizes = held.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int").alias("own")
    placed = held.join(sizes, "cluster").select("text_key", "root", "cluster", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
    placed = placed.withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    blocks = placed.join(texts.select("text_key", "shingles"), "text_key").groupBy("cluster", "low", "high")
    return blocks.applyInPandas(lambda rows: joining_links(rows, least), "one binary, other binary")


def remaining_candidates(members: DataFrame, texts: DataFrame, least: float, compared_fully: int = 12) -> DataFrame:
    """Pairs of texts that share a sketch but are in different groups so far, or links that join their groups.

    A sketch with up to ``compared_fully`` holders gives all their pairs. Holders of more
    common ones, such as texts written on one form, are candidates if they share one of their
    rarest shingles, as all near texts do. Where many share even these, as edited copies of one text do, they are
    compared in blocks, which give only the links that join groups. ``texts`` has the shingles of all members.
    """
    shared = materialize(_shared_sketches(members), "shared-sketches")
    rare = F.col("holders") <= compared_fully
    common = shared.filter(~rare).select("text_key", "number", "root").distinct()
    common = materialize(_among(texts, common, "text_key").join(common, "text_key"), "texts-of-common-sketches")
    keyed = materialize(_by_rarest_shingles(common, least), "rarest-shingles")
    keyed = materialize(_shared_sketches(keyed), "shared-rarest")
    links = _crowded_links(keyed.filter(~rare), common, least)
    return _all_pairs(shared.filter(rare), least).union(_all_pairs(keyed.filter(rare), least)).union(links).distinct()


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose shingles align well enough; the shingles of ``other`` travel to those of ``one``."""
    pairs = materialize(pairs, "candidates")

    def side(name: str, shingles: str) -> DataFrame:
        held = _among(texts, pairs.select(F.col(name).alias("text_key")), "text_key")
        return held.withColumnsRenamed({"text_key": name, "shingles": shingles})

    both = pairs.join(side("other", "b"), "other").join(side("one", "a"), "one")
    return both.filter(_similarity(F.col("a"), F.col("b"), least) >= least).select("one", "other")


def _linked_texts(rows: DataFrame, described: DataFrame, least: float) -> DataFrame:
    """``text_key`` and ``root``, the text that names its group, for every text near to another.

    Texts are first compared with the centres of their sketches, which settles most
    groups with few comparisons, then with what other groups share their sketches.
    Only texts that share a sketch are read again from ``rows`` for their shingles.
    """
    texts = described.filter(F.size("sketches") > 0)
    members = texts.select("text_key", "number", "sketches").dropDuplicates(["text_key"])
    members = members.select("text_key", "number", F.col("text_key").alias("root"), F.explode("sketches").alias("sketch"))
    shared = materialize(_shared_sketches(members), "shared-sketches")
    held = _among(rows, _among(texts.select("text_key", "text_hash"), shared, "text_key"), "text_hash")
    sequence = F.pandas_udf(_sequences, "text_key binary, shingles binary")
    held = held.select(sequence("text").alias("d")).select("d.*")
    held = materialize(held.dropDuplicates(["text_key"]), "candidate-texts")
    roots = connected_components(_links(_to_centres(shared, least).distinct(), held, least))
    settled = shared.drop("root", "holders").join(roots.withColumnsRenamed({"node": "text_key"}), "text_key", "left")
    rest = remaining_candidates(settled.withColumn("root", F.coalesce("root", "text_key")), held, least)
    return connected_components(roots.union(_links(rest, held, least))).withColumnsRenamed({"node": "text_key"})


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """``key``, ``group_id`` and ``group_size`` for every row of ``df``.

    A group holds all texts linked by aligned five-word shingles of at least
    ``similarity``, directly or through others, with all their copies; texts with the same
    words, whatever their case and punctuation, are copies. ``group_id`` is the least
    key in the group. A row whose text is null or without words is a group of
    its own. Rows with a null key belong to groups but do not name them. ``df`` is
    read twice, the second time for the texts that may be near to another.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    sketch = F.pandas_udf(_sketched, "text_key binary, number long, sketches array<long>")
    described = materialize(rows.select("id", "text_hash", sketch("text").alias("d")).select("id", "text_hash", "d.*"), "sketches")
    roots = _linked_texts(rows.select("text", "text_hash"), described, similarity)
    copies = described.filter(F.col("text_key").isNotNull()).groupBy("text_key")
    copies = copies.agg(F.min("id").alias("least"), F.count("*").alias("copies")).join(roots, "text_key", "left")
    copies = copies.withColumn("root", F.coalesce("root", "text_key"))
    named = copies.groupBy("root").agg(F.min("least").alias("group_id"), F.sum("copies").alias("group_size"))
    groups = copies.join(named, "root").select("text_key", "group_id", "group_size")
    alone = F.col("text_key").isNull()
    return described.select("id", "text_key").join(groups, "text_key", "left").select(
        F.col("id").alias(key),
        F.when(alone, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def drop_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """The rows of ``df`` with one document left of each group: the one with the least key, a null key first.

    Repeated rows count as copies. Rows without words all stay, but for their repeats.
    """
    rows = df.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text")))
    groups = near_duplicate_groups(rows, text, "_row", similarity)
    leaving = groups.filter(F.col("_row") != F.col("group_id")).select("_row").distinct()
    repeat = F.row_number().over(Window.partitionBy("_row").orderBy(F.lit(0)))
    left = rows.join(leaving, "_row", "left_anti").withColumn("_repeat", repeat).filter("_repeat = 1")
    return left.select(*df.columns)
