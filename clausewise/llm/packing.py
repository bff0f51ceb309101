"""Packing tokenized documents into fixed-length training sequences.

The plan is made over the histogram of lengths, best fit first, so its cost
depends on the sequence length and not on the number of documents. Documents
then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import bisect
import functools
import json
from array import array
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clausewise.llm.running import running_total

CACHED_WORDS, CACHED_PARTS = 500_000, 400_000


class PartIds(dict):
    """Token ids of the parts that words are split into, kept for parts seen lately."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        super().__init__()
        self.model, self.id_bytes = tokenizer.model, id_bytes
        spell = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: "".join(p for p, _ in spell(chr(c))) for c in range(33, 256)}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        spelled = part if part.isascii() else part.translate(self.spelling)
        ids = self[part] = as_bytes([token.id for token in self.model.tokenize(spelled)], self.id_bytes)
        return ids


class WordIds(dict):
    """Token ids of words between spaces as little-endian bytes, kept for words seen lately.

    Words in Latin-1 are lower-cased and split by the tokenizer's own pattern
    here, because its parts repeat more often than whole words; others, and all words of
    tokenizers that work differently, are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        super().__init__()
        self.tokenizer, self.id_bytes = tokenizer, id_bytes
        self.parts, self.split = PartIds(tokenizer, id_bytes), part_pattern(json.loads(tokenizer.to_str()))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if self.split and "<" not in word and word.isprintable() and _is_latin(word):
            ids = b"".join(map(self.parts.__getitem__, self.split.findall(word.lower())))
        else:
            ids = as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids, self.id_bytes)
        self[word] = ids
        return ids


def _is_latin(word: str) -> bool:
    try:
        return word.isascii() or bool(word.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def part_pattern(description: dict) -> regex.Pattern | None:
    """The pattern of the parts of lower-cased text, if the tokenizer drops all else and spells parts as bytes.

    Its special tokens must start with ``<``.
    """
    steps = [s["type"] for s in (description.get("normalizer") or {}).get("normalizers", [])]
    parts = (description.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in parts] != ["Split", "ByteLevel"]:
        return None
    split, spell = parts
    whole = split["behavior"] == "Removed" and split["invert"] and not spell["add_prefix_space"] and not spell["use_regex"]
    special = all(t["content"].startswith("<") for t in description["added_tokens"])
    return regex.compile(split["pattern"]["Regex"]) if whole and special and "Regex" in split["pattern"] else None


def as_bytes(ids: list[int], id_bytes: int) -> bytes:
    return array("I" if id_bytes == 4 else "H", ids).tobytes()


@functools.lru_cache(maxsize=1)
def word_ids(description: str, id_bytes: int) -> WordIds:
    """One lookup for each Python worker, so that its tasks share what it has seen."""
    return WordIds(Tokenizer.from_str(description), id_bytes)


def tokenize(
    df: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    most: int = 4096,
    end_id: int = 1,
    id_bytes: int = 4,
    spaces_part: bool = True,
) -> DataFrame:
    """One row per piece of at most ``most`` tokens: the columns of ``df`` with ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds unsigned little-endian token ids of ``id_bytes`` bytes each (4, or 2 for
    vocabularies under 65,536); ``end_id`` closes each document. Only longer documents are cut. A null text is an empty one. With
    ``spaces_part`` the tokenizer must treat the words between spaces and line
    breaks apart (it drops white space), which lets repeated words be looked up;
    set it to false for tokenizers that attach spaces to words.
    """
    shared = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("array<binary>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, end, width = word_ids(shared.value, id_bytes), as_bytes([end_id], id_bytes), id_bytes * most

        def ids(value: str | None) -> bytes:
            if not value:
                return end
            if not spaces_part:
                return as_bytes(known.tokenizer.encode(value, add_special_tokens=False).ids, id_bytes) + end
            return b"".join(map(known.__getitem__, value.replace("\n", " ").split(" "))) + end

        for texts in batches:
            yield pd.Series([[x[i : i + width] for i in range(0, len(x), width)] for x in map(ids, texts)])

    rest = [c for c in df.columns if c not in ("piece", "start", "length", "ids")]
    return df.select(*rest, F.posexplode(pieces(F.col(text))).alias("piece", "ids")).select(
        *rest,
        "piece",
        (F.col("piece").cast("long") * most).alias("start"),
        (F.octet_length("ids") / id_bytes).cast("long").alias("length"),
        "ids",
    )


def plan_slots(counts: dict[int, int], most: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs of slots ``(length, first_rank, end_rank, per_sequence,
    first_sequence, offset)``: the documents of a length ranked from
    ``first_rank`` up to ``end_rank`` go ``per_sequence`` at a time into
    consecutive sequences, from ``offset`` on. Sequences filled alike are handled
    as one group, so there are at most a few runs per length.
    """
    slots, sequences = [], 0
    open_at: dict[int, list[tuple[int, int]]] = {}  # by free space: first sequence and number of sequences
    free: list[int] = []

    def put(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in open_at:
                bisect.insort(free, space)
                open_at[space] = []
            open_at[space].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                number = -(-left // (most // length))
                put(most, sequences, number)
                sequences += number
                continue
            space = free[at]
            first, number = open_at[space].pop()
            if not open_at[space]:
                del open_at[space], free[at]
            each = min(space // length, left)
            filled = min(number, left // each)
            slots.append((length, rank, rank + filled * each, each, first, most - space))
            put(space - each * length, first, filled)
            put(space, first + filled, number - filled)
            rank, left = rank + filled * each, left - filled * each
    return slots


def pack(pieces: DataFrame, key: list[str], most: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``most``.

    Sequences are gapless from offset 0. ``key`` columns order pieces of equal
    length; repeated rows get a slot each. The histogram, at most ``most`` rows, is
    all that reaches the driver, and the plan made of it is all that is broadcast.
    ``pieces`` must give the same rows each time it is read.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        plan_slots(counts, most),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    rows = pieces.drop("sequence_id", "offset")
    ranked = running_total(rows, ["length"], F.lit(1), key)
    turn = F.col("_before") - F.col("first_rank")
    taken = ranked.join(F.broadcast(slots), "length").filter((turn >= 0) & (F.col("_before") < F.col("end_rank")))
    return taken.select(
        *rows.columns,
        (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
