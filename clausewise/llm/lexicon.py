"""Encoding and decoding text with a tokenizer, through an automaton of frequent words.

The words that come most often in a corpus are compiled, with their token ids, into a
minimal acyclic transducer. It is written once to shared storage and memory-mapped by all
tasks of a machine. Only words outside it go through the tokenizer's own merges, so the ids are
always those that the tokenizer gives to the whole text.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clausewise.llm.arrays import blocks
from clausewise.llm.automaton import Automaton, build, places
from clausewise.session import work_dir
from clausewise.sources.tables import materialize
from clausewise.streaming.sinks import _fs_path

BLOCK = 1 << 21
#: Words kept in memory by one Python worker, and while counting.
CACHED_WORDS, COUNTED_WORDS = 300_000, 1_000_000
#: Longer words are left to the tokenizer; they are rare.
LONGEST = 24


class Lexicon(NamedTuple):
    """Where the transducer's file is, and the lengths of the arrays in it."""

    file: str
    lengths: tuple[int, ...]
    start: int


def split_words(text: str) -> list[str]:
    """The parts between spaces and line breaks, none of which a token can cross."""
    return text.replace("\n", " ").split(" ")


def load_tokenizer(description: str) -> Tokenizer:
    """A tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def merge_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The token ids of every word, by the tokenizer's merges, as little-endian 32-bit integers."""
    encoded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    owner = np.array(encoded.word_ids, dtype=np.int64)
    return _slices(np.array(encoded.ids, dtype="<u4").tobytes(), np.searchsorted(owner, np.arange(len(words) + 1)))


def _slices(data: bytes | memoryview, ends: np.ndarray) -> list[bytes]:
    """The parts of ``data`` between consecutive ``ends``, which count 32-bit integers."""
    ends = (4 * ends).tolist()
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def _counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Words with their numbers; those that a million others part from their next copy are left out as rare."""
    seen: Counter[str] = Counter()

    def often() -> pd.DataFrame:
        kept = [(w, n) for w, n in seen.items() if n > 1 and 0 < len(w) <= LONGEST and "\0" not in w]
        return pd.DataFrame(kept, columns=["word", "n"])

    for batch in batches:
        for _, texts in blocks([t or "" for t in batch["text"]], BLOCK):
            seen.update(split_words("\n".join(texts)))
            if len(seen) > COUNTED_WORDS:
                yield often()
                seen.clear()
    yield often()


def frequent_words(df: DataFrame, text: str = "text", most: int = 1 << 19) -> DataFrame:
    """The ``word`` column of at most ``most`` words that come most often in the texts of ``df``.

    All texts are counted. Words of one frequency, within a tenth, are taken together or not at all.
    """
    parts = df.select(F.col(text).alias("text")).mapInPandas(_counted, "word string, n long")
    counts = materialize(parts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    level = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().sort(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return counts.filter(F.lit(False) if least is None else level >= least).select("word")


def compile_lexicon(words: DataFrame, tokenizer_file: str) -> Lexicon:
    """Compile the ``word`` column of ``words`` into a transducer that all executors can map.

    The words pass through the driver, so their number must be bounded, as that of ``frequent_words`` is.
    """
    spark = words.sparkSession
    description = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.pandas_udf("binary")
    def ids(series: pd.Series) -> pd.Series:
        return pd.Series(merge_words(load_tokenizer(description), series.tolist()), dtype="object")

    table = words.filter(F.octet_length("word") <= LONGEST).select(F.encode("word", "UTF-8").alias("word"), ids("word").alias("ids"))
    table = table.toArrow().sort_by("word")
    automaton, held = build(table["word"].to_pylist()), table["ids"].to_pylist()
    ends = np.cumsum([0, *(len(x) // 4 for x in held)])
    arrays = [*automaton[:4], ends, np.frombuffer(b"".join(held), "<i4")]
    file = f"{work_dir(spark, 'lexicon')}/lexicon-{np.random.default_rng().integers(2**62)}.bin"
    system, path = _fs_path(spark, file)
    out = system.create(path, True)
    out.write(bytearray(np.concatenate(arrays).astype("<i4").tobytes()))
    out.close()
    spark.sparkContext.addFile(file)
    return Lexicon(file.rsplit("/", 1)[-1], tuple(map(len, arrays)), automaton.start)


class WordIds(dict):
    """Token ids of words as little-endian bytes, kept for words seen lately."""

    def __init__(self, description: str, lexicon: Lexicon) -> None:
        super().__init__()
        self.tokenizer = load_tokenizer(description)
        mapped = np.memmap(SparkFiles.get(lexicon.file), "<i4", "r")
        *automaton, self.ends, ids = np.split(mapped, np.cumsum(lexicon.lengths)[:-1])
        self.frequent, self.ids = Automaton(*automaton, lexicon.start), memoryview(ids).cast("B")

    def learn(self, words: list[str]) -> None:
        """Look up the words that are not known yet in the transducer, and merge those it lacks."""
        new = list(set(words).difference(self))
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(set(words))
        found = places(self.frequent, [w.encode() for w in new])
        held = np.flatnonzero(found >= 0)
        firsts, ends = (4 * self.ends[found[held]]).tolist(), (4 * self.ends[found[held] + 1]).tolist()
        for i, first, end in zip(held.tolist(), firsts, ends, strict=True):
            self[new[i]] = bytes(self.ids[first:end])
        unseen = [new[i] for i in np.flatnonzero(found < 0).tolist()]
        self.update(zip(unseen, merge_words(self.tokenizer, unseen), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of every text."""
        for _, some in blocks(texts, BLOCK):
            split = [split_words(t) for t in some]
            self.learn([w for words in split for w in words])
            for words in split:
                yield b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_ids(description: str, lexicon: Lexicon) -> WordIds:
    """One lookup for each Python worker, so that its tasks share what it has seen."""
    return WordIds(description, lexicon)


def _pieces(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The batches in pieces small enough for Python objects of all their texts or ids."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode(df: DataFrame, tokenizer_file: str, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, the token ids of each text without special tokens added; a null text has none.

    The tokenizer must treat the words between spaces apart, as those do that drop white space. A column of
    ``df`` named ``ids`` is replaced.
    """
    description = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_ids(description.value, lexicon)
        for batch in _pieces(batches):
            found = list(known.encode([t or "" for t in batch.to_pylist()]))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return df.withColumn("ids", ids(F.col(text)))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text that the tokenizer gives for each row's token ids, special tokens included."""
    description = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(description.value)
        for batch in _pieces(batches):
            held, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            rows = (held[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False))
            yield pa.array((tokenizer.decode(row, skip_special_tokens=False) for row in rows), pa.string())

    return df.withColumn("decoded", texts(F.col(ids)))
