"""Grouping the spelling variants of a corpus's words.

Words that are one letter apart are found by composing automata: the minimal acceptor of the
vocabulary, a transducer that inserts, deletes or replaces one letter, and the acceptor again. Two
such words share their first half up to the edit or their last half after it, so the composition is split into
parts, each starting in the state that a shared half leads to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausewise.llm.arrays import blocks
from clausewise.llm.automaton import Automaton, build, step
from clausewise.sources.tables import materialize

#: Basic and accented Latin letters; the latter in one byte each, as in Latin-1.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
BLOCK, COUNTED_WORDS = 1 << 21, 500_000


def _counted(least_letters: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()

        def long_enough() -> pd.DataFrame:
            return pd.DataFrame([x for x in seen.items() if len(x[0]) >= least_letters], columns=["word", "n"])

        for batch in batches:
            for _, texts in blocks([t or "" for t in batch["text"]], BLOCK):
                # bytes have only the letters A-Z lowered
                lowered = "\n".join(texts).encode().lower().decode()
                seen.update(WORD.findall(lowered))
                if len(seen) > COUNTED_WORDS:
                    yield long_enough()
                    seen.clear()
        yield long_enough()

    return count


def vocabulary(df: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` for every word of the texts that is long and frequent enough.

    Words are runs of basic and accented Latin letters, with A-Z lowered. Null texts have none.
    """
    parts = df.select(F.col(text).alias("text")).mapInPandas(_counted(least_letters), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner and the turn of each item, where owner ``i`` has ``counts[i]`` items."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def one_edit_pairs(words: list[bytes], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of ``words`` that one inserted or replaced byte after the first ``shared`` bytes makes equal.

    ``words`` are sorted and distinct. The composed machine is run breadth first. Before the
    edit both acceptors are in one state; after it they advance on equal letters only.
    """
    machine = build(words)
    first_arc = np.searchsorted(machine.arcs, np.arange(len(machine.final) + 1) * 256)
    numbers = np.diff(first_arc)
    state, place = np.array([machine.start]), np.zeros(1, np.int64)
    ahead, behind = np.zeros((2, 0), np.int64), np.zeros((2, 0), np.int64)  # states and places of both sides
    found, depth = [], 0
    while len(state) or ahead.shape[1]:
        ahead, behind = _advance(machine, first_arc, numbers, ahead, behind)
        owner, turn = _spread(numbers[state])
        arc = first_arc[state[owner]] + turn
        reached = np.stack([machine.targets[arc], place[owner] + machine.skipped[arc]])
        if depth >= shared:
            later, other = _spread(numbers[state[owner]] - turn - 1)
            replaced = reached[:, later], reached[:, later + other + 1]
            inserted = reached, np.stack([state[owner], place[owner]])
            ahead = np.concatenate([ahead, replaced[0], inserted[0]], axis=1)
            behind = np.concatenate([behind, replaced[1], inserted[1]], axis=1)
        both = machine.final[ahead[0]] & machine.final[behind[0]]
        found.append(np.stack([ahead[1, both], behind[1, both]]))
        state, place = reached
        depth += 1
    low, high = np.sort(np.concatenate(found, axis=1), axis=0)
    return np.divmod(np.unique(low * len(words) + high), len(words))


def _advance(
    machine: Automaton, first_arc: np.ndarray, numbers: np.ndarray, ahead: np.ndarray, behind: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Both sides one letter further, wherever both have an arc with that letter."""
    owner, turn = _spread(numbers[ahead[0]])
    arc = first_arc[ahead[0, owner]] + turn
    other, same = step(machine, behind[0, owner], machine.arcs[arc] % 256)
    owner, arc, other = owner[same], arc[same], other[same]
    return (
        np.stack([machine.targets[arc], ahead[1, owner] + machine.skipped[arc]]),
        np.stack([machine.targets[other], behind[1, owner] + machine.skipped[other]]),
    )


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows in tables that hold all words of each shared half that they have."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch.iloc[-1]
        started = int(((batch["part"] == last["part"]) & (batch["half"] == last["half"])).argmax())
        if started or (held and tuple(held[-1].iloc[-1][["part", "half"]]) != (last["part"], last["half"])):
            yield pd.concat([*held, batch[:started]])
            held = []
        held.append(batch[started:])
    if held:
        yield pd.concat(held)


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for table in _parts(b for b in batches if len(b)):
        for part, rows in table.groupby("part", sort=False):
            shorter, backward = divmod(int(part), 2)
            half = shorter // 2
            words, numbers = rows["spelled"].tolist(), rows["n"].to_numpy()
            pairs = []
            for i, j in np.stack(one_edit_pairs(words, shorter - half if backward else half), axis=1).tolist():
                one, other = words[i], words[j]
                # each pair counts in one part only: that of its shorter word and, if it shares both halves, the first
                if min(len(one), len(other)) == shorter and not (backward and one[-half:] == other[-half:]):
                    pairs += [(one, i, j), (other, j, i)]
            if pairs:
                order = -1 if backward else 1
                one, other = np.array([p[1] for p in pairs]), np.array([p[2] for p in pairs])
                yield pd.DataFrame({
                    "word": [words[i][::order].decode("latin-1") for i in one],
                    "near": [words[i][::order].decode("latin-1") for i in other],
                    "near_n": numbers[other],
                })


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of words that are exactly one letter apart.

    ``words`` has distinct words of at least two letters with their numbers ``n``. A word meets those words
    only with which it shares a half, so even the parts of common beginnings and endings stay small.
    """

    def side(shorter: Column, backward: bool) -> Column:
        spelled = F.reverse("word") if backward else F.col("word")
        shared = shorter - F.floor(shorter / 2) if backward else F.floor(shorter / 2)
        return F.struct(
            (shorter * 2 + int(backward)).cast("int").alias("part"),
            F.encode(F.substring(spelled, F.lit(1), shared.cast("int")), "ISO-8859-1").alias("half"),
            F.encode(spelled, "ISO-8859-1").alias("spelled"),
        )

    length = F.length("word")
    sides = F.array(*(side(shorter, backward) for shorter in (length, length - 1) for backward in (False, True)))
    rows = words.select("n", F.explode(sides).alias("side")).select("side.*", "n")
    rows = rows.repartition("part", "half").sortWithinPartitions("part", "spelled")
    return rows.mapInPandas(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that follow from it; the way to go is halved in every step."""
    ways = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while ways.filter("moved").limit(1).count():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        ways = materialize(ways, "roots")
    return ways.select("word", "root")


def variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Each word of ``words`` with the more usual spelling it may stand for.

    ``words`` is as given by ``vocabulary``. The ``form`` of a word is the most frequent of the ``n_near`` words
    one letter apart (of equals the first in code-point order), if it comes at least ``dominance`` times as often as the
    word; else null. ``form_n`` is its number. ``root`` is the last word that the forms lead to, or the word itself.
    """
    words = materialize(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    found = materialize(found, "forms")
    roots = _roots(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
