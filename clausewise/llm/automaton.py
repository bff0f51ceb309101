"""Minimal acyclic automata over sets of words, as flat arrays that can be memory-mapped."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clausewise.llm.arrays import GOLDEN, mix


class Automaton(NamedTuple):
    """States that accept the same endings are one state, so words share their suffixes as well as their prefixes.

    The ``skipped`` values on the path of a word add up to its place among the sorted words.
    """

    arcs: np.ndarray  # 256 * state + byte, ascending
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray  # by state
    start: int


def build(words: list[bytes]) -> Automaton:
    """The automaton of ``words``, which must be sorted, distinct and free of zero bytes."""
    if not words:
        none = np.zeros(0, np.int64)
        return Automaton(none, none, none, np.zeros(1, bool), 0)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    letters = np.array(words, dtype=f"S{max(width, 1)}").view(np.uint8).reshape(len(words), -1)
    shared = np.append(-1, (letters[1:] != letters[:-1]).argmax(axis=1))
    firsts, endings = [], []  # for every depth: the first word of each prefix, and a hash of what may follow
    below, after = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for depth in range(width, -1, -1):
        first = np.flatnonzero((shared < depth) & (lengths >= depth))
        sums = np.append(np.uint64(0), np.cumsum(after, dtype=np.uint64))
        cuts = np.searchsorted(below, np.append(first, len(words)))
        ends = (lengths[first] == depth).astype(np.uint64)
        ending = mix(sums[cuts[1:]] - sums[cuts[:-1]] + ends * GOLDEN)
        firsts.append(first)
        endings.append(ending)
        if depth:
            below, after = first, mix(ending + letters[first, depth - 1] * GOLDEN)
    firsts, endings = firsts[::-1], endings[::-1]
    _, chosen, state = np.unique(np.concatenate(endings), return_index=True, return_inverse=True)
    depths = np.repeat(np.arange(width + 1), [len(f) for f in firsts])
    first = np.concatenate(firsts)
    offsets = np.cumsum([0, *(len(f) for f in firsts)])
    parent = [offsets[d] + np.searchsorted(firsts[d], firsts[d + 1], side="right") - 1 for d in range(width)]
    parent = np.concatenate([np.zeros(1, np.int64), *parent])
    arc = np.flatnonzero((chosen[state[parent]] == parent) & (depths > 0))
    keys = state[parent[arc]] * 256 + letters[first[arc], depths[arc] - 1]
    order = np.argsort(keys)
    arc = arc[order]
    final = lengths[first[chosen]] == depths[chosen]
    return Automaton(keys[order], state[arc], first[arc] - first[parent[arc]], final, int(state[0]))


def step(automaton: Automaton, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs that ``letters`` take from ``states``, and which of the states have one."""
    keys = states * 256 + letters
    if not len(automaton.arcs):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    arcs = np.minimum(np.searchsorted(automaton.arcs, keys), len(automaton.arcs) - 1)
    return arcs, automaton.arcs[arcs] == keys


def places(automaton: Automaton, words: list[bytes]) -> np.ndarray:
    """The place of each word among the sorted words of the automaton, -1 for others."""
    out = np.full(len(words), -1, np.int64)
    if not words:
        return out
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(words), np.uint8)
    active, state = np.arange(len(words)), np.full(len(words), automaton.start)
    place, at = np.zeros(len(words), np.int64), 0
    while len(active):
        done = lengths[active] == at
        ended = active[done]
        out[ended] = np.where(automaton.final[state[ended]], place[ended], -1)
        active = active[~done]
        if not len(active):
            break
        arcs, found = step(automaton, state[active], letters[starts[active] + at].astype(np.int64))
        active, arcs = active[found], arcs[found]
        state[active] = automaton.targets[arcs]
        place[active] += automaton.skipped[arcs]
        at += 1
    return out
