"""Numpy helpers shared by the operators that hash text inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    out = np.full(count, np.uint64(base % 2**64), dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; a lone surrogate counts as itself."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def blocks(texts: list[str], most_chars: int) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in blocks of about ``most_chars`` characters, with the place of the first."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most_chars:
            yield start, texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, texts[start:]
