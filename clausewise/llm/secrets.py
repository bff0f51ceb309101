"""Finding secrets in text: known shapes, and strings too random to be words.

Everything is a Spark SQL expression over the text, so the scan needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shape:
    """A kind of secret: a pattern, and the group of it that must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


SHAPES = (
    Shape("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Shape("access", "AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", "[0-9a-f]{24,}", 0, 24),
)
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
RANDOM = "random"
WINDOW, PIECE = 20, 500
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy in bits a character of a window, by the characters the string is made of.
HEX_BITS, MIXED_BITS = 3.0, 3.8
#: The same for runs of letters and digits of fewer kinds, each with a pattern that keys have but joined words, slugs and paths lack.
RUN = f"[A-Za-z0-9]{{{WINDOW},}}"
CONSONANTS = "(?i)[b-df-hj-np-tv-xz]{6}"
RUNS = (
    ("^([a-z0-9]*[0-9][a-z0-9]*|[A-Z0-9]*[0-9][A-Z0-9]*)$", "([0-9]+[A-Za-z]+){2}", 3.6),
    ("^([a-z]+|[A-Z]+)$", CONSONANTS, 3.7),
    ("^[A-Za-z]+$", CONSONANTS, 3.9),
)
#: Strings of this form are no secrets: documentation keys, alphabets, and universally unique identifiers.
ALLOWED = r"(?i)example|0123456789|abcdefgh|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"


def _spans(text: Column, pattern: str, kind: str, place: int, keep: Callable[[Column], Column], group: int = 0) -> Column:
    """The matches whose ``group`` passes ``keep``, with their code point offsets.

    The text between matches and the matches themselves give the offsets.
    """
    found, parts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    each = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), parts.alias("part"))

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + F.char_length(one["before"])
        end = start + F.coalesce(F.char_length(one["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        wanted = one["match"].isNotNull() & keep(one["part"])
        spans = F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(each, none, add, lambda state: state["spans"])


def window_entropy(string: Column) -> Column:
    """The highest entropy, in bits a character, of any ``WINDOW`` characters in a row; 0 for shorter strings.

    Long strings are cut into pieces that overlap by all but one character of a window, so that the time grows with
    the length alone.
    """
    pieces = F.array(F.regexp_extract_all(string, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))

    def overlapping(parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.concat(F.right(F.coalesce(F.get(parts, i - 1), F.lit("")), F.lit(WINDOW - 1)), part))

    found = F.transform(pieces, lambda parts: F.array_max(F.transform(overlapping(parts), _piece_entropy)))
    return F.coalesce(F.get(found, F.lit(0)), F.lit(0.0))


def _piece_entropy(string: Column) -> Column:
    """``window_entropy`` of a short string.

    The window moves a character at a time and only the counts of the character
    that leaves and of the one that enters change.
    """

    def count(part: Column, character: Column) -> Column:
        return F.char_length(part) - F.char_length(F.replace(part, character, F.lit("")))

    def move(state: Column, i: Column) -> Column:
        before = F.substring(string, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        full = i > WINDOW
        gone = count(before, F.substring(before, F.lit(1), F.lit(1)))
        inside = F.when(full, F.substring(before, F.lit(2), F.lit(WINDOW))).otherwise(before)
        new = count(inside, F.substring(string, i, F.lit(1)))
        total = state["total"] - F.when(full, F.get(rises, gone - 1)).otherwise(0.0) + F.get(rises, new)
        least = F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    terms = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]
    rises = F.array(*(F.lit(b - a) for a, b in zip(terms, terms[1:], strict=False)))
    even = terms[WINDOW]
    start = F.struct(F.lit(0.0).alias("total"), F.lit(even).alias("least"))
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.char_length(string), F.lit(1))), start, move, lambda s: (even - s["least"]) / WINDOW
    )


def looks_random(string: Column, allowed: str = ALLOWED) -> Column:
    """Whether a string mixes its characters as randomly as a key does and is not on the allow-list.

    Strings of digits and letters of both cases are judged whole, others by their first long run of letters and digits.
    """
    is_hex = string.rlike("^([0-9a-f]+|[0-9A-F]+)$") & string.rlike("[0-9]") & string.rlike("[A-Fa-f]")
    mixed = string.rlike("[0-9]") & string.rlike("[a-z]") & string.rlike("[A-Z]")
    bits = F.when(is_hex, F.lit(HEX_BITS)).when(mixed, F.lit(MIXED_BITS))
    run, run_bits = F.regexp_extract(string, RUN, 0), F.lit(None).cast("double")
    for made_of, unlike_words, least in reversed(RUNS):
        run_bits = F.when(run.rlike(made_of), F.when(run.rlike(unlike_words), F.lit(least))).otherwise(run_bits)
    judged, least = F.when(bits.isNull(), run).otherwise(string), F.coalesce(bits, run_bits)
    return F.when(least.isNull() | string.rlike(allowed), False).otherwise(window_entropy(judged) >= least)


def find_secrets(df: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``known`` and ``random``: spans (``start``, ``place``, ``end``, ``kind``) in code points, end exclusive.

    ``known`` holds the matches of ``SHAPES`` whose group is long enough, leftmost first
    and apart from each other within a kind, ordered by start and kind. ``random`` holds other strings whose
    sliding-window entropy is that of a key, unless ``allowed`` matches them or they touch
    a known span. A null text has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    low = F.lower(whole)
    may_assign = F.lit(False)
    for word in WORDS:
        may_assign |= F.contains(low, F.lit(word))
    none = F.array().cast(SPANS)
    rows = df.drop("known", "random").withColumns({"_assign": may_assign, "_long": whole.rlike(CANDIDATE)})
    found = []
    for place, shape in enumerate(SHAPES):

        def long_enough(part: Column, least: int = shape.least) -> Column:
            return F.char_length(part) >= least

        spans = _spans(whole, shape.pattern, shape.kind, place, long_enough, shape.group)
        found.append(F.when(F.col("_assign" if shape.group else "_long"), spans).otherwise(none))
    rows = rows.withColumn("known", F.array_sort(F.concat(*found)))
    strange = _spans(whole, CANDIDATE, RANDOM, len(SHAPES), lambda match: looks_random(match, allowed))
    rows = rows.withColumn("random", F.when(F.col("_long"), strange).otherwise(none))
    apart = F.filter(
        "random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
    )
    return rows.withColumn("random", apart).drop("_assign", "_long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
