"""Column expressions on text: names, tokens, hashed buckets, quality scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped before hashing text into term buckets.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "by", "for", "in", "is", "it",
    "of", "on", "that", "the", "this", "to", "was", "with",
]

# Number of hashed term buckets of the default text vectors (2^20).
NUM_BUCKETS = 1048576

# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# White space removed from both ends of a clause line: space, tab, CR, no-break space.
LINE_TRIM_PATTERN = "^[ \\t\\r\\u00A0]+|[ \\t\\r\\u00A0]+$"

# Characters that count as clean text in the confidence score: Unicode letters
# and digits, the space, and the ASCII punctuation !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
CLEAN_CHAR_CLASS = "[\\p{L}\\p{Nd} !\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"


def document_name(path: Column) -> Column:
    """Text after the last '/': '' for a path ending in '/', the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def token_bucket(token: Column) -> Column:
    """Bucket of a token: first 8 hex digits of its UTF-8 MD5, as an integer, modulo 2^20."""
    head = F.conv(F.substring(F.md5(F.encode(token, "UTF-8")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(NUM_BUCKETS)).cast("int")


def clean_char_share_score(text: Column) -> Column:
    """floor(128 * share of clean characters) / 128; null for empty or null text."""
    total = F.length(text)
    dirty = F.length(F.regexp_replace(text, CLEAN_CHAR_CLASS, ""))
    clean = total - dirty
    return F.when(total > 0, F.floor(clean * F.lit(128) / total) / F.lit(128.0)).cast("double")


def contains_ci(text: Column, needle: str) -> Column:
    """Case-insensitive substring test (Unicode lower case of both sides)."""
    return F.contains(F.lower(text), F.lower(F.lit(needle)))


def none_text(value: Column) -> Column:
    """A value rendered as text the way Python prints it, with 'None' for null."""
    return F.coalesce(value.cast("string"), F.lit("None"))
