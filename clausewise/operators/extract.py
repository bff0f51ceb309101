"""Extraction: contract file bytes to clause elements with types, fields and confidence.

Steps, each a column expression over one document row, so a document is
decoded, split, labelled and scored inside one task with no shuffle:

1. ``decode``: UTF-8 text (one leading BOM dropped, CRLF to LF) split into
   pages at form feeds. PDF bytes need a supplied decoder; without one, and
   for bytes that are not valid UTF-8, the file gets an error instead.
2. ``split``: one clause per non-blank line, numbered across the document.
3. ``classify``: ordered text rules, first match wins.
4. ``fields``: parties, governing law and contract type, each from the
   earliest clause where its pattern matches.
5. ``confidence``: share of clean characters, a flag for garbled text.

Decoders, classifiers and field extractors can be supplied to replace the
defaults; they run in ``mapInPandas`` over whole documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausewise.functions.text import LINE_TRIM_PATTERN, clean_char_share_score, contains_ci, document_name

PDF_MAGIC_HEX = "255044462D"  # the bytes '%PDF-'

# Error codes of files that cannot be decoded.
PDF_NEEDS_DECODER = "pdf_needs_decoder"
PDF_WITHOUT_PAGES = "pdf_without_pages"
INVALID_UTF8 = "invalid_utf8"

# Phrases that introduce the two parties of a contract, in order of preference.
PARTY_PHRASES = ["by and between ", "is made by "]

# Ordered clause-type rules: (type, phrases); the first rule with a phrase in the text wins.
CLAUSE_RULES = [
    ("parties", ["by and between ", "is made by "]),
    ("indemnification", ["indemnif"]),
    ("termination", ["terminat"]),
    ("governing_law", ["governed by", "governing law"]),
]

LAW_PATTERN = r"(?is)laws of the State of ([^,.]*)"
PARTY_SPLIT_PATTERN = r"(?is)^(.*) and (.*)$"
TYPE_PATTERN = r"(?is)^This ((?:\S+\s+){0,5}?Agreement)(?:\s|$)"
TRIM_PATTERN = r"^\s+|\s+$"

FIELD_NAMES = ["governing_law", "party_1_name", "party_2_name", "contract_type"]


# Largest key table (one row per path) broadcast to the file rows.
MAX_BROADCAST_KEYS = 5_000_000


def checked_broadcast(keys: DataFrame) -> DataFrame:
    """``keys``, broadcast if their number allows it."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def first_versions(files: DataFrame) -> DataFrame:
    """The files an incremental ingest keeps: the earliest version of each path.

    A later rewrite of a path is never read again; empty files and names
    starting with '_' or '.' give no row. Only the (path, time, length) keys
    are shuffled to find rewritten paths; file contents stay in place, and the
    few rewritten paths are broadcast back when their count allows.
    """
    keys = files.select("path", "modification_time", "length")
    per_path = keys.groupBy("path").agg(
        F.count(F.lit(1)).alias("_versions"), F.min(F.struct("modification_time", "length")).alias("_first")
    )
    rewritten = per_path.where(F.col("_versions") > 1).select(
        F.col("path").alias("_rw_path"), F.col("_first.modification_time").alias("_rw_time"), F.col("_first.length").alias("_rw_len")
    )
    joined = files.join(checked_broadcast(rewritten), files["path"] == F.col("_rw_path"), "left")
    columns = ["path", "modification_time", "length", "content"]
    single = joined.where(F.col("_rw_path").isNull()).select(*columns)
    # Only rewritten paths can hold several rows; exact copies among them collapse to one.
    first_of_rewritten = joined.where(
        (F.col("modification_time") == F.col("_rw_time")) & (F.col("length") == F.col("_rw_len"))
    ).select(*columns).dropDuplicates(["path"])
    earliest = single.unionByName(first_of_rewritten)
    name = document_name(F.col("path"))
    return earliest.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))


def decode(files: DataFrame) -> DataFrame:
    """(path, pages array<string>, error): decoded pages of each file, or why it failed."""
    content = F.col("content")
    is_pdf = F.hex(F.substring(content, 1, 5)) == F.lit(PDF_MAGIC_HEX)
    text = content.cast("string")
    valid = F.is_valid_utf8(text)
    cleaned = F.replace(F.regexp_replace(text, "^\\x{FEFF}", ""), F.lit("\r\n"), F.lit("\n"))
    error = F.when(is_pdf, F.lit(PDF_NEEDS_DECODER)).when(~valid, F.lit(INVALID_UTF8))
    pages = F.when(error.isNull(), F.split(cleaned, "\\f", -1))
    return files.select("path", pages.alias("pages"), error.alias("error"))


def decode_with(files: DataFrame, decoder: Callable[[str, bytes], list[str]]) -> DataFrame:
    """Like ``decode`` but PDF bytes go to ``decoder(path, content) -> pages``.

    Runs in ``mapInPandas``; a decoder failure becomes the file's error.
    """
    native = decode(files)
    pdfs = files.where(F.hex(F.substring("content", 1, 5)) == F.lit(PDF_MAGIC_HEX)).select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages, errors = [], []
            for path, blob in zip(batch["path"], batch["content"]):
                try:
                    pages.append([str(p) for p in decoder(path, bytes(blob))])
                    errors.append(None)
                except Exception as exc:
                    pages.append(None)
                    errors.append(f"decoder_error: {exc}")
            yield pd.DataFrame({"path": batch["path"], "pages": pages, "error": errors})

    decoded = pdfs.mapInPandas(run, "path string, pages array<string>, error string")
    return native.where(F.col("error").isNull() | (F.col("error") != PDF_NEEDS_DECODER)).unionByName(decoded)


def decode_with_pages(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Like ``decode`` but PDF files have the pages that an outside decoder stored by the hash of their bytes.

    ``pages`` has ``file_sha256``, ``page_id`` from 1 and ``page_text``. A null page is an
    empty one; a PDF without stored pages gets an error. Only hashes of the
    files are shuffled, not their contents.
    """
    native = decode(files)
    is_pdf = F.hex(F.substring("content", 1, 5)) == F.lit(PDF_MAGIC_HEX)
    keys = files.where(is_pdf).select("path", F.sha2("content", 256).alias("file_sha256"))
    page = F.struct("page_id", F.coalesce("page_text", F.lit("")).alias("text"))
    stored = pages.join(keys.select("file_sha256").distinct(), "file_sha256", "left_semi")
    stored = stored.groupBy("file_sha256").agg(F.array_sort(F.collect_list(page)).alias("stored"))
    text = F.transform("stored", lambda p: p["text"])
    error = F.when(F.col("stored").isNull(), F.lit(PDF_WITHOUT_PAGES))
    read = keys.join(stored, "file_sha256", "left").select("path", text.alias("pages"), error.alias("error"))
    return native.where(F.col("error").isNull() | (F.col("error") != PDF_NEEDS_DECODER)).unionByName(read)


def page_rows(decoded: DataFrame) -> DataFrame:
    """(path, page_id, page_text, error): one row per page, or one error row per failed file."""
    ok = decoded.where(F.col("error").isNull()).select(
        "path", F.posexplode("pages").alias("pos", "page_text"), "error"
    ).select("path", (F.col("pos") + 1).cast("int").alias("page_id"), "page_text", "error")
    failed = decoded.where(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("page_id"), F.lit(None).cast("string").alias("page_text"), "error"
    )
    return ok.unionByName(failed)


def clause_array(pages: Column) -> Column:
    """array<struct<page_id, content_text>>: non-blank trimmed lines in page then line order."""
    nested = F.transform(
        pages,
        lambda page, i: F.transform(
            F.split(page, "\n", -1),
            lambda line: F.struct((i + 1).cast("int").alias("page_id"), F.regexp_replace(line, LINE_TRIM_PATTERN, "").alias("content_text")),
        ),
    )
    return F.filter(F.flatten(nested), lambda c: F.length(c["content_text"]) > 0)


def split_clauses(decoded: DataFrame) -> DataFrame:
    """(path, page_id, element_idx, content_text) for the decoded files."""
    docs = decoded.where(F.col("error").isNull()).select("path", clause_array(F.col("pages")).alias("clauses"))
    return docs.select("path", F.posexplode("clauses").alias("element_idx", "c")).select(
        "path", F.col("c.page_id").alias("page_id"), F.col("element_idx").cast("int"), F.col("c.content_text").alias("content_text")
    )


def clause_type(element_idx: Column, text: Column) -> Column:
    """'title' for the first clause, then the first matching rule, else 'text'."""
    expr = F.when(element_idx == 0, F.lit("title"))
    for label, phrases in CLAUSE_RULES:
        cond = F.lit(False)
        for phrase in phrases:
            cond = cond | contains_ci(text, phrase)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("text"))


def _trim(value: Column) -> Column:
    return F.regexp_replace(value, TRIM_PATTERN, "")


def _first_text(clauses: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.try_element_at(F.filter(clauses, lambda c: predicate(c["content_text"])), F.lit(1))["content_text"]


def _has_party_phrase(text: Column) -> Column:
    cond = F.lit(False)
    for phrase in PARTY_PHRASES:
        cond = cond | contains_ci(text, phrase)
    return cond


def _after_phrase(text: Column, phrase: str) -> Column:
    pattern = "(?is)" + phrase + "(.*)$"
    return F.when(contains_ci(text, phrase), F.regexp_extract(text, pattern, 1))


def document_fields(clauses: Column) -> Column:
    """struct of the four fields, each from the earliest clause matching its pattern."""
    law_text = _first_text(clauses, lambda t: t.rlike(LAW_PATTERN))
    law = _trim(F.regexp_extract(law_text, LAW_PATTERN, 1))

    party_text = _first_text(clauses, _has_party_phrase)
    rest = F.coalesce(*[_after_phrase(party_text, p) for p in PARTY_PHRASES])
    rest = F.regexp_replace(rest, r"\.\z", "")
    has_and = rest.rlike(PARTY_SPLIT_PATTERN)
    party_1 = F.when(has_and, _trim(F.regexp_extract(rest, PARTY_SPLIT_PATTERN, 1))).otherwise(_trim(rest))
    party_2 = F.when(has_and, _trim(F.regexp_extract(rest, PARTY_SPLIT_PATTERN, 2)))

    type_text = _first_text(clauses, lambda t: t.rlike(TYPE_PATTERN))
    ctype = F.regexp_extract(type_text, TYPE_PATTERN, 1)
    return F.struct(
        F.when(law_text.isNotNull(), law).alias("governing_law"),
        party_1.alias("party_1_name"),
        party_2.alias("party_2_name"),
        F.when(type_text.isNotNull(), ctype).alias("contract_type"),
    )


def extract_fields(decoded: DataFrame, extractor: Callable[[Column], Column] = document_fields) -> DataFrame:
    """(path, governing_law, party_1_name, party_2_name, contract_type) per decoded file that has clauses."""
    docs = decoded.where(F.col("error").isNull()).select("path", clause_array(F.col("pages")).alias("clauses"))
    return docs.where(F.size("clauses") > 0).select("path", extractor(F.col("clauses")).alias("f")).select("path", *[F.col(f"f.{n}").alias(n) for n in FIELD_NAMES])


def score_confidence(clauses: DataFrame) -> DataFrame:
    return clauses.select("path", "element_idx", clean_char_share_score(F.col("content_text")).alias("confidence_score"))


def classify_clauses(clauses: DataFrame) -> DataFrame:
    return clauses.select("path", "element_idx", clause_type(F.col("element_idx"), F.col("content_text")).alias("element_type"))


def extract_elements(
    decoded: DataFrame,
    classifier: Callable[[Column, Column], Column] = clause_type,
    extractor: Callable[[Column], Column] = document_fields,
) -> DataFrame:
    """The elements table of the decoded files, one row per clause.

    ``element_id`` depends on the path and the position alone, so it stays the
    same whatever other files there are: positions count up from a 64-bit hash of the
    path, which also keeps them apart within documents of any length.
    ``repeated_ids`` finds documents whose ids meet. ``classifier`` gives the type
    of a clause from its position and text, ``extractor`` the struct of a
    document's fields from its clauses; pandas UDFs serve as well as expressions.
    """
    docs = decoded.where(F.col("error").isNull()).select("path", clause_array(F.col("pages")).alias("clauses"))
    docs = docs.select("path", "clauses", extractor(F.col("clauses")).alias("extracted_fields"))
    rows = docs.select("path", "extracted_fields", F.posexplode("clauses").alias("element_idx", "c"))
    # hashes lie in half of the range, so that counting up never overflows
    first_id = F.shiftright(F.xxhash64("path"), 1)
    return rows.select(
        (first_id + F.col("element_idx")).alias("element_id"),
        "path",
        F.col("element_idx").cast("int"),
        F.col("c.page_id").alias("page_id"),
        classifier(F.col("element_idx"), F.col("c.content_text")).alias("element_type"),
        F.col("c.content_text").alias("content_text"),
        clean_char_share_score(F.col("c.content_text")).alias("confidence_score"),
        "extracted_fields",
    )


def repeated_ids(elements: DataFrame) -> DataFrame:
    """Element ids that more than one row carries."""
    return elements.groupBy("element_id").count().where(F.col("count") > 1).select("element_id")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", "error")
