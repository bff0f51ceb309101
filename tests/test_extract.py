"""Extraction against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import string
import unicodedata

import pyarrow.parquet as pq
import pytest

from clausewise.operators import extract
from clausewise.schemas import CONTRACT_FILES

PUNCT = set(string.punctuation)


def first_versions(rows):
    best = {}
    for r in rows:
        p = r["path"]
        if p not in best or (r["modification_time"], r["length"]) < (best[p]["modification_time"], best[p]["length"]):
            best[p] = r
    out = []
    for r in best.values():
        name = r["path"].rsplit("/", 1)[-1]
        if r["length"] > 0 and not name.startswith("_") and not name.startswith("."):
            out.append(r)
    return out


def decode(content: bytes):
    if content[:5] == b"%PDF-":
        return None, "pdf_needs_decoder"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid_utf8"
    if text.startswith("\ufeff"):
        text = text[1:]
    return text.replace("\r\n", "\n").split("\f"), None


def lines(pages):
    out = []
    for i, page in enumerate(pages):
        for line in page.split("\n"):
            s = line.strip(" \t\r\u00a0")
            if s:
                out.append((i + 1, s))
    return out


def clause_type(idx, text):
    low = text.lower()
    if idx == 0:
        return "title"
    for label, phrases in [
        ("parties", ["by and between ", "is made by "]),
        ("indemnification", ["indemnif"]),
        ("termination", ["terminat"]),
        ("governing_law", ["governed by", "governing law"]),
    ]:
        if any(p in low for p in phrases):
            return label
    return "text"


def fields(texts):
    law = p1 = p2 = ctype = None
    for t in texts:
        m = re.search(r"laws of the State of ([^,.]*)", t, re.I | re.S)
        if m:
            law = m.group(1).strip()
            break
    for t in texts:
        low = t.lower()
        phrase = "by and between " if "by and between " in low else ("is made by " if "is made by " in low else None)
        if phrase:
            rest = t[low.index(phrase) + len(phrase):]
            if rest.endswith("."):
                rest = rest[:-1]
            m = re.match(r"(?is)^(.*) and (.*)$", rest)
            p1, p2 = (m.group(1).strip(), m.group(2).strip()) if m else (rest.strip(), None)
            break
    for t in texts:
        m = re.match(r"(?is)^This ((?:\S+\s+){0,5}?Agreement)(?:\s|$)", t)
        if m:
            ctype = m.group(1)
            break
    return law, p1, p2, ctype


def confidence(text):
    if not text:
        return None
    good = sum(1 for ch in text if unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd" or ch == " " or ch in PUNCT)
    return math.floor(128 * good / len(text)) / 128


def expected(rows):
    pages, clauses, docs = [], [], {}
    for r in first_versions(rows):
        got, err = decode(bytes(r["content"]))
        if err:
            pages.append((r["path"], None, None, err))
            continue
        pages += [(r["path"], i + 1, p, None) for i, p in enumerate(got)]
        ls = lines(got)
        clauses += [(r["path"], pg, i, t) for i, (pg, t) in enumerate(ls)]
        docs[r["path"]] = fields([t for _, t in ls])
    return pages, clauses, docs


def made_up_files():
    """Made-up files for the test: BOM, CRLF, bad bytes, PDF, empty, hidden, rewritten."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    text = "\ufeffLEASE AGREEMENT\r\nThis Lease Agreement is made by Alpha Co AND Beta Ltd.\r\n  \n\fGoverned by the laws of the State of  Ohio , USA.\nTermination on notice.\f"
    return [
        ("/in/a b.txt", t0, text.encode("utf-8")),
        ("/in/bad.txt", t0, b"caf\xe9 au lait"),
        ("/in/scan.pdf", t0, b"%PDF-1.7 binary"),
        ("/in/empty.txt", t0, b""),
        ("/in/_tmp_upload_x.txt", t0, b"hidden"),
        ("/in/re.txt", t0, b"old version\nThis Agreement is made by Old."),
        ("/in/re.txt", t0 + dt.timedelta(days=3), b"new version"),
    ]


def file_rows(spark, source):
    if source == "made_up":
        rows = [{"path": p, "modification_time": m, "length": len(c), "content": c} for p, m, c in made_up_files()]
        return rows, spark.createDataFrame([(r["path"], r["modification_time"], r["length"], r["content"]) for r in rows], CONTRACT_FILES)
    table = pq.read_table(os.path.join(source, "contract_files.parquet")).to_pylist()
    return table, spark.read.parquet(os.path.join(source, "contract_files.parquet"))


@pytest.mark.parametrize("which", ["made_up", "sf0.01", "odd"])
def test_extraction_matches_python(spark, data_root, which):
    source = which if which == "made_up" else os.path.join(data_root, which)
    rows, files = file_rows(spark, source)
    want_pages, want_clauses, want_docs = expected(rows)
    decoded = extract.decode(extract.first_versions(files)).cache()

    got_pages = sorted(extract.page_rows(decoded).collect(), key=lambda r: (r[0], r[1] or 0))
    assert [tuple(r) for r in got_pages] == sorted(want_pages, key=lambda r: (r[0], r[1] or 0))

    clauses = extract.split_clauses(decoded)
    got_clauses = sorted(tuple(r) for r in clauses.select("path", "page_id", "element_idx", "content_text").collect())
    assert got_clauses == sorted(want_clauses)

    types = {(r[0], r[1]): r[2] for r in extract.classify_clauses(clauses).collect()}
    assert types == {(p, i): clause_type(i, t) for p, _, i, t in want_clauses}

    scores = {(r[0], r[1]): r[2] for r in extract.score_confidence(clauses).collect()}
    assert scores == {(p, i): confidence(t) for p, _, i, t in want_clauses}

    got_docs = {r[0]: tuple(r[1:]) for r in extract.extract_fields(decoded).collect()}
    assert got_docs == want_docs

    els = extract.extract_elements(decoded)
    assert els.count() == len(want_clauses)
    assert els.select("element_id").distinct().count() == len(want_clauses)


def test_made_up_fields_read_as_expected(spark):
    rows, files = file_rows(spark, "made_up")
    docs = {r[0]: tuple(r[1:]) for r in extract.extract_fields(extract.decode(extract.first_versions(files))).collect()}
    assert docs["/in/a b.txt"] == ("Ohio", "Alpha Co", "Beta Ltd", "Lease Agreement")
    assert docs["/in/re.txt"] == (None, "Old", None, "Agreement")
