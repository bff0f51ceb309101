"""Whole licence texts are told by their digests."""

from __future__ import annotations

from pathlib import Path

import pytest

from clausewise.llm import licenses

#: Where many Linux systems keep the texts of common licences, by the names they have there.
INSTALLED = Path("/usr/share/common-licenses")
FILES = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0"}


def found(spark, texts: list[str]) -> list[str | None]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = licenses.find_licenses(df, licenses.known_licenses(spark)).collect()
    return [r.license for r in sorted(rows, key=lambda r: r.doc_id)]


def test_short_licences_with_and_without_titles(spark):
    names = list(licenses.TEXTS)
    texts = [f"Copyright (c) 2020 A. Nobody\n\n{licenses.TEXTS[k].replace(' ', '  ')}" for k in names]
    titled = [(k, f"{title}\n\nCopyright 2021 A. Nobody\n{licenses.TEXTS[k]}") for k, titles in licenses.TITLES.items() for title in titles]
    assert found(spark, texts + [t for _, t in titled]) == names + [k for k, _ in titled]


@pytest.mark.skipif(not INSTALLED.is_dir(), reason="the system has no licence texts")
def test_longer_licences(spark):
    texts = [(INSTALLED / name).read_text(encoding="utf-8") for name in FILES.values()]
    rewrapped = [t.replace("\n   ", "\n").upper() for t in texts]
    assert found(spark, texts + rewrapped) == [*FILES, *FILES]
    assert found(spark, [t + "\nOne more clause." for t in texts]) == [None] * len(texts)
