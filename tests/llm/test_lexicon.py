"""The word automaton and token ids by the lexicon, against plain sets and the tokenizer itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clausewise.llm import automaton, lexicon

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = st.text("abé", max_size=6).map(str.encode)


@settings(max_examples=60, deadline=None)
@given(st.sets(WORD), st.lists(WORD))
def test_automaton_places_its_words_only(words, others):
    held = sorted(words)
    built = automaton.build(held)
    expected = [held.index(w) if w in words else -1 for w in held + others]
    assert automaton.places(built, held + others).tolist() == expected


def test_words_share_their_suffixes():
    built = automaton.build(sorted(a + b"ization" for a in (b"real", b"local", b"final")))
    assert len(built.final) < 8 + len("reallocalfinal")


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: frequent and rare words, odd spaces and marks, special tokens in the text, nulls, a long text, repeats."""
    rows = [
        (1, "The lessee shall pay. The lessee shall not pay!"),
        (2, "it's 2024,  the\ttab\nline\r\nend "),
        (3, "café Café ΑΣ İI \x00 \x1c﻿a　b\u0085c"),
        (4, "a <|endoftext|> b<|startoftext|>"),
        (5, ""),
        (6, None),
        (7, "shall " * 30_000 + "x" * 5_000),
        (8, "The lessee"),
        (8, "The lessee"),
        (None, "unseenwordhere"),
    ]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, ids string").repartition(3).cache()


@pytest.mark.parametrize("most", [0, 6, 1000])
def test_ids_and_decoded_text_are_the_tokenizers(texts, most):
    frequent = lexicon.compile_lexicon(lexicon.frequent_words(texts, most=most), TOKENIZER)
    found = lexicon.decode(lexicon.encode(texts, TOKENIZER, frequent), TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    assert len(found) == texts.count()
    for row in found:
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_a_table_without_rows_has_no_ids(texts):
    none = texts.filter("false")
    frequent = lexicon.compile_lexicon(lexicon.frequent_words(none), TOKENIZER)
    assert lexicon.encode(none, TOKENIZER, frequent).collect() == []


def test_frequent_words_are_counted_over_all_texts(texts):
    found = {r.word for r in lexicon.frequent_words(texts).collect()}
    assert {"shall", "The", "lessee"} <= found
    assert "unseenwordhere" not in found
