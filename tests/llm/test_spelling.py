"""Words one letter apart and their usual forms, against a comparison of all pairs."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clausewise.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=80, deadline=None)
@given(st.sets(st.text("abé", min_size=2, max_size=7), max_size=40))
def test_composition_accepts_the_pairs_one_edit_apart(words):
    held = sorted(w.encode("latin-1") for w in words)
    one, other = spelling.one_edit_pairs(held, 0)
    found = {(held[i], held[j]) for i, j in zip(one.tolist(), other.tolist(), strict=True)}
    assert found == {(a, b) for a in held for b in held if a < b and one_apart(a.decode("latin-1"), b.decode("latin-1"))}


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        usual = min(others, key=lambda x: (-counts[x], x), default=None)
        if usual and counts[usual] >= 2 * counts[word]:
            form[word] = usual

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_of_made_up_texts(spark):
    """Misspelt words made up for the test; one family of long words shares its beginning, one its end."""
    numbers = Counter({"termination": 40, "terminaton": 6, "terminatons": 3, "Terminàtion": 5, "lease": 9, "leese": 9, "least": 4, "lea": 50, "seldom": 2})
    numbers |= {"agreement" * 40 + x: n for x, n in (("", 8), ("s", 4), ("d", 3))}
    numbers |= {"abcdefgh"[i] + "greement": 3 + i for i in range(8)}
    texts = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(numbers.items())]
    texts += [(None, None), (100, ""), (100, "TERMINATION, termination-termination\nÉTÉ ÷÷÷÷÷")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, word string").repartition(5)
    counts = {w.lower(): n for w, n in numbers.items() if len(w) >= 5 and n >= 3}
    counts["termination"] += 3
    found = spelling.variants(spelling.vocabulary(docs))
    assert {tuple(r) for r in found.collect()} == expected(counts)
    assert found.count() == len(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.variants(spelling.vocabulary(docs)).collect() == []
