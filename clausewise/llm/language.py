"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed subwords (runs of one to
four characters inside a word, its edges included); a linear softmax over that
average gives the language. The model is trained with stochastic gradient
descent in numpy on a bounded sample of labelled texts, and its temperature and
rejection threshold are calibrated on sampled texts that training never saw.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausewise.llm.arrays import GOLDEN, code_points, mix

UNDETERMINED = "und"
SIZES = (1, 2, 3, 4)
BLOCK = 1 << 18


@functools.cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def subwords(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Hashed subwords of lower-cased code points: runs of letters, one edge of the word allowed at each end."""
    is_letter = letters()[codes]
    c = np.where(is_letter, codes, 32).astype(np.uint64)
    out = []
    h = np.zeros(len(c), dtype=np.uint64)
    inner = np.ones(len(c), dtype=bool)
    for n in SIZES:
        m = len(c) - n + 1
        if m <= 0:
            break
        h = h[:m] * GOLDEN + c[n - 1 :]
        if n == 1:
            keep = is_letter
        else:
            if n > 2:
                inner = inner[:m] & is_letter[n - 2 : n - 2 + m]
            keep = inner[:m] & (is_letter[:m] | is_letter[n - 1 :])
        out.append((mix(h[keep] + np.uint64(n)) % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


@dataclass
class LanguageModel:
    """A trained model. ``logits`` holds the softmax weights applied to every subword's embedding."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, text: str) -> np.ndarray | None:
        """Unscaled score of each language over the whole text; None if the text has no letter."""
        total, count = np.zeros(len(self.languages)), 0
        lower = text.lower()
        for start in range(0, len(lower), BLOCK):
            found = subwords(code_points(lower[start : start + BLOCK]), len(self.logits))
            if len(found):
                total += self.logits[found].sum(axis=0, dtype=np.float64)
                count += len(found)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its probability, and whether the model rejects the text."""
        scores = self.scores(text) if text and self.languages else None
        if scores is None:
            return UNDETERMINED, 0.0, True
        p = softmax(scores / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def training_sample(df: DataFrame, text: str, label: str, key: str, rows: int) -> DataFrame:
    """Labelled texts in the order of a hash of their key, so that reruns draw the same ``rows``.

    Every language gets up to an equal share first; what small languages leave
    unused goes to the others.
    """
    from pyspark.sql import Window

    labelled = df.filter(F.col(text).isNotNull() & F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    drawn = labelled.select(
        F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(F.col(key).cast("string")).alias("draw")
    )
    turn = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    first = drawn.select("label", "draw").withColumn("turn", turn).filter(F.col("turn") <= rows)
    chosen = first.orderBy("turn", "draw").limit(rows).select("label", "draw")
    return drawn.join(F.broadcast(chosen), ["label", "draw"], "left_semi").limit(rows)


def train(
    df: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 4000,
    buckets: int = 1 << 16,
    dimensions: int = 16,
    passes: int = 4,
    rate: float = 1.0,
    seed: int = 7,
) -> LanguageModel:
    """Train on at most ``sample_rows`` labelled rows, the one part of the input that reaches the driver.

    Rows without a text, a letter or a label teach nothing. One sampled text in
    five is kept for calibration. Without any labelled row the model knows no
    language and leaves every text undetermined.
    """
    rows = [(r["text"], r["label"]) for r in training_sample(df, text, label, key, sample_rows).sort("draw").collect()]
    languages = sorted({lang for _, lang in rows})
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(lang) for _, lang in rows])
    held = np.arange(len(rows)) % 5 == 4
    emb = rng.uniform(-1, 1, (buckets, dimensions)).astype(np.float32) / dimensions
    weights = np.zeros((len(languages), dimensions), np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = np.flatnonzero(~held)
    steps, done = passes * len(order), 0
    for _ in range(passes):
        rng.shuffle(order)
        for i in order:
            step, done = rate * (1 - done / steps), done + 1
            found = subwords(code_points(_span(rows[i][0], rng).lower()), buckets)
            if not len(found):
                continue
            mean = emb[found].mean(axis=0)
            error = softmax(weights @ mean + bias)
            error[target[i]] -= 1
            back = weights.T @ error
            weights -= step * np.outer(error, mean)
            bias -= 0.05 * step * error
            np.subtract.at(emb, found, (step / len(found)) * back)
    model = LanguageModel(languages, emb @ weights.T, bias.astype(np.float64))
    return calibrate(model, [(rows[i][0], int(target[i])) for i in np.flatnonzero(held)], rng)


def _span(text: str, rng: np.random.Generator) -> str:
    """A random stretch of the text, from a few words to a few pages, so that short texts are learned too."""
    length = int(math.exp(rng.uniform(math.log(20), math.log(3000))))
    start = int(rng.integers(0, max(1, len(text) - length)))
    return text[start : start + length]


def calibrate(model: LanguageModel, held: list[tuple[str, int]], rng: np.random.Generator) -> LanguageModel:
    """Set the temperature that makes probabilities honest, and reject where a guess is likelier wrong than right.

    Stretches of all lengths of the held texts are scored. The threshold is the
    highest probability up to which at most half of the guesses were right,
    and never above one half.
    """
    scored = []
    for text, truth in held:
        for piece in (text, _span(text, rng), text[:40]):
            if (s := model.scores(piece)) is not None:
                scored.append((s, truth))
    if not scored:
        return model
    scores, truth = np.array([s for s, _ in scored]), np.array([t for _, t in scored])
    best = (math.inf, 1.0)
    for t in np.geomspace(0.05, 20, 60):
        z = scores / t
        z = z - z.max(axis=1, keepdims=True)
        loss = float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]))
        best = min(best, (loss, float(t)))
    model.temperature = best[1]
    p = np.array([softmax(s / model.temperature) for s in scores])
    top, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(top)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    low = np.flatnonzero(share <= 0.5)
    model.threshold = min(0.5, float(top[order][low[-1]])) if len(low) else 0.0
    return model


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language`` (struct of ``lang``, ``score``, ``rejected``) read from each whole text.

    A null text or one without a letter is ``und`` with score 0 and rejected.
    Equal texts get equal results; other columns pass through untouched.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return df.withColumn("language", predict(F.col(text)))
