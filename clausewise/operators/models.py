"""Supplied models: embedders, chat generators and field extractors.

Each model is a plain Python callable that Spark calls inside tasks on Arrow
batches (``pandas_udf`` / ``mapInPandas``), never per row on the driver.
Offline stand-ins are provided so the same plans run without model
artifacts; they are simple and are not equal in quality to neural models.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stand-in models travel with the tasks, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Embedder = Callable[[list[str]], np.ndarray]
FieldExtractor = Callable[[list[str]], dict]

WORD = re.compile(r"[^\W_]+")


def hashing_embedder(dim: int = 256) -> Embedder:
    """Offline stand-in embedder: signed hashed word counts, unit length."""

    def embed(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for row, text in enumerate(texts):
            for word in WORD.findall((text or "").lower()):
                h = int.from_bytes(hashlib.md5(word.encode("utf-8")).digest()[:8], "little")
                out[row, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return embed


def embedding_column(text: Column, embedder: Embedder, batch_rows: int = 1024) -> Column:
    """``array<float>`` vectors of ``text`` from ``embedder``, called once per Arrow batch."""

    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.fillna("").tolist()
            vectors = []
            for start in range(0, len(values), batch_rows):
                vectors.extend(list(embedder(values[start:start + batch_rows])))
            yield pd.Series([np.asarray(v, dtype=np.float32).tolist() for v in vectors])

    return embed(text)


def embed_texts(chunks: DataFrame, questions: DataFrame, embedder: Embedder) -> DataFrame:
    """(kind, id, embedding) for every chunk and every question with text."""
    c = chunks.select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), embedding_column(F.col("chunk_text"), embedder).alias("embedding"))
    q = questions.where(F.col("query_text").isNotNull() & (F.length("query_text") > 0)).select(
        F.lit("question").alias("kind"), F.col("query_id").alias("id"), embedding_column(F.col("query_text"), embedder).alias("embedding")
    )
    return c.unionByName(q)


def excerpt_generator(messages: list[dict], max_tokens: int, temperature: float) -> str:
    """Offline stand-in chat model: lists the cited excerpts of the user message.

    It reads the '[Source N: document, ...]' headers the prompt carries and
    answers with one line per document, within ``max_tokens`` words.
    """
    user = next((m["content"] for m in messages if m["role"] == "user"), "")
    seen, lines = set(), []
    for n, doc in re.findall(r"\[Source (\d+): ([^,\]]*)", user):
        if doc not in seen:
            seen.add(doc)
            lines.append(f"{len(lines) + 1}. {doc} [Source {n}]")
    text = "\n".join(lines + [f"{len(lines)} contract(s) matched."]) if lines else "No excerpt answers the question."
    words = text.split(" ")
    return " ".join(words[:max_tokens])


def pattern_extractor(clauses: list[str]) -> dict:
    """Offline stand-in field extractor over a document's clauses, in order."""
    out = {"governing_law": None, "party_1_name": None, "party_2_name": None, "contract_type": None}
    for text in clauses:
        m = re.search(r"laws of the State of ([^,.]*)", text, re.I)
        if m and out["governing_law"] is None:
            out["governing_law"] = m.group(1).strip()
        m = re.search(r"(?:by and between|is made by) (.*?)\.?$", text, re.I)
        if m and out["party_1_name"] is None:
            first, _, second = m.group(1).rpartition(" and ")
            out["party_1_name"], out["party_2_name"] = (first.strip(), second.strip()) if first else (second.strip(), None)
        m = re.match(r"This ((?:\S+\s+){0,5}?Agreement)(?:\s|$)", text, re.I)
        if m and out["contract_type"] is None:
            out["contract_type"] = m.group(1)
    return out


def extract_fields_with(documents: DataFrame, extractor: FieldExtractor) -> DataFrame:
    """(path, governing_law, party_1_name, party_2_name, contract_type, error) per document.

    ``documents`` has ``path`` and ``clauses`` (array of texts in order). A
    failure of the extractor on one document becomes that row's error.
    """
    names = ["governing_law", "party_1_name", "party_2_name", "contract_type"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, clauses in zip(batch["path"], batch["clauses"]):
                try:
                    got = extractor([str(c) for c in clauses])
                    rows.append([path] + [None if got.get(n) is None else str(got.get(n)) for n in names] + [None])
                except Exception as exc:
                    rows.append([path, None, None, None, None, str(exc) or type(exc).__name__])
            yield pd.DataFrame(rows, columns=["path", *names, "error"])

    schema = "path string, governing_law string, party_1_name string, party_2_name string, contract_type string, error string"
    return documents.select("path", "clauses").mapInPandas(run, schema)
