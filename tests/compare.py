"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "contract_files", "contract_elements", "contract_catalog", "index_chunks", "questions",
    "search_responses", "quality_rules", "clause_reviews", "embeddings", "question_vectors", "chunk_vectors", "pdf_pages", "answer_ratings",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9, columns=None):
    """Assert the Spark rows equal the SQL rows as multisets, on the SQL's columns."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    cols = columns or names
    got_rows = spark_df.select(*cols).collect()
    got = [tuple(_norm(r[c], digits) for c in cols) for r in got_rows]
    if columns is not None:
        idx = [names.index(c) for c in cols]
        want = [tuple(r[i] for i in idx) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(gs, ws):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
