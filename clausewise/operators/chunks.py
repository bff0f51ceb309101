"""Search chunks: one per kept element with text, with document and page lineage.

Also the comparison of an index with its source chunks, which says per chunk
whether a sync inserts, updates, deletes or keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausewise.functions.text import document_name
from clausewise.operators.silver import confidence_kept
from clausewise.schemas import CHUNK_COLUMNS

VALUE_COLUMNS = ["chunk_text", "document_name", "page_id", "element_type", "confidence_score"]


def build_chunks(elements: DataFrame) -> DataFrame:
    """One chunk per distinct element id among kept elements with non-null text.

    Repeated rows of an element are copies, so any one of them stands for it;
    ``any_value`` keeps the de-duplication a partial aggregation.
    """
    kept = elements.where(confidence_kept(F.col("confidence_score")) & F.col("content_text").isNotNull())
    shaped = kept.select(
        F.col("element_id").alias("chunk_id"),
        F.col("content_text").alias("chunk_text"),
        document_name(F.col("path")).alias("document_name"),
        "page_id",
        "element_type",
        "confidence_score",
    )
    return shaped.groupBy("chunk_id").agg(
        F.any_value(F.struct(*VALUE_COLUMNS)).alias("_v")
    ).select("chunk_id", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS])


def _same(a: Column, b: Column, is_double: bool = False) -> Column:
    same = a.eqNullSafe(b)
    if is_double:
        same = same | (F.isnan(a) & F.isnan(b))
    return F.coalesce(same, F.lit(False))


def index_changes(index: DataFrame, source: DataFrame) -> DataFrame:
    """Per chunk id in either table: the sync action and the synced row.

    ``insert`` (only in the source), ``delete`` (only in the index), ``update``
    (any value differs; null equals null and NaN equals NaN) or ``keep``. The
    value columns are the source's, all null for a delete. ``text_changed``
    says whether the chunk's text vector must be recomputed.
    """
    old = index.select("chunk_id", *[F.col(c).alias(f"_o_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_in_old"))
    new = source.select(*CHUNK_COLUMNS, F.lit(True).alias("_in_new"))
    joined = old.join(new, "chunk_id", "full_outer")
    unchanged = F.lit(True)
    for c in VALUE_COLUMNS:
        unchanged = unchanged & _same(F.col(f"_o_{c}"), F.col(c), c == "confidence_score")
    action = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(unchanged, F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    text_changed = F.col("_in_new").isNotNull() & ~_same(F.col("_o_chunk_text"), F.col("chunk_text"))
    return joined.select("chunk_id", action.alias("action"), *VALUE_COLUMNS, text_changed.alias("text_changed"))


def index_freshness(elements: DataFrame, index: DataFrame) -> DataFrame:
    """Per document name: how well the index reflects the chunks its elements should give.

    current: indexed with the same text; stale: indexed with another text;
    missing: not indexed; orphaned: indexed chunks whose element no longer
    qualifies. max_lag_seconds: the longest time from an element's latest
    extraction to its chunk's indexing (negative if indexed before).
    """
    kept = elements.where(confidence_kept(F.col("confidence_score")) & F.col("content_text").isNotNull())
    source = kept.groupBy("element_id").agg(
        F.any_value("content_text").alias("s_text"),
        F.any_value(document_name(F.col("path"))).alias("s_doc"),
        F.max("extracted_at").alias("extracted_at"),
    )
    idx = index.select(F.col("chunk_id").alias("element_id"), F.col("chunk_text").alias("i_text"), F.col("document_name").alias("i_doc"), "indexed_at")
    joined = source.join(idx, "element_id", "full_outer")
    in_src, in_idx = F.col("s_doc").isNotNull() | F.col("s_text").isNotNull(), F.col("indexed_at").isNotNull()
    lag = F.when(in_src & in_idx, F.unix_micros("indexed_at") - F.unix_micros("extracted_at"))
    return joined.groupBy(F.coalesce(F.col("s_doc"), F.col("i_doc")).alias("document_name")).agg(
        F.count_if(in_src).alias("source_chunks"),
        F.count_if(in_src & in_idx & F.col("s_text").eqNullSafe(F.col("i_text"))).alias("current"),
        F.count_if(in_src & in_idx & ~F.col("s_text").eqNullSafe(F.col("i_text"))).alias("stale"),
        F.count_if(in_src & ~in_idx).alias("missing"),
        F.count_if(~in_src & in_idx).alias("orphaned"),
        (F.max(lag) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )
