"""Portfolio reports over the contract catalog and the gold insights.

The listing applies display defaults to the catalog (file name from the path,
'Unknown' type, '-' for missing fields) and numbers contracts by confidence.
The explorer, summary tiles, facet choices, counters and chart datasets are
all derived from it as lazy DataFrames; nothing is fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausewise.functions.text import document_name
from clausewise.operators.gold import risk_bucket
from clausewise.operators.ranking import global_row_number

LISTING_COLUMNS = ["rank", "document_name", "contract_type", "governing_law", "party_1", "party_2", "clauses", "confidence_pct"]

# Default explorer selection.
DEFAULT_TYPE = "Service Agreement"
DEFAULT_LAW = "New York"


def _pct(value):
    return F.round(value * F.lit(100.0), 1)


def contract_listing(catalog: DataFrame) -> DataFrame:
    """Every catalog row with display defaults, numbered by confidence, highest first.

    ``rank`` follows the unrounded ``avg_confidence`` descending (NaN first,
    nulls last), then path. Numbering is distributed (see ``ranking``).
    """
    fields = F.col("extracted_fields")
    shown = catalog.select(
        F.col("path"),
        F.col("avg_confidence"),
        F.coalesce(F.col("filename"), document_name(F.col("path"))).alias("document_name"),
        F.coalesce(F.col("contract_type"), F.lit("Unknown")).alias("contract_type"),
        F.coalesce(fields.getField("governing_law"), F.lit("-")).alias("governing_law"),
        F.coalesce(fields.getField("party_1_name"), F.lit("-")).alias("party_1"),
        F.coalesce(fields.getField("party_2_name"), F.lit("-")).alias("party_2"),
        F.col("total_elements").cast("bigint").alias("clauses"),
        _pct(F.col("avg_confidence")).alias("confidence_pct"),
    )
    order = [F.col("avg_confidence").desc_nulls_last(), F.col("path").asc_nulls_last()]
    return global_row_number(shown, order, "rank")


def listing_view(listing: DataFrame) -> DataFrame:
    return listing.select(*LISTING_COLUMNS)


def selection(sel_type: str | None, sel_law: str | None):
    """Predicate of an explorer selection; a ``None`` parameter applies no filter."""
    cond = F.lit(True)
    if sel_type is not None:
        cond = cond & (F.col("contract_type") == F.lit(sel_type))
    if sel_law is not None:
        cond = cond & (F.col("governing_law") == F.lit(sel_law))
    return cond


def contract_explorer(listing: DataFrame, sel_type: str | None = DEFAULT_TYPE, sel_law: str | None = DEFAULT_LAW) -> DataFrame:
    """Listing rows matching the type and law exactly, with their full-listing rank."""
    return listing.where(selection(sel_type, sel_law)).select(*LISTING_COLUMNS)


def listing_risk_filter(listing: DataFrame, risk: str = "HIGH") -> DataFrame:
    """Listing rows whose confidence falls in risk bucket ``risk``."""
    with_risk = listing.withColumn("risk_score", risk_bucket(F.col("avg_confidence")))
    return with_risk.where(F.col("risk_score") == F.lit(risk)).select(*LISTING_COLUMNS, "risk_score")


def catalog_kpis(catalog: DataFrame) -> DataFrame:
    """Contracts, clause total and the mean of per-contract confidence as a percentage."""
    return catalog.agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.sum("total_elements").cast("bigint").alias("total_clauses"),
        _pct(F.avg("avg_confidence")).alias("avg_confidence"),
    )


def dashboard_kpis(insights: DataFrame) -> DataFrame:
    """The dashboard counters over gold groups: not weighted by clauses."""
    return insights.agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.sum("total_clauses").cast("bigint").alias("total_clauses"),
        _pct(F.avg("avg_confidence")).alias("avg_confidence"),
    )


def listing_summary(listing: DataFrame) -> DataFrame:
    """Summary tiles: rows, mean of the rounded percentages, clause total, distinct types."""
    return listing.agg(
        F.count(F.lit(1)).alias("contracts"),
        F.avg("confidence_pct").alias("mean_confidence_pct"),
        F.sum("clauses").cast("bigint").alias("total_clauses"),
        F.count_distinct("contract_type").alias("contract_types"),
    )


def filter_counts(listing: DataFrame, sel_type: str | None = DEFAULT_TYPE, sel_law: str | None = DEFAULT_LAW) -> DataFrame:
    """Matching rows of a selection out of all listing rows, in one pass."""
    return listing.agg(
        F.count_if(selection(sel_type, sel_law)).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    )


def facet_values(listing: DataFrame, facets: tuple[str, ...] = ("contract_type", "governing_law")) -> DataFrame:
    """'All' at position 0, then each facet's distinct values in code-point order from 1."""
    values = listing.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets])).alias("fv")
    ).select("fv.*").distinct()
    numbered = global_row_number(values, [F.col("facet").asc(), F.col("value").asc()], "_n")
    firsts = numbered.groupBy("facet").agg(F.min("_n").alias("_first"))
    positioned = numbered.join(F.broadcast(firsts), "facet").select(
        "facet", (F.col("_n") - F.col("_first") + 1).cast("int").alias("position"), "value"
    )
    alls = listing.sparkSession.createDataFrame([(f, 0, "All") for f in facets], "facet string, position int, value string")
    return alls.unionByName(positioned)


def count_by(listing: DataFrame, *columns: str) -> DataFrame:
    """Listing rows per distinct value (or value pair) of ``columns``."""
    return listing.groupBy(*columns).agg(F.count(F.lit(1)).alias("contracts"))


def risk_distribution(insights: DataFrame) -> DataFrame:
    """Contracts and mean confidence per risk bucket of the gold rows."""
    return insights.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("contracts"), F.avg("avg_confidence").alias("avg_confidence")
    )


def risk_by_contract_type(insights: DataFrame) -> DataFrame:
    """Gold rows per (contract type, risk bucket); a null type is its own value."""
    return insights.groupBy("contract_type", "risk_score").agg(F.count(F.lit(1)).alias("contracts"))
