"""Silver layer: standardised contract elements and their expectations.

Elements arrive from an extraction step with their document fields in a
nested struct. The silver step lifts those fields to columns, derives the
document name from the path and keeps only elements extracted with a
confidence above 0.5. Two expectations are then checked on the kept rows;
they warn and remove nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausewise.functions.text import document_name
from clausewise.schemas import CLEAN_COLUMNS

# Minimum confidence (exclusive) of an element kept by the silver layer.
MIN_CONFIDENCE = 0.5

SILVER_COMMENT = "Elements kept for reports: confidence above the floor, extracted fields as columns of their own"


@dataclass(frozen=True)
class Expectation:
    """A named SQL predicate that rows are expected to satisfy.

    ``action`` is ``warn`` (count violations only) or ``drop`` (remove
    violating rows). A false or null predicate result is a violation.
    """

    name: str
    predicate: str
    action: str = "warn"

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate).cast("boolean"), F.lit(False))


# The two expectations declared on the silver table.
SILVER_EXPECTATIONS = [
    Expectation("valid_confidence", "confidence_score BETWEEN 0 AND 1"),
    Expectation("non_null_content", "content_text IS NOT NULL"),
]

# The dropping expectation: keep only elements of at least 0.8 confidence.
MIN_CONFIDENCE_RULE = Expectation("min_confidence", "confidence_score >= 0.8", "drop")


def confidence_kept(confidence: Column, threshold: float = MIN_CONFIDENCE) -> Column:
    """Strictly above ``threshold``; NaN passes (it sorts above every number), null fails."""
    return confidence > F.lit(threshold)


def flatten_fields(elements: DataFrame) -> DataFrame:
    """Lift the four extracted fields to string columns (all null for a null struct)."""
    fields = F.col("extracted_fields")
    return elements.select(
        "*",
        *[fields.getField(f).cast("string").alias(f) for f in ("governing_law", "party_1_name", "party_2_name", "contract_type")],
    )


def clean_elements(elements: DataFrame, threshold: float = MIN_CONFIDENCE) -> DataFrame:
    """The silver rows: one per element whose confidence is above ``threshold``.

    Repeated rows stay repeated. Values are kept as given (no trimming or
    case change).
    """
    flat = flatten_fields(elements).withColumn("document_name", document_name(F.col("path")))
    return flat.where(confidence_kept(F.col("confidence_score"), threshold)).select(*CLEAN_COLUMNS)


def expectation_counts(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """One row per expectation: rows checked and violations, in a single pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~e.holds()).alias(f"_v{i}") for i, e in enumerate(expectations)]
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(e.name).alias("expectation"), F.col("_rows").alias("rows_checked"), F.col(f"_v{i}").alias("violations"))
        for i, e in enumerate(expectations)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def apply_drop(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """Keep the rows that satisfy every ``drop`` expectation."""
    keep = F.lit(True)
    for e in expectations:
        if e.action == "drop":
            keep = keep & e.holds()
    return df.where(keep)
