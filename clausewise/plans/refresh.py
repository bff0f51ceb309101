"""End-to-end refreshes: the layered tables from the landing folder, and the dashboard.

``refresh_tables`` runs the stages in order: drain the ingest stream into
bronze, extract elements from the ingested files, then silver, gold and the
catalog over the extracted elements. The ingest checkpoint makes a rerun read
only new files; the batch stages are recomputed from the current bronze
table, so a rerun without new files writes the same tables.

``refresh_dashboard`` recomputes the dashboard datasets from the current
source tables and writes one table per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.operators import extract, gold, portfolio, reports, silver
from clausewise.plans.extraction import extract_elements_to
from clausewise.sources.tables import write_table
from clausewise.streaming import ingest


def refresh_tables(spark: SparkSession, landing_dir: str, warehouse_dir: str, decoder=None) -> DataFrame:
    """Refresh bronze, extracted elements, silver, gold and catalog; one row count per table.

    ``decoder(path, content) -> pages`` reads the PDF files; without one they are set aside.
    """
    root = warehouse_dir.rstrip("/")
    bronze_dir = f"{root}/contract_files_bronze"
    ingest.ingest(spark, landing_dir, bronze_dir, f"{root}/_checkpoints/contract_files_bronze")
    bronze = ingest.bronze(spark, bronze_dir)
    decoded = extract.decode_with(bronze, decoder) if decoder else extract.decode(bronze)
    extracted = extract_elements_to(decoded, root)
    clean = write_table(silver.clean_elements(extracted), "contract_elements_clean", f"{root}/contract_elements_clean", "silver", silver.SILVER_COMMENT)
    insights = write_table(gold.contract_insights(clean), "contract_insights", f"{root}/contract_insights", "gold", gold.GOLD_COMMENT)
    catalog = write_table(gold.build_catalog(extracted), "contract_catalog_built", f"{root}/contract_catalog_built", "gold", "Per-contract catalog built from the extracted elements")
    tables = [
        ("contract_files_bronze", bronze),
        ("contract_elements_extracted", extracted),
        ("contract_elements_clean", clean),
        ("contract_insights", insights),
        ("contract_catalog_built", catalog),
    ]
    counts = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def dashboard_datasets(elements: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The four dashboard datasets from the current elements and catalog."""
    clean = silver.clean_elements(elements)
    insights = gold.contract_insights(clean)
    fields = F.col("extracted_fields")
    shown = catalog.select(
        F.coalesce(F.col("contract_type"), F.lit("Unknown")).alias("contract_type"),
        F.coalesce(fields.getField("governing_law"), F.lit("-")).alias("governing_law"),
    )
    return {
        "dashboard_kpis": reports.dashboard_kpis(insights),
        "contracts_by_type": reports.count_by(shown, "contract_type"),
        "contracts_by_law": reports.count_by(shown, "governing_law"),
        "document_lineage": portfolio.document_lineage(clean, insights),
    }


def refresh_dashboard(spark: SparkSession, elements: DataFrame, catalog: DataFrame, warehouse_dir: str) -> DataFrame:
    """Write each dashboard dataset as a table; one row count per dataset."""
    root = warehouse_dir.rstrip("/")
    counts = None
    for name, df in dashboard_datasets(elements, catalog).items():
        written = write_table(df, name, f"{root}/{name}", "gold", f"Dashboard dataset {name}")
        one = written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
