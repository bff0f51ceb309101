"""Batch jobs of the contract pipeline and its reports.

Each job takes a session and the folder that holds the input tables
(``{tables_dir}/{name}.parquet``) and returns a DataFrame. Jobs that
materialize a layer write it as a tagged catalog table inside the session's
shared checkpoint folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.operators import gold, portfolio, reports, silver
from clausewise.session import work_dir
from clausewise.sources.tables import materialize, read_table, write_table


def elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contract_elements")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.clean_elements(elements(spark, tables_dir))


def insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.contract_insights(clean(spark, tables_dir))


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contract_listing(read_table(spark, tables_dir, "contract_catalog"))


def clean_contract_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table and record its expectation counts next to it."""
    out = work_dir(spark, "silver")
    rows = clean(spark, tables_dir)
    observation = None
    try:
        from pyspark.sql import Observation

        observation = Observation("silver_expectations")
        exprs = [F.count(F.lit(1)).alias("rows_checked")]
        exprs += [F.count_if(~e.holds()).alias(e.name) for e in silver.SILVER_EXPECTATIONS]
        rows = rows.observe(observation, *exprs)
    except ImportError:
        pass
    table = write_table(rows, "contract_elements_clean", f"{out}/contract_elements_clean", "silver", silver.SILVER_COMMENT)
    if observation is not None:
        counts = observation.get
        metrics = spark.createDataFrame(
            [(e.name, int(counts["rows_checked"]), int(counts[e.name])) for e in silver.SILVER_EXPECTATIONS],
            "expectation string, rows_checked bigint, violations bigint",
        )
        metrics.write.mode("overwrite").parquet(f"{out}/contract_elements_clean_expectations")
    return table


def contract_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "gold")
    return write_table(insights(spark, tables_dir), "contract_insights", f"{out}/contract_insights", "gold", gold.GOLD_COMMENT)


def build_contract_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "catalog")
    built = gold.build_catalog(elements(spark, tables_dir))
    return write_table(built, "contract_catalog_built", f"{out}/contract_catalog_built", "gold", "Per-contract catalog built from the extracted elements")


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.expectation_counts(clean(spark, tables_dir), silver.SILVER_EXPECTATIONS)


def expectation_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows passing the 0.8 rule; the number of dropped rows is written as a report table."""
    out = work_dir(spark, "expectation-drop")
    rows = clean(spark, tables_dir)
    rule = silver.MIN_CONFIDENCE_RULE
    report = rows.agg(
        F.lit(rule.name).alias("expectation"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~rule.holds()).alias("dropped"),
    )
    write_table(report, "expectation_drop_report", f"{out}/expectation_drop_report", None, "Rows dropped by the min_confidence rule")
    return silver.apply_drop(rows, [rule])


def least_reliable_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows ranked by mean confidence; the gold roll-up is written once and read twice."""
    return portfolio.least_reliable_contracts(materialize(insights(spark, tables_dir), "insights"))


def contract_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_view(listing(spark, tables_dir))


def contract_explorer(
    spark: SparkSession, tables_dir: str, sel_type: str | None = reports.DEFAULT_TYPE, sel_law: str | None = reports.DEFAULT_LAW
) -> DataFrame:
    """The explorer view; its summary tiles and selection counts are written beside it as tables."""
    out = work_dir(spark, "explorer")
    shown = _shown(spark, tables_dir)
    write_table(reports.listing_summary(shown), "explorer_listing_summary", f"{out}/listing_summary", None, "Summary tiles of the listing")
    write_table(reports.filter_counts(shown, sel_type, sel_law), "explorer_filter_counts", f"{out}/filter_counts", None, "Rows kept by the selection")
    return reports.contract_explorer(listing(spark, tables_dir), sel_type, sel_law)


def listing_risk_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_risk_filter(listing(spark, tables_dir))


def contract_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.catalog_kpis(read_table(spark, tables_dir, "contract_catalog"))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_kpis(insights(spark, tables_dir))


def _shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing's display columns without its numbering (for aggregates that ignore order)."""
    catalog = read_table(spark, tables_dir, "contract_catalog")
    fields = F.col("extracted_fields")
    return catalog.select(
        F.coalesce(F.col("contract_type"), F.lit("Unknown")).alias("contract_type"),
        F.coalesce(fields.getField("governing_law"), F.lit("-")).alias("governing_law"),
        F.col("total_elements").cast("bigint").alias("clauses"),
        F.round(F.col("avg_confidence") * F.lit(100.0), 1).alias("confidence_pct"),
    )


def listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_summary(_shown(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facet_values(_shown(spark, tables_dir))


def filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_counts(_shown(spark, tables_dir))


def contracts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_shown(spark, tables_dir), "contract_type")


def contracts_by_law(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_shown(spark, tables_dir), "governing_law")


def contracts_by_type_and_law(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by(_shown(spark, tables_dir), "contract_type", "governing_law")


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_distribution(insights(spark, tables_dir))


def risk_by_contract_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_by_contract_type(insights(spark, tables_dir))


def document_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(spark, tables_dir)
    return portfolio.document_lineage(rows, gold.contract_insights(rows))


def contracts_with_clause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.contracts_with_clause(elements(spark, tables_dir))


def contracts_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.contracts_by_party(clean(spark, tables_dir))


def field_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.field_conflicts(clean(spark, tables_dir))


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    built = gold.build_catalog(elements(spark, tables_dir))
    return portfolio.catalog_reconciliation(read_table(spark, tables_dir, "contract_catalog"), built)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the rules table on the silver and gold outputs and write both without dropped rows."""
    from clausewise.operators import quality

    out = work_dir(spark, "quality")
    rows = materialize(clean(spark, tables_dir), "quality-clean")
    insights_rows = materialize(gold.contract_insights(rows), "quality-insights")
    targets = {"contract_elements_clean": rows, "contract_insights": insights_rows}
    rules = quality.load_rules(read_table(spark, tables_dir, "quality_rules"))
    report = quality.evaluate_rules(spark, rules, targets)
    failed = quality.failed_rules(report)
    for name, df in targets.items():
        layer = "silver" if name == "contract_elements_clean" else "gold"
        write_table(quality.apply_drop_rules(df, rules, name, failed), name, f"{out}/{name}", layer, f"{name} after drop rules")
    return write_table(report, "quality_rule_results", f"{out}/quality_rule_results", None, "Violations per data-quality rule")


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and write the dashboard datasets from the current tables."""
    from clausewise.plans import refresh

    return refresh.refresh_dashboard(spark, elements(spark, tables_dir), read_table(spark, tables_dir, "contract_catalog"), work_dir(spark, "dashboard"))
