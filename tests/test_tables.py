"""Written layers are catalog tables with their layer tag and comment."""

from __future__ import annotations

from clausewise.plans import pipeline
from clausewise.sources.tables import table_layer


def test_layers_are_tagged(spark, sf001):
    pipeline.clean_contract_elements(spark, sf001)
    pipeline.contract_insights(spark, sf001)
    assert table_layer(spark, "contract_elements_clean") == "silver"
    assert table_layer(spark, "contract_insights") == "gold"
    comment = spark.catalog.getTable("contract_insights").description
    assert comment and "contract" in comment.lower()
    assert spark.table("contract_elements_clean").count() == pipeline.clean(spark, sf001).count()


def test_side_reports_are_written(spark, sf001):
    kept = pipeline.expectation_drop(spark, sf001).count()
    report = spark.table("expectation_drop_report").first()
    assert report["rows_checked"] - report["dropped"] == kept
    view = pipeline.contract_explorer(spark, sf001).count()
    assert spark.table("explorer_filter_counts").first()["matching"] == view
    assert spark.table("explorer_listing_summary").first()["contracts"] == spark.read.parquet(f"{sf001}/contract_catalog.parquet").count()
