"""Hand-built rows for the edge cases of each operator."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clausewise.functions.text import clean_char_share_score, document_name
from clausewise.operators import  reports, silver
from clausewise.schemas import CONTRACT_CATALOG, CONTRACT_ELEMENTS

FIELDS = ("Delaware", "A Inc", "B LLC", "Lease Agreement")


def elements(spark, rows):
    """rows: (element_id, path, idx, type, text, conf, fields-tuple-or-None)."""
    data = [
        (eid, path, idx, 1, etype, text, conf, None if f is None else dict(zip(("governing_law", "party_1_name", "party_2_name", "contract_type"), f)), None)
        for eid, path, idx, etype, text, conf, f in rows
    ]
    return spark.createDataFrame(data, CONTRACT_ELEMENTS)


def test_document_name(spark):
    df = spark.createDataFrame([("a/b.pdf",), ("a/",), (None,), ("plain",)], "p string")
    got = [r[0] for r in df.select(document_name(F.col("p"))).collect()]
    assert got == ["b.pdf", "", None, "plain"]


def test_confidence_filter_keeps_nan_and_above_one(spark):
    rows = [(i, "x/a.pdf", i, "text", "t", c, FIELDS) for i, c in enumerate([0.5, 0.51, 1.25, float("nan"), None])]
    kept = silver.clean_elements(elements(spark, rows)).select("confidence_score").collect()
    values = sorted((r[0] for r in kept), key=lambda v: (math.isnan(v), v))
    assert values[:2] == [0.51, 1.25] and math.isnan(values[2]) and len(values) == 3


def test_expectations_count_without_removing(spark):
    rows = [(1, "p", 0, "t", "", 1.0, FIELDS), (2, "p", 1, "t", None, 1.25, FIELDS), (3, "p", 2, "t", "x", float("nan"), FIELDS)]
    clean = silver.clean_elements(elements(spark, rows))
    counts = {r["expectation"]: (r["rows_checked"], r["violations"]) for r in silver.expectation_counts(clean, silver.SILVER_EXPECTATIONS).collect()}
    assert counts == {"valid_confidence": (3, 2), "non_null_content": (3, 1)}
    assert clean.count() == 3


def test_drop_rule_keeps_exactly_point_eight(spark):
    rows = [(i, "p", i, "t", "x", c, FIELDS) for i, c in enumerate([0.8, 0.79, None, 0.95])]
    clean = silver.clean_elements(elements(spark, rows))
    kept = sorted(r[0] for r in silver.apply_drop(clean, [silver.MIN_CONFIDENCE_RULE]).select("confidence_score").collect())
    assert kept == [0.8, 0.95]


def catalog(spark, rows):
    """rows: (path, filename, type, fields3-or-None, total, avg)."""
    data = [
        (p, fn, t, None if f is None else dict(zip(("governing_law", "party_1_name", "party_2_name"), f)), n, a)
        for p, fn, t, f, n, a in rows
    ]
    return spark.createDataFrame(data, CONTRACT_CATALOG)


def test_kpis_are_means_of_means(spark):
    cat = catalog(spark, [("a", "a", "T", None, 1, 1.0), ("b", "b", "T", None, 9, 0.6)])
    row = reports.catalog_kpis(cat).first()
    assert (row["total_contracts"], row["total_clauses"], row["avg_confidence"]) == (2, 10, 80.0)


def test_kpis_on_empty_input(spark):
    row = reports.catalog_kpis(catalog(spark, [])).first()
    assert (row["total_contracts"], row["total_clauses"], row["avg_confidence"]) == (0, None, None)


def test_listing_defaults_and_filters(spark):
    cat = catalog(spark, [("dir/x.pdf", None, None, None, 3, 0.5), ("dir/y.pdf", "", "Lease Agreement", ("NY", None, "B"), 2, 0.9)])
    listing = reports.contract_listing(cat)
    rows = {r["rank"]: r for r in reports.listing_view(listing).collect()}
    assert rows[1]["document_name"] == "" and rows[1]["party_1"] == "-"
    assert (rows[2]["document_name"], rows[2]["contract_type"], rows[2]["governing_law"]) == ("x.pdf", "Unknown", "-")
    assert reports.contract_explorer(listing, "Unknown", None).count() == 1
    assert reports.contract_explorer(listing, "unknown", None).count() == 0
    summary = reports.listing_summary(listing).first()
    assert summary["contract_types"] == 2


def test_listing_rank_nan_first_nulls_last(spark):
    cat = catalog(spark, [("a", "a", "T", None, 1, 0.5), ("b", "b", "T", None, 1, float("nan")), ("c", "c", "T", None, 1, None), ("d", "d", "T", None, 1, 0.9)])
    order = [r["document_name"] for r in reports.listing_view(reports.contract_listing(cat)).orderBy("rank").collect()]
    assert order == ["b", "d", "a", "c"]


def test_clean_char_share(spark):
    df = spark.createDataFrame([("abc",), ("ab\t",), ("",), ("“x”",)], "t string")
    got = [r[0] for r in df.select(clean_char_share_score(F.col("t"))).collect()]
    assert got == [1.0, math.floor(128 * 2 / 3) / 128, None, math.floor(128 / 3) / 128]
