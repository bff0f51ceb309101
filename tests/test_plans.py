"""Physical plans: pushdown, partial top-k, and no Python on the native default paths."""

from __future__ import annotations

from clausewise.plans import pipeline, retrieval

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_confidence_filter_reaches_the_scan(spark, sf001):
    text = plan(pipeline.clean(spark, sf001))
    assert "GreaterThan(confidence_score,0.5)" in text
    assert "extracted_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_search_cuts_top_k_before_the_shuffle(spark, sf001):
    text = plan(retrieval.search_text(spark, sf001))
    assert "WindowGroupLimit" in text


def test_native_paths_run_no_python(spark, sf001):
    for df in (pipeline.insights(spark, sf001), pipeline.document_lineage(spark, sf001), retrieval.rag_sources(spark, sf001), retrieval.search_text(spark, sf001)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)
