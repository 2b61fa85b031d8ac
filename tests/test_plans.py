"""Plan properties: relational queries stay in the JVM, never pair reviews with
everything, and read only the columns they use."""

import pytest

from dealerlens.plans import catalog, dashboard, preprocess

from .conftest import data_dir

QUERIES = {
    "journey_heatmap": dashboard.journey_heatmap,
    "store_heatmaps": dashboard.store_heatmaps,
    "topic_stats": dashboard.topic_stats,
    "selection_heatmaps": dashboard.selection_heatmaps,
    "validate_processed": preprocess.validate_processed,
    "top_topics": catalog.top_topics,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_cartesian_product(spark, name):
    plan = _plan(QUERIES[name](spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert forbidden not in plan, forbidden


def test_heatmap_scan_is_pruned(spark):
    plan = _plan(dashboard.journey_heatmap(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "review" in line]
    assert scans and all("posted_at" not in s and "received_at" not in s for s in scans)
