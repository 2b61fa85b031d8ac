"""Saved selections and effects of ideas, on made-up stores, reviews and requests."""

import random

from dealerlens.operators import dashboard, selections
from dealerlens.plans import dashboard as plans

from .conftest import data_dir
from .test_dashboard import _catalog, _d, _selections

LISTS = ("store_name", "satisfaction", "journey", "topic")


def _reviews(spark):
    return _d(spark, [
        (1, "North", 1.0, "long wait", "negative", 0, 1, 0, 0),
        (2, "North", 5.0, "fair price", "positive", 0, 1, 0, 0),
        (3, "South", 2.0, "wait and price", "negative", 0, 0, 1, 0),
    ])


def _topics(spark):
    return _catalog(spark, [(0, "sales", "negative", 0, "Wait", ["wait"], 5),
                            (1, "sales", "positive", 0, "Price", ["price"], 5),
                            (2, "contract", "negative", 0, "Price", ["price"], 5)])


def test_pruning_drops_values_until_all_are_available(spark):
    saved = _selections(spark, [
        (1, [" North ", "Gone", None, "North"], [], ["sales"], []),
        # South has no reviews of sales, so each excludes the other; then nothing filters.
        (2, ["South"], [], ["sales"], []),
        (3, [], [], [], []),
        # Wait has the stage and topic id of the first Price, so only Price filters: North has none.
        (4, ["South", "North"], ["negative", "Negative"], [], ["Price", "Wait", "Unknown"]),
    ])
    d, cat = _reviews(spark), _topics(spark)
    pruned = selections.prune_selections(d, cat, saved)
    got = {r["selection_id"]: tuple(r[c] for c in LISTS) for r in pruned.collect()}
    assert got == {
        1: (["North"], [], ["sales"], []),
        2: ([], [], [], []),
        3: ([], [], [], []),
        4: (["South"], ["negative"], [], ["Price"]),
    }


def test_pruning_saved_selections_again_changes_nothing(spark):
    base = data_dir("sf0.001")
    once = plans.prune_selections(spark, base)
    again = selections.prune_selections(
        plans.read_processed_reviews(spark, base), spark.read.parquet(f"{base}/topic_catalog.parquet"), once)
    assert once.count() > 0 and once.exceptAll(again).count() == 0


def test_pruning_no_selections(spark):
    assert selections.prune_selections(_reviews(spark), _topics(spark), _selections(spark, [])).count() == 0


def test_selection_without_filters_has_the_topic_statistics(spark):
    d, cat = _reviews(spark), _topics(spark)
    saved = _selections(spark, [(1, [], [], [], []), (2, ["Gone"], [], [], []), (3, [], [], [], ["Price", "Price"])])
    rows = selections.selection_topic_quadrants(d, cat, saved)
    columns = ["journey", "satisfaction", "catalog_ord", "name", "size", "avg_rating", "rank"]
    stats = dashboard.topic_stats(d, cat).select(*columns)
    everything = rows.where("selection_id = 1").select(*columns)
    assert everything.count() == 3 and everything.exceptAll(stats).count() == 0
    assert rows.where("selection_id = 2").count() == 0
    assert sorted(r["catalog_ord"] for r in rows.where("selection_id = 3").collect()) == [1, 2]


def test_reports_join_selections_by_equal_keys(spark):
    d, cat = _reviews(spark), _topics(spark)
    saved = _selections(spark, [(1, ["North"], [], ["sales"], ["Wait"])])
    for report in (selections.linked_facets, selections.selection_heatmaps, selections.selection_topic_quadrants):
        plan = report(d, cat, saved)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
