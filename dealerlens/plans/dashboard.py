"""Dashboard reports over a deployment folder.

Each function takes ``(spark, base_dir)`` and returns a lazily evaluated
DataFrame built from the raw tables (reviews are preprocessed on the fly).
Single-selection filters take the selection id as a parameter; the defaults
pick the first saved selection that exercises the filtered dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlens.operators import dashboard as ops
from dealerlens.operators import selections as saved
from dealerlens.plans import inputs

# Default selection ids for the single-selection filter reports: the first
# saved selection whose list for that dimension is non-empty (for the combined
# filter, the first with all four lists non-empty).
DEFAULT_STORE_SELECTION = 1
DEFAULT_SATISFACTION_SELECTION = 1
DEFAULT_JOURNEY_SELECTION = 1
DEFAULT_TOPIC_SELECTION = 2
DEFAULT_FULL_SELECTION = 2


def read_processed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.dashboard_reviews(spark, base_dir)


def journey_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.journey_heatmap(inputs.dashboard_reviews(spark, base_dir))


def heatmap_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.heatmap_matrix(journey_heatmap(spark, base_dir))


def heatmap_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.heatmap_intensity(journey_heatmap(spark, base_dir))


def store_heatmaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.store_heatmaps(inputs.dashboard_reviews(spark, base_dir))


def distinctive_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinctive_keywords(inputs.topic_catalog(spark, base_dir))


def match_topic_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.match_topic_keywords(
        inputs.dashboard_reviews(spark, base_dir), inputs.topic_catalog(spark, base_dir))


def topic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.topic_stats(inputs.dashboard_reviews(spark, base_dir), inputs.topic_catalog(spark, base_dir))


def topic_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.topic_quadrants(topic_stats(spark, base_dir))


def store_topic_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.store_topic_quadrants(
        inputs.dashboard_reviews(spark, base_dir), inputs.topic_catalog(spark, base_dir))


def resolve_topic_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.resolve_topic_names(inputs.selections(spark, base_dir), inputs.topic_catalog(spark, base_dir))


def _filter(fn, spark: SparkSession, base_dir: str, selection_id: int) -> DataFrame:
    return fn(inputs.dashboard_reviews(spark, base_dir), inputs.selections(spark, base_dir),
              inputs.topic_catalog(spark, base_dir), selection_id)


def filter_by_store(spark: SparkSession, base_dir: str,
                    selection_id: int = DEFAULT_STORE_SELECTION) -> DataFrame:
    return _filter(ops.filter_by_store, spark, base_dir, selection_id)


def filter_by_satisfaction(spark: SparkSession, base_dir: str,
                           selection_id: int = DEFAULT_SATISFACTION_SELECTION) -> DataFrame:
    return _filter(ops.filter_by_satisfaction, spark, base_dir, selection_id)


def filter_by_journey(spark: SparkSession, base_dir: str,
                      selection_id: int = DEFAULT_JOURNEY_SELECTION) -> DataFrame:
    return _filter(ops.filter_by_journey, spark, base_dir, selection_id)


def filter_by_topic(spark: SparkSession, base_dir: str,
                    selection_id: int = DEFAULT_TOPIC_SELECTION) -> DataFrame:
    return _filter(ops.filter_by_topic, spark, base_dir, selection_id)


def filter_reviews(spark: SparkSession, base_dir: str,
                   selection_id: int = DEFAULT_FULL_SELECTION) -> DataFrame:
    return _filter(ops.filter_reviews, spark, base_dir, selection_id)


def _per_selection(fn, spark: SparkSession, base_dir: str) -> DataFrame:
    return fn(inputs.dashboard_reviews(spark, base_dir), inputs.topic_catalog(spark, base_dir),
              inputs.selections(spark, base_dir))


def selection_heatmaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_selection(saved.selection_heatmaps, spark, base_dir)


def linked_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_selection(saved.linked_facets, spark, base_dir)


def topic_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_selection(saved.topic_facet, spark, base_dir)


def selection_topic_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_selection(saved.selection_topic_quadrants, spark, base_dir)


def prune_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_selection(saved.prune_selections, spark, base_dir)
