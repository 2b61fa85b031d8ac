"""Typed views over the input tables of a deployment folder.

Every job function takes ``(spark, base_dir)`` and builds its plan from these
lazily defined views, so Catalyst sees one plan from the Parquet scan to the
result and can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlens.operators.dashboard import read_processed_reviews
from dealerlens.operators.prepare import (
    drop_empty_reviews,
    label_satisfaction,
    merge_saved_predictions,
    with_clean_review,
)
from dealerlens.sources.readers import read_raw_reviews, read_saved_predictions
from dealerlens.sources.tables import read_fact_table, read_table


def raw_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_reviews(read_fact_table(spark, base_dir, "dealer_reviews"))


def saved_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_saved_predictions(read_fact_table(spark, base_dir, "journey_scores"))


def cleaned_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_clean_review(raw_reviews(spark, base_dir))


def labelled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_satisfaction(drop_empty_reviews(raw_reviews(spark, base_dir)))


def processed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """PR: cleaned, labelled reviews with saved stage scores attached."""
    return merge_saved_predictions(labelled_reviews(spark, base_dir), saved_predictions(spark, base_dir))


def dashboard_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """D: the dashboard's view of the processed reviews."""
    return read_processed_reviews(processed_reviews(spark, base_dir))


def topic_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_catalog")


def selections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dashboard_selections")


def idea_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "idea_requests")


def idea_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "idea_policies")
