"""Streaming and incremental jobs over a deployment folder.

The stream reports run each stream to completion over what has arrived
(``availableNow``) and return what the sinks hold afterwards.  Their state and
output live in fresh folders under the shared work folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlens import schemas
from dealerlens.plans import inputs
from dealerlens.session import scratch_path
from dealerlens.sources.tables import read_table, table_path
from dealerlens.streaming import jobs

RECOMMENDATION = schemas.RECOMMENDATION


def stream_preprocess_reviews(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "stream_preprocess")
    jobs.stream_preprocess(
        spark, table_path(base_dir, "dealer_reviews"), inputs.saved_predictions(spark, base_dir),
        f"{root}/processed", f"{root}/checkpoint", rules_path=f"{root}/rules")
    return jobs.read_stream_output(spark, f"{root}/processed", schemas.PROCESSED_REVIEWS)


def stream_journey_heatmap(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "stream_heatmap")
    jobs.stream_heatmap(
        spark, table_path(base_dir, "dealer_reviews"), inputs.saved_predictions(spark, base_dir),
        f"{root}/counts", f"{root}/checkpoint")
    return jobs.read_heatmap(spark, f"{root}/counts")


def stream_recommend_actions(spark: SparkSession, base_dir: str, generator, root: str | None = None) -> DataFrame:
    """Answer idea requests as a stream; returns every answered request so far."""
    root = root or scratch_path(spark, "stream_recommend")
    requests = read_table(spark, base_dir, "idea_requests")
    jobs.stream_recommend(
        spark, table_path(base_dir, "idea_requests"), requests.schema,
        inputs.dashboard_reviews(spark, base_dir), inputs.topic_catalog(spark, base_dir),
        inputs.idea_policies(spark, base_dir), generator, f"{root}/idea_log",
        f"{root}/answers", f"{root}/checkpoint")
    return jobs.read_stream_output(spark, f"{root}/answers", RECOMMENDATION)
