"""Stage-classifier jobs: tokens, token ids, training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.operators import classify as ops
from dealerlens.plans import inputs
from dealerlens.session import scratch_path
from dealerlens.sources.tables import read_fact_table, read_table

MAX_LEN = 64


def tokenize_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tokenize_reviews(inputs.processed_reviews(spark, base_dir))


def encode_reviews(spark: SparkSession, base_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    return ops.encode_reviews(tokenize_reviews(spark, base_dir), read_table(spark, base_dir, "token_vocab"),
                              max_len)


def score_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every encoded review's stages with the network that the tables hold."""
    weights = ops.BiLstmWeights.from_tables(
        read_table(spark, base_dir, "token_vectors"), read_table(spark, base_dir, "stage_network"))
    scorer = ops.BiLstmScorer(weights, read_table(spark, base_dir, "token_vocab"), MAX_LEN)
    scored = scorer.probabilities(encode_reviews(spark, base_dir))
    return scored.select("review_id", *[c for s in config.STAGES for c in (
        F.col(config.prob_col(s)),
        (F.col(config.prob_col(s)) > config.JOURNEY_THRESHOLD).cast("int").alias(config.pred_col(s)))])


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_fact_table(spark, base_dir, "journey_labels")


def train_classifier(labels: DataFrame) -> ops.TfidfLogisticScorer:
    """Fit the stage classifier on the training split of hand-labelled reviews."""
    train = labels.where(~ops.held_out(F.col("label_id"))).select(
        F.coalesce(F.col("review"), F.lit("")).alias("review"), *ops.config.STAGES)
    return ops.TfidfLogisticScorer.fit(train)


def train_journey_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save the model (usable by ``classify_journeys``), predict held-out rows."""
    labels = _labels(spark, base_dir)
    scorer = train_classifier(labels)
    scorer.save(model_path or scratch_path(spark, "journey_classifier"))
    return ops.predict_stages(scorer, labels.where(ops.held_out(F.col("label_id"))))


def evaluate_journey_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = _labels(spark, base_dir)
    test = labels.where(ops.held_out(F.col("label_id")))
    predictions = ops.predict_stages(train_classifier(labels), test)
    return ops.evaluate_stages(predictions, test)
