"""Preprocessing jobs: raw reviews + saved predictions -> validated processed reviews.

``run_preprocessing`` is the whole job.  It writes the processed rows once to the
shared work folder, computes every validation rule, the run metrics and the stage
totals in one aggregate over them, and publishes the table only when all rules
pass.  The other functions expose each step as a lazily evaluated report over a
deployment folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config, schemas
from dealerlens.operators import prepare, quality
from dealerlens.plans import inputs
from dealerlens.session import cut_lineage, scratch_path
from dealerlens.sources.published import read_published
from dealerlens.sources.readers import read_raw_reviews as read_reviews
from dealerlens.sources.readers import read_saved_predictions as read_predictions
from dealerlens.sources.readers import read_source
from dealerlens.sources.record_ids import with_record_ids
from dealerlens.sources.tables import read_fact_table, require_columns, spread
from dealerlens.sources.writers import write_processed_reviews as write_table

log = logging.getLogger(__name__)


@dataclass
class PreprocessResult:
    processed: DataFrame          # the table as read back after the job
    rule_counts: DataFrame        # validate_processed rows
    metrics: dict                 # run_metrics values
    journey_totals: dict          # flagged rows per stage
    written: bool                 # False when a rule failed and nothing was written
    failed_rule: str | None       # the first failing rule, if any
    rows: DataFrame               # all rows that this run processed
    set_aside: DataFrame          # rows left out, with the first rule that each breaks


def preprocess(raw: DataFrame, saved: DataFrame | None, classifier=None) -> tuple[DataFrame, DataFrame]:
    """(cleaned raw rows, processed rows PR) as lazy plans."""
    cleaned = prepare.with_clean_review(raw)
    labelled = prepare.label_satisfaction(prepare.drop_empty_reviews(raw))
    processed = prepare.classify_journeys(labelled, classifier=classifier, saved=saved)
    return cleaned, processed


def _summaries(processed: DataFrame) -> dict:
    """Validation counts, metrics and stage totals of PR in one aggregate."""
    rules = quality.validation_rules()
    row = processed.agg(
        *[F.count_if(pred).alias(f"rule__{name}") for name, pred in rules],
        F.count(F.lit(1)).alias("final_row_count"),
        F.count_if(F.col("satisfaction") == "positive").alias("positive_count"),
        F.count_if(F.col("satisfaction") == "negative").alias("negative_count"),
        F.count_distinct("store_name").alias("unique_store_count"),
        *[F.count_if(F.col(config.pred_col(s)) == 1).alias(f"total__{s}") for s in config.STAGES],
    ).collect()[0].asDict()
    return row


def run_preprocessing(spark: SparkSession, raw: DataFrame, saved: DataFrame | None,
                      output_path: str, classifier=None,
                      raise_on_failure: bool = True, set_aside_invalid: bool = False) -> PreprocessResult:
    """Run the whole preprocessing job and write ``output_path`` if validation passes.

    On a failing rule nothing is written and earlier contents stay.  By default
    :class:`~dealerlens.operators.quality.ValidationError` then names the rule
    (metrics and totals attached); with ``raise_on_failure=False`` the result
    reports the failure instead.

    With ``set_aside_invalid=True`` the rows that break a rule are left out and
    listed in ``set_aside``; counts, gate and table are then those of the others.
    """
    _, processed = preprocess(raw, saved, classifier)
    staged = cut_lineage(processed.withColumn("rule", quality.broken_rule()), "processed")
    offered = (staged.where("rule is null") if set_aside_invalid else staged).drop("rule")
    set_aside = staged.where("rule is not null" if set_aside_invalid else F.lit(False))
    summary = _summaries(offered)
    input_rows = raw.count()
    metrics = {
        "input_row_count": input_rows,
        "empty_review_removed_count": input_rows - staged.count(),
        **{c: summary[c] for c in ("final_row_count", "positive_count", "negative_count", "unique_store_count")},
    }
    totals = {s: summary[f"total__{s}"] for s in config.STAGES}
    rule_rows = [(i + 1, name, summary[f"rule__{name}"], summary[f"rule__{name}"] == 0)
                 for i, (name, _) in enumerate(quality.validation_rules())]
    rule_counts = spark.createDataFrame(rule_rows, "rule_ord int, rule string, violations bigint, passed boolean")
    failing = next((r for r in rule_rows if not r[3]), None)
    if failing is not None and raise_on_failure:
        err = quality.ValidationError(failing[1], failing[2])
        err.metrics = metrics
        err.journey_totals = totals
        raise err
    if failing is None:
        write_table(offered, output_path)
    return PreprocessResult(
        read_processed_table(spark, output_path), rule_counts, metrics, totals, written=failing is None,
        failed_rule=None if failing is None else failing[1], rows=staged.drop("rule"), set_aside=set_aside)


def preprocess_csv_export(spark: SparkSession, reviews_path: str, predictions_path: str, output_path: str,
                          predictions_format: str = "parquet") -> PreprocessResult:
    """Turn a CSV export without review ids into the processed table at ``output_path``.

    The export has a header and the columns ``store_name``, ``stars`` and
    ``review`` in any order; the job fails naming those it lacks.  Every record
    gets a ``review_id`` that it keeps whenever the job reruns on the export.
    Rows that break a validation rule are set aside; the others replace the table.
    """
    export = read_source(spark, reviews_path, "csv")
    require_columns(export, schemas.RAW_REVIEW_COLUMNS, f"the export at {reviews_path}")
    # CSV parsing gives one task per file.
    raw = cut_lineage(read_reviews(with_record_ids(export.select(*schemas.RAW_REVIEW_COLUMNS))), "csv-reviews")
    saved = read_predictions(spread(read_source(spark, predictions_path, predictions_format)))
    result = run_preprocessing(spark, spread(raw), saved, output_path, set_aside_invalid=True)
    log.info("run metrics %s, reviews by stage %s", result.metrics, result.journey_totals)
    for row in result.set_aside.groupBy("rule").count().collect():
        log.warning("%s reviews set aside: rule %s", row["count"], row["rule"])
    return result


def read_processed_table(spark: SparkSession, path: str) -> DataFrame:
    """The processed table at ``path``; an empty table when nothing was ever written."""
    return read_published(spark, path, schemas.PROCESSED_REVIEWS)


# ---------------------------------------------------------------------------
# Reports over a deployment folder
# ---------------------------------------------------------------------------

def read_raw_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.raw_reviews(spark, base_dir)


def project_raw_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    from dealerlens.sources.readers import project_raw_reviews as project

    return project(read_fact_table(spark, base_dir, "dealer_reviews"))


def read_saved_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.saved_predictions(spark, base_dir)


def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.clean_reviews(inputs.raw_reviews(spark, base_dir))


def drop_empty_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.drop_empty_reviews(inputs.raw_reviews(spark, base_dir))


def label_satisfaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.labelled_reviews(spark, base_dir)


def threshold_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.threshold_journeys(inputs.saved_predictions(spark, base_dir))


def dedupe_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.dedupe_predictions(inputs.saved_predictions(spark, base_dir))


def merge_saved_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.merge_saved_predictions(
        inputs.labelled_reviews(spark, base_dir), inputs.saved_predictions(spark, base_dir), split_frequent=True)


def classify_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.classify_journeys(
        inputs.labelled_reviews(spark, base_dir), saved=inputs.saved_predictions(spark, base_dir))


def prediction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.prediction_coverage(
        inputs.labelled_reviews(spark, base_dir), inputs.saved_predictions(spark, base_dir))


def validate_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_processed(inputs.processed_reviews(spark, base_dir))


def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.run_metrics(inputs.raw_reviews(spark, base_dir))


def approx_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_run_metrics(inputs.raw_reviews(spark, base_dir))


def journey_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.journey_totals(inputs.processed_reviews(spark, base_dir))


def preprocess_reviews(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The whole preprocessing job over a deployment folder; returns the processed rows.

    The table is written (under ``output_path``, or a fresh folder in the
    shared work folder) only when validation passes; the processed rows are
    returned either way, and the gate's outcome is logged.
    """
    target = output_path or scratch_path(spark, "processed_reviews")
    result = run_preprocessing(
        spark, inputs.raw_reviews(spark, base_dir), inputs.saved_predictions(spark, base_dir),
        target, raise_on_failure=False)
    if not result.written:
        log.warning("processed table not written: rule %s failed", result.failed_rule)
    return result.rows


def write_processed_reviews(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Overwrite the processed table with the rows that break no rule, then offer it all rows.

    The second run replaces the table only when every rule passes; otherwise the
    first failing rule is logged and the table stays as it was.  Returns the
    table as read back at the end.
    """
    target = output_path or scratch_path(spark, "processed_reviews")
    raw, saved = inputs.raw_reviews(spark, base_dir), inputs.saved_predictions(spark, base_dir)
    run_preprocessing(spark, raw, saved, target, set_aside_invalid=True)
    result = run_preprocessing(spark, raw, saved, target, raise_on_failure=False)
    if not result.written:
        log.warning("processed table left as it was: rule %s failed", result.failed_rule)
    return result.processed
