"""Preprocessing operators: clean, drop empty, label, and attach stage scores.

Raw reviews become processed reviews (``PR``) in one pipelined stage plus a
single shuffle join with the saved predictions:

    read -> clean -> drop empty -> label -> merge saved predictions

The merge is keyed on a SHA-256 digest of a null-preserving encoding of
``(store_name, stars, review)``.  Both sides are shuffled on this 32-byte key
instead of the full review text on the prediction side, the de-duplication of
the predictions is an aggregate (with map-side combine) whose output
partitioning the join reuses.  Adaptive execution does not split a skewed key
in such a join.  A sketch therefore finds the reviews that are repeated most;
their few predictions are broadcast, and the copies stay spread over the cluster.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.functions.text import clean_kept_review, clean_review, has_clean_text

KEY = "_match_key"
# The most repeated reviews, whose predictions are broadcast; the share of the rows
# that is looked at to find them, and what the sketch keeps.
FREQUENT = 500
_LOOKED_AT, _SKETCH_ITEMS = 0.05, 4096


def clean_reviews(raw: DataFrame) -> DataFrame:
    """``review_id`` and ``review_clean`` for every raw review (null when nothing is left)."""
    return raw.select("review_id", clean_review(F.col("review")).alias("review_clean"))


def with_clean_review(raw: DataFrame) -> DataFrame:
    """Raw rows with the cleaned text as an extra column, for operators that share the scan."""
    return raw.withColumn("review_clean", clean_review(F.col("review")))


def drop_empty_reviews(raw: DataFrame) -> DataFrame:
    """Rows whose cleaned text is non-empty, with ``review`` replaced by it.

    The filter tests for one allowed character (cheap, and safe to push down
    to the scan); the full cleaning runs once, on the rows kept.  The number
    of rows removed is ``empty_review_removed_count`` of ``run_metrics``,
    counted in the same pass as the other metrics instead of by a separate
    action.
    """
    return raw.where(has_clean_text(F.col("review"))).select(
        "review_id", "store_name", "stars", clean_kept_review(F.col("review")).alias("review")
    )


def satisfaction_label(stars: Column, threshold: float = config.POSITIVE_MIN_STARS) -> Column:
    """``negative`` when stars < threshold, otherwise ``positive`` (null or NaN stars too)."""
    return F.when(stars < F.lit(threshold), F.lit("negative")).otherwise(F.lit("positive"))


def label_satisfaction(reviews: DataFrame,
                       threshold: float = config.POSITIVE_MIN_STARS) -> DataFrame:
    """Add ``satisfaction`` from the star rating alone."""
    return reviews.withColumn("satisfaction", satisfaction_label(F.col("stars"), threshold))


def threshold_journeys(saved: DataFrame, threshold: float = config.JOURNEY_THRESHOLD) -> DataFrame:
    """Per stage ``<j>_flag`` = 1 when ``<j>_prob`` > threshold, 0 otherwise, null for null."""
    return saved.select(
        "ord",
        *[
            (F.col(config.prob_col(s)) > F.lit(threshold)).cast("int").alias(f"{s}_flag")
            for s in config.STAGES
        ],
    )


def natural_key(store: Column, stars: Column, review: Column) -> Column:
    """A 32-byte digest that is equal exactly when the three values are equal.

    Null equals null; the store is length-prefixed so no two different
    triples encode alike; ``stars + 0.0`` folds -0.0 into 0.0.
    """
    def part(tag: str, c: Column, prefixed: bool = False) -> Column:
        text = c.cast("string")
        body = F.concat(F.length(text).cast("string"), F.lit(":"), text) if prefixed else text
        return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit(tag), body))

    encoded = F.concat(
        part("S", store, prefixed=True), F.lit("|"),
        part("D", stars + F.lit(0.0), prefixed=True), F.lit("|"),
        part("R", review),
    )
    return F.unhex(F.sha2(encoded, 256))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn(KEY, natural_key(F.col("store_name"), F.col("stars"), F.col("review")))


def _dedupe_keyed(saved: DataFrame) -> DataFrame:
    """First saved prediction per natural key, as ``(key, row struct)``."""
    cols = [c for c in saved.columns if c != KEY]
    return (
        _keyed(saved)
        .groupBy(KEY)
        .agg(F.min_by(F.struct(*cols), F.col("ord")).alias("_row"))
    )


def dedupe_predictions(saved: DataFrame) -> DataFrame:
    """Keep the saved prediction with the smallest ``ord`` per store, stars and review.

    Null equals null and text compares exactly.  Implemented as an aggregate
    so duplicates collapse map-side before the shuffle.
    """
    return _dedupe_keyed(saved).select("_row.*")


def _scores_by_key(saved: DataFrame) -> DataFrame:
    journey = list(config.JOURNEY_COLUMNS)
    return _dedupe_keyed(saved).select(KEY, *[F.col(f"_row.{c}").alias(c) for c in journey])


def _frequent_keys(keyed: DataFrame) -> DataFrame:
    """Hashes of the keys that occur most often, at most ``FREQUENT`` rows.

    A sample is enough, since a key that is missed only makes for a larger task.
    """
    top = keyed.sample(_LOOKED_AT, seed=1).agg(F.expr(f"approx_top_k(xxhash64({KEY}), {FREQUENT}, {_SKETCH_ITEMS})").alias("top"))
    return top.select(F.explode("top").alias("found")).where("found.count > 1").select(F.col("found.item").alias("_frequent"))


def _match(labelled: DataFrame, saved: DataFrame, split_frequent: bool = False) -> DataFrame:
    """Labelled rows left-joined to their first saved prediction (gaps still null)."""
    keyed, scores = _keyed(labelled), _scores_by_key(saved)
    if labelled.isStreaming or not split_frequent:
        return keyed.join(scores, on=KEY, how="left").drop(KEY)
    frequent, is_frequent = F.broadcast(_frequent_keys(keyed)), F.xxhash64(KEY) == F.col("_frequent")
    known = (_keyed(saved).join(frequent, is_frequent, "left_semi")
             .groupBy(KEY).agg(F.min_by(F.struct(*config.JOURNEY_COLUMNS), "ord").alias("_known")))
    # A frequent review is done with, so it gets a key of its own, which no prediction has.
    own = F.when(F.col("_frequent").isNotNull(), F.col("review_id").cast("string").cast("binary")).otherwise(F.col(KEY))
    matched = (keyed.join(frequent, is_frequent, "left").join(F.broadcast(known), KEY, "left")
               .withColumn(KEY, own).join(scores, KEY, "left"))
    return matched.select(*labelled.columns, *[F.coalesce(f"_known.{c}", c).alias(c) for c in config.JOURNEY_COLUMNS])


def merge_saved_predictions(labelled: DataFrame, saved: DataFrame, split_frequent: bool = False) -> DataFrame:
    """Attach saved probabilities and flags to labelled reviews; gaps become 0.

    The row count is unchanged.  Flags are copied, not recomputed.  With
    ``split_frequent``, copies of often repeated reviews stay spread over the
    cluster; this reads the reviews once more.
    """
    matched = _match(labelled, saved, split_frequent)
    fills = []
    for s in config.STAGES:
        p, d = config.prob_col(s), config.pred_col(s)
        fills.append(F.coalesce(F.col(p), F.lit(0.0)).alias(p))
        fills.append(F.coalesce(F.col(d), F.lit(0)).cast("int").alias(d))
    return matched.select(*labelled.columns, *fills)


def prediction_coverage(labelled: DataFrame, saved: DataFrame) -> DataFrame:
    """Per stage, labelled rows whose merged flag is null before filling gaps."""
    matched = _match(labelled, saved)
    counts = matched.agg(
        *[F.count_if(F.col(config.pred_col(s)).isNull()).alias(s) for s in config.STAGES]
    )
    return stage_rows(counts, "missing_count")


def stage_rows(one_row: DataFrame, value_name: str) -> DataFrame:
    """Unpivot a one-row frame with a column per stage into four ordered rows."""
    pairs = ", ".join(f"'{s}', {i + 1}, `{s}`" for i, s in enumerate(config.STAGES))
    return one_row.selectExpr(
        f"stack({len(config.STAGES)}, {pairs}) as (journey, journey_ord, {value_name})"
    ).select("journey", F.col("journey_ord").cast("int"), F.col(value_name).cast("bigint"))


class JourneyScorer(Protocol):
    """Anything that adds ``<j>_prob`` columns for the ``review`` text of a frame."""

    def score(self, reviews: DataFrame) -> DataFrame: ...


def classify_journeys(labelled: DataFrame, classifier: JourneyScorer | None = None,
                      saved: DataFrame | None = None,
                      threshold: float = config.JOURNEY_THRESHOLD) -> DataFrame:
    """Add the eight journey columns from a classifier, else from saved predictions.

    A classifier's failure is not masked by falling back to saved predictions.
    With neither source the job fails.
    """
    if classifier is not None:
        scored = classifier.score(labelled)
        cols = []
        for s in config.STAGES:
            p = F.col(config.prob_col(s)).cast("double")
            cols += [p.alias(config.prob_col(s)),
                     (p > F.lit(threshold)).cast("int").alias(config.pred_col(s))]
        return scored.select(*labelled.columns, *cols)
    if saved is not None:
        return merge_saved_predictions(labelled, saved, split_frequent=True)
    raise ValueError("no journey classification source: supply a classifier or saved predictions")
