"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

from dealerlens import config

RAW_REVIEW_COLUMNS = ("store_name", "stars", "review")

RAW_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review", T.StringType()),
])

# The raw export as it may arrive from a scraper, with ingest timestamps.
RAW_REVIEWS_WITH_TIMES = T.StructType(RAW_REVIEWS.fields + [
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SAVED_PREDICTIONS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review", T.StringType()),
    ]
    + [
        f
        for s in config.STAGES
        for f in (
            T.StructField(config.prob_col(s), T.DoubleType()),
            T.StructField(config.pred_col(s), T.IntegerType()),
        )
    ]
)

PROCESSED_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review", T.StringType()),
        T.StructField("satisfaction", T.StringType()),
    ]
    + SAVED_PREDICTIONS.fields[4:]
)

COMMENT = T.StructType([
    T.StructField("store_name", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review", T.StringType()),
    T.StructField("char_len", T.IntegerType()),
])

FLAT_CATALOG = T.StructType([
    T.StructField("journey", T.StringType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("document_count", T.LongType()),
    T.StructField("sample_reviews", T.ArrayType(T.StringType())),
    T.StructField("topic_ord", T.IntegerType()),
])

IDEA_LOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("journey", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("store_names", T.ArrayType(T.StringType())),
    T.StructField("ideas", T.ArrayType(T.StringType())),
    T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("policy_version", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

RECOMMENDATION = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("journey", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("ideas", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])
