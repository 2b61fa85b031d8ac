"""Tables replaced in one step, lasting record ids, upserts, and predictions of often repeated reviews; rows are made up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlens import config
from dealerlens.operators import prepare
from dealerlens.sources.record_ids import with_record_ids

ROWS = StructType().add("id", "long").add("v", "string")


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def test_record_ids_last(spark):
    records = [("a", "1"), ("b", None), (None, None), ("a", "1"), ("a,b", "x\ny")] + [("hot", "2")] * 50
    df = spark.createDataFrame(records, "s string, r string")
    first = sorted(map(tuple, with_record_ids(df, copies=7).select("review_id", "s", "r").collect()))
    again = sorted(map(tuple, with_record_ids(df.select("r", "s").orderBy("r").repartition(5)).select("review_id", "s", "r").collect()))
    assert first == again and [r[0] for r in first] == list(range(len(records)))
    assert sorted((r[1:] for r in first), key=str) == sorted(records, key=str)
    assert with_record_ids(df.limit(0)).count() == 0


def test_often_repeated_reviews_stay_spread(spark):
    n = 4000
    reviews = spark.range(0, n, 1, 8).select(
        F.col("id").alias("review_id"), F.lit("Hot Motors").alias("store_name"), F.lit(5.0).alias("stars"),
        F.when(F.col("id") % 10 < 3, "good").otherwise(F.concat(F.lit("text "), F.col("id") % 2000)).alias("review"))
    scores = [F.lit(0.25).alias(config.prob_col(s)) for s in config.STAGES] + [F.lit(1).alias(config.pred_col(s)) for s in config.STAGES]
    saved = reviews.dropDuplicates(["review"]).where("review = 'good' or review_id % 3 > 0").select(
        F.col("review_id").alias("ord"), "store_name", "stars", "review", *scores)
    merged = prepare.merge_saved_predictions(reviews, saved, split_frequent=True)
    known = {r.review for r in saved.select("review").collect()}
    rows = merged.select("review_id", "review", config.prob_col("sales"), config.pred_col("sales"), F.spark_partition_id().alias("task")).collect()
    assert sorted(r.review_id for r in rows) == list(range(n))
    assert all((r[2], r[3]) == ((0.25, 1) if r.review in known else (0.0, 0)) for r in rows)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = sorted(r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 4 and sizes[-1] <= 2 * sizes[len(sizes) // 2]
