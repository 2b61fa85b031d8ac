"""Reading, cleaning, labelling, thresholds and the prediction merge on small rows.

Stores, ratings and review texts here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from dealerlens.operators import prepare
from dealerlens.sources import readers

RAW = "review_id long, store_name string, stars double, review string"
SAVED_COLS = ("ord long, store_name string, stars double, review string, "
              "pre_visit_prob double, pre_visit_pred int, sales_prob double, sales_pred int, "
              "contract_prob double, contract_pred int, after_sales_prob double, after_sales_pred int")


def _clean(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, review string")
    rows = prepare.clean_reviews(df).orderBy("review_id").collect()
    return [r["review_clean"] for r in rows]


def test_cleaning_keeps_ascii_allow_list(spark):
    got = _clean(spark, ["We’ve paid $1,200 at the café", "A+ deal_2 #1 (50% off)",
                         "  tabs\tand\nlines  ", "back\\slash"])
    assert got == ["We ve paid 1,200 at the caf", "A deal 2 1 (50% off)", "tabs and lines", "back slash"]


def test_cleaning_nulls_empty_text_and_is_idempotent(spark):
    texts = [None, "   ", "\U0001F697\U0001F697", "很好", "***", "ok!"]
    once = _clean(spark, texts)
    assert once == [None, None, None, None, None, "ok!"]
    assert _clean(spark, once) == once


def test_drop_empty_matches_clean_nulls(spark):
    rows = [(1, "s", 5.0, "  hello  world "), (2, "s", 1.0, "éé"), (3, "s", 2.0, None),
            (4, "s", 3.0, "-")]
    df = spark.createDataFrame(rows, RAW)
    kept = prepare.drop_empty_reviews(df).orderBy("review_id").collect()
    assert [(r["review_id"], r["review"]) for r in kept] == [(1, "hello world"), (4, "-")]


def test_satisfaction_threshold(spark):
    stars = [0.0, 3.0, 3.99, 4.0, 6.0, None, float("nan"), 4.0001]
    df = spark.createDataFrame([(i, "s", s, "x") for i, s in enumerate(stars)], RAW)
    got = [r["satisfaction"] for r in prepare.label_satisfaction(df).orderBy("review_id").collect()]
    assert got == ["negative", "negative", "negative", "positive", "positive", "positive",
                   "positive", "positive"]


def test_threshold_is_strict(spark):
    row = (1, "s", 5.0, "x", 0.5, 1, 0.51, 0, None, 0, 0.0, 0)
    df = spark.createDataFrame([row], SAVED_COLS)
    got = prepare.threshold_journeys(df).collect()[0]
    assert (got["pre_visit_flag"], got["sales_flag"], got["contract_flag"], got["after_sales_flag"]) == (0, 1, None, 0)


def test_read_raw_nulls_missing_words(spark):
    rows = [(1, "N/A", 5.0, "NA"), (2, "Store ", float("nan"), "n/a "), (3, "", 1.0, "null")]
    df = spark.createDataFrame(rows, RAW)
    got = readers.read_raw_reviews(df).orderBy("review_id").collect()
    assert [tuple(r) for r in got] == [(1, None, 5.0, None), (2, "Store ", None, "n/a "), (3, None, 1.0, None)]


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "x")], "review_id long, review string")
    with pytest.raises(ValueError, match="store_name, stars"):
        readers.read_raw_reviews(df)


def test_csv_reader_binds_by_name_and_reads_quoted_newlines(spark, tmp_path):
    path = os.path.join(tmp_path, "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('review,extra,stars,store_name,review_id\n"two\nlines",x,4,North,1\nN/A,y,2,South,2\n')
    raw = readers.read_raw_reviews(readers.read_source(spark, path, "csv"))
    got = raw.orderBy("review_id").collect()
    assert [tuple(r) for r in got] == [(1, "North", 4.0, "two\nlines"), (2, "South", 2.0, None)]


def _saved(spark, rows):
    return spark.createDataFrame(rows, SAVED_COLS)


def test_merge_first_saved_row_wins_and_null_keys_match(spark):
    labelled = spark.createDataFrame(
        [(1, None, 5.0, "great", "positive"), (2, "A", 2.0, "bad", "negative"),
         (3, "A", 2.0, "bad", "negative"), (4, "B", 1.0, "none", "negative")],
        RAW + ", satisfaction string")
    saved = _saved(spark, [
        (10, None, 5.0, "great", 0.9, 1, 0.1, 0, 0.2, 0, 0.3, 0),
        (12, "A", 2.0, "bad", 0.2, 0, 0.7, 1, 0.1, 0, 0.1, 0),
        (11, "A", 2.0, "bad", 0.8, 1, 0.1, 0, 0.1, 0, 0.1, 0),
    ])
    merged = prepare.merge_saved_predictions(labelled, saved).orderBy("review_id").collect()
    assert len(merged) == 4
    assert merged[0]["pre_visit_pred"] == 1
    assert merged[1]["pre_visit_prob"] == 0.8 and merged[2]["pre_visit_prob"] == 0.8
    assert merged[3]["pre_visit_prob"] == 0.0 and merged[3]["after_sales_pred"] == 0


def test_dedupe_keeps_smallest_ord_per_key(spark):
    saved = _saved(spark, [
        (3, "A", 2.0, "bad", 0.2, 0, 0.7, 1, 0.1, 0, 0.1, 0),
        (1, "A", 2.0, "bad", 0.8, 1, 0.1, 0, 0.1, 0, 0.1, 0),
        (2, "A", 2.0, "bad ", 0.8, 1, 0.1, 0, 0.1, 0, 0.1, 0),
        (4, None, None, None, 0.1, 0, 0.1, 0, 0.1, 0, 0.1, 0),
        (5, None, None, None, 0.9, 1, 0.1, 0, 0.1, 0, 0.1, 0),
    ])
    got = sorted(r["ord"] for r in prepare.dedupe_predictions(saved).collect())
    assert got == [1, 2, 4]


def test_prediction_coverage_counts_unmatched_and_null_flags(spark):
    labelled = spark.createDataFrame(
        [(1, "A", 2.0, "bad", "negative"), (2, "B", 1.0, "none", "negative")], RAW + ", satisfaction string")
    saved = _saved(spark, [(1, "A", 2.0, "bad", 0.2, None, 0.7, 1, 0.1, 0, 0.1, 0)])
    got = {r["journey"]: r["missing_count"] for r in prepare.prediction_coverage(labelled, saved).collect()}
    assert got == {"pre_visit": 2, "sales": 1, "contract": 1, "after_sales": 1}
