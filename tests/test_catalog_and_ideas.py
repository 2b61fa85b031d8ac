"""Topic catalog building, catalog documents, naming and recommendation parsing.

Topics, catalog documents and generator replies here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from dealerlens.operators import catalog

ASSIGN = "journey string, satisfaction string, review_id long, topic_id int"


def test_slice_sizes_and_minimum_cluster_size(spark):
    rows = []
    rid = 0
    for journey, sat, n in [("pre_visit", "positive", 39), ("pre_visit", "negative", 40),
                            ("sales", "positive", 720), ("sales", "negative", 1600)]:
        for _ in range(n):
            rows.append((journey, sat, rid, "text"))
            rid += 1
    slices = spark.createDataFrame(rows, "journey string, satisfaction string, review_id long, review string")
    got = {(r["journey"], r["satisfaction"]): (r["document_count"], r["skipped"], r["min_cluster_size"], r["reason"])
           for r in catalog.size_topic_slices(slices).collect()}
    assert len(got) == 8
    assert got[("pre_visit", "positive")] == (39, True, None, "fewer than 40 documents")
    assert got[("pre_visit", "negative")][2] == 8
    assert got[("sales", "positive")][2] == 9 and got[("sales", "negative")][2] == 20
    assert got[("contract", "positive")] == (0, True, None, "fewer than 40 documents")


def test_top_topics_ties_go_to_first_member(spark):
    rows = [("sales", "positive", i, 1) for i in range(10, 30)] + \
           [("sales", "positive", i, 0) for i in range(30, 50)] + \
           [("sales", "positive", i, -1) for i in range(50, 60)]
    top = catalog.top_topics(spark.createDataFrame(rows, ASSIGN)).orderBy("rank").collect()
    assert [(r["topic_id"], r["rank"], r["document_count"]) for r in top] == [(1, 1, 20), (0, 2, 20)]


def test_catalog_summary_rows(spark):
    rows = [("sales", "positive", i, i % 12 - 1) for i in range(100)]
    summary = catalog.catalog_summary(spark.createDataFrame(rows, ASSIGN)).collect()
    by_key = {(r["journey"], r["satisfaction"]): r for r in summary}
    assert len(summary) == 12
    assert by_key[("sales", "positive")]["topic_count"] == 10
    assert by_key[("sales", None)]["document_count"] == 100 and by_key[("sales", None)]["skipped"] is None


def test_ctfidf_terms(spark):
    df = spark.createDataFrame([("Don't WAIT, a b!",), ("...",), ("x",)], "review string")
    got = [r[0] for r in df.select(catalog.ctfidf_terms(F.col("review"))).collect()]
    assert got == [["dont", "wait"], ["emptydoc"], []]


def test_sample_truncation_and_keywords_text(spark):
    top = spark.createDataFrame([("sales", "negative", 0, 5, 1)],
                                "journey string, satisfaction string, topic_id int, document_count long, rank int")
    keywords = spark.createDataFrame([], "journey string, satisfaction string, topic_id int, keyword_rank int, term string, score double")
    samples = spark.createDataFrame(
        [("sales", "negative", 0, 1, 1, "a" * 400), ("sales", "negative", 0, 2, 2, "b" * 401),
         ("sales", "negative", 0, 3, 3, "two   spaces\nand line")],
        "journey string, satisfaction string, topic_id int, sample_rank int, review_id long, review string")
    row = catalog.topic_naming_prompts(top, keywords, samples).collect()[0]
    assert row["keywords_text"] == "(none)"
    assert row["samples"][0] == "a" * 400 and row["samples"][1] == "b" * 397 + "..."
    assert row["samples"][2] == "two spaces and line"
    assert "sales" in row["prompt"] and "negative" in row["prompt"] and "1. " in row["prompt"]


def _naming_inputs(spark, terms):
    top = spark.createDataFrame([("sales", "negative", 3, 5, 1)],
                                "journey string, satisfaction string, topic_id int, document_count long, rank int")
    keywords = spark.createDataFrame(
        [("sales", "negative", 3, i + 1, t, 1.0) for i, t in enumerate(terms)],
        "journey string, satisfaction string, topic_id int, keyword_rank int, term string, score double")
    prompts = top.select("journey", "satisfaction", "topic_id", F.lit("prompt").alias("prompt"))
    return top, keywords, prompts


def test_naming_fallbacks(spark):
    top, kw, prompts = _naming_inputs(spark, ["x", "y", "z", "w"])
    assert catalog.name_topics(top, kw, prompts).collect()[0]["name"] == "x / y / z"
    top, kw, prompts = _naming_inputs(spark, [])
    assert catalog.name_topics(top, kw, prompts).collect()[0]["name"] == "sales_negative_3"


def test_naming_with_generator_replies(spark):
    top, kw, prompts = _naming_inputs(spark, ["x", "y", "z", "w"])

    def cases(reply):
        row = catalog.name_topics(top, kw, prompts, lambda _p: reply).collect()[0]
        return row["name"], row["error"]

    assert cases('  "Slow   paperwork"  \nsecond line') == ("Slow paperwork", None)
    assert cases('""')[0] == "x y z"
    assert cases("   ")[0] == "x / y / z" and cases("   ")[1] is not None
    assert cases("n" * 100)[0] == "n" * 80

    def failing(_p):
        raise RuntimeError("service unavailable")

    row = catalog.name_topics(top, kw, prompts, failing).collect()[0]
    assert row["name"] == "x / y / z" and "service unavailable" in row["error"]


def _payload_rows(spark, docs):
    return spark.createDataFrame([(i + 1, f"f{i}", json.dumps(d)) for i, d in enumerate(docs)],
                                 "file_id int, file_name string, payload string")
