"""Dashboard analytics on small hand-written rows.

Stores, reviews, topics and selections here are made up for the tests.
"""

from pyspark.sql import functions as F

from dealerlens.functions.text import round3
from dealerlens.operators import dashboard

D_COLS = ("review_id long, store_name string, stars double, review string, satisfaction string, "
          "pre_visit_pred int, sales_pred int, contract_pred int, after_sales_pred int")
CATALOG = ("catalog_ord int, journey string, satisfaction string, topic_id int, name string, "
           "keywords array<string>, document_count long, sample_reviews array<string>")


def _d(spark, rows):
    return dashboard.read_processed_reviews(spark.createDataFrame(rows, D_COLS))


def _catalog(spark, rows):
    return spark.createDataFrame([r + ([],) for r in rows], CATALOG)


def test_empty_input_gives_eight_zero_cells(spark):
    cells = dashboard.journey_heatmap(_d(spark, [])).collect()
    assert len(cells) == 8 and all(c["count"] == 0 for c in cells)
    assert [(c["journey"], c["satisfaction"]) for c in cells][:2] == [("pre_visit", "positive"), ("pre_visit", "negative")]


def test_review_counts_in_every_flagged_stage(spark):
    d = _d(spark, [(1, "s", 5.0, "x", "positive", 1, 1, 0, 0), (2, "s", 1.0, "y", "Positive", 1, 0, 0, 0)])
    cells = {(c["journey"], c["satisfaction"]): c["count"] for c in dashboard.journey_heatmap(d).collect()}
    assert cells[("pre_visit", "positive")] == 1 and cells[("sales", "positive")] == 1
    assert sum(cells.values()) == 2


def test_flags_are_coerced(spark):
    df = spark.createDataFrame(
        [(1, "1.0"), (2, "1.9"), (3, "x"), (4, None), (5, "-1.5")], "review_id long, pre_visit_pred string")
    full = df.select(
        "review_id", F.lit("s").alias("store_name"), F.lit(5.0).alias("stars"), F.lit(None).cast("string").alias("review"),
        F.lit(None).cast("string").alias("satisfaction"), "pre_visit_pred",
        *[F.lit(0).alias(c) for c in ("sales_pred", "contract_pred", "after_sales_pred")])
    got = dashboard.read_processed_reviews(full).orderBy("review_id").collect()
    assert [r["pre_visit_pred"] for r in got] == [1, 1, 0, 0, -1]
    assert got[0]["review"] == "" and got[0]["satisfaction"] == "" and got[0]["review_lc"] == ""


def test_intensity(spark):
    cells = spark.createDataFrame(
        [("pre_visit", "positive", 0), ("sales", "positive", 5), ("contract", "positive", 10),
         ("after_sales", "positive", 0), ("pre_visit", "negative", 0)],
        "journey string, satisfaction string, count long")
    got = {(r["journey"], r["satisfaction"]): r["intensity"] for r in dashboard.heatmap_intensity(cells).collect()}
    assert got[("pre_visit", "positive")] == 0.08 and abs(got[("sales", "positive")] - 0.575) < 1e-12
    assert abs(got[("contract", "positive")] - 0.95) < 1e-12 and got[("pre_visit", "negative")] == 0.08


def test_round3_matches_python(spark):
    values = [17 / 16, 87 / 80, 89 / 80, 2.0005, 1234.5675, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round3(F.col("x"))).collect()]
    assert got == [round(v, 3) if v is not None else None for v in values]


def test_distinctive_tokens(spark):
    cat = _catalog(spark, [(0, "sales", "negative", 0, "Long wait", ["the", "car", "Wait-time"], 5),
                           (1, "sales", None, 1, "it so", [], 1)])
    got = {r["catalog_ord"]: r["distinctive"] for r in dashboard.distinctive_keywords(cat).collect()}
    assert got == {0: ["wait", "time", "long"], 1: []}


def test_substring_matching_and_empty_tokens(spark):
    d = _d(spark, [(1, "s", 5.0, "Very accurate quote", "positive", 0, 1, 0, 0),
                   (2, "s", 5.0, "Nothing", "positive", 0, 1, 0, 0),
                   (3, "s", 5.0, "accurate", "positive", 1, 0, 0, 0)])
    cat = _catalog(spark, [(0, "sales", "positive", 0, "rate", ["rate"], 5),
                           (1, "sales", None, 1, "so it", [], 5)])
    got = sorted((r["review_id"], r["catalog_ord"]) for r in dashboard.match_topic_keywords(d, cat).collect())
    assert got == [(1, 0), (1, 1), (2, 1)]


def test_topic_stats_and_lone_topic_quadrant(spark):
    rows = [(i, "s", float(s), "slow paperwork", "negative", 0, 0, 1, 0) for i, s in enumerate([1, 2, 2, 3])]
    d = _d(spark, rows)
    cat = _catalog(spark, [(0, "contract", "negative", 0, "Slow paperwork", ["paperwork"], 9),
                           (1, "contract", "positive", 1, "Quick paperwork", ["paperwork"], 9)])
    stats = dashboard.topic_stats(d, cat).collect()
    assert len(stats) == 1 and stats[0]["size"] == 4 and stats[0]["avg_rating"] == 2.0 and stats[0]["rank"] == 1
    quad = dashboard.topic_quadrants(dashboard.topic_stats(d, cat)).collect()
    assert quad[0]["quadrant"] == "highVolume" and quad[0]["quadrant_label"] == "High volume"


def _selections(spark, rows):
    return spark.createDataFrame(
        rows, "selection_id long, store_name array<string>, satisfaction array<string>, "
              "journey array<string>, topic array<string>")


def test_journey_filter_ignores_unknown_stages_next_to_valid_ones(spark):
    d = _d(spark, [(1, "s", 5.0, "x", "positive", 0, 1, 0, 0), (2, "s", 5.0, "y", "positive", 1, 0, 0, 0)])
    cat = _catalog(spark, [(0, "sales", "positive", 0, "x", ["x"], 1)])
    sel = _selections(spark, [(1, [], [], ["bogus"], []), (2, [], [], ["bogus", " sales "], []), (3, [], [], [], [])])
    ids = {s: sorted(r[0] for r in dashboard.filter_by_journey(d, sel, cat, s).collect()) for s in (1, 2, 3)}
    assert ids == {1: [], 2: [1], 3: [1, 2]}


def test_store_filter_is_exact_after_trimming_items(spark):
    d = _d(spark, [(1, "North", 5.0, "x", "positive", 0, 1, 0, 0), (2, "North ", 5.0, "y", "positive", 1, 0, 0, 0)])
    cat = _catalog(spark, [(0, "sales", "positive", 0, "x", ["x"], 1)])
    sel = _selections(spark, [(1, [" North ", "North", ""], [], [], [])])
    assert [r[0] for r in dashboard.filter_by_store(d, sel, cat, 1).collect()] == [1]


def test_resolve_keeps_first_topic_per_stage_and_id(spark):
    cat = _catalog(spark, [(0, "sales", "positive", 0, "Good", ["good"], 1),
                           (1, "sales", "negative", 0, "Bad", ["bad"], 1),
                           (2, "contract", "negative", 0, "Bad", ["bad"], 1)])
    sel = _selections(spark, [(1, [], [], [], ["Bad", "Good", "Unknown"])])
    got = sorted((r["journey"], r["topic_id"], r["catalog_ord"])
                 for r in dashboard.resolve_topic_names(sel, cat).collect())
    assert got == [("contract", 0, 2), ("sales", 0, 1)]


def test_review_text_is_lowered_once_and_not_for_every_word_of_the_catalog(spark):
    d = _d(spark, [(1, "A", 5.0, "Great PRICE", "positive", 1, 0, 0, 0), (2, "A", 5.0, "Slow", "positive", 1, 0, 0, 0)])
    catalog = spark.createDataFrame(
        [(1, "pre_visit", "positive", 0, "Price", ["price", "cost"], 3, []), (2, "sales", "positive", 0, "Slow", ["slow"], 3, [])], CATALOG)
    selections = spark.createDataFrame(
        [(1, [], [], [], ["Price"])],
        "selection_id int, store_name array<string>, satisfaction array<string>, journey array<string>, topic array<string>")
    for matched in (dashboard.match_topic_keywords(d, catalog), dashboard.filter_by_topic(d, selections, catalog, 1)):
        assert [r["review_id"] for r in matched.collect()] == [1]
        plan = matched._jdf.queryExecution().optimizedPlan().toString().lower()
        assert "contains(" in plan and "contains(lower(" not in plan
