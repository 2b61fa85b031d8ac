"""Results stay whole when one store holds a third of all reviews.

The reviews, stores and requests are generated for the test, not real data.
"""

import random

from dealerlens.operators import dashboard

D_COLS = ("review_id long, store_name string, stars double, review string, satisfaction string, "
          "pre_visit_pred int, sales_pred int, contract_pred int, after_sales_pred int")
CATALOG = ("catalog_ord int, journey string, satisfaction string, topic_id int, name string, "
           "keywords array<string>, document_count long, sample_reviews array<string>")
REQUESTS = ("request_id long, requested_at timestamp, journey string, topic string, satisfaction string, "
            "store_name array<string>")


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    words = ["slow", "paperwork", "friendly", "staff", "price", "fair", "wait"]
    rows = []
    for i in range(n):
        store = "Hot Motors" if i % 3 == 0 else f"Store {rng.randrange(40)}"
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))
        sat = rng.choice(["positive", "negative"])
        flags = [rng.randrange(2) for _ in range(4)]
        rows.append((i, store, float(rng.randrange(1, 6)), text, sat, *flags))
    return rows


def test_store_heatmap_with_a_hot_store_matches_brute_force(spark):
    rows = _rows()
    got = {(r["store_name"], r["journey"], r["satisfaction"]): r["count"]
           for r in dashboard.store_heatmaps(dashboard.read_processed_reviews(
               spark.createDataFrame(rows, D_COLS).repartition(7))).collect()}
    stages = ["pre_visit", "sales", "contract", "after_sales"]
    for store in {r[1] for r in rows}:
        for k, stage in enumerate(stages):
            for sat in ("positive", "negative"):
                want = sum(1 for r in rows if r[1] == store and r[4] == sat and r[5 + k] == 1)
                assert got[(store, stage, sat)] == want
