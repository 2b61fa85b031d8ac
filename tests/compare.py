"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


TABLES = (
    "dealer_reviews", "journey_scores", "topic_assignments", "review_vectors", "journey_labels",
    "idea_requests", "topic_catalog", "catalog_files", "idea_policies", "dashboard_selections",
    "token_vocab",
)


def duckdb_result(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(values: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def assert_same(spark_df, sql: str, base_dir: str) -> None:
    cols = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    names, want = duckdb_result(sql, base_dir)
    assert names == cols, (names, cols)
    a, b = rows(got), rows(want)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
