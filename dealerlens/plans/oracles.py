"""Reference SQL (DuckDB dialect) for queries whose result SQL states exactly.

Each query's SQL lives in its own ``.sql`` file beside the plan modules and is
written over the raw tables, registered as views under their table names.
Shared steps are prefixed as common table expressions: ``processed_reviews_cte``
(reading, cleaning, labelling, merging saved predictions), ``topic_matches_cte``
(catalog tokens and review-topic hits), ``selections_cte`` (normalised saved
selections and their resolved topics), ``evidence_cte`` (reviews behind each idea
request) and ``topic_build_cte`` (slices, kept
topics, c-TF-IDF keywords, samples and fallback names).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _load() -> dict[str, str]:
    ctes = {p.stem: p.read_text(encoding="utf-8") for p in _HERE.glob("*_cte.sql")}
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        name = path.stem
        if name.endswith("_cte"):
            continue
        body = path.read_text(encoding="utf-8")
        needed = _needed(body, ctes)
        parts = [ctes[c] for c in _CTE_ORDER if c in needed]
        out[name] = "\n".join(parts + [body])
    return out


def _needed(text: str, ctes: dict[str, str]) -> set[str]:
    """Common table expressions a query uses, directly or through other ones."""
    found: set[str] = set()
    pending = [text]
    while pending:
        current = pending.pop()
        for cte_name, cte in ctes.items():
            if cte_name not in found and f"-- uses: {cte_name}" in current:
                found.add(cte_name)
                pending.append(cte)
    return found


# Later common table expressions continue the WITH list of earlier ones.
_CTE_ORDER = ["processed_reviews_cte", "topic_matches_cte", "selections_cte", "evidence_cte",
              "topic_build_cte"]


ORACLE_SQL: dict[str, str] = _load()
