"""Dashboard analytics over processed reviews.

``D`` is the dashboard view of processed reviews (:func:`read_processed_reviews`).
Design points for large inputs:

* Heatmaps are one aggregate with a ``count_if`` per cell, unpivoted
  afterwards: one scan, partial aggregation, no join to a cell grid and no
  zero-filling join.
* The topic catalog is bounded (at most ``K`` topics per stage and polarity),
  so it is attached to every review as one literal array of
  ``(catalog_ord, journey, satisfaction, tokens)``; each review's matching
  topics are computed in the same pass as the scan, without shuffling review
  text.
* A single selection becomes plain predicates; many selections at once are
  evaluated in :mod:`dealerlens.operators.selections`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.functions.text import distinctive_tokens, evaluate_once, hits_tokens, normalise_items, round3

MAX_CATALOG_TOPICS = 10_000


def _empty(element: str) -> Column:
    return F.array().cast(f"array<{element}>")


# --------------------------------------------------------------------------
# The dashboard view
# --------------------------------------------------------------------------

def coerce_flag(c: Column, dtype: str) -> Column:
    """A stage flag as an integer: numbers truncated toward zero; null, NaN or text -> 0."""
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return F.coalesce(c.cast("int"), F.lit(0))
    as_double = c.try_cast("double") if dtype == "string" else c.cast("double")
    return F.when(as_double.isNull() | F.isnan(as_double), F.lit(0)).otherwise(
        as_double.cast("long").cast("int")
    )


def read_processed_reviews(processed: DataFrame) -> DataFrame:
    """D: text nulls become ``""``, flags become integers, ``review_lc`` is added."""
    dtypes = dict(processed.dtypes)
    return processed.select(
        "review_id",
        F.coalesce(F.col("store_name"), F.lit("")).alias("store_name"),
        "stars",
        F.coalesce(F.col("review"), F.lit("")).alias("review"),
        F.lower(F.coalesce(F.col("review"), F.lit(""))).alias("review_lc"),
        F.coalesce(F.col("satisfaction"), F.lit("")).alias("satisfaction"),
        *[
            coerce_flag(F.col(config.pred_col(s)), dtypes[config.pred_col(s)]).alias(config.pred_col(s))
            for s in config.STAGES
        ],
    )


def stage_bit(stage: str) -> int:
    return 1 << config.STAGES.index(stage)


def flag_mask() -> Column:
    """The row's stage flags as a bitmask (bit i set when stage i is flagged)."""
    return sum(
        (F.when(F.col(config.pred_col(s)) == 1, F.lit(stage_bit(s))).otherwise(F.lit(0))
         for s in config.STAGES),
        F.lit(0),
    ).cast("int")


# --------------------------------------------------------------------------
# Heatmaps
# --------------------------------------------------------------------------

def cell_name(stage: str, sat: str) -> str:
    return f"{stage}__{sat}"


def _cell_counts(df: DataFrame, group_cols: Sequence[str], weight: Column | None = None) -> DataFrame:
    aggs = []
    for s in config.STAGES:
        for p in config.SATISFACTIONS:
            hit = (F.col(config.pred_col(s)) == 1) & (F.col("satisfaction") == p)
            aggs.append(
                (F.count_if(hit) if weight is None else F.sum(F.when(hit, weight).otherwise(0)))
                .alias(cell_name(s, p))
            )
    grouped = df.groupBy(*group_cols) if group_cols else df
    return grouped.agg(*aggs)


def unpivot_cells(counts: DataFrame, keep: Sequence[str]) -> DataFrame:
    entries = []
    for i, s in enumerate(config.STAGES):
        for k, p in enumerate(config.SATISFACTIONS):
            entries.append(
                f"'{s}', '{config.STAGE_LABELS[s]}', {i + 1}, '{p}', {k + 1}, `{cell_name(s, p)}`"
            )
    stack = (f"stack({len(entries)}, {', '.join(entries)}) as "
             "(journey, journey_label, journey_ord, satisfaction, satisfaction_ord, count)")
    return counts.selectExpr(*[f"`{c}`" for c in keep], stack).select(
        *keep, "journey", "journey_label", F.col("journey_ord").cast("int"),
        "satisfaction", F.col("satisfaction_ord").cast("int"), F.col("count").cast("bigint"),
    )


def journey_heatmap(d: DataFrame) -> DataFrame:
    """Eight cells (stage x satisfaction): reviews flagged for the stage with that label."""
    return unpivot_cells(_cell_counts(d, []), [])


def store_heatmaps(d: DataFrame) -> DataFrame:
    """The eight-cell heatmap per store (zeros included)."""
    return unpivot_cells(_cell_counts(d, ["store_name"]), ["store_name"]).select(
        "store_name", "journey", "satisfaction", "count"
    )


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """One row per stage with its positive and negative counts."""
    return (
        cells.groupBy("journey", "journey_label", "journey_ord")
        .agg(
            F.sum(F.when(F.col("satisfaction") == "positive", F.col("count")).otherwise(0))
            .cast("bigint").alias("positive"),
            F.sum(F.when(F.col("satisfaction") == "negative", F.col("count")).otherwise(0))
            .cast("bigint").alias("negative"),
        )
    )


def heatmap_intensity(cells: DataFrame) -> DataFrame:
    """Shade ``0.2 + 0.75 * count / max`` relative to the busiest cell of the same polarity."""
    top = F.max("count").over(Window.partitionBy("satisfaction"))
    return cells.select(
        "journey", "satisfaction", "count",
        F.when((F.col("count") == 0) | (top == 0), F.lit(0.08))
        .otherwise(F.lit(0.2) + F.lit(0.75) * F.col("count") / top).alias("intensity"),
    )


# --------------------------------------------------------------------------
# Catalog topics and matching
# --------------------------------------------------------------------------

def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their distinctive tokens; ``catalog_ord`` orders them."""
    ordered = catalog if "catalog_ord" in catalog.columns else catalog.withColumnRenamed(
        "topic_ord", "catalog_ord")
    return ordered.select(
        F.col("catalog_ord").cast("int").alias("catalog_ord"),
        "journey", "satisfaction", F.col("topic_id").cast("int").alias("topic_id"), "name",
        F.coalesce(F.col("keywords"), _empty("string")).alias("keywords"),
        F.col("document_count").cast("bigint").alias("document_count"),
        distinctive_tokens(F.col("keywords"), F.col("name")).alias("distinctive"),
    )


def distinctive_keywords(catalog: DataFrame) -> DataFrame:
    return prepare_catalog(catalog).select("catalog_ord", "distinctive")


def catalog_array(catalog: DataFrame, max_topics: int = MAX_CATALOG_TOPICS) -> Column:
    """The catalog as one literal array column, checked against a size bound.

    The catalog holds at most ``K`` topics per stage and polarity, so shipping
    it with every task is cheap; the bound turns a malformed catalog into an
    error instead of a huge task closure.
    """
    rows = (
        prepare_catalog(catalog)
        .select("catalog_ord", "journey", "satisfaction", "distinctive")
        .limit(max_topics + 1)
        .collect()
    )
    if len(rows) > max_topics:
        raise ValueError(f"topic catalog has more than {max_topics} topics")
    items = [
        F.struct(
            F.lit(r["catalog_ord"]).cast("int").alias("catalog_ord"),
            F.lit(stage_bit(r["journey"]) if r["journey"] in config.STAGES else 0).alias("bit"),
            F.lit(r["journey"]).cast("string").alias("journey"),
            F.lit(r["satisfaction"]).cast("string").alias("satisfaction"),
            F.array(*[F.lit(t) for t in r["distinctive"]]).cast("array<string>").alias("tokens"),
        )
        for r in sorted(rows, key=lambda r: r["catalog_ord"])
    ]
    if not items:
        return F.array().cast(
            "array<struct<catalog_ord:int,bit:int,journey:string,satisfaction:string,tokens:array<string>>>")
    return F.array(*items)


def _topics_hit(topics: Column) -> Column:
    """The topics whose stage the review is flagged for and whose tokens hit its text."""
    review = F.struct(flag_mask().alias("flags"), F.col("review_lc").alias("text"))
    return evaluate_once(review, lambda r: F.filter(
        topics, lambda t: (r["flags"].bitwiseAND(t["bit"]) != 0) & hits_tokens(r["text"], t["tokens"])))


def with_topic_hits(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``hits``: catalog_ords of topics whose stage the review is flagged for and
    whose tokens occur in its text (polarity ignored)."""
    return d.withColumn("hits", F.transform(_topics_hit(catalog_array(catalog)), lambda t: t["catalog_ord"]))


def match_topic_keywords(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (review, topic) pair where the review is flagged for the topic's
    stage and the topic has no tokens or one of them occurs in the review."""
    return with_topic_hits(d, catalog).select(
        "review_id", F.explode("hits").alias("catalog_ord")
    )


# --------------------------------------------------------------------------
# Topic statistics and priority quadrants
# --------------------------------------------------------------------------

def _cell_topic_hits(d: DataFrame, catalog: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """(keys, journey, satisfaction, catalog_ord, stars) for each review and topic of a
    flagged stage whose polarity is null or the review's."""
    keep = F.filter(
        _topics_hit(catalog_array(catalog)),
        lambda t: t["satisfaction"].isNull() | (t["satisfaction"] == F.col("satisfaction")),
    )
    return (
        d.where(F.col("satisfaction").isin(*config.SATISFACTIONS))
        .select(*extra_keys, "satisfaction", "stars", F.explode(keep).alias("t"))
        .select(*extra_keys, F.col("t.journey").alias("journey"), "satisfaction",
                F.col("t.catalog_ord").alias("catalog_ord"), "stars")
    )


def _topic_stats(d: DataFrame, catalog: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    keys = [*extra_keys, "journey", "satisfaction", "catalog_ord"]
    valid_stars = F.when(~F.isnan("stars"), F.col("stars"))
    sized = (
        _cell_topic_hits(d, catalog, extra_keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("size"), F.avg(valid_stars).alias("_avg"))
    )
    cat = prepare_catalog(catalog).select(
        "catalog_ord", "topic_id", "name", F.col("satisfaction").alias("topic_satisfaction"),
        "document_count", "distinctive", "keywords",
    )
    rank = F.row_number().over(
        Window.partitionBy(*extra_keys, "journey", "satisfaction")
        .orderBy(F.col("size").desc(), F.col("catalog_ord"))
    )
    return (
        sized.join(F.broadcast(cat), "catalog_ord")
        .select(
            *extra_keys, "journey", "satisfaction", "catalog_ord", "topic_id", "name",
            "topic_satisfaction", F.col("size").cast("bigint"),
            round3(F.col("_avg")).alias("avg_rating"), "document_count",
            F.when(F.size("distinctive") > 0, F.col("distinctive"))
            .otherwise(F.slice("keywords", 1, 5)).alias("keywords"),
            rank.cast("int").alias("rank"),
        )
    )


def topic_stats(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (stage, satisfaction) cell and topic: matching reviews and their mean rating."""
    return _topic_stats(d, catalog, [])


def quadrant() -> Column:
    """A topic's quadrant from its size and rating and the medians of its cell."""
    high_size = F.col("size") >= F.col("size_median")
    return (
        F.when(F.col("avg_rating") < F.col("rating_median"),
               F.when(high_size, F.lit("critical")).otherwise(F.lit("watch")))
        .otherwise(F.when(high_size, F.lit("highVolume")).otherwise(F.lit("lowPriority")))
    )


def _quadrants(stats: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    usable = stats.where((F.col("size") > 0) & (F.col("avg_rating") > 0))
    cell = Window.partitionBy(*extra_keys, "journey", "satisfaction")
    size_median = F.median(F.col("size").cast("double")).over(cell)
    rating_median = F.median("avg_rating").over(cell)
    labelled = usable.select(
        *extra_keys, "journey", "satisfaction", "catalog_ord", "size", "avg_rating",
        size_median.alias("size_median"), rating_median.alias("rating_median"),
    )
    label_map = F.create_map(*[
        F.lit(x)
        for p, labels in config.QUADRANT_LABELS.items()
        for key, text in labels.items()
        for x in (f"{p}:{key}", text)
    ])
    with_quadrant = labelled.withColumn("quadrant", quadrant())
    return with_quadrant.withColumn(
        "quadrant_label",
        F.try_element_at(label_map, F.concat_ws(":", F.col("satisfaction"), F.col("quadrant"))),
    )


def topic_quadrants(stats: DataFrame) -> DataFrame:
    """Classify each cell's usable topics against the cell's size and rating medians."""
    return _quadrants(stats, [])


def store_topic_quadrants(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """Topic quadrants computed separately for every store."""
    stats = _topic_stats(d, catalog, ["store_name"])
    return _quadrants(stats, ["store_name"]).select(
        "store_name", "journey", "satisfaction", "catalog_ord", "size", "avg_rating", "quadrant"
    )


# --------------------------------------------------------------------------
# Saved selections and filters
# --------------------------------------------------------------------------

def resolve_topic_names(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each selection's topic names resolved to catalog topics in every stage.

    Names are taken in list order and matched exactly; of the resulting
    sequence only the first topic per (journey, topic_id) is kept.
    """
    items = selections.select(
        "selection_id", F.posexplode(normalise_items(F.col("topic"))).alias("item_pos", "name")
    )
    cat = prepare_catalog(catalog).select("catalog_ord", "journey", "topic_id", "name")
    first = F.row_number().over(
        Window.partitionBy("selection_id", "journey", "topic_id").orderBy("item_pos", "catalog_ord")
    )
    return (
        items.join(F.broadcast(cat), "name")
        .withColumn("_first", first)
        .where(F.col("_first") == 1)
        .select("selection_id", "journey", "topic_id", "catalog_ord", "name")
    )


def prepare_selections(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalised selection lists plus the catalog_ords their topic names resolve to."""
    resolved = (
        resolve_topic_names(selections, catalog)
        .groupBy("selection_id")
        .agg(F.collect_set("catalog_ord").alias("topic_ords"))
    )
    stages = F.array(*[F.lit(s) for s in config.STAGES])
    pols = F.array(*[F.lit(p) for p in config.SATISFACTIONS])
    base = selections.select(
        "selection_id",
        normalise_items(F.col("store_name")).alias("sel_stores"),
        normalise_items(F.col("satisfaction")).alias("sel_sats"),
        normalise_items(F.col("journey")).alias("sel_journeys"),
        normalise_items(F.col("topic")).alias("sel_topics"),
    )
    return (
        base.join(resolved, "selection_id", "left")
        .withColumn("topic_ords", F.coalesce(F.col("topic_ords"), _empty("int")))
        .withColumn("known_journeys",
                    F.filter("sel_journeys", lambda j: F.array_contains(stages, j)))
        .withColumn("valid_sats", F.filter("sel_sats", lambda p: F.array_contains(pols, p)))
        .withColumn("known_mask", sum(
            (F.when(F.array_contains("known_journeys", F.lit(st)), F.lit(stage_bit(st))).otherwise(F.lit(0))
             for st in config.STAGES), F.lit(0)).cast("int"))
    )


def _is_any_topic(topics: list) -> Column:
    """The review hits one of the topics: it is flagged for the topic's stage and holds one of
    its tokens (a topic without tokens hits every review of its stage)."""
    def hit(text: Column) -> Column:
        found = F.lit(False)
        for t in topics:
            if t["journey"] in config.STAGES:
                words = [F.contains(text, F.lit(w)) for w in t["distinctive"]]
                found |= (F.col(config.pred_col(t["journey"])) == 1) & (reduce(or_, words) if words else F.lit(True))
        return found

    return evaluate_once(F.col("review_lc"), hit)


def _filter_one(d: DataFrame, selections: DataFrame, catalog: DataFrame, selection_id: int,
                dimensions: Sequence[str]) -> DataFrame:
    """Reviews kept by the named dimensions of one saved selection.

    The selection is one row of dashboard state, so it is read first and becomes plain
    predicates, which need no join.  An unknown selection keeps nothing.
    """
    chosen = selections.where(F.col("selection_id") == selection_id)
    row = prepare_selections(chosen, catalog).first()
    if row is None:
        return d.where(F.lit(False)).select("review_id")
    kept = F.lit(True)
    if "store" in dimensions and row["sel_stores"]:
        kept &= F.col("store_name").isin(row["sel_stores"])
    if "satisfaction" in dimensions and row["sel_sats"]:
        kept &= F.col("satisfaction").isin(row["sel_sats"])
    if "journey" in dimensions and row["sel_journeys"]:
        flagged = [F.col(config.pred_col(s)) == 1 for s in row["known_journeys"]]
        kept &= reduce(or_, flagged, F.lit(False))
    if "topic" in dimensions and row["sel_topics"]:
        kept &= _is_any_topic(
            prepare_catalog(catalog).where(F.col("catalog_ord").isin(row["topic_ords"])).collect())
    return d.where(kept).select("review_id")


def filter_by_store(d: DataFrame, selections: DataFrame, catalog: DataFrame,
                    selection_id: int) -> DataFrame:
    return _filter_one(d, selections, catalog, selection_id, ["store"])


def filter_by_satisfaction(d: DataFrame, selections: DataFrame, catalog: DataFrame,
                           selection_id: int) -> DataFrame:
    return _filter_one(d, selections, catalog, selection_id, ["satisfaction"])


def filter_by_journey(d: DataFrame, selections: DataFrame, catalog: DataFrame,
                      selection_id: int) -> DataFrame:
    return _filter_one(d, selections, catalog, selection_id, ["journey"])


def filter_by_topic(d: DataFrame, selections: DataFrame, catalog: DataFrame,
                    selection_id: int) -> DataFrame:
    return _filter_one(d, selections, catalog, selection_id, ["topic"])


def filter_reviews(d: DataFrame, selections: DataFrame, catalog: DataFrame,
                   selection_id: int) -> DataFrame:
    """All four filters of a selection combined with AND."""
    return _filter_one(d, selections, catalog, selection_id, ["store", "satisfaction", "journey", "topic"])
