"""Reports for all saved dashboard selections at once.

A selection filters reviews by store, satisfaction, journey stage and topic; an
empty list does not filter.  Reviews are never paired with every selection:

1. Reviews are reduced to distinct combinations of what selections can ask for.
2. Each selection is posted under the stores and topics it names, or under null
   where it names none.  Rows for null are summed up over all stores or topics
   beforehand, so every selection finds its rows by equal keys.
3. Satisfaction and stages have a handful of values and are checked on the rows
   that met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.functions.text import normalise_items, round3
from dealerlens.operators.dashboard import (
    cell_name,
    flag_mask,
    prepare_catalog,
    prepare_selections,
    quadrant,
    stage_bit,
    unpivot_cells,
    with_topic_hits,
)
from dealerlens.session import cut_lineage

DIMENSIONS = {"store": "store_name", "satisfaction": "satisfaction", "journey": "journey", "topic": "topic"}


def _satisfaction_ok() -> Column:
    return (F.size("sel_sats") == 0) | F.array_contains("sel_sats", F.col("satisfaction"))


def _journey_ok() -> Column:
    return (F.size("sel_journeys") == 0) | (F.col("flag_mask").bitwiseAND(F.col("known_mask")) != 0)


def _post(selections: DataFrame, key: str, named: str, values: str) -> DataFrame:
    """One row per selection and value; a single null where the selection names none."""
    any_value = F.array(F.lit(None)).cast(selections.schema[values].dataType)
    return selections.withColumn(key, F.explode(F.when(F.size(named) == 0, any_value).otherwise(F.col(values))))


def _post_stores(selections: DataFrame) -> DataFrame:
    return _post(selections, "key_store", "sel_stores", "sel_stores")


def _post_topics(selections: DataFrame) -> DataFrame:
    return _post(selections, "key_topic", "sel_topics", "topic_ords")


def _at_store() -> Column:
    return F.col("store_name").eqNullSafe(F.col("key_store"))


def _at_topic() -> Column:
    return F.col("catalog_ord").eqNullSafe(F.col("key_topic"))


# --------------------------------------------------------------------------
# Values that are still available
# --------------------------------------------------------------------------

def review_facts(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (store_name, satisfaction, flag_mask, catalog_ord) of the reviews.

    ``catalog_ord`` is null once for every review and set once for each topic it
    hits, so the number of rows is bounded by stores and topics, not by reviews.
    """
    no_topic = F.array(F.lit(None).cast("int"))
    return cut_lineage(
        with_topic_hits(d, catalog)
        .select("store_name", "satisfaction", flag_mask().alias("flag_mask"),
                F.explode(F.concat(no_topic, F.col("hits"))).alias("catalog_ord"))
        .distinct())


def _available(facts: DataFrame, sel: DataFrame) -> DataFrame:
    """Distinct (selection_id, facet, value): what each dimension offers under the other
    three filters.  The facet ``hit`` holds catalog_ords."""
    every_store = facts.unionByName(
        facts.withColumn("store_name", F.lit(None).cast("string")).distinct())
    topic_posts, store_posts = _post_topics(sel), _post_stores(sel)

    stores = (
        facts.join(topic_posts, _at_topic() & _satisfaction_ok() & _journey_ok())
        .select("selection_id", F.lit("store").alias("facet"), F.col("store_name").alias("value"))
    )
    hits = (
        every_store.where(F.col("catalog_ord").isNotNull())
        .join(store_posts, _at_store() & _satisfaction_ok() & _journey_ok())
        .select("selection_id", F.lit("hit").alias("facet"), F.col("catalog_ord").cast("string").alias("value"))
    )

    def value(facet: str, condition: Column, item: Column) -> Column:
        return F.when(condition, F.struct(F.lit(facet).alias("facet"), item.alias("value")))

    labels = F.array_compact(F.array(
        value("satisfaction", _journey_ok() & F.col("satisfaction").isin(*config.SATISFACTIONS),
              F.col("satisfaction")),
        *[value("journey", _satisfaction_ok() & (F.col("flag_mask").bitwiseAND(F.lit(stage_bit(s))) != 0), F.lit(s))
          for s in config.STAGES]))
    others = (
        every_store.join(_post_topics(store_posts), _at_store() & _at_topic())
        .select("selection_id", F.explode(labels).alias("e")).select("selection_id", "e.facet", "e.value")
    )
    return cut_lineage(stores.unionByName(hits).unionByName(others).distinct())


def _topic_names(available: DataFrame, catalog: DataFrame, sel: DataFrame) -> DataFrame:
    """Per selection, the distinct names of its available topics: stages in the order of the
    selection, then catalog order."""
    stages = available.where(F.col("facet") == "journey").select("selection_id", F.col("value").alias("journey"))
    hits = available.where(F.col("facet") == "hit").select(
        "selection_id", F.col("value").cast("int").alias("catalog_ord"))
    all_stages = F.array(*[F.lit(s) for s in config.STAGES])
    scope = sel.select(
        "selection_id", "valid_sats",
        F.posexplode(F.when(F.size("known_journeys") > 0, F.col("known_journeys"))
                     .otherwise(all_stages)).alias("scope_pos", "journey"))
    topics = prepare_catalog(catalog).select(
        "catalog_ord", "journey", F.col("satisfaction").alias("topic_sat"), "name")
    first = F.row_number().over(Window.partitionBy("selection_id").orderBy("_first")) - 1
    return (
        hits.join(topics, "catalog_ord")
        .join(scope, ["selection_id", "journey"])
        .join(stages, ["selection_id", "journey"], "left_semi")
        .where(F.col("topic_sat").isNull() | (F.size("valid_sats") == 0)
               | F.array_contains("valid_sats", F.col("topic_sat")))
        .groupBy("selection_id", "name").agg(F.min(F.struct("scope_pos", "catalog_ord")).alias("_first"))
        .select("selection_id", first.cast("int").alias("ord"), "name")
    )


def topic_facet(d: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection, distinct topic names with matching reviews under the store,
    satisfaction and journey filters, in scope-stage then catalog order."""
    sel = cut_lineage(prepare_selections(selections, catalog))
    return _topic_names(_available(review_facts(d, catalog), sel), catalog, sel)


def _facets(facts: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    sel = cut_lineage(prepare_selections(selections, catalog))
    available = _available(facts, sel)
    position = F.create_map(*[
        F.lit(x) for names in (config.SATISFACTIONS, config.STAGES) for i, name in enumerate(names)
        for x in (name, i)])
    label = F.create_map(*[F.lit(x) for s in config.STAGES for x in (s, config.STAGE_LABELS[s])])
    is_store, is_stage = F.col("facet") == "store", F.col("facet") == "journey"
    # Stores are sorted by name, the other values by their fixed order.
    order = F.row_number().over(
        Window.partitionBy("selection_id", "facet")
        .orderBy(F.when(~is_store, F.try_element_at(position, F.col("value"))), "value")) - 1
    listed = available.where(F.col("facet") != "hit").select(
        "selection_id", "facet", order.cast("int").alias("ord"), "value",
        F.when(is_stage, F.try_element_at(label, F.col("value"))).otherwise(F.col("value")).alias("label"))
    topics = _topic_names(available, catalog, sel).select(
        "selection_id", F.lit("topic").alias("facet"), "ord", F.col("name").alias("value"),
        F.col("name").alias("label"))
    return listed.unionByName(topics)


def linked_facets(d: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection, the values still available in each dimension under the other filters."""
    return _facets(review_facts(d, catalog), catalog, selections)


def prune_selections(d: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    """Selections without the values that are no longer available under their other filters.

    Dropping a value can make others available or unavailable, so all four lists are
    shortened together until nothing changes.  Reviews are read once; each pass reads only
    their distinct facts.  Every pass but the last drops a value, so the loop ends.
    """
    facts = review_facts(d, catalog)
    lists = list(DIMENSIONS.values())
    current = cut_lineage(selections.select(
        "selection_id", *[normalise_items(F.col(c)).alias(c) for c in lists]))
    while True:
        items = current.select("selection_id", F.explode(F.array(*[
            F.struct(F.lit(facet).alias("facet"), F.col(c).alias("items")) for facet, c in DIMENSIONS.items()
        ])).alias("e")).select("selection_id", "e.facet", F.posexplode("e.items").alias("pos", "value"))
        offered = _facets(facts, catalog, current).select("selection_id", "facet", "value")
        left = items.join(offered, ["selection_id", "facet", "value"], "left_semi").groupBy("selection_id").agg(*[
            F.sort_array(F.collect_list(F.when(F.col("facet") == facet, F.struct("pos", "value")))).alias(c)
            for facet, c in DIMENSIONS.items()])
        shorter = cut_lineage(current.select("selection_id").join(left, "selection_id", "left").select(
            "selection_id", *[F.coalesce(F.col(f"{c}.value"), F.array().cast("array<string>")).alias(c)
                              for c in lists]))
        if _items(shorter) == _items(current):
            return shorter
        current = shorter


def _items(selections: DataFrame) -> int:
    return selections.agg(F.sum(sum(F.size(c) for c in DIMENSIONS.values()))).first()[0] or 0


# --------------------------------------------------------------------------
# Counts and ratings
# --------------------------------------------------------------------------

MEASURES = ("n", "stars_sum", "stars_n")


def _sums() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def review_cells(d: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews counted, and their stars summed, by store, satisfaction, stages and topics hit."""
    stars = F.when(~F.isnan("stars"), F.col("stars"))
    return cut_lineage(
        with_topic_hits(d, catalog)
        .where(F.col("satisfaction").isin(*config.SATISFACTIONS))
        .groupBy("store_name", "satisfaction", flag_mask().alias("flag_mask"), "hits")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(stars).alias("stars_sum"), F.count(stars).alias("stars_n")))


def _every_store(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The cells of each store and, with a null store, those of all stores together."""
    whole = cells.groupBy(*keys).agg(*_sums()).withColumn("store_name", F.lit(None).cast("string"))
    return cells.select("store_name", *keys, *MEASURES).unionByName(whole.select("store_name", *keys, *MEASURES))


def _kept_without_topics(cells: DataFrame, sel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells kept by selections that name no topic."""
    asked = _post_stores(sel.where(F.size("sel_topics") == 0))
    summed = cells.groupBy("store_name", *keys).agg(*_sums())
    return _every_store(summed, keys).join(asked, _at_store() & _satisfaction_ok() & _journey_ok())


def _kept_by_topics(cells: DataFrame, sel: DataFrame) -> DataFrame:
    """Cells kept by selections that name topics.

    A cell that hits several topics of a selection meets it once, under the first of them.
    """
    asked = _post_topics(_post_stores(sel.where(F.size("sel_topics") > 0)))
    keys = ["satisfaction", "flag_mask", "hits"]
    first = F.try_element_at(F.array_intersect("topic_ords", "hits"), F.lit(1))
    return (
        _every_store(cells, keys).withColumn("catalog_ord", F.explode("hits"))
        .join(asked, _at_store() & (F.col("catalog_ord") == F.col("key_topic"))
              & _satisfaction_ok() & _journey_ok() & (first == F.col("key_topic")))
        .drop("catalog_ord")
    )


def selection_heatmaps(d: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    """The eight-cell heatmap for every saved selection; unselected cells are zero."""
    sel = cut_lineage(prepare_selections(selections, catalog))
    cells = review_cells(d, catalog)
    columns = ["selection_id", "known_journeys", "satisfaction", "flag_mask", "n"]
    kept = _kept_without_topics(cells, sel, ["satisfaction", "flag_mask"]).select(*columns).unionByName(
        _kept_by_topics(cells, sel).select(*columns))
    grid = [(s, p) for s in config.STAGES for p in config.SATISFACTIONS]

    def counted(stage: str, polarity: str) -> Column:
        selected = (F.size("known_journeys") == 0) | F.array_contains("known_journeys", F.lit(stage))
        flagged = F.col("flag_mask").bitwiseAND(F.lit(stage_bit(stage))) != 0
        return F.sum(F.when(selected & flagged & (F.col("satisfaction") == polarity), F.col("n")).otherwise(0))

    counts = kept.groupBy("selection_id").agg(*[counted(s, p).alias(cell_name(s, p)) for s, p in grid])
    filled = sel.select("selection_id").join(counts, "selection_id", "left").select(
        "selection_id", *[F.coalesce(F.col(cell_name(s, p)), F.lit(0)).alias(cell_name(s, p)) for s, p in grid])
    return unpivot_cells(filled, ["selection_id"]).select(
        "selection_id", "journey", "journey_label", "satisfaction", "count")


def selection_topic_quadrants(d: DataFrame, catalog: DataFrame, selections: DataFrame) -> DataFrame:
    """Topic sizes, mean ratings and priority quadrants within every saved selection.

    Only the stages, polarities and topic names a selection lists are reported.  Medians and
    quadrant are null for topics without a rating; a selection without reviews gives no rows.
    """
    sel = cut_lineage(prepare_selections(selections, catalog))
    cells = review_cells(d, catalog)
    by_topic = cells.withColumn("catalog_ord", F.explode("hits"))
    columns = ["selection_id", "sel_topics", "known_journeys", "satisfaction", "catalog_ord", *MEASURES]
    kept = (
        _kept_without_topics(by_topic, sel, ["satisfaction", "flag_mask", "catalog_ord"]).select(*columns)
        .unionByName(_kept_by_topics(cells, sel).withColumn("catalog_ord", F.explode("hits")).select(*columns))
    )
    topics = prepare_catalog(catalog).select(
        "catalog_ord", "journey", F.col("satisfaction").alias("topic_sat"), "name")
    stats = (
        kept.join(topics, "catalog_ord")
        .where((F.col("topic_sat").isNull() | (F.col("topic_sat") == F.col("satisfaction")))
               & ((F.size("known_journeys") == 0) | F.array_contains("known_journeys", F.col("journey")))
               & ((F.size("sel_topics") == 0) | F.array_contains("sel_topics", F.col("name"))))
        .groupBy("selection_id", "journey", "satisfaction", "catalog_ord", "name").agg(*_sums())
        .withColumn("size", F.col("n").cast("bigint"))
        .withColumn("avg_rating", round3(F.try_divide("stars_sum", "stars_n")))
    )
    cell = Window.partitionBy("selection_id", "journey", "satisfaction")
    usable = F.col("avg_rating") > 0
    return (
        stats.withColumn("rank", F.row_number().over(cell.orderBy(F.col("size").desc(), "catalog_ord")).cast("int"))
        .withColumn("size_median", F.when(usable, F.median(F.when(usable, F.col("size").cast("double"))).over(cell)))
        .withColumn("rating_median", F.when(usable, F.median(F.when(usable, F.col("avg_rating"))).over(cell)))
        .select("selection_id", "journey", "satisfaction", "catalog_ord", "name", "size", "avg_rating", "rank",
                "size_median", "rating_median", F.when(usable, quadrant()).alias("quadrant"))
    )
