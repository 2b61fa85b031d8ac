"""Groups of near-duplicate texts, by a chosen-path similarity join.

A text is the set of its distinct runs of five words.  Texts with equal sets
count as one.  Each set is reduced to 128 minwise tokens.  Four independent
trees branch on chosen tokens: sets that agree on a token go down the same
branch, so alike sets meet again and unlike ones part.  Small nodes are
compared exhaustively.  The sets of large ones are joined exactly, by the
rarest of their runs.  Every pair found is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.components import connected_components
from dealerlens.llm.words import chunks, distinct_in_texts, find_words, mix, shingles
from dealerlens.session import cut_lineage

WIDTH = 5
PERCENT = 75
TOKENS = 128
TREES = 4
LEAF = 24
# Two tokens are chosen in every node.  A pair at the threshold is together in
# one of the last nodes of a tree with a chance of nine in ten.
_LEVELS = 3
_CHOICES = TOKENS // 16
# Pairs that share fewer tokens fall short of the threshold by over four
# standard deviations of the estimate.
_LEAST_SHARED = 0.58
# Runs of a crowd whose counts are known to every task.
_COMMON = 100_000
# Runs on either side of a comparison that one task makes.
_BLOCK = 1 << 18
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and minwise tokens of each text's set."""
    for batch in batches:
        for first, data, bounds in chunks(batch.column(1)):
            runs, at = distinct_in_texts(*shingles(find_words(data, bounds), WIDTH))
            sizes = np.diff(at)
            some = np.flatnonzero(sizes)
            tokens = np.zeros((len(sizes), TOKENS), dtype="<u4")
            one, two = np.zeros(len(sizes), dtype=np.uint64), np.zeros(len(sizes), dtype=np.uint64)
            if len(some):
                starts = at[:-1][some]
                one[some] = np.add.reduceat(mix(runs), starts)
                two[some] = np.add.reduceat(mix(runs ^ _SEEDS[0]), starts)
                for k in range(TOKENS):
                    tokens[some, k] = np.minimum.reduceat(runs * _SEEDS[k], starts) >> np.uint64(32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(first, len(sizes)), "n_shingles": pa.array(sizes, pa.int64()),
                "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64)),
                "tokens": pa.array([x.tobytes() for x in tokens], pa.binary())})


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow all chosen paths of every set to the last nodes."""
    for whole in batches:
        for start in range(0, whole.num_rows, 4096):
            batch = whole.slice(start, 4096)
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u4").reshape(-1, TOKENS).astype(np.uint64)
            rows = np.tile(np.arange(len(tokens)), TREES)
            paths = np.repeat(np.arange(TREES, dtype=np.uint64), len(tokens))
            for level in range(_LEVELS):
                drawn = mix(paths + np.uint64(level))
                choice = (drawn % np.uint64(_CHOICES)).astype(np.int64)
                other = (choice + 1 + ((drawn >> np.uint64(8)) % np.uint64(_CHOICES - 1)).astype(np.int64)) % _CHOICES
                places = [level * _CHOICES + c for c in (choice, other)]
                paths = np.concatenate([mix(paths ^ mix(tokens[rows, p] + (p.astype(np.uint64) << np.uint64(32)))) for p in places])
                rows = np.tile(rows, 2)
            yield pa.RecordBatch.from_pydict({"node": pa.array(paths.view(np.int64)), "id": batch.column(0).take(pa.array(rows))})


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose minwise tokens agree often enough."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u4").reshape(-1, TOKENS) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == two).mean(axis=1) >= _LEAST_SHARED))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in chunks(batch.column(1)):
            runs, at = distinct_in_texts(*shingles(find_words(data, bounds), WIDTH))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).slice(first, len(bounds) - 1),
                "runs": pa.array([runs[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())})


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = []
        for one, two in zip(batch.column(2), batch.column(3), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, two))
            shared = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _compare_block(block: pa.Table) -> pa.Table:
    """Links from the strays of a block to its members, one for each stray and other group."""
    stray, ids, groups = (block.column(c).to_numpy() for c in ("stray", "id", "group"))
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in block.column("runs")]
    sizes = np.array([len(x) for x in sets])
    members, found = np.flatnonzero(~stray), [np.zeros((2, 0), dtype=np.int64)]
    if len(members):
        runs, at = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
        starts = np.cumsum(sizes[members]) - sizes[members]
        for s in np.flatnonzero(stray):
            held = np.zeros(len(runs), dtype=np.int64)
            place = np.minimum(np.searchsorted(runs, sets[s]), len(runs) - 1)
            held[place[runs[place] == sets[s]]] = 1
            shared = np.add.reduceat(held[at], starts)
            linked = members[(100 * shared >= PERCENT * (sizes[s] + sizes[members] - shared)) & (groups[members] != groups[s])]
            other = linked[np.unique(groups[linked], return_index=True)[1]]
            found.append(np.stack([np.full(len(other), ids[s]), ids[other]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add ``name`` of ``values`` for both ids of each pair."""
    one = values.select(F.col("id").alias("a"), F.col(name).alias("one"))
    two = values.select(F.col("id").alias("b"), F.col(name).alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")


def _candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of sets that meet in a small node, and the ids of those that are in a large one."""
    nodes = cut_lineage(sets.select("id", "tokens").mapInArrow(_branch, "node long, id long"), "nodes")
    sizes = cut_lineage(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).where("n > 1"), "node-sizes")
    met = nodes.join(sizes.where("n > 2").select("node", "n"), "node")
    members = met.where(f"n <= {LEAF}").groupBy("node").agg(F.collect_list("id").alias("ids"))
    pairs = members.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")).where("a < b")
    return pairs.unionByName(sizes.where("n = 2").select("a", "b")).distinct(), met.where(f"n > {LEAF}").select("id").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in batch.column(1).slice(start, 1024)]
            yield pa.RecordBatch.from_pydict({"node": pa.array(np.concatenate(sets))})


def _first_runs(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put each set in the order of ``_meetings`` and return its first runs; ``common`` is sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = np.frombuffer(x.as_buffer(), dtype=np.int64)
                held = np.zeros(len(runs), dtype=np.int64)
                if len(common):
                    place = np.minimum(np.searchsorted(common, runs), len(common) - 1)
                    held = np.where(common[place] == runs, counts[place], 0)
                left = len(runs) - np.arange(len(runs))
                first = np.flatnonzero(100 * left >= PERCENT * len(runs))
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(runs[np.lexsort((runs, held))[first]]), "id": pa.array(np.full(len(first), i)),
                    "size": pa.array(np.full(len(first), len(runs))), "early": pa.array((100 + PERCENT) * left[first] >= 2 * PERCENT * len(runs))})

    return run


def _meetings(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Where the sets of a crowd meet: ``node`` (a run), ``id``, ``size`` and ``early``.

    All sets are put in one order, common runs last.  Of two linked sets, the
    first run that both have comes so early that enough runs for a link are left,
    and in the smaller set (``early``) enough for a link with a set no smaller.
    So texts that share much, but each have enough of their own, never meet.
    Any order finds all links; the counts of the most common runs make it a short search.
    """
    full = _full_sets(ids, texts)
    counts = full.mapInArrow(_runs, "node long").groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(f"n > {LEAF}")
    common = counts.orderBy(F.desc("n"), "node").limit(_COMMON).toPandas().sort_values("node")
    find = _first_runs(common["node"].to_numpy("int64"), common["n"].to_numpy("int64"))
    return cut_lineage(full.mapInArrow(find, "node long, id long, size long, early boolean"), "meetings")


def _full_sets(ids: DataFrame, texts: DataFrame) -> DataFrame:
    wanted = texts.join(ids.distinct().hint("merge"), "id", "left_semi").select("id", "text")
    return cut_lineage(wanted.mapInArrow(_sets, "id long, runs binary"), "sets").dropDuplicates(["id"])


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    alike = cut_lineage(_with_both(pairs, sets, "tokens").mapInArrow(_alike, "a long, b long"), "alike")
    full = _full_sets(alike.select(F.explode(F.array("a", "b")).alias("id")), texts)
    return cut_lineage(_with_both(alike, full, "runs").mapInArrow(_confirm, "a long, b long"), "links")


def _links_across(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Links from sets outside a group to the group and to others that met it.

    ``met`` has the ``main`` group of a node, and ``id``, ``group``, ``size`` and ``early`` of
    its members.  One side of a link is early.  A set meets a group in many nodes, but is
    compared with it once.  Both sides are cut into blocks and each task compares one
    block with another on the full sets, so pairs are never rows.
    """
    met = met.groupBy("main", "id", "group", "size").agg(F.max("early").alias("early"))
    stray = F.col("group") != F.col("main")
    # Early strays are compared with all members, late ones with the early members.
    sides = met.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first")).select(
        "main", "first", "id", "group", "size", (stray & (F.col("early") == F.col("first"))).alias("down_side"), (F.col("early") | F.col("first")).alias("across_side"))
    sides = cut_lineage(sides.where("down_side or across_side"), "met")
    blocks = sides.groupBy("main", "first").agg(
        F.ceil(F.sum(F.when(F.col("down_side"), F.col("size"))) / _BLOCK).alias("down"),
        F.ceil(F.sum(F.when(F.col("across_side"), F.col("size"))) / _BLOCK).alias("across")).where("down > 0 and across > 0")
    placed = cut_lineage(sides.join(blocks, ["main", "first"]), "met-by-strays")

    def deal(own: str, other: str, strays: bool) -> DataFrame:
        return placed.where(f"{own}_side").select(
            "main", "first", "id", "group", F.lit(strays).alias("stray"), F.expr(f"pmod(xxhash64(id), {own})").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    dealt = deal("across", "down", False).unionByName(deal("down", "across", True))
    full = _full_sets(placed.select("id"), texts).where("length(runs) > 0")
    return cut_lineage(dealt.join(full, "id").groupBy("main", "first", "down", "across").applyInArrow(_compare_block, "a long, b long").distinct(), "links-across")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked where the distinct five-word runs they share are
    at least 75 % of those that either has.  A text of one to four words is one
    run; a null, empty or blank text has none and is linked with nothing.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own id).

    Ids should be unique.  A row that repeats an id and text is in the same
    group and kept alike; a row with a null id is kept and has no group.  Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    described = cut_lineage(texts.mapInArrow(_describe, "doc_id long, n_shingles long, one long, two long, tokens binary"), "described")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    sets = cut_lineage(usable.groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")), "distinct-sets")
    pairs, crowd = _candidates(sets)
    met = _meetings(crowd, texts)
    # In a crowd all are compared with one early member, and then those outside its group with the rest.
    firsts = cut_lineage(met.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("early"), F.col("id"))).alias("least"))
                         .where("n > 1 and least is not null").select("node", "least"), "firsts")
    met = cut_lineage(met.join(firsts, "node").select("least", "id", "size", "early").distinct(), "met-firsts")
    pivots = met.where("id != least").select(F.least("id", "least").alias("a"), F.greatest("id", "least").alias("b"))
    links = _links(pairs.unionByName(pivots).distinct(), sets, texts)
    groups = cut_lineage(connected_components(links), "groups")
    grouped = met.join(groups, "id", "left").select("least", "id", "size", "early", F.coalesce("component", "id").alias("group"))
    first = grouped.where("id = least").select("least", F.col("group").alias("main")).distinct()
    more = _links_across(grouped.join(first, "least").select("main", "id", "group", "size", "early"), texts)
    if not more.isEmpty():
        groups = cut_lineage(connected_components(links.unionByName(more)), "groups")
    grouped = (sets.select(F.col("one").alias("_one"), F.col("two").alias("_two"), "id").join(groups, "id", "left")
               .select("_one", "_two", F.coalesce("component", "id").alias("_group")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id"))
    return (described.join(grouped, (F.col("n_shingles") > 0) & (F.col("one") == F.col("_one")) & (F.col("two") == F.col("_two")), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
