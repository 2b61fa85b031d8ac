"""The best documents for each query text, by impact vectors in buckets of similar length.

A document is a vector with one coordinate per query term, its impact there.  The
score is an inner product with the query's weights, so it is at most the product
of both lengths.  Vectors are ordered by length.  A bucket whose longest vector
cannot reach what a query already has is left out whole.  In the others, the
query's heaviest coordinates are added up and the rest is bounded by the lengths
that remain.  What survives is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.llm.ranks import number_rows
from dealerlens.llm.words import Words, chunks, find_words, ranges, text_bytes
from dealerlens.session import cut_lineage

QUERIES_PER_PASS = 2000
TOP = 50
BUCKET = 4096
# About so many of the longest vectors, or this share of all if that is more, give
# every query its first threshold.
FIRST_VECTORS, FIRST_SHARE = 4 * BUCKET, 1e-3
# The heaviest coordinates of a query are added up until so much of its weight is left.
LIGHT = 0.1
# Bounds are sums of rounded numbers.
_SLACK = 1 + 1e-9

_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
for _kept in b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz":
    _TERM_BYTES[_kept] = _kept


def _terms(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return find_words(_TERM_BYTES[data], bounds)


def _count(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms of each text, and how often it has each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1)):
                words = _terms(data, bounds)
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                used = known[at] == words.hashes
                places, often = np.unique(words.owners()[used] * len(known) + at[used], return_counts=True)
                cuts = pa.array(np.searchsorted(places, np.arange(len(bounds)) * len(known)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, len(bounds) - 1), "n": pa.array(np.diff(words.bounds), pa.int64()),
                    "terms": pa.ListArray.from_arrays(cuts, pa.array(places % len(known), pa.int32())),
                    "often": pa.ListArray.from_arrays(cuts, pa.array(often, pa.int64()))})

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each row's values start."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _impacts(weights, n_docs: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Impacts in place of counts, and the length of the vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, bounds = _lists(batch.column(2))
            often = _lists(batch.column(3))[0]
            size = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * often // (1000 * often + 20 * np.repeat(size, np.diff(bounds)))
            squares = np.concatenate([[0.0], np.cumsum(weights.value[terms] * impacts.astype(float) ** 2)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "length": pa.array(np.sqrt(np.diff(squares[bounds]))),
                "terms": batch.column(2), "impacts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(impacts, pa.int32()))})

    return run


@dataclass
class Search:
    """Queries as sets of terms with weights, and what a document must reach for each."""

    queries: list[np.ndarray]
    weights: np.ndarray
    reach: np.ndarray
    top: int

    def __post_init__(self) -> None:
        # Each query's terms by falling weight, and the weight that is left after each.
        self.queries = [q[np.argsort(-self.weights[q], kind="stable")] for q in self.queries]
        self.lengths = np.array([math.sqrt(self.weights[q].sum()) for q in self.queries])

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search all vectors of a task; the best of each query go out at its end."""
        reach = self.reach.copy()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, BUCKET):
                part = batch.slice(first, BUCKET)
                terms, bounds = _lists(part.column(2))
                bucket = _Bucket(part.column(0).to_numpy(), part.column(1).to_numpy(), terms, _lists(part.column(3))[0].astype(np.int64),
                                 bounds, len(self.weights))
                for query in np.flatnonzero(self.lengths * bucket.lengths.max() * _SLACK >= reach).tolist():
                    docs, scores = bucket.search(self.queries[query], self.weights, reach[query])
                    if not len(docs):
                        continue
                    if query in best:
                        docs, scores = np.concatenate([best[query][0], docs]), np.concatenate([best[query][1], scores])
                    if len(docs) > self.top:
                        kept = np.lexsort((docs, -scores))[:self.top]
                        docs, scores = docs[kept], scores[kept]
                        reach[query] = max(reach[query], scores[-1])
                    best[query] = docs, scores
        for query, (docs, scores) in best.items():
            yield pa.RecordBatch.from_pydict({"query": pa.array(np.full(len(docs), query)), "doc_id": pa.array(docs), "score": pa.array(scores)})


class _Bucket:
    """Vectors of similar length, by row and by coordinate."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, terms: np.ndarray, impacts: np.ndarray, bounds: np.ndarray, n_terms: int) -> None:
        self.docs, self.lengths, self.terms, self.impacts, self.bounds = docs, lengths, terms, impacts, bounds
        self.squares = lengths ** 2
        by_term = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(docs)), np.diff(bounds))[by_term]
        self.by_term = impacts[by_term].astype(float)
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))

    def search(self, query: np.ndarray, weights: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score above 0 and no less than ``reach``."""
        own = weights[query].astype(float)
        left = own.sum() - np.cumsum(own)
        heavy = int(np.searchsorted(-left, -LIGHT * own.sum())) + 1
        known, rest = np.zeros(len(self.docs)), self.squares.copy()
        for term, weight in zip(query[:heavy].tolist(), own.tolist(), strict=False):
            span = slice(self.starts[term], self.starts[term + 1])
            known[self.rows[span]] += weight * self.by_term[span]
            rest[self.rows[span]] -= weight * self.by_term[span] ** 2
        light = left[heavy - 1] if heavy <= len(left) else 0.0
        bound = known + np.sqrt(max(light, 0.0) * np.maximum(rest, 0) + 1e-9 * self.squares)
        rows = np.flatnonzero(bound * _SLACK >= reach)
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        at = ranges(self.bounds[rows], sizes)
        asked = np.zeros(len(weights), dtype=np.int64)
        asked[query] = weights[query]
        sums = np.concatenate([[0], np.cumsum(asked[self.terms[at]] * self.impacts[at])])
        ends = np.cumsum(sizes)
        scores = sums[ends] - sums[ends - sizes]
        good = (scores > 0) & (scores >= reach)
        return self.docs[rows[good]], scores[good]


def _search_all(search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search.value.run(batches)

    return run


def _rank_for(texts: DataFrame, queries: list[str], top: int) -> DataFrame:
    """``query`` (its place in the list), ``doc_id``, ``score`` and ``rank`` of the best documents."""
    spark = texts.sparkSession
    words = _terms(*text_bytes(pa.array(queries)))
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    wanted = [np.unique(term[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    counts = cut_lineage(texts.mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, terms array<int>, often array<long>")
                         .where("n > 0"), "term-counts")
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each term of the queries at hand.
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for term_id, often in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term_id] = often
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    vectors = (counts.where("size(terms) > 0 and doc_id is not null")
               .mapInArrow(_impacts(spark.sparkContext.broadcast(weights), n_docs, max(n_terms, 1)), "doc_id long, length double, terms array<int>, impacts array<int>"))
    longest_first = [F.col("length").desc(), F.col("doc_id")]
    vectors = cut_lineage(vectors.repartitionByRange(*longest_first).sortWithinPartitions(*longest_first), "vectors-by-length")

    def search(part: DataFrame, reach: np.ndarray) -> DataFrame:
        found = part.mapInArrow(_search_all(spark.sparkContext.broadcast(Search(wanted, weights, reach, top))), "query long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= top)

    # Whatever the longest vectors reach, the result reaches too.
    reach = np.zeros(len(queries))
    share = min(1.0, max(FIRST_VECTORS / max(n_docs, 1), FIRST_SHARE))
    long = vectors.agg(F.percentile_approx("length", 1 - share, 10_000)).first()[0] or 0.0
    for query, score in search(vectors.where(F.col("length") >= long), reach).where(F.col("rank") == top).select("query", "score").collect():
        reach[query] = score
    return search(vectors, reach)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for every query text.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  Terms are runs of letters, digits and characters beyond ASCII;
    only A to Z are lower-cased.  A term weighs more the fewer documents hold it;
    its occurrences count less the more there are and the longer the document.
    A query's terms count once each.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, a whole number above 0; equal scores are in order
    of ``doc_id``.

    Null, empty and blank texts have no terms: such documents count nowhere and
    such queries find nothing.  Repeated documents are ranked each, and count
    each.  A document without an id counts but is not ranked.  Repeated queries
    count once; texts that share an ``item_id`` are ranked each by itself.
    Other columns are ignored.  Queries go to the executors 2,000 at a time,
    with one pass over the documents for each such set, so what is broadcast
    does not grow with either table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = number_rows(queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                        .where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).distinct(), [F.col("item_id"), F.col("text")])
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for first in range(0, items.count(), QUERIES_PER_PASS):
        chosen = items.where(F.col("position").between(first, first + QUERIES_PER_PASS - 1))
        rows = chosen.orderBy("position").collect()
        ids = chosen.select("item_id", (F.col("position") - first).alias("query"))
        ranked = _rank_for(texts, [r["text"] for r in rows], top).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        found = found.unionByName(ranked) if first else ranked
    return found
