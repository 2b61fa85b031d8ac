"""Find benchmark items in training documents: BM25 retrieval with block-max WAND, then exact overlap.

The index holds the benchmark, not the corpus.  Items are cut into entries of
48 words at most, and entries of similar length form blocks of 16.  For each
term the index knows the most it can add to the score of any entry of a block.
Documents are read in passages of 64 words that overlap by half.  Where the
sum of these bounds over a passage stays below what an entry needs, none of the
block's entries is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.ranks import number_rows
from dealerlens.llm.words import Words, chunks, find_words, ranges, shingles, text_bytes

ITEMS_PER_PASS = 2000
ENTRY_WORDS = 48
HALF_PASSAGE = 32
BLOCK = 16
RUN_WORDS = 5
# A passage is retrieved for an entry at this share of the entry's score for its
# own text; the item then needs this share of its question's and its answer's runs.
RETRIEVE = 0.4
OVERLAP = 0.4
_K1, _B = 1.2, 0.75
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                    ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    return find_words(data, bounds, punctuation=False)


@dataclass(frozen=True)
class Index:
    """Items, their runs of words, and for each term its postings and its bound in each block."""

    items: list[int]
    owners: np.ndarray
    terms: np.ndarray
    posting_starts: np.ndarray
    posting_entries: np.ndarray
    impacts: np.ndarray
    block_bounds: np.ndarray
    runs: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[int], texts: list[str]) -> Index:
        found = _words(*text_bytes(pc.utf8_lower(pa.array(texts))))
        pieces, runs = [], []
        for n in range(len(items)):
            words = found.hashes[found.bounds[n]:found.bounds[n + 1]]
            parts = max(1, -(-len(words) // ENTRY_WORDS))
            pieces += [(n, x) for x in np.array_split(words, parts) if len(x)]
            width = min(RUN_WORDS, max(1, len(words)))
            one = Words(words, words, words, np.array([0, len(words)]), found.lowered)
            all_runs = shingles(one, width)[0]
            # The text names no answer, so the second half of the item stands for it.
            half = -(-len(all_runs) // 2)
            runs.append((width, np.unique(all_runs[:half]), np.unique(all_runs[half:])))
        pieces.sort(key=lambda x: len(x[1]))
        count = len(pieces)
        entry = np.repeat(np.arange(count), [len(x) for _, x in pieces])
        terms, term = np.unique(np.concatenate([x for _, x in pieces]), return_inverse=True)
        pair, often = np.unique(term * count + entry, return_counts=True)
        term, entry = pair // count, pair % count
        length = np.array([len(x) for _, x in pieces], dtype=float)
        df = np.bincount(term)
        weight = np.log(1 + (count - df + 0.5) / (df + 0.5))[term]
        score = weight * often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * length[entry] / length.mean()))
        # In parts of what the entry needs, so that 1 is the threshold for all entries.
        score /= RETRIEVE * np.bincount(entry, score, minlength=count)[entry]
        best = np.zeros((len(terms), -(-count // BLOCK)), dtype=np.float32)
        np.maximum.at(best, (term, entry // BLOCK), score)
        return cls(items, np.array([n for n, _ in pieces]), terms, np.searchsorted(term, np.arange(len(terms) + 1)),
                   entry, score, best, runs)

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float]]:
        """Texts and items to verify, with the best score of a passage; 1 is what retrieval needs."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        counts = np.diff(bounds)
        halves = -(-counts // HALF_PASSAGE)
        first = np.concatenate([[0], np.cumsum(halves)])
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
        half = (np.repeat(first[:-1], counts) + place // HALF_PASSAGE)[known]
        term = at[known]
        if not len(term):
            return []
        filled, cut = np.unique(half, return_index=True)
        sums = np.zeros((first[-1] + 1, self.block_bounds.shape[1]), dtype=np.float32)
        sums[filled] = np.add.reduceat(self.block_bounds[term], cut)
        text = np.repeat(np.arange(len(counts)), halves)
        joined = np.append(text[1:] == text[:-1], False)
        sums[:-1][joined] += sums[1:][joined]
        hot = np.flatnonzero((sums[:-1] >= 0.999).any(axis=1))
        starts = np.searchsorted(half, np.arange(first[-1] + 2))
        found: dict[tuple[int, int], float] = {}
        for passage in hot.tolist():
            words = np.unique(term[starts[passage]:starts[passage + 1 + joined[passage]]])
            posts = ranges(self.posting_starts[words], self.posting_starts[words + 1] - self.posting_starts[words])
            entries = self.posting_entries[posts]
            inside = sums[passage][entries // BLOCK] >= 0.999
            scores = np.bincount(entries[inside], self.impacts[posts][inside])
            for entry in np.flatnonzero(scores >= 1).tolist():
                key = (int(text[passage]), int(self.owners[entry]))
                found[key] = max(found.get(key, 0.0), float(scores[entry]))
        return [(*key, score) for key, score in found.items()]


def _search(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Index = index.value
        for batch in batches:
            docs = batch.column(0)
            for first, data, bounds in chunks(pc.utf8_lower(batch.column(1))):
                words = _words(data, bounds)
                rows = []
                by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
                for text, item, score in known.candidates(words.hashes, words.bounds):
                    width, question, answer = known.runs[item]
                    if width not in by_width:
                        by_width[width] = shingles(words, width)
                    runs, at = by_width[width]
                    own = runs[at[text]:at[text + 1]]
                    asked = float(np.isin(question, own).mean())
                    answered = float(np.isin(answer, own).mean()) if len(answer) else asked
                    if min(asked, answered) >= OVERLAP:
                        rows.append((docs[first + text].as_py(), known.items[item], score * RETRIEVE, asked, answered))
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, row, strict=True)) for row in rows], schema=_FOUND)

    return run


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, with the item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Case, white space and ASCII punctuation do not
    matter.  Returns ``doc_id``,
    ``item_id``, ``score`` (of the best passage, in parts of the item's score
    for its own text) and the shares of the item's first and second half
    (``question_overlap``, ``answer_overlap``) that the document holds as runs
    of five words.  An item of fewer words is sought as a whole.

    Null, empty and blank texts hold nothing and are in no row, nor are items
    without a letter or digit.
    Repeated documents are found each; repeated items are found each.  The
    items go to the executors 2,000 at a time, with one pass over the documents
    for each such set, so what is broadcast does not grow with either table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = number_rows(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                        .where(F.col("text").rlike(r"[\p{L}\p{N}]")), [F.col("item_id"), F.col("text")])
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = documents.sparkSession.createDataFrame([], schema)
    for first in range(0, items.count(), ITEMS_PER_PASS):
        rows = items.where(F.col("position").between(first, first + ITEMS_PER_PASS - 1)).orderBy("position").collect()
        index = documents.sparkSession.sparkContext.broadcast(Index.build([r["item_id"] for r in rows], [r["text"] for r in rows]))
        found = found.unionByName(texts.mapInArrow(_search(index), schema)) if first else texts.mapInArrow(_search(index), schema)
    return found
