"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words, and beginnings of words, that mark toxic documents.
It forms a trie, which is walked together with the Levenshtein automaton of a
word, so that terms one edit away are found.  The words around a hit tell
whether it is quoted or meant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm.language import bounded_sample, is_held_out
from dealerlens.llm.words import chunks, find_words
from dealerlens.session import cut_lineage

# The model learns from about so many labelled documents of either kind.
TEXTS_PER_LABEL = 2000
MOST_TERMS = 5000
SAMPLE_PARTS = 32
LEAST_PLACES = 4
# A term must be this many times as frequent in toxic texts, and its excess there
# this many standard deviations.
LEAST_ODDS = 3.0
LEAST_EXCESS = 5.0
FUZZY_LENGTH = 5
CONTEXT_WORDS = 8
TOXIC = 0.3
BATCH_BYTES = 8 << 20
# So many bytes at an end of a word are compared before it is looked up.
END_BYTES = 6
# Words that a worker remembers from earlier texts.
CACHED_WORDS = 500_000

_MARKS = np.zeros(256, dtype=bool)
_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
# Keys of a trie that no letter can be.
WHOLE, HEAD = "whole", "head"
_QUOTES = '"“”„«»'


def _trie(terms: dict[str, float]) -> dict:
    """Nested dictionaries by letter; a term's weight stands under ``WHOLE``, or ``HEAD`` for a beginning."""
    root: dict = {}
    for term, weight in terms.items():
        node = root
        for letter in term.rstrip("*"):
            node = node.setdefault(letter, {})
        node[HEAD if term.endswith("*") else WHOLE] = weight
    return root


def _step(word: str, states: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
    """The states of a word's Levenshtein automaton (one edit at most) after reading a letter."""
    after = set()
    for at, edits in states:
        if at < len(word) and word[at] == letter:
            after.add((at + 1, edits))
        elif not edits:
            after |= {(at, 1), (at + 1, 1)} if at < len(word) else {(at, 1)}
        if not edits and at + 1 < len(word) and word[at + 1] == letter:
            after.add((at + 2, 1))
    return frozenset(after)


class Lexicon:
    """A trie of words and beginnings of words (marked by a final ``*``), each with its weight."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.trie = _trie(terms)
        # Misspellings are sought of whole words.
        words = {term: weight for term, weight in terms.items() if len(term) >= FUZZY_LENGTH and not term.endswith("*")}
        self.word_trie = _trie(words)
        # The ends that a word must have to match a term: by the end's side and size, with the
        # letters of the word (0: any number).
        ends: dict[tuple[int, int], set[int]] = {}
        for term in terms:
            self._add_end(ends, 0, term.rstrip("*"), 0 if term.endswith("*") else len(term))
        for term in words:
            # One edit leaves the first or the second half of a term as it is.
            half = len(term) // 2
            for letters in range(len(term) - 1, len(term) + 2):
                self._add_end(ends, 0, term[:half], letters)
                self._add_end(ends, 1, term[half:], letters)
        self._ends = {place: np.array(sorted(keys)) for place, keys in ends.items()}
        self._matched: dict[bytes, tuple[int, float]] = {}

    @staticmethod
    def _add_end(ends: dict[tuple[int, int], set[int]], side: int, part: str, letters: int) -> None:
        raw = part.encode()[::-1 if side else 1][:END_BYTES]
        ends.setdefault((side, len(raw)), set()).add(int.from_bytes(raw, "little") | min(letters, 255) << 8 * END_BYTES)

    def _may_match(self, lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which words have an end in common with a term; only those are worth a walk through the trie."""
        before = np.concatenate([[0], np.cumsum((lowered & 0xC0) != 0x80)])
        letters = np.minimum(before[ends] - before[starts], 255) << 8 * END_BYTES
        found = np.zeros(len(starts), dtype=bool)
        for side in (0, 1):
            part = np.zeros(len(starts), dtype=np.int64)
            for n in range(1, END_BYTES + 1):
                at = ends - n if side else starts + n - 1
                fits = ends - starts >= n
                part |= np.where(fits, lowered[np.where(fits, at, 0)].astype(np.int64) << 8 * (n - 1), 0)
                known = self._ends.get((side, n))
                if known is not None:
                    for key in (part, part | letters):
                        found |= fits & (known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key)
        return found

    def match(self, word: str) -> tuple[int, float]:
        """The edits between a word and a term (2: it is near none) and the weight of the term."""
        node, weight = self.trie, None
        for letter in word:
            weight = node.get(HEAD, weight)
            node = node.get(letter)
            if node is None:
                break
        else:
            weight = node.get(WHOLE, node.get(HEAD, weight))
        if weight is not None:
            return 0, weight
        # States of the automaton: letters read of the word, edits made.
        near = []
        stack = [(self.word_trie, frozenset({(0, 0), (1, 1)}))]
        while stack:
            node, states = stack.pop()
            if WHOLE in node and any(len(word) - at + edits <= 1 for at, edits in states):
                near.append(node[WHOLE])
            for letter, below in node.items():
                if len(letter) == 1:
                    after = _step(word, states, letter)
                    if after:
                        stack.append((below, after))
        return (1, max(near)) if near else (2, 0.0)

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, the weights of terms meant, misspelled and quoted, and the first per 100 words."""
        words = find_words(data, bounds)
        out = np.zeros((len(bounds) - 1, 4))
        if not len(words.hashes):
            return out
        if len(self._matched) > CACHED_WORDS:
            self._matched.clear()
        # Each distinct word is looked up once; only hits are looked at in their place.
        _, sample, same = np.unique(words.hashes, return_index=True, return_inverse=True)
        starts, ends = words.starts[sample], words.ends[sample]
        for _ in range(3):
            starts = starts + ((starts < ends - 1) & _MARKS[data[starts]])
            ends = ends - ((ends > starts + 1) & _MARKS[data[ends - 1]])
        text = words.lowered.tobytes()
        edits, weights = np.full(len(sample), 2), np.zeros(len(sample))
        for word in np.flatnonzero(self._may_match(words.lowered, starts, ends)).tolist():
            raw = text[starts[word]:ends[word]]
            if raw not in self._matched:
                self._matched[raw] = self.match(raw.decode(errors="replace"))
            edits[word], weights[word] = self._matched[raw]
        hits = np.flatnonzero(edits[same] < 2)
        owners = np.searchsorted(words.bounds, hits, side="right") - 1
        for hit, owner in zip(hits.tolist(), owners.tolist(), strict=True):
            word = same[hit]
            first, last = max(hit - CONTEXT_WORDS, words.bounds[owner]), min(hit + CONTEXT_WORDS, words.bounds[owner + 1] - 1)
            shift = words.starts[hit] - words.starts[sample[word]]
            before = text[words.starts[first]:starts[word] + shift].decode(errors="replace")
            after = text[ends[word] + shift:words.ends[last]].decode(errors="replace")
            quoted = sum(before.count(q) for q in _QUOTES) % 2 == 1 and any(q in after for q in _QUOTES)
            out[owner, 2 if quoted else edits[word]] += weights[word]
        out[:, 3] = 100 * out[:, 0] / (np.diff(words.bounds) + 20)
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the weight of each kind of hit."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _probability(self.lexicon.hits(data, bounds), self.weights)


def _probability(hits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + np.log1p(hits) @ weights[1:], -30, 30)))


def _fit_weights(hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the kinds of hits, none of which may speak for a text: a kind that would is left out."""
    used = np.ones(hits.shape[1])
    while True:
        weights = _regress(hits * used, toxic, np.array([-4.0, *np.array([1.0, 1.0, 0.2, 1.0]) * used]))
        if (weights[1:] >= 0).all():
            return weights
        used[np.argmin(weights[1:])] = 0


def _regress(hits: np.ndarray, toxic: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logistic regression by damped Newton steps, drawn towards the weights ``prior``."""
    x = np.column_stack([np.ones(len(hits)), np.log1p(hits)])
    firm = np.array([0.01, 0.1, 0.1, 1.0, 0.1])

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return float((np.logaddexp(0, z) - toxic * z).sum() + firm @ (weights - prior) ** 2 / 2)

    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(firm), x.T @ (p - toxic) + firm * (weights - prior))
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
    return weights


def _learn_terms(sample: DataFrame) -> Lexicon:
    """Words and beginnings of words that are far more frequent in toxic texts.

    A term counts once for each pair of words that it stands between, so a
    passage that many texts share says no more than one that stands in a single
    text.  The weight of a term is the logarithm of how many times as often it
    occurs in toxic texts, less its standard error, so rare terms weigh little.
    """
    marks = F.lit("".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()))
    split = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    places = (
        sample.select("toxic", split.alias("words")).select("toxic", "words", F.posexplode("words").alias("at", "word"))
        .select("toxic", F.btrim("word", marks).alias("word"),
                F.xxhash64(F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)).alias("place"))
        .where("length(word) >= 3").distinct())
    places = cut_lineage(places, "lexicon-words")
    sizes = dict(places.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return Lexicon({})
    forms = [F.col("word"), *[F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in (4, 5, 6)]]
    bad = F.col("toxic") == 1
    counted = (places.select("toxic", F.explode(F.array(*forms)).alias("term")).where("term is not null")
               .groupBy("term").agg(F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good")))
    expected = (F.col("good") + 0.5) * (sizes[1] / sizes[0])
    odds = F.col("bad") / expected
    weight = F.log(odds) - F.sqrt(1 / F.col("bad") + 1 / (F.col("good") + 0.5))
    kept = (counted.where(F.col("bad") >= LEAST_PLACES).where((odds >= LEAST_ODDS) & ((F.col("bad") - expected) / F.sqrt(expected + 1) >= LEAST_EXCESS))
            .orderBy(F.col("bad").desc(), "term").limit(MOST_TERMS))
    found = {term: (min(6.0, weight), places) for term, weight, places in kept.select("term", weight, "bad").where(weight > 0).collect()}
    # A word that is one of many with the same telling beginning adds nothing to it.
    terms = {term: weight for term, (weight, n_places) in found.items()
             if term.endswith("*") or all(found.get(term[:n] + "*", (0, 0))[1] < 1.5 * n_places for n in (4, 5, 6))}
    return Lexicon(terms)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that are not held out."""
    chosen = bounded_sample(
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"), 4)).dropDuplicates(["doc_id"]),
        "toxic", "doc_id", TEXTS_PER_LABEL)
    # The sample is bounded, so it may be broadcast.
    sample = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))
    sample = cut_lineage(sample.repartition(SAMPLE_PARTS, "doc_id"), "labelled-texts")
    lexicon = _learn_terms(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1), BATCH_BYTES):
                hits = lexicon.hits(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(hits)), *[pa.array(x) for x in hits.T]], names=["toxic", "a", "b", "c", "d"])

    rows = np.array(sample.select("toxic", "text").mapInArrow(count, "toxic int, a double, b double, c double, d double").collect(), dtype=float).reshape(-1, 5)
    return ToxicityModel(lexicon, _fit_weights(rows[:, 1:], rows[:, 0]))


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1), BATCH_BYTES):
                scores = model.value.score(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores)], names=["doc_id", "score"])

    return run


def toxicity_column(model: ToxicityModel, text: str = "text") -> Column:
    """The score of a fitted model for each row's text, to filter by."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[shared.value.score(data, bounds) for _, data, bounds in chunks(texts, BATCH_BYTES)]]))

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are ignored).
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from a score of 0.3).  A null, empty or blank text has no hit and gets the
    score of a text without any.  Without labels nothing counts as toxic.
    Repeated rows are scored alike; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(fit_toxicity(texts, labels))
    return texts.mapInArrow(_score(model), "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id"), 4).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
