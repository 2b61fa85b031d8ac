"""Language-model scores from a probabilistic suffix tree over words and their letters.

A state of the tree is a context: the words before the next one, as many as
``WORD_DEPTH``, or the start of the text.  A context is kept where it is frequent
enough and what follows it diverges from what follows the context one word
shorter.  What a context has not seen often is left to the shorter one, and
the context of no words adds to a word's count what its spelling says.

Spellings come from a second such tree, whose contexts are the last letters, back
to the start of the word at most.  So a word that was never seen has a
probability too, and those of all texts add up to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.language import is_held_out
from dealerlens.llm.words import Words, chunks, find_words, mix, ranges
from dealerlens.session import cut_lineage

DEPTH = 5
# A context must make up this share of all letters, or words, read.  That bounds the
# number of contexts of each length by 1 / LEAST_SHARE at any size of the corpus.
LEAST_SHARE = 2e-5
# Nats by which a context's letters must diverge from its parent's, times its share.
LEAST_GAIN = 1e-7
SMOOTHING = 2.0
# Words, and runs of words, with at least this share of all tokens are broadcast: a million of each length at most.
FREQUENT = 1e-6
# Text, and letters of distinct words, that a task holds at once; the arrays over them take some fifty times as much.
BATCH_BYTES = 4 << 20
BATCH_LETTERS = 1 << 18
# Earlier words that a context may hold.
WORD_DEPTH = 2
_START, _END = 257, 256
_BITS = np.uint64(9)
_COUNTS = pa.schema([("depth", pa.int32()), ("key", pa.int64()), ("next", pa.int32()), ("n", pa.int64())])


def _letters(words: Words, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of the sampled words, each word's end included: letter, place in the word, word."""
    sizes = words.ends[sample] - words.starts[sample]
    word = np.repeat(np.arange(len(sample)), sizes + 1)
    place = ranges(np.zeros(len(sample), dtype=np.int64), sizes + 1)
    letters = np.full(len(word), _END, dtype=np.uint64)
    inside = place < sizes[word]
    letters[inside] = words.lowered[(words.starts[sample][word] + place)[inside]]
    return letters, place, word


def _contexts(letters: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each depth, the letters that have so long a context, and the contexts."""
    at = np.arange(len(letters))
    context = np.zeros(len(letters), dtype=np.uint64)
    yield 0, at, context
    for depth in range(1, DEPTH + 1):
        enough = place[at] >= depth - 1
        at, context = at[enough], context[enough]
        before = np.where(place[at] == depth - 1, np.uint64(_START), letters[at - depth])
        context = context | before << _BITS * np.uint64(depth - 1)
        yield depth, at, context


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (depth -1) and of letters after contexts, summed over a batch of texts."""
    for batch in batches:
        for _, data, bounds in chunks(batch.column(0), BATCH_BYTES):
            words = find_words(data, bounds)
            keys, sample, often = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), -1, dtype=np.int32)), pa.array(keys.view(np.int64)),
                                              pa.array(np.zeros(len(keys), dtype=np.int32)), pa.array(often)], schema=_COUNTS)
            letters, place, word = _letters(words, sample)
            # Each letter with those before it, nearest first: one order brings equal contexts of all depths together.
            trail = letters << _BITS * np.uint64(DEPTH)
            for depth, at, context in _contexts(letters, place):
                if depth:
                    trail[at] |= context >> _BITS * np.uint64(depth - 1) << _BITS * np.uint64(DEPTH - depth)
            order = np.argsort(trail)
            trail, place, n = trail[order], place[order], often[word[order]]
            for depth in range(DEPTH + 1):
                enough = place >= depth - 1
                trail, place, n = trail[enough], place[enough], n[enough]
                if not len(trail):
                    break
                runs = trail >> _BITS * np.uint64(DEPTH - depth)
                starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
                runs, context = runs[starts], np.zeros(len(starts), dtype=np.uint64)
                for k in range(depth):
                    context |= (runs >> _BITS * np.uint64(depth - 1 - k) & np.uint64(511)) << _BITS * np.uint64(k)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(runs), depth, dtype=np.int32)), pa.array(context.view(np.int64)),
                    pa.array((runs >> _BITS * np.uint64(depth)).astype(np.int32)), pa.array(np.add.reduceat(n, starts))], schema=_COUNTS)


def _key(depth: np.ndarray | int, context: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
    return mix((context << _BITS | np.asarray(letter, dtype=np.uint64)) ^ (np.asarray(depth, dtype=np.uint64) << np.uint64(60)))


@dataclass(frozen=True)
class WordContexts:
    """Which words follow which, for frequent words.

    A word has its place in ``words`` (sorted hashes) as number, the start of a text
    comes after them.  Level 0 of ``runs`` holds pairs of words, level 1 triples,
    and so on; a run's key is the number of the run without its last word,
    times the count of numbers, plus the last word.
    """

    words: np.ndarray
    counts: np.ndarray
    runs: tuple[np.ndarray, ...] = ()
    run_counts: tuple[np.ndarray, ...] = ()
    # Of each run: the share of its last word after the others.  Of each context: the weight of the shorter one.
    shares: tuple[np.ndarray, ...] = ()
    weights: tuple[np.ndarray, ...] = ()

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words, -1 for those that are not frequent."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def follow(self, numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For contexts of one word, two and so on: the context before each word, the key of both, and the run if known."""
        first = bounds[:-1][bounds[:-1] < len(numbers)]
        size = len(self.words) + 1
        run, start = numbers, len(self.words)
        least = LEAST_SHARE * self.counts.sum()
        for known, seen in zip((*self.runs, np.zeros(0, dtype=np.int64)), (self.counts, *self.run_counts), strict=True):
            context = np.roll(run, 1)
            context[first], start = start, -1
            if len(seen):
                context[seen[context] < least] = -1
            key = np.where((context >= 0) & (numbers >= 0), context * size + numbers, -1)
            run = np.full(len(key), -1)
            if len(known):
                some = np.flatnonzero(key >= 0)
                at = np.minimum(np.searchsorted(known, key[some]), len(known) - 1)
                run[some] = np.where(known[at] == key[some], at, -1)
            yield context, key, run

    def deepen(self, keys: np.ndarray, counts: np.ndarray) -> WordContexts:
        """The same with contexts one word longer, from the frequent runs that they begin."""
        order = np.argsort(keys)
        return replace(self, runs=(*self.runs, keys[order]), run_counts=(*self.run_counts, counts[order].astype(float)))

    def weigh(self) -> WordContexts:
        """Drop contexts that say no more than the shorter ones, and share out probability in the others."""
        size, total = len(self.words) + 1, max(self.counts.sum(), 1.0)
        shorter, shorter_p = np.arange(size), self.counts / total
        seen, shares, weights = self.counts, [], []
        for level, (keys, n) in enumerate(zip(self.runs, self.run_counts, strict=True)):
            context, word = np.divmod(keys, size)
            # The run without its first word, which is as frequent at least.
            suffix = np.searchsorted(self.runs[level - 1], shorter[context] * size + word) if level else word
            followed = np.bincount(context, n, minlength=len(seen))
            share, weight = n / (seen[context] + SMOOTHING), (SMOOTHING + seen - followed) / (seen + SMOOTHING)
            p = share + weight[context] * shorter_p[suffix]
            gain = np.bincount(context, n * np.log(p / shorter_p[suffix]), minlength=len(seen)) + (seen - followed) * np.log(weight)
            kept = gain >= LEAST_GAIN * total
            shares.append(np.where(kept[context], share, 0.0))
            weights.append(np.where(kept, weight, 1.0))
            shorter, shorter_p, seen = suffix, np.where(kept[context], p, shorter_p[suffix]), n
        return replace(self, shares=tuple(shares), weights=tuple(weights))

    def score(self, numbers: np.ndarray, bounds: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """The log10 probability of each word after those before it, given that of the word ``alone``.

        For a word that is not frequent, the part that its contexts add to it.
        """
        p = np.where(numbers >= 0, alone, 1.0)
        for (context, _, run), share, weight in zip(self.follow(numbers, bounds), self.shares, self.weights, strict=False):
            some = np.flatnonzero(context >= 0)
            p[some] *= weight[context[some]]
            some = np.flatnonzero(run >= 0)
            p[some] += share[run[some]]
        return np.log10(p)


def _count_runs(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the runs one word longer than those that the model knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in chunks(batch.column(0), BATCH_BYTES):
                words = find_words(data, bounds)
                *_, (_, keys, _) = model.value.follow(model.value.number(words.hashes), words.bounds)
                keys, n = np.unique(keys[keys >= 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return run


_SCORES = ["row", "doc", "word", "n", "known", "base", "score"]
_STATE = 511  # marks a state's own entry, which holds the weight of its parent


@dataclass(frozen=True)
class SuffixTree:
    """Smoothed log10 probabilities of letters after kept contexts, by hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, depth: np.ndarray, context: np.ndarray, letter: np.ndarray, n: np.ndarray) -> SuffixTree:
        order = np.lexsort((letter, context, depth))
        depth, context, letter, n = depth[order], context[order].astype(np.uint64), letter[order], n[order].astype(float)
        keys, values = [], []
        parent_keys, parent_p = np.zeros(0, dtype=np.uint64), np.zeros(0)
        total = n[depth == 0].sum()
        for d in range(DEPTH + 1):
            own = depth == d
            if not own.any():
                break
            states, state = np.unique(context[own], return_inverse=True)
            seen = np.bincount(state, n[own])
            if d:
                shorter = context[own] & np.uint64((1 << 9 * (d - 1)) - 1)
                wanted = shorter << _BITS | letter[own].astype(np.uint64)
                at = np.minimum(np.searchsorted(parent_keys, wanted), len(parent_keys) - 1)
                before = np.where(parent_keys[at] == wanted, parent_p[at], 1e-6)
            else:
                before = np.full(own.sum(), 1 / 257)
            p = (n[own] + SMOOTHING * before) / (seen[state] + SMOOTHING)
            gain = np.bincount(state, p * np.log(p / before)) * seen / total
            kept = (gain >= LEAST_GAIN) | (d == 0)
            some = kept[state]
            keys += [_key(d, context[own][some], letter[own][some]), _key(d, states[kept], _STATE)]
            values += [np.log10(p[some]), np.log10(SMOOTHING / (seen[kept] + SMOOTHING))]
            parent_keys, parent_p = context[own] << _BITS | letter[own].astype(np.uint64), p
        if not keys:
            return cls(np.zeros(1, dtype=np.uint64), np.zeros(1))
        joined = np.concatenate(keys)
        order = np.argsort(joined)
        return cls(joined[order], np.concatenate(values)[order])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.values[at]

    def words(self, words: Words, sample: np.ndarray) -> np.ndarray:
        """The log10 probability of each sampled word."""
        sizes = np.cumsum(words.ends[sample] - words.starts[sample] + 1)
        cuts = np.flatnonzero(np.diff(sizes // BATCH_LETTERS)) + 1
        return np.concatenate([self._spell(words, part) for part in np.split(sample, cuts)])

    def _spell(self, words: Words, sample: np.ndarray) -> np.ndarray:
        letters, place, word = _letters(words, sample)
        score = np.zeros(len(letters))
        left = np.ones(len(letters), dtype=bool)
        for depth, at, context in reversed(list(_contexts(letters, place))):
            open_ = left[at]
            at, context = at[open_], context[open_]
            hit, value = self._find(_key(depth, context, letters[at]))
            score[at[hit]] += value[hit]
            left[at[hit]] = False
            at, context = at[~hit], context[~hit]
            state, weight = self._find(_key(depth, context, _STATE))
            score[at[state]] += weight[state]
        score[left] -= np.log10(257)
        return np.bincount(word, score, minlength=len(sample))


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per document, and one for each of its words whose count is not broadcast.

    The rows of words hold in ``score`` what their letters say.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, contexts, unseen, norm = model.value
        # Rows are numbered, as several may have the same id.
        row = TaskContext.get().partitionId() << 40
        # Words of the texts just before are not spelled again.
        last, last_spelled = np.zeros(1, dtype=np.uint64), np.full(1, np.nan)
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1), BATCH_BYTES):
                words = find_words(data, bounds)
                docs = batch.column(0).slice(first, len(bounds) - 1)
                rows = row + np.arange(len(docs))
                row += len(docs)
                owners, counts = words.owners(), np.diff(words.bounds)
                keys, sample, same = np.unique(words.hashes, return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(last, keys), len(last) - 1)
                spelled = np.where(last[at] == keys, last_spelled[at], np.nan)
                new = np.isnan(spelled)
                spelled[new] = np.log10(unseen) + tree.words(words, sample[new])
                if len(keys):
                    last, last_spelled = keys, spelled
                numbers = contexts.number(keys)
                known = numbers >= 0
                count = np.where(known, contexts.counts[numbers], 0)
                scores = contexts.score(numbers[same], words.bounds, ((count + 10 ** spelled) / norm)[same])
                sums = [np.bincount(owners, x, minlength=len(counts)) for x in (known[same], np.where(known, np.log10(count + 1.0), 0.0)[same], scores)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), docs, pa.nulls(len(counts), pa.int64()), pa.array(counts + 1), pa.array(sums[0].astype(np.int64)),
                                                  pa.array(sums[1]), pa.array(sums[2])], names=_SCORES)
                rare = ~known[same]
                pairs, n = np.unique(owners[rare] * np.int64(max(len(keys), 1)) + same[rare], return_counts=True)
                doc, word = np.divmod(pairs, max(len(keys), 1))
                yield pa.RecordBatch.from_arrays([pa.array(rows[doc]), pa.nulls(len(n), pa.int64()), pa.array(keys[word].view(np.int64)), pa.array(n),
                                                  pa.array(np.zeros(len(n), dtype=np.int64)), pa.array(np.zeros(len(n))), pa.array(spelled[word])], names=_SCORES)

    return run


def score_with_suffix_tree(documents: DataFrame) -> DataFrame:
    """The log10 probability of every document, and that of its words by their counts alone.

    Words are lower-cased from A to Z and cut at white space; each text has one
    end after them, counted as a token.  Both models learn from all documents
    that are not held out.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (of
    single tokens, one added to each count) and ``score`` (of the suffix tree).

    A null, empty or blank text has its end alone.  Rows that share an id are
    scored apart.  Other columns are ignored.
    """
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id"), 7).alias("held_out"),
                            F.col("text").cast("string").alias("text"))
    train = slim.where("not held_out").select("text")
    counts = cut_lineage(train.mapInArrow(_count, "depth int, key long, next int, n long")
                         .groupBy("depth", "key", "next").agg(F.sum("n").alias("n")), "counts")
    texts = train.count()
    vocabulary, tokens, once = counts.where("depth = -1").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    letters = counts.where("depth = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    total, distinct = tokens + texts, vocabulary + (texts > 0)

    contexts = counts.where("depth >= 0").groupBy("depth", "key").agg(F.sum("n").alias("seen")).where(F.col("seen") >= F.lit(LEAST_SHARE * letters))
    model = counts.join(F.broadcast(contexts), ["depth", "key"]).select("depth", "key", "next", "n").toArrow()
    tree = SuffixTree.fit(*[model.column(c).to_numpy() for c in range(4)])
    often = counts.where((F.col("depth") == -1) & (F.col("n") >= F.lit(FREQUENT * total))).select("key", "n").toArrow()
    keys = often.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    context = documents.sparkSession.sparkContext
    words = WordContexts(keys[order], np.append(often.column(1).to_numpy()[order], texts).astype(float))
    for _ in range(WORD_DEPTH):
        runs = (train.mapInArrow(_count_runs(context.broadcast(words)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= F.lit(max(2.0, FREQUENT * total))).toArrow())
        words = words.deepen(runs.column(0).to_numpy(), runs.column(1).to_numpy())
    # Words seen once tell how much of a text new words make up.  The letters get as
    # much weight, shared out among all words that can be spelled.
    unseen = float(max(once, 1))
    norm = tokens + unseen
    shared = context.broadcast((tree, words.weigh(), unseen, norm))

    scored = cut_lineage(slim.select("doc_id", "text").mapInArrow(
        _score(shared), "row long, doc long, word long, n long, known long, base double, score double"), "scores")
    c = F.coalesce("c", F.lit(0))
    spelled = F.when(c > 0, F.log10(c + F.pow(F.lit(10.0), F.col("score")))).otherwise(F.col("score"))
    rare = (scored.where("word is not null").join(counts.where("depth = -1").select(F.col("key").alias("word"), F.col("n").alias("c")), "word", "left")
            .groupBy("row").agg(F.sum(F.col("n") * F.log10(c + 1.0)).alias("more"), F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("also"),
                                F.sum(F.col("n") * (spelled - F.lit(float(np.log10(norm))))).alias("spelled")))
    end = F.log10(F.lit(texts + 1.0))
    per_token = F.log10(F.lit(float(total + distinct + 1)))
    # After each word the text goes on or ends, as often as in training.
    stop = max(texts, 1) / max(total, 2)
    goes_on = (F.col("n") - 1) * F.lit(float(np.log10(1 - stop))) + F.lit(float(np.log10(stop)))
    return scored.where("word is null").join(rare, "row", "left").select(
        F.col("doc").alias("doc_id"), is_held_out(F.col("doc"), 7).alias("held_out"), F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("also", F.lit(0)) + F.lit(int(texts > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + end - F.col("n") * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("spelled", F.lit(0.0)) + goes_on).alias("score"))
