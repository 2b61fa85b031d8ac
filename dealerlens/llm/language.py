"""Language identification by the nearest centroid of character n-gram vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.words import chunks, mix

SIZE = 4096
TEXTS_PER_LANGUAGE = 500
CENTROIDS = 4
# A text further than this from every centroid (one minus the cosine) is in none
# of the learned languages.
FARTHEST = 0.9
# Shorter texts say too little to be rejected by distance.
SURE_CHARS = 50

# Letters in lower case; what separates words becomes a space.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def is_held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept out of training: a fixed share of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all where it has fewer, drawn by the hash of ``key``."""
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003.0 < share)


def _counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed counts of all runs of one to three bytes, one row per text, damped."""
    letters = _LETTERS[data].astype(np.uint64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * SIZE
    total = np.zeros((len(bounds) - 1) * SIZE)
    code = np.zeros(len(letters), dtype=np.uint64)
    for n in range(3):
        code = code[:len(letters) - n] * np.uint64(257) + letters[n:] + np.uint64(1)
        same = text[:len(letters) - n] == text[n:]
        slot = (mix(code) >> np.uint64(52)).astype(np.int64)
        total += np.bincount((text[n:] + slot)[same], minlength=len(total))
    return np.log1p(total).reshape(-1, SIZE).astype(np.float32)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in chunks(batch.column(1)):
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0).slice(first, len(bounds) - 1),
                                              "vector": pa.array([x.tobytes() for x in _counts(data, bounds)], pa.binary())})


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Term weights, and unit centroids with the language of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    @classmethod
    def fit(cls, languages: list[str], vectors: np.ndarray) -> LanguageModel:
        """Cluster the vectors of each language by cosine."""
        weights = (np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(axis=0))) + 0.1).astype(np.float32)
        rows = _unit(vectors * weights)
        labels = np.array(languages, dtype=object)
        centres, names = [], []
        for language in sorted(set(languages)):
            own = rows[labels == language]
            # Start far apart: each next centre is the vector least like those before.
            chosen = [0]
            for _ in range(min(CENTROIDS, len(own)) - 1):
                chosen.append(int(np.argmin((own @ own[chosen].T).max(axis=1))))
            centre = own[chosen]
            for _ in range(10):
                nearest = (own @ centre.T).argmax(axis=1)
                centre = _unit(np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centre[k] for k in range(len(centre))]))
            centres.append(centre)
            names += [language] * len(centre)
        return cls(weights, np.concatenate(centres), names)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of the nearest centroid for each text, and the cosine."""
        likeness = _unit(_counts(data, bounds) * self.weights) @ self.centroids.T
        best = likeness.argmax(axis=1)
        return [self.languages[k] for k in best], np.clip(likeness[np.arange(len(best)), best], 0, 1)


def fit_languages(documents: DataFrame) -> LanguageModel | None:
    """Fit on at most about 500 texts of each ``lang``; None where there is none."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = (bounded_sample(labelled, "lang", "doc_id", TEXTS_PER_LANGUAGE).select("lang", "text")
            .mapInArrow(_vectors, "lang string, vector binary").collect())
    rows.sort()
    return LanguageModel.fit([r[0] for r in rows], np.stack([np.frombuffer(r[1], dtype=np.float32) for r in rows])) if rows else None


def _predict(known: LanguageModel | None, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    for first, data, bounds in chunks(texts):
        n = len(bounds) - 1
        written = pc.fill_null(pc.match_substring_regex(texts.slice(first, n), r"\p{L}"), False)
        languages, score = known.predict(data, bounds) if known else (["und"] * n, np.zeros(n))
        far = (score < 1 - FARTHEST) & (np.diff(bounds) >= SURE_CHARS)
        yield pa.RecordBatch.from_arrays(
            [pc.if_else(written, pa.array(languages, pa.string()), "und"), pc.if_else(written, pa.array(score, pa.float64()), 0.0),
             pc.or_(pc.invert(written), pa.array(far))], names=["lang_pred", "score", "rejected"])


def _identify(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for found in _predict(model.value, batch.column(2)):
                rows = batch.slice(first, len(found))
                first += len(found)
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *found.columns], names=[*rows.schema.names[:2], *found.schema.names])

    return run


def rejection_column(model: LanguageModel | None, text: str = "text") -> Column:
    """Whether each row's text is in none of the learned languages, to filter by."""

    @F.arrow_udf("boolean")
    def rejected(texts: pa.Array) -> pa.Array:
        return pa.chunked_array([x.column(2) for x in _predict(model, texts)], pa.bool_()).combine_chunks()

    return rejected(text)


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document from its text.

    The model learns from ``lang`` of the documents that are not held out, a
    bounded sample per language.  Returns ``doc_id``, ``held_out``,
    ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected``:
    true where every centroid is too far from a text of 50 bytes or more, or the
    text has no letter.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text where nothing can be learned.  Repeated rows are treated alike; other
    columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id"), 4).alias("held_out"),
                            F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(fit_languages(rows.where("not held_out")))
    return (rows.select("doc_id", "held_out", "text")
            .mapInArrow(_identify(model), "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"))
