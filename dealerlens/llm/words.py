"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of bytes other than white space (space, tab to carriage
return).  ``A`` to ``Z`` count as lower case, other letters stay as they are.
Everything here works on one Arrow batch inside a task, so memory is bounded
by ``CHUNK_BYTES`` of text, or by one text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_APART = _SPACE.copy()
_APART[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, _BASE, dtype=np.uint64), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all of their bits depend on all others."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into runs of texts of about ``size`` bytes: first row, bytes, starts."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


@dataclass(frozen=True)
class Words:
    """The words of some texts: 64-bit hashes, byte ranges and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lowered: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, bounds: np.ndarray, punctuation: bool = True) -> Words:
    """Find and hash the words of the texts that start at ``bounds``.

    Without ``punctuation``, ASCII marks separate words as white space does.
    """
    space = _SPACE if punctuation else _APART
    lowered = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(space[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64), lowered)
    lengths = np.add.reduceat(inside[:-1].astype(np.int32), starts).astype(np.int64)
    used = np.flatnonzero(inside[:-1])
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(used)) - np.repeat(first, lengths)
    terms = (lowered[used].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255]
    if lengths.max() > 256:
        terms += (place >> 8).astype(np.uint64) * _BASE
    hashes = mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
    return Words(hashes, starts, starts + lengths, np.searchsorted(starts, bounds), lowered)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the first run of each text.

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(found.bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - found.bounds[:-1], runs)
    stop = np.repeat(found.bounds[1:], runs)
    padded = np.concatenate([found.hashes, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        total *= _BASE
        total += np.where(at + k < stop, padded[at + k], np.uint64(0)) if counts.size and counts.min() < width else padded[at + k]
    return mix(total), bounds


def distinct_in_texts(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the hashes of each text and drop repeats within it."""
    ordered = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        ordered[a:b].sort()
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    new[bounds[:-1][bounds[:-1] < len(ordered)]] = True
    return ordered[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start, as many as its size, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
