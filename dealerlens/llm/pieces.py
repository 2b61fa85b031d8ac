"""SentencePiece encoding and decoding as a lattice of pieces.

Within a task the words of a batch are taken once each.  Their substrings of
bounded length are joined with the table of pieces by hash, which gives the
edges of each word's lattice.  Folding the edges in the order of their scores
gives the path: an edge is taken where it covers exactly two neighbouring
symbols of the path so far.  For a byte-pair model this is the path that the
model itself defines, where the path of highest total score would be another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.words import chunks, mix, ranges

_SPACE = 0x2581
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
BATCH_BYTES = 4 << 20


class PieceTable:
    """The pieces of a model file, keyed by hash, and the fold over their lattice."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(chr(_SPACE) in pieces[i].lstrip(chr(_SPACE)) for i in plain):
            raise ValueError("pieces that go on after a space are not supported")
        self._bytes = np.zeros(256, dtype=np.int32)
        self._output = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                self._bytes[int(pieces[i][3:-1], 16)] = i
                self._output[i] = bytes([int(pieces[i][3:-1], 16)])
        for i in plain:
            self._output[i] = pieces[i].replace(chr(_SPACE), " ").encode()
        self._output_starts = np.concatenate([[0], np.cumsum([len(x) for x in self._output])])
        self._output_bytes = np.frombuffer(b"".join(self._output), dtype=np.uint8)
        self._longest = max(len(pieces[i]) for i in plain)
        self._chars = np.full(0x110000, -1, dtype=np.int32)
        hashes, ids = [], []
        for i in plain:
            points = np.frombuffer(pieces[i].encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            if len(points) == 1:
                self._chars[points[0]] = i
            else:
                total = np.uint64(0)
                with np.errstate(over="ignore"):
                    for p in points:
                        total = total * _BASE + p + np.uint64(1)
                hashes.append(total)
                ids.append(i)
        hashed = mix(np.array(hashes, dtype=np.uint64))
        order = np.argsort(hashed)
        self._hashes, self._ids = hashed[order], np.array(ids, dtype=np.int32)[order]
        self._scores = np.array([model.get_score(i) for i in range(size)])
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[hashed >> np.uint64(64 - _FILTER_BITS)] = True

    def _edges(self, points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every substring of two characters or more that is a piece."""
        values = points.astype(np.uint64) + np.uint64(1)
        live = np.arange(len(points))
        rolled = values.copy()
        found = []
        for length in range(2, self._longest + 1):
            inside = live + length <= ends[live]
            live, rolled = live[inside], rolled[inside]
            if not len(live):
                break
            rolled = rolled * _BASE + values[live + length - 1]
            hashed = mix(rolled)
            likely = np.flatnonzero(self._maybe[hashed >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(self._hashes, hashed[likely]), len(self._hashes) - 1)
            hit = self._hashes[at] == hashed[likely]
            found.append((live[likely[hit]], np.full(hit.sum(), length), self._ids[at[hit]]))
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _fold(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start."""
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(sizes)), sizes)
        starts, lengths, pieces = self._edges(points, bounds[1:][word])
        order = np.lexsort((starts, -self._scores[pieces], word[starts]))
        starts, stops, pieces = starts[order], (starts + lengths)[order], pieces[order]
        after = np.arange(1, len(points) + 2)
        symbol = self._chars[points]
        alive = np.ones(len(points) + 1, dtype=bool)
        # Each word works through its own edges.  Where pieces tie in score, an edge
        # taken can free an earlier one, so the word goes back to the first of them.
        keys = np.stack([word[starts], -self._scores[pieces]])
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)) if len(starts) else np.zeros(0, dtype=bool)
        group = np.cumsum(new) - 1
        mixed = np.zeros(len(starts), dtype=bool)
        mixed[1:] = ~new[1:] & (pieces[1:] != pieces[:-1])
        tied = np.bincount(group, mixed)[group] > 0 if len(starts) else mixed
        restart = np.where(tied, np.flatnonzero(new)[group] if len(starts) else 0, np.arange(1, len(starts) + 1))
        per_word = np.bincount(word[starts], minlength=len(sizes))
        last = np.cumsum(per_word)
        edge, last = (last - per_word)[per_word > 0], last[per_word > 0]
        while len(edge):
            start, stop = starts[edge], stops[edge]
            middle = after[start]
            taken = alive[start] & (middle < stop)
            taken[taken] = after[middle[taken]] == stop[taken]
            start, middle = start[taken], middle[taken]
            after[start], symbol[start], alive[middle] = stop[taken], pieces[edge[taken]], False
            edge = np.where(taken, restart[edge], edge + 1)
            left = edge < last
            edge, last = edge[left], last[left]
        symbols = np.flatnonzero(alive[:-1])
        ids, owner = symbol[symbols], word[symbols]
        if (ids < 0).any():
            # Characters without a piece are written as their bytes.
            unknown = [np.frombuffer(chr(points[s]).encode(), dtype=np.uint8) for s in symbols[ids < 0]]
            spread = np.ones(len(ids), dtype=np.int64)
            spread[ids < 0] = [len(x) for x in unknown]
            ids, owner = np.repeat(ids, spread), np.repeat(owner, spread)
            ids[ids < 0] = self._bytes[np.concatenate(unknown)]
        return ids, np.searchsorted(owner, np.arange(len(sizes) + 1))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as UTF-8 bytes, and where each text's ids start."""
        lead = np.ones(len(data) + 1, dtype=np.int64)
        lead[:-1] = (data & 0xC0) != 0x80
        places = np.concatenate([[0], np.cumsum(lead)])[bounds]
        raw = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        # A space goes before each text that is not empty.
        filled = np.diff(places) > 0
        extra = np.concatenate([[0], np.cumsum(filled)])
        points = np.insert(np.where(raw == 32, np.uint32(_SPACE), raw), places[:-1][filled], np.uint32(_SPACE))
        texts = places + extra
        if not len(points):
            return np.zeros(0, dtype=np.int32), np.zeros(len(bounds), dtype=np.int64)
        begins = points == _SPACE
        begins[1:] &= points[:-1] != _SPACE
        begins[texts[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(points)))
        place = np.arange(len(points)) - np.repeat(starts, sizes)
        keys = mix(np.add.reduceat(mix(points.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21))), starts) + sizes.astype(np.uint64))
        _, sample, same = np.unique(keys, return_index=True, return_inverse=True)
        ids, at = self._fold(points[ranges(starts[sample], sizes[sample])], np.concatenate([[0], np.cumsum(sizes[sample])]))
        counts = np.diff(at)[same]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[ranges(at[:-1][same], counts)], ends[np.searchsorted(starts, texts)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of texts given as ids, and where each text starts."""
        sizes = np.diff(self._output_starts)[ids]
        data = self._output_bytes[ranges(self._output_starts[ids], sizes)]
        starts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        filled = np.diff(starts) > 0
        return np.delete(data, starts[:-1][filled]), starts - np.concatenate([[0], np.cumsum(filled)])


@lru_cache(maxsize=1)
def piece_table(model_path: str) -> PieceTable:
    """The table of a Python worker, which serves many tasks."""
    return PieceTable(model_path)


def _encode(model_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_path)
        for batch in batches:
            for first, data, bounds in chunks(batch.column(batch.num_columns - 1), BATCH_BYTES):
                ids, at = table.encode(data, bounds)
                text, starts = table.decode(ids, at)
                rows = batch.slice(first, len(bounds) - 1)
                decoded = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(np.diff(at), pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), decoded],
                    names=[*rows.schema.names[:-1], "n_pieces", "piece_ids", "decoded"])

    return run


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode every document with a SentencePiece byte-pair model and decode the ids again.

    Returns ``doc_id``, ``n_pieces``, ``piece_ids`` and ``decoded``.  The ids are
    those of the model's own encoder; the decoded text equals the text, but for
    the character U+2581, which the model cannot tell from a space.  A null or
    empty text has no pieces and decodes to an empty text.  Rows are handled one
    by one, so repeats and null ids come out as they went in.  Other columns are
    ignored.  Executors must be able to read ``model_path``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encode(model_path), "doc_id long, n_pieces long, piece_ids array<int>, decoded string")
