"""Byte-level BPE ids of texts, and the texts of ids.

Texts are split before pairs are merged: contractions, letters, numbers and
other marks (each with one blank before them) and white space stay apart.  No
regular expression is used.  Every character becomes a function on the states of
a small automaton.  Functions are composed associatively, so the states of all
characters of a batch come from a few array operations, and they show where
slices begin.  Each distinct slice is merged once and remembered.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.words import chunks, ranges

CACHED_SLICES = 500_000
_BLOCK = 128

# What a character is.  White space before other white space or a text's end is
# INNER; a last one is BLANK if it is a plain space and LONE if not.  SHORT and
# LONG are apostrophes before one and two letters of a contraction.
LETTER, NUMBER, MARK, INNER, BLANK, LONE, SHORT, LONG = range(8)
# What the next character may continue; ONE_MORE and TWO_MORE are within a contraction.
CLOSED, LETTERS, NUMBERS, MARKS, SPACES, JOINS, ONE_MORE, TWO_MORE = range(8)


def _follow(symbol: int, state: int) -> tuple[int, bool]:
    """The state after a character and whether the character begins a slice."""
    if state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if symbol in (LETTER, NUMBER, MARK):
        own = (LETTERS, NUMBERS, MARKS)[symbol]
        return own, state not in (own, JOINS)
    if symbol == INNER:
        return SPACES, state != SPACES
    if symbol in (BLANK, LONE):
        return (JOINS if symbol == BLANK else CLOSED), True
    if state in (MARKS, JOINS):
        return MARKS, False
    return (ONE_MORE if symbol == SHORT else TWO_MORE), True


class Transitions:
    """The automaton's transition functions, closed under composition.

    Function ``s`` belongs to symbol ``s``; function ``s + 8`` is the same at the
    start of a text, where the state before does not matter.
    """

    def __init__(self) -> None:
        functions = [tuple(_follow(s, state)[0] for state in range(8)) for s in range(8)]
        functions += [(_follow(s, CLOSED)[0],) * 8 for s in range(8)]
        functions.append(tuple(range(8)))
        self.identity = 16
        places: dict[tuple[int, ...], int] = {}
        for function in functions:
            places.setdefault(function, len(places))
        self.of_symbol = np.array([places[f] for f in functions])
        known = list(places)
        for first in known:
            for then in functions:
                both = tuple(then[state] for state in first)
                if both not in places:
                    places[both] = len(known)
                    known.append(both)
        self.count = len(known)
        self.composed = np.array([places[tuple(b[s] for s in a)] for a in known for b in known], dtype=np.int32)
        self.from_closed = np.array([f[CLOSED] for f in known])
        self.begins = np.array([[_follow(s % 8, state)[1] or s >= 8 for state in range(8)] for s in range(16)])

    def _prefixes(self, functions: np.ndarray) -> np.ndarray:
        """The composition of all functions up to each place: within blocks side by side, then across blocks."""
        rows = -(-len(functions) // _BLOCK)
        table = np.full(rows * _BLOCK, self.of_symbol[self.identity], dtype=np.int32)
        table[:len(functions)] = functions
        table = np.ascontiguousarray(table.reshape(rows, _BLOCK).T)
        for k in range(1, _BLOCK):
            table[k] = self.composed[table[k - 1] * self.count + table[k]]
        if rows > 1:
            before = self._prefixes(table[-1])[:-1]
            table[:, 1:] = self.composed[before * self.count + table[:, 1:]]
        return table.T.ravel()[:len(functions)]

    def starts(self, symbols: np.ndarray) -> np.ndarray:
        """Where slices begin."""
        states = np.full(len(symbols), CLOSED)
        states[1:] = self.from_closed[self._prefixes(self.of_symbol[symbols])[:-1]]
        return np.flatnonzero(self.begins[symbols, states])


@lru_cache(maxsize=1)
def _automaton() -> Transitions:
    return Transitions()


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """``LETTER``, ``NUMBER``, ``INNER`` (white space) or ``MARK`` for every code point.

    The library itself is asked, since Python may follow another version of Unicode.
    """
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    kinds = np.full(0x110000, MARK, dtype=np.int8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (INNER, r"\s+")):
        codec = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        kinds[_code_points(bytes(codec.encode_ordinary(every)))] = kind
    return kinds


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), dtype="<u4")


def find_slices(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which slices begin in the texts that start at ``bounds``."""
    points = _code_points(data.tobytes())
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 3, dtype=bool)
    first[np.searchsorted(at, bounds)] = True
    first[len(points)] = True
    symbols = character_kinds()[points].astype(np.int64)
    space = symbols == INNER
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:len(points)])
    symbols[last] = np.where(points[last] == 32, BLANK, LONE)
    marks = np.flatnonzero(points == 39)
    padded = np.append(points, np.zeros(2, dtype=points.dtype))
    one, two = padded[marks + 1], padded[marks + 2]
    fits = ~first[marks + 1]
    short = fits & np.isin(one, [ord(c) for c in "stmd"])
    long = fits & ~first[marks + 2] & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
    symbols[marks[short]] = SHORT
    symbols[marks[long]] = LONG
    return at[_automaton().starts(symbols + 8 * first[:len(points)])]


class BytePairCodec:
    """Ids by the ranks of a file of base64 tokens and their ranks, one pair a line."""

    def __init__(self, ranks_path: str, cached: int = CACHED_SLICES) -> None:
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=size)
        self._places = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._cached = cached
        self._clear()

    def _clear(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype=np.int32)
        self._starts = np.zeros(1, dtype=np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one slice: the neighbours of lowest rank are joined first, from the left."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        rank, end = self.ranks.get, len(piece)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        pairs = [(r, i, i + 2) for i in range(end - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(pairs)
        gone = bytearray(end + 1)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = after[i]
            if gone[i] or middle >= end or after[middle] != stop:
                continue
            gone[middle] = 1
            after[i], before[stop] = stop, i
            if stop < end and (r := rank(piece[i:after[stop]])) is not None:
                heapq.heappush(pairs, (r, i, after[stop]))
            if i and (r := rank(piece[before[i]:stop])) is not None:
                heapq.heappush(pairs, (r, before[i], stop))
        ids, i = [], 0
        while i < end:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that start at ``bounds``, and where each text's ids start."""
        if len(self._known) > self._cached:
            self._clear()
        cuts = find_slices(data, bounds)
        raw = data.tobytes()
        slices = [raw[a:b] for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(raw)], strict=False)]
        if new := [x for x in set(slices) if x not in self._known]:
            merged = [self.merge(x) for x in new]
            first = len(self._known)
            self._known.update(zip(new, range(first, first + len(new)), strict=True))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([len(x) for x in merged])])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(merged), dtype=np.int32)])
        place = np.fromiter(map(self._known.__getitem__, slices), dtype=np.int64, count=len(slices))
        sizes = self._starts[place + 1] - self._starts[place]
        ids = self._ids[ranges(self._starts[place], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(cuts, bounds)]

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The byte of its text at which each id begins."""
        ends = np.concatenate([[0], np.cumsum(self._sizes[ids])])
        return ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where the bytes of each text start."""
        sizes = self._sizes[ids]
        return self._bytes[ranges(self._places[ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])[bounds]


@lru_cache(maxsize=1)
def _codec(ranks_path: str) -> BytePairCodec:
    """The codec of a Python worker, which serves many tasks."""
    return BytePairCodec(ranks_path)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _encode(ranks_path: str, decoded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in batches:
            for first, data, starts in chunks(batch.column(1)):
                ids, bounds = codec.encode(data, starts)
                lists = pa.array(bounds, pa.int32())
                columns = {"doc_id": batch.column(0).slice(first, len(bounds) - 1), "ids": pa.ListArray.from_arrays(lists, pa.array(ids))}
                if decoded:
                    columns["decoded"] = _binary(*codec.decode(ids, bounds))
                else:
                    columns["offsets"] = pa.ListArray.from_arrays(lists, pa.array(codec.offsets(ids, bounds), pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_byte_pairs(documents: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """The ids of every document's text.

    Returns ``doc_id``, ``ids`` and ``offsets``, the byte of the text at which
    each id begins.  With ``decoded``, the bytes that the ids stand for come in
    place of the offsets.  A null text counts as empty and has no ids.  Special
    tokens in a text are plain text.  Repeated rows are encoded each; other
    columns are ignored.  Executors must be able to read ``ranks_path``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encode(ranks_path, decoded), f"doc_id long, ids array<int>, {'decoded binary' if decoded else 'offsets array<int>'}")


def decode_byte_pairs(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``decoded``, the bytes that its ``ids`` stand for; null ids stand for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in batches:
            lists = batch.column(1)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "decoded": _binary(*codec.decode(ids, np.concatenate([[0], np.cumsum(sizes)])))})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        run, "doc_id long, decoded binary")
