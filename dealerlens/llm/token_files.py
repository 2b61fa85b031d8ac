"""Token-id files: concatenated ids with compressed document boundaries.

A file set is a Parquet folder, so Spark writes it with its own commit
protocol and reads it from any store.  Each row is one segment:

* ``part``, ``segment``: the segment's place in the order of documents;
* ``part_start``: ids in earlier segments of the same part;
* ``doc_ids``: the ids of its documents, in order;
* ``width``, ``ids``: bytes per id (2 or 4) and all ids, little-endian, in a row;
* ``low_bits``, ``low``, ``high``, ``samples``: where the documents end, in the
  Elias-Fano form of :class:`Boundaries`.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlens.llm.words import chunks

SEGMENT_IDS = 1 << 20
SAMPLE_EVERY = 256
CACHED_PIECES = 500_000
BATCH_BYTES = 16 << 20

SEGMENTS = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()), ("ids", pa.binary()),
    ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
_SEGMENT_COLUMNS = ("part int, segment int, part_start long, n_ids long, doc_ids array<long>, width int, ids binary, "
                    "low_bits int, low binary, high binary, samples binary")


@dataclass(frozen=True)
class Boundaries:
    """A rising sequence of numbers in little more than two bits each and their low bits.

    The low bits of every number are stored as they are.  The rest is a bit
    string in which number i sets bit ``(number >> low_bits) + i``.  The places
    of every 256th set bit are kept, so that one number can be read without
    unpacking the others.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def pack(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = np.packbits(((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8), bitorder="little") \
            if low_bits else np.zeros(0, dtype=np.uint8)
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        return cls(len(values), low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   places[::SAMPLE_EVERY].astype("<u4" if places[-1] < 1 << 32 else "<u8").tobytes())

    def all(self) -> np.ndarray:
        """Every number, in order."""
        if not self.count:
            return np.zeros(0, dtype=np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return ((places - np.arange(self.count)) << self.low_bits) + self._low(0, self.count)

    def select(self, i: int) -> int:
        """Number ``i`` alone."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        kind = "<u4" if len(self.samples) == 4 * -(-self.count // SAMPLE_EVERY) else "<u8"
        place = int(np.frombuffer(self.samples, dtype=kind)[i // SAMPLE_EVERY])
        left, at, step = i % SAMPLE_EVERY, place // 8, 64
        seen = np.frombuffer(self.high, dtype=np.uint8)
        skip = place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(seen[at:at + step], bitorder="little")[skip:])
            if len(ones) > left:
                place = at * 8 + skip + int(ones[left])
                return ((place - i) << self.low_bits) + int(self._low(i, i + 1)[0])
            left, at, skip = left - len(ones), at + step, 0

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8)[start // 8:-(-stop // 8)], bitorder="little")
        bits = bits[start % 8:start % 8 + stop - start].reshape(-1, self.low_bits).astype(np.int64)
        return bits @ (1 << np.arange(self.low_bits, dtype=np.int64))


class PieceEncoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct piece of a batch once.

    Such a tokenizer never joins characters across a space that stands alone
    between other characters, so texts can be cut there.  The first id of a
    piece is then the only one whose characters begin with a space, which shows
    where the pieces lie in the ids of many pieces encoded as one text.  Pieces
    of earlier batches are kept while the memory for them lasts.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")
    _SPACES = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    _TOGETHER = 1000

    def __init__(self, tokenizer_path: str, cached: int = CACHED_PIECES):
        # One task has one core; the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._begins = np.zeros(self.size, dtype=bool)
        self._begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._cached = cached
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _learn(self, pieces: list[str]) -> None:
        """Add pieces, each of which follows a space and holds none."""
        ids, _ = self._encode([" " + " ".join(pieces[i:i + self._TOGETHER]) for i in range(0, len(pieces), self._TOGETHER)])
        begins = np.flatnonzero(self._begins[ids])
        if len(begins) != len(pieces):
            raise ValueError("the tokenizer joins characters across single spaces")
        first = len(self._starts) - 1
        self._known.update(zip(pieces, range(first, first + len(pieces)), strict=True))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.append(begins[1:], len(ids))])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start.  Null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if len(self._known) > self._cached:
            self._clear()
        odd = pc.match_substring_regex(texts, f"^$|^ | $| [{self._SPACES}]|[{self._SPACES}] ").to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(~odd)
        cut = pc.split_pattern(texts.take(pa.array(plain)), " ")
        # The first piece of a text follows no space, so it is encoded by itself.
        counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        values = pc.list_flatten(cut).dictionary_encode()
        codes, distinct = values.indices.to_numpy(zero_copy_only=False), values.dictionary.to_pylist()
        heads = np.concatenate([[0], np.cumsum(counts)])[:-1].astype(np.int64)
        later = np.ones(len(codes), dtype=bool)
        later[heads] = False
        used = np.unique(codes[later])
        if new := [distinct[i] for i in used if distinct[i] not in self._known]:
            self._learn(new)
        place = np.zeros(len(distinct), dtype=np.int64)
        place[used] = [self._known[distinct[i]] for i in used]
        alone = [distinct[i] for i in codes[heads]]
        # Spaces in a row, or beside other white space, belong together: cut elsewhere only.
        rows = np.flatnonzero(odd)
        parts = [self._CUT.split(x) for x in texts.take(pa.array(rows)).to_pylist()]
        alone += [" " * (i > 0) + x for part in parts for i, x in enumerate(part)]
        own_ids, own_sizes = self._encode(alone)
        base = len(self._ids)
        starts = np.concatenate([self._starts[:-1], base + np.cumsum(own_sizes) - own_sizes])
        sizes = np.concatenate([np.diff(self._starts), own_sizes])
        first_own = len(self._starts) - 1
        at = place[codes]
        at[heads] = first_own + np.arange(len(heads))
        at = np.concatenate([at, first_own + np.arange(len(heads), len(alone))])
        order = np.concatenate([plain, rows])
        lengths = np.concatenate([counts, np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))])
        # Put the pieces of all texts in the order of the texts.
        by_text = np.empty(len(texts), dtype=np.int64)
        by_text[order] = np.arange(len(order))
        begin = (np.cumsum(lengths) - lengths)[by_text]
        lengths = lengths[by_text]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        at = at[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], lengths)]
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        ids = np.concatenate([self._ids, own_ids])[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
        return ids, ends[bounds]


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> PieceEncoder:
    """The encoder of a Python worker, which serves many tasks."""
    return PieceEncoder(tokenizer_path)


def _segments(tokenizer_path: str, end_id: int, segment_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(tokenizer_path)
        width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
        part, segment, before, filled = TaskContext.get().partitionId(), 0, 0, 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []
        sizes: list[int] = []

        def row() -> pa.RecordBatch:
            ends = Boundaries.pack(np.cumsum(sizes))
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "part_start": before, "n_ids": sum(sizes), "doc_ids": docs,
                "width": width, "ids": np.concatenate(held).astype(f"<u{width}").tobytes(), "low_bits": ends.low_bits,
                "low": ends.low, "high": ends.high, "samples": ends.samples}], schema=SEGMENTS)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for first, _, bounds in chunks(texts, BATCH_BYTES):
                n = len(bounds) - 1
                ids, starts = encoder.encode(texts.slice(first, n))
                for i, key in enumerate(keys[first:first + n]):
                    docs.append(key)
                    held.append(np.append(ids[starts[i]:starts[i + 1]], np.uint32(end_id)))
                    sizes.append(len(held[-1]))
                    filled += sizes[-1]
                    if filled >= segment_ids:
                        yield row()
                        segment, before, filled = segment + 1, before + filled, 0
                        docs, held, sizes = [], [], []
        if docs:
            yield row()

    return write


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``text`` of all documents and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document.  A null text counts as empty, so it has
    the end id alone.  Null ids come first; documents that share an id follow
    each other in no stated order.  Special tokens in a text are plain text.
    Other columns are ignored.  Executors must be able to read
    ``tokenizer_path``.
    """
    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(tokenizer_path, end_id, segment_ids), _SEGMENT_COLUMNS)
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = Boundaries(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"]).all()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "place": pa.array(row["part_start"] + starts, pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (its end id included) and ``ids_crc32`` over its ids as
    little-endian 32-bit integers.  Only one row per part, with the sum of its
    ids, is broadcast.
    """
    segments = spark.read.parquet(path)
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
             .select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_start")))
    docs = segments.mapInArrow(_read, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
