"""A trie of conversations that begin alike.

Conversations are put in the order of their turns and dealt into shards of
neighbours.  A shard is a matrix of turn numbers, one row per conversation,
padded to the longest.  A node of the trie is a run of rows that agree in their
first columns, so the column in which a row first differs from the row above
says which nodes begin there, and every figure of a node is a sum over its run.
Nodes that reach past the edge of a shard are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.ranks import number_rows
from dealerlens.session import cut_lineage

SHARD_ROWS = 2048
_KEY_BYTES = 16
_NOTHING = hashlib.sha256(b"").hexdigest()

_PARTS = pa.schema([
    ("shard", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string())])
_PART_COLUMNS = ("shard long, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
                 "n_children long, n_leaves long, saved_tokens long, ends string")


def _matrix(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of the given sizes, padded with zeros."""
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one first."""
    so_far = hashlib.md5()
    keys = [so_far.digest()]
    for turn in turns:
        so_far.update(turn.tobytes())
        keys.append(so_far.digest())
    return keys


def _shard_nodes(shard_rows: int, key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The nodes of a shard, each with what the shard's own rows add to it.

    The rows just before and after the shard come along to compare with.  A node
    that goes on in another shard has a ``key``, and in ``ends`` the ids of the
    conversations that end there; any other has their hash.
    """
    table = table.combine_chunks()
    lists = table["turns"].chunk(0) if table["turns"].num_chunks else pa.array([], pa.list_(pa.binary()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer(b"".join(lists.flatten().to_pylist()), dtype=np.uint8).reshape(-1, _KEY_BYTES)
    # Numbers follow the order of the keys' bytes, as the order of the shards does.
    halves = flat.view(">u8").astype(np.uint64)
    by_key = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.ones(len(flat), dtype=np.int32)
    new[1:] = (halves[by_key][1:] != halves[by_key][:-1]).any(axis=1)
    numbers = np.empty(len(flat), dtype=np.int32)
    numbers[by_key] = np.cumsum(new)
    turns = _matrix(numbers, sizes)
    words = _matrix(pc.list_flatten(table["words"]).to_numpy().astype(np.int64), sizes)
    position = table["position"].to_numpy()
    order = np.lexsort((position, *turns.T[::-1]))
    turns, words, sizes, position = turns[order], words[order], sizes[order], position[order]
    conv = table["conv_id"].to_numpy()[order]
    row_starts = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)[order] - sizes

    # The turns that a row has in common with the row above; -1 above the first of all.
    differs = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    shared = np.full(len(sizes) + 1, -1)
    shared[1:-1] = np.minimum((~differs).sum(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    shard = key[0].as_py()
    own = np.flatnonzero(position // shard_rows == shard)
    if not len(own):
        return _PARTS.empty_table()
    above, below = shared[own], shared[own + 1]
    sizes, conv, words = sizes[own], conv[own], words[own]
    names = [str(c) for c in conv.tolist()]
    leaf = below < sizes
    counted = np.concatenate([np.zeros((len(own), 1), dtype=np.int64), np.cumsum(words, axis=1)], axis=1)
    repeated = counted[np.arange(len(own)), np.maximum(above, 0)]
    first_keys, last_keys = (_prefix_keys(flat[row_starts[own[i]]:row_starts[own[i]] + sizes[i]]) for i in (0, -1))

    parts: dict[str, list] = {name: [] for name in _PARTS.names}
    parent_starts, parent_keys, parent_convs = np.zeros(1, dtype=np.int64), [None], [None]
    for depth in range(int(sizes.max()) + 1):
        rows = np.flatnonzero(sizes >= depth)
        begins = above[rows] < depth
        begins[0] = True
        runs = np.flatnonzero(begins)
        starts = rows[runs]
        keys: list[bytes | None] = [None] * len(runs)
        if rows[-1] == len(own) - 1 and below[-1] >= depth:
            keys[-1] = last_keys[depth]
        if rows[0] == 0 and above[0] >= depth:
            keys[0] = first_keys[depth]
        least = np.minimum.reduceat(conv[rows], runs).tolist()
        parents = (np.searchsorted(parent_starts, starts, side="right") - 1).tolist()
        again = np.where(above[rows] >= depth, repeated[rows] - counted[rows, max(depth - 1, 0)], 0)
        # Conversations that end in a node come first in its run.
        ends = np.add.reduceat((sizes[rows] == depth).astype(np.int64), runs)
        joined = [",".join(names[a:a + n]) for a, n in zip(starts.tolist(), ends.tolist(), strict=True)]
        parts["depth"] += [depth] * len(runs)
        parts["key"] += keys
        parts["parent_key"] += [parent_keys[p] for p in parents]
        parts["conv_id"] += least
        parts["parent_conv_id"] += [parent_convs[p] for p in parents]
        parts["n_convs"] += np.diff(np.append(runs, len(rows))).tolist()
        parts["n_children"] += np.add.reduceat(((sizes[rows] > depth) & (above[rows] <= depth)).astype(np.int64), runs).tolist()
        parts["n_leaves"] += np.add.reduceat(leaf[rows].astype(np.int64), runs).tolist()
        parts["saved_tokens"] += np.add.reduceat(again, runs).tolist()
        parts["ends"] += [x if k is not None else hashlib.sha256(x.encode()).hexdigest() if x else _NOTHING
                          for k, x in zip(keys, joined, strict=True)]
        parent_starts, parent_keys, parent_convs = starts, keys, least
    parts["shard"] = [shard] * len(parts["depth"])
    return pa.Table.from_pydict(parts, schema=_PARTS)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each key, whose pieces come in a row and in order."""
    current, so_far = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == current:
                so_far.update(b",")
            else:
                if current is not None:
                    done.append((current, so_far.hexdigest()))
                current, so_far = key, hashlib.sha256()
            so_far.update(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["key", "hash"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([so_far.hexdigest()])], names=["key", "hash"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` with the keys and word counts of its turns, in their order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("set"), F.coalesce("turn", F.lit(0)).alias("turn"), key.alias("key"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    paths = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("all"))
             .select("conv_id", F.col("all.key").alias("turns"), F.col("all.words").alias("words")))
    if conversations is None:
        return paths
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return every.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("turns", F.array().cast("array<binary>")).alias("turns"),
        F.coalesce("words", F.array().cast("array<int>")).alias("words"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A node is a
    distinct beginning of ``depth`` turns, compared by role and text; its members
    are the conversations that start with it.  The root has no turn and all
    conversations.  Returns, per node:

    * ``conv_id``: its smallest member; with ``depth`` it names the node;
    * ``parent_conv_id``: the same of its parent, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and nodes
      without children in its subtree, itself included;
    * ``saved_tokens``: words that the subtree holds once and its conversations
      repeat: each node's words times its members but one;
    * ``ends_sha256``: hash of the ids of the conversations that end here,
      ascending and joined by commas.

    Turns without a number come first; turns of equal number follow a fixed
    order.  A null role or text counts as empty.  Repeated rows are turns of their
    own.  Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may list ids in ``conv_id``, so that those without any turn
    take part.  Without conversations there is no node, not even the root.
    Other columns are ignored.  A task holds the hashes of ``shard_rows`` conversations
    at a time, never their texts.
    """
    placed = number_rows(conversation_paths(turns, conversations), [F.col("turns"), F.col("conv_id")])
    beside = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                                          lambda d: F.floor(F.greatest(F.col("position") + d, F.lit(0)) / shard_rows)))

    def shard_nodes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _shard_nodes(shard_rows, key, table)

    parts = cut_lineage(placed.select("conv_id", "turns", "words", "position", F.explode(beside).alias("shard"))
                        .groupBy("shard").applyInArrow(shard_nodes, _PART_COLUMNS), "trie-parts")
    open_parts = parts.where("key is not null")
    ends = (open_parts.where("ends != ''").select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard")
            .select("key", "ends").mapInArrow(_hash_ends, "key binary, hash string"))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = cut_lineage(
        open_parts.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
        .join(ends, "key", "left").select("*", F.coalesce("hash", F.lit(_NOTHING)).alias("ends")), "trie-edges")
    columns = ["depth", "parent_key", "conv_id", "parent_conv_id", *sums, "ends"]
    nodes = parts.where("key is null").select(columns).unionByName(joined.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("of_parent", "parent_conv_id").alias("parent_conv_id"), *sums[:3], "saved_tokens",
        F.col("ends").alias("ends_sha256"))
