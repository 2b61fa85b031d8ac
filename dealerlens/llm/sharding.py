"""Even shards that keep linked documents together, by balanced label propagation.

Everything here is DataFrame functions.  Documents are linked where they share
a key, such as the hash of their text.  Members of such a group that start in
the same shard move together as a cell, so a group has at most as many cells
as there are shards, however many documents it holds.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.ranks import number_rows
from dealerlens.session import cut_lineage

ROUNDS = 4


def _lookup(key: Column, values: list[int]) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), key)


def _propagate(cells: DataFrame, room: int, shards: int, rounds: int) -> DataFrame:
    """Move cells to the shard that most of their group is in, as far as there is room.

    A shard has room for ``room`` linked documents, since unlinked ones can give
    way later.  When more wants to move into a shard than fits, each cell moves
    with the chance that fills the room left, drawn from a hash so that a
    repeated task decides alike.
    """
    for turn in range(rounds):
        share = cells.groupBy("link", "shard").agg(F.sum("n").alias("n"))
        favourite = share.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard"))["shard"].alias("wanted"))
        wishes = cut_lineage(cells.join(favourite, "link"), "wishes")
        loads, demand = [0] * shards, [0] * shards
        for shard, wanted, n in wishes.groupBy("shard", "wanted").agg(F.sum("n")).collect():
            loads[shard] += n
            if shard != wanted:
                demand[wanted] += n
        if not any(demand):
            return wishes.drop("wanted")
        chance = [min(1.0, max(0, room - load) / wish) if wish else 0.0 for load, wish in zip(loads, demand, strict=True)]
        coin = F.pmod(F.xxhash64("link", "home", F.lit(turn)), F.lit(1_000_003)) / 1_000_003.0
        quota = F.get(F.array(*[F.lit(c) for c in chance]), F.col("wanted"))
        cells = wishes.withColumn("shard", F.when(coin < quota, F.col("wanted")).otherwise(F.col("shard"))).drop("wanted")
    return cells


def assign_shards(items: DataFrame, shards: int, link: str, order: str, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shards differ by one row at most.  ``link`` names the column that linked
    rows share; a null links nothing.  ``order`` names the column that settles
    the order within a shard and where a row starts.  After the propagation
    every shard keeps its largest groups first, and what exceeds its quota,
    unlinked rows before others, fills the gaps of the smaller shards.  The
    driver only sees counts for each pair of shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    placed = items.withColumn("_home", F.pmod(F.xxhash64(order), F.lit(shards)).cast("int"))
    cells = placed.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("link"), F.col("_home").alias("home")).agg(F.count(F.lit(1)).alias("n"))
    groups = cells.groupBy("link").agg(F.sum("n").alias("together")).where("together > 1")
    cells = cut_lineage(cells.join(groups, "link").withColumn("shard", F.col("home")), "cells")
    cells = _propagate(cells, items.count() // shards, shards, rounds)

    settled = (placed.join(cells.withColumnsRenamed({"link": "_link", "home": "_cell", "shard": "_moved"}).drop("n"),
                           (F.col(link) == F.col("_link")) & (F.col("_home") == F.col("_cell")), "left")
               .withColumn("_shard", F.coalesce("_moved", "_home"))
               .withColumn("_together", F.coalesce("together", F.lit(1)))
               .select(*items.columns, "_shard", "_together"))
    ranked = number_rows(settled, [F.col("_shard"), F.col("_together").desc(), F.col(link), F.col(order)], "_place")
    loads = [0] * shards
    for shard, n in ranked.groupBy("_shard").count().collect():
        loads[shard] = n
    total = sum(loads)
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    starts = [0, *accumulate(loads)]
    over = [0, *accumulate(max(0, load - quota) for load, quota in zip(loads, quotas, strict=True))]
    gaps = [0, *accumulate(max(0, quota - load) for load, quota in zip(loads, quotas, strict=True))]
    own = F.col("_place") - _lookup(F.col("_shard"), starts)
    spare = _lookup(F.col("_shard"), over) + own - _lookup(F.col("_shard"), quotas)
    taker = F.lit(0)
    for s in range(shards):
        taker = F.when(spare >= gaps[s], F.lit(s)).otherwise(taker) if gaps[s + 1] > gaps[s] else taker
    stays = own < _lookup(F.col("_shard"), quotas)
    return (ranked.withColumn("_own", own).withColumn("_stays", stays).withColumn("_spare", spare)
            .withColumn("shard", F.when(F.col("_stays"), F.col("_shard")).otherwise(taker).cast("int"))
            .withColumn("slot", F.when(F.col("_stays"), F.col("_own")).otherwise(
                _lookup(F.col("shard"), loads) + F.col("_spare") - _lookup(F.col("shard"), gaps)))
            .select(*items.columns, "shard", "slot"))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of equal row counts, with equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``law`` (``rows``: counts differ by one at most), ``shard``,
    ``slot`` and ``grown_shard``, which is null under this law.  A null text
    has no bytes and is linked with nothing.  Repeated rows are separate
    documents with slots of their own.  Other columns are ignored.
    """
    slim = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.md5(F.col("text").cast("binary")).alias("same_text"))
    dealt = assign_shards(cut_lineage(slim, "sizes"), shards, "same_text", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
