"""Gapless positions in a global order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.session import cut_lineage

# monotonically_increasing_id() puts the partition above this many bits and
# counts the partition's rows below.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... in the given order.

    The rows are range partitioned, sorted within their partitions and written
    to the shared folder.  Only one count per partition is then summed up, a
    table of as many rows as there are partitions, which is why it may be
    broadcast.  Rows that tie in ``order`` get different positions, in no
    stated order.
    """
    placed = cut_lineage(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", _ROW_BITS)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows"))
              .select("_part", "_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + within).drop("_part", "_start", "_at"))
