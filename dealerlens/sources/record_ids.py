"""Lasting ids for records that come without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.session import cut_lineage

# So many copies of a record are numbered by one task.
COPIES = 100_000


def with_record_ids(records: DataFrame, name: str = "review_id", copies: int = COPIES) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... in the order of the records' contents.

    The ids depend only on which records there are, not on their order, their
    files or the order of their columns, so they are the same whenever the same
    records are read.  Equal records get ids of their own.  They are counted
    first and numbered from their count, so that any number of them is spread
    over the cluster.
    """
    columns = sorted(records.columns)
    content = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    counted = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_content", content)
    placed = cut_lineage(counted.repartitionByRange("_content").sortWithinPartitions("_content")
                         .select("*", F.spark_partition_id().alias("_task")), "records-in-order")
    # One row per task of the sort.
    starts = placed.groupBy("_task").agg(F.sum("_copies").alias("_all")).select(
        "_task", (F.sum("_all").over(Window.orderBy("_task")) - F.col("_all")).alias("_start"))
    before = F.sum("_copies").over(Window.partitionBy("_task").orderBy("_content")) - F.col("_copies")
    first = placed.withColumn("_before", before).join(F.broadcast(starts), "_task").withColumn("_first", F.col("_start") + F.col("_before"))
    # Large groups of equal records are cut before they are written out.
    runs = first.select(*records.columns, "_first", "_copies", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(copies).cast("long"))).alias("_from"))
    runs = runs.repartition(F.col("_first"), F.col("_from"))
    last = F.least(F.col("_from") + copies, F.col("_copies")) - 1
    return runs.select(F.explode(F.sequence(F.col("_first") + F.col("_from"), F.col("_first") + last)).alias(name), *records.columns)
