"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Large-star and small-star steps alternate until nothing changes,
    which takes a number of rounds that grows with the logarithm of the longest
    chain.  The links of a hub are joined, never gathered.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = cut_lineage(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        near = large.join(least, "a")
        links = cut_lineage(near.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
