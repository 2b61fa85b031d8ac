"""Incremental preprocessing: upsert reviews received since a cut-off by review_id.

The table is kept in blocks of review ids (``review_id`` divided by a block
size).  Review ids increase with ingestion, so new reviews fall into few, recent
blocks.  An upsert reads only the blocks that its rows touch, replaces rows with
the same ``review_id``, and publishes those blocks anew in one step
(``sources.published``).  Running again with the same inputs changes no row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import schemas
from dealerlens.operators import quality
from dealerlens.plans import inputs
from dealerlens.plans.preprocess import preprocess
from dealerlens.session import cut_lineage
from dealerlens.sources.published import read_published, replace_blocks
from dealerlens.sources.readers import read_raw_reviews
from dealerlens.sources.tables import read_fact_table

log = logging.getLogger(__name__)

BLOCK_SIZE = 1 << 24


def with_block(df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    return df.withColumn("id_block", F.floor(F.col("review_id") / F.lit(block_size)).cast("bigint"))


@dataclass
class UpsertResult:
    table: DataFrame          # the table as read back
    set_aside: DataFrame      # new rows left out, with the first rule that each breaks


def upsert_since(spark: SparkSession, raw_table: DataFrame, saved: DataFrame, table_path: str,
                 since: datetime | None = None, block_size: int = BLOCK_SIZE) -> UpsertResult:
    """Process reviews with ``received_at >= since`` (all without it) and upsert them into the table.

    New rows that break a validation rule are set aside; the others pass the
    gate of a full run and are written.  The table need not exist yet.
    """
    new_raw = raw_table if since is None else raw_table.where(F.col("received_at") >= F.lit(since))
    _, new_rows = preprocess(read_raw_reviews(new_raw), saved)
    staged = cut_lineage(with_block(new_rows, block_size).withColumn("rule", quality.broken_rule()), "new-reviews")
    good = staged.where("rule is null").drop("rule")
    quality.check_valid(quality.validate_processed(good))
    # One row per block that new reviews fall into.
    touched = [str(r["id_block"]) for r in good.select("id_block").distinct().collect()]
    if touched:
        kept = with_block(read_published(spark, table_path, schemas.PROCESSED_REVIEWS, touched), block_size)
        replace_blocks(kept.join(good.select("review_id"), "review_id", "left_anti").select(*good.columns).unionByName(good), table_path, "id_block")
    return UpsertResult(read_published(spark, table_path, schemas.PROCESSED_REVIEWS), staged.where("rule is not null").drop("id_block"))


def incremental_preprocess_reviews(spark: SparkSession, base_dir: str, table_path: str,
                                   since: datetime | None = None) -> DataFrame:
    """Upsert reviews received since ``since`` into the processed table at ``table_path`` and read it back."""
    result = upsert_since(spark, read_fact_table(spark, base_dir, "dealer_reviews"), inputs.saved_predictions(spark, base_dir),
                          table_path, since)
    for row in result.set_aside.groupBy("rule").count().collect():
        log.warning("%s new reviews set aside: rule %s", row["count"], row["rule"])
    return result.table
