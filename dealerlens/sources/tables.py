"""Reading the input tables of a deployment folder.

A deployment keeps one Parquet table per name under a base folder
(``<base>/dealer_reviews.parquet`` and so on).  Column pruning and filter
pushdown reach the Parquet scan because everything downstream is
declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields too few partitions.

    A table stored as one large file with a single row group scans as one
    task, which would serialise all text work.  When the scan already has at
    least as many partitions as the cluster has cores (any large table stored
    in many files), this is a no-op and no shuffle is added.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_fact_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table that grows with the data, spread over the cluster."""
    return spread(read_table(spark, base_dir, name))


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str) -> None:
    """Fail naming every missing column (column lookup is by name)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
