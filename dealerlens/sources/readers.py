"""Readers for raw reviews and exported stage predictions.

Both readers find columns by name, fail naming every missing column, cast to
the declared schema and turn the words a CSV export uses for "missing" into
nulls.  Parquet and headed CSV (quoted, multi-line cells) are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config, schemas
from dealerlens.functions.text import nan_to_null, null_missing_words
from dealerlens.sources.tables import require_columns


def read_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open a review-shaped export.  CSV cells are read as text and cast later."""
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def _cast(df: DataFrame, name: str, dtype: str):
    col = F.col(name)
    if dict(df.dtypes)[name] == "string" and dtype != "string":
        return col.try_cast(dtype)
    return col.cast(dtype)


def project_raw_reviews(raw: DataFrame) -> DataFrame:
    """Keep review_id and the three raw columns, values unchanged.

    Fails, naming all of them, when any raw column is absent; other input
    columns are dropped.  Columns are found by name, not position.
    """
    require_columns(raw, ("review_id",) + schemas.RAW_REVIEW_COLUMNS, "raw reviews")
    return raw.select(
        _cast(raw, "review_id", "bigint").alias("review_id"),
        _cast(raw, "store_name", "string").alias("store_name"),
        _cast(raw, "stars", "double").alias("stars"),
        _cast(raw, "review", "string").alias("review"),
    )


def read_raw_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews under the declared schema, missing-value words nulled.

    A store or review exactly equal to a missing-value word (or empty) becomes
    null and NaN stars become null.  Text is neither trimmed nor re-cased.
    """
    projected = project_raw_reviews(raw)
    return projected.select(
        "review_id",
        null_missing_words(F.col("store_name")).alias("store_name"),
        nan_to_null(F.col("stars")).alias("stars"),
        null_missing_words(F.col("review")).alias("review"),
    )


def read_saved_predictions(saved: DataFrame) -> DataFrame:
    """Exported stage predictions: export position, natural key, 8 journey columns.

    Fails naming every missing column among the natural key and the journey
    columns.  Missing-value words become null in text, NaN becomes null in
    doubles; all rows, exact repeats included, are kept.
    """
    required = list(schemas.RAW_REVIEW_COLUMNS) + list(config.JOURNEY_COLUMNS)
    require_columns(saved, required, "saved predictions")
    cols = [
        (_cast(saved, "ord", "bigint") if "ord" in saved.columns
         else F.monotonically_increasing_id()).alias("ord"),
        null_missing_words(_cast(saved, "store_name", "string")).alias("store_name"),
        nan_to_null(_cast(saved, "stars", "double")).alias("stars"),
        null_missing_words(_cast(saved, "review", "string")).alias("review"),
    ]
    for stage in config.STAGES:
        p, d = config.prob_col(stage), config.pred_col(stage)
        cols.append(nan_to_null(_cast(saved, p, "double")).alias(p))
        cols.append(_cast(saved, d, "double").cast("int").alias(d)
                    if dict(saved.dtypes)[d] == "string" else F.col(d).cast("int").alias(d))
    return saved.select(*cols)
