"""Structured Streaming versions of preprocessing, the heatmap and recommendations.

Every stream keeps its progress in a checkpoint folder, so a stopped or
crashed query resumes where it left off.  Sinks are idempotent per
micro-batch: ``foreachBatch`` writes each batch to a folder named by its
batch id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding a copy.  Saved predictions, the catalog and policies
are static tables joined to each micro-batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens import config, schemas
from dealerlens.operators import quality
from dealerlens.operators.prepare import dedupe_predictions
from dealerlens.plans.preprocess import preprocess
from dealerlens.sources.published import read_published, replace_table
from dealerlens.sources.readers import read_raw_reviews

log = logging.getLogger(__name__)

HEATMAP_COUNTS = T.StructType([
    T.StructField("journey", T.StringType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a folder of arriving files, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # A glob that matches exactly this file: the file source then lists it
        # instead of treating the path as a folder of arriving files.
        name = jpath.getName()
        path = f"{jpath.getParent().toString()}/[{name[0]}]{name[1:]}"
    return reader.parquet(path)


def raw_review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews arriving as Parquet files under ``path`` (declared schema)."""
    return _file_stream(spark, path, schemas.RAW_REVIEWS_WITH_TIMES, max_files_per_trigger)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _run(query_builder, checkpoint: str, available_now: bool, timeout_s: float | None):
    query = query_builder.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    handle = query.start()
    if available_now:
        handle.awaitTermination(timeout_s)
        if handle.exception() is not None:
            raise handle.exception()
    return handle


def stream_preprocess(spark: SparkSession, reviews_path: str, saved: DataFrame, output_path: str,
                      checkpoint: str, rules_path: str | None = None, available_now: bool = True,
                      timeout_s: float | None = None):
    """Preprocess arriving reviews and append the processed rows under ``output_path``.

    Each micro-batch is cleaned, labelled and merged with the (static,
    de-duplicated) saved predictions; its validation rule counts are written
    beside it (``rules_path``) and logged.  Returns the streaming query handle.
    """
    first_saved = dedupe_predictions(saved).cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        _, processed = preprocess(read_raw_reviews(batch), first_saved)
        processed.write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))
        written = batch.sparkSession.read.parquet(_batch_folder(output_path, batch_id))
        rules = quality.validate_processed(written).withColumn("batch_id", F.lit(batch_id))
        if rules_path:
            rules.write.mode("overwrite").parquet(_batch_folder(rules_path, batch_id))
        failed = rules.where(~F.col("passed")).select("rule", "violations").collect()
        if failed:
            log.warning("batch %s: failing rules %s", batch_id, [(r[0], r[1]) for r in failed])

    stream = raw_review_stream(spark, reviews_path)
    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now, timeout_s)


def read_stream_output(spark: SparkSession, output_path: str, schema) -> DataFrame:
    """All rows written by a stream so far (the batch folder column dropped)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(output_path)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(output_path).select(*[f.name for f in schema.fields])


def stream_heatmap(spark: SparkSession, reviews_path: str, saved: DataFrame, output_path: str,
                   checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    """Running counts per (stage, satisfaction) cell, kept in checkpointed state.

    The complete counts replace the table under ``output_path`` after every
    micro-batch; restarts neither lose nor double-count reviews because the
    counts live in the query's state store, not in the sink.
    """
    first_saved = dedupe_predictions(saved)
    stream = raw_review_stream(spark, reviews_path)
    _, processed = preprocess(read_raw_reviews(stream), first_saved)
    stages = F.array(*[F.struct(F.lit(s).alias("journey"), F.col(config.pred_col(s)).alias("flag"))
                       for s in config.STAGES])
    counts = (
        processed.select("satisfaction", F.explode(stages).alias("st"))
        .where((F.col("st.flag") == 1) & F.col("satisfaction").isin(*config.SATISFACTIONS))
        .groupBy(F.col("st.journey").alias("journey"), "satisfaction")
        .count()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output_path)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish),
                checkpoint, available_now, timeout_s)


def read_heatmap(spark: SparkSession, output_path: str) -> DataFrame:
    """The eight cells from the running counts, zeros included."""
    grid = spark.createDataFrame(
        [(s, p, i, k) for i, s in enumerate(config.STAGES) for k, p in enumerate(config.SATISFACTIONS)],
        "journey string, satisfaction string, _j int, _s int")
    counts = read_published(spark, output_path, HEATMAP_COUNTS)
    return grid.join(counts, ["journey", "satisfaction"], "left").select(
        "journey", "satisfaction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def idea_request_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Idea requests arriving as Parquet files under ``path``."""
    return _file_stream(spark, path, schema, max_files_per_trigger)


def stream_recommend(spark: SparkSession, requests_path: str, request_schema, d: DataFrame,
                     catalog: DataFrame, policies: DataFrame, generator, log_path: str,
                     output_path: str, checkpoint: str, available_now: bool = True,
                     timeout_s: float | None = None):
    """Answer arriving idea requests; successes go to the idea log exactly once.

    Each micro-batch runs the batch recommendation job, which skips requests
    already in the log (so a replayed batch calls the generator only for
    requests that were not logged) and writes its result rows to its own
    batch folder.
    """
    from dealerlens.plans.ideas import recommend

    d_cached = d.cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = recommend(batch.sparkSession, d_cached, catalog, batch, policies, generator, log_path)
        rows.write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))

    stream = idea_request_stream(spark, requests_path, request_schema)
    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now, timeout_s)
