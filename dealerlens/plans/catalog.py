"""Topic-catalog reports and the catalog-building job over a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlens.operators import catalog as ops
from dealerlens.plans import inputs
from dealerlens.session import scratch_path
from dealerlens.sources import catalog_json
from dealerlens.sources.tables import read_fact_table, read_table
from dealerlens.sources.writers import write_text_document


def _assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_fact_table(spark, base_dir, "topic_assignments")


def slice_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.slice_reviews(inputs.processed_reviews(spark, base_dir))


def size_topic_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.size_topic_slices(slice_reviews(spark, base_dir))


def topic_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.topic_sizes(_assignments(spark, base_dir))


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.catalog_summary(_assignments(spark, base_dir))


def top_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_topics(_assignments(spark, base_dir))


def sample_topic_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    assignments = _assignments(spark, base_dir)
    return ops.sample_topic_reviews(ops.top_topics(assignments), assignments, slice_reviews(spark, base_dir))


def topic_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    assignments = _assignments(spark, base_dir)
    return ops.topic_keywords(assignments, slice_reviews(spark, base_dir), ops.top_topics(assignments))


def _parts(spark: SparkSession, base_dir: str):
    assignments = _assignments(spark, base_dir)
    slices = slice_reviews(spark, base_dir)
    top = ops.top_topics(assignments)
    keywords = ops.topic_keywords(assignments, slices, top)
    samples = ops.sample_topic_reviews(top, assignments, slices)
    return top, keywords, samples


def topic_naming_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    top, keywords, samples = _parts(spark, base_dir)
    return ops.topic_naming_prompts(top, keywords, samples)


def name_topics(spark: SparkSession, base_dir: str, generator=None) -> DataFrame:
    top, keywords, samples = _parts(spark, base_dir)
    prompts = ops.topic_naming_prompts(top, keywords, samples)
    return ops.name_topics(top, keywords, prompts, generator)


def build_topic_catalog(spark: SparkSession, base_dir: str, output_path: str | None = None,
                        generator=None) -> DataFrame:
    """Build the flat catalog from saved assignments, write its document, return the rows.

    The flat catalog is materialised once (Parquet under the shared folder or
    ``output_path``) so the document and the returned rows share one
    computation and naming calls are not repeated.
    """
    top, keywords, samples = _parts(spark, base_dir)
    prompts = ops.topic_naming_prompts(top, keywords, samples)
    names = ops.name_topics(top, keywords, prompts, generator)
    flat = ops.build_topic_catalog(top, keywords, samples, names)
    target = output_path or scratch_path(spark, "topic_catalog")
    flat.write.mode("overwrite").parquet(f"{target}/flat")
    written = spark.read.parquet(f"{target}/flat")
    write_text_document(catalog_json.catalog_document(written), f"{target}/document")
    return written


def read_topic_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_json.read_topic_catalog(read_table(spark, base_dir, "catalog_files"))


def write_topic_catalog(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Nest the flat catalog table into one JSON document, write it, return it."""
    doc = catalog_json.catalog_document(inputs.topic_catalog(spark, base_dir))
    target = output_path or scratch_path(spark, "topic_catalog_document")
    write_text_document(doc, target)
    return spark.read.option("wholetext", True).text(target).withColumnRenamed("value", "payload")
