"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it
keeps, with their columns; the last returns their piece ids.  ``base_dir`` holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm.benchmark_leaks import find_benchmark_leaks
from dealerlens.llm.language import fit_languages, is_held_out, rejection_column
from dealerlens.llm.near_duplicates import group_near_duplicates
from dealerlens.llm.pieces import encode_pieces
from dealerlens.llm.queries import tokenizer_file
from dealerlens.llm.toxicity import TOXIC, fit_toxicity, toxicity_column
from dealerlens.session import cut_lineage
from dealerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = fit_toxicity(docs.select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return docs.where(toxicity_column(model) < TOXIC)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter, and those far from every learned language."""
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"), 4)).select("doc_id", "lang", "text"))
    return docs.where(~rejection_column(model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows that repeat an id and text stay together."""
    return docs.join(group_near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_benchmark_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents that are left with a SentencePiece model."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir), name)
    return docs
