"""The operators of this package as jobs over a folder of tables, one function of ``(spark, base_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm.benchmark_leaks import find_benchmark_leaks
from dealerlens.llm.byte_pairs import encode_byte_pairs
from dealerlens.llm.language import identify_languages
from dealerlens.llm.main_text import extract_main_text
from dealerlens.llm.near_duplicates import group_near_duplicates
from dealerlens.llm.pieces import encode_pieces
from dealerlens.llm.ranked_search import rank_documents
from dealerlens.llm.sharding import shard_documents
from dealerlens.llm.simhash import fingerprint_with_edits
from dealerlens.llm.suffix_tree import score_with_suffix_tree
from dealerlens.llm.token_files import read_token_files, write_token_files
from dealerlens.llm.toxicity import score_toxicity
from dealerlens.session import scratch_path
from dealerlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them as read back from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)


def text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint all documents and measure how edits and neighbours change the fingerprint."""
    return fingerprint_with_edits(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts that keep equal texts together."""
    return shard_documents(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose texts are near-duplicates."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all documents."""
    return identify_languages(read_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity, as the labels mark it."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again."""
    return encode_pieces(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List all documents that hold items of the benchmark."""
    return find_benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def suffix_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a language model learned from six in seven of them."""
    return score_with_suffix_tree(read_table(spark, base_dir, "documents"))


def main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank all documents for every item of the benchmark."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with a byte-level BPE for many languages, decode the ids, and hash both."""
    encoded = encode_byte_pairs(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
