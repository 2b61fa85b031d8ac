"""The corpus pipeline over a folder of tables."""

import corpus_pipeline

from tests.conftest import data_dir


def test_pipeline_keeps_part_of_the_documents(spark):
    base = data_dir("sf0.001")
    total = spark.read.parquet(f"{base}/documents.parquet").count()
    rows = corpus_pipeline.run(spark, base).collect()
    assert 0.5 * total < len(rows) < total
    assert all(r.n_pieces == len(r.piece_ids) for r in rows)
