"""The corpus pipeline keeps columns and runs on rows with nulls and repeats."""

import corpus_pipeline


def test_stages_over_the_smallest_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[:len(docs.columns)] == docs.columns and "token_ids" in out.columns
    assert 0 < out.count() < docs.count()
    assert out.select("doc_id").distinct().count() == out.count()
