"""The stages on the stored tables and on odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_run_ends_in_tokens(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == ["doc_id", "ids", "decoded"]
    assert 0 < tokens.count() <= spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()


def test_stages_keep_columns_and_take_odd_rows(spark, sf0001, odd_docs):
    docs = odd_docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("long")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for some in (docs, docs.limit(0)):
            assert stage(spark, some, sf0001).columns == docs.columns
            assert stage(spark, some, sf0001).count() <= some.count()
