"""Stages of the corpus pipeline on odd tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.documents import no_documents, odd_documents, sentence


@pytest.fixture
def folder(spark, tmp_path):
    labels = odd_documents(spark).select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_keep_the_columns(spark, folder, make):
    docs = make(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert (result.count() == 0) == (make is no_documents)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_whole_run(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.filter("n_tokens < 2").count() == 0 and tokens.count() > 0


def test_tokens_decode_to_the_text(spark, folder):
    texts = {1: sentence(1), 2: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
