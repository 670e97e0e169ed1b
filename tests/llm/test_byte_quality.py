"""The byte network learns to tell junk, and reads whole texts."""

import numpy as np
from pyspark.sql import functions as F

from pooltrace.llm import byte_quality
from pooltrace.llm.byte_quality import ByteNetwork, quality_score, trained_network
from tests.llm.documents import no_documents, odd_documents, sentence


def _text(i):
    """Made-up prose, or junk of one word for odd numbers."""
    return " ".join([sentence(i, 1)] * 60) if i % 2 else sentence(i, 60)


def test_learns_on_the_driver_and_holds_out(spark):
    docs = spark.createDataFrame([(i, _text(i)) for i in range(600)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    network = trained_network(docs, labels, "quality", F.col("doc_id") < 400)
    scored = docs.filter("doc_id >= 400").select("doc_id", quality_score(F.col("text"), network).alias("score"))
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored.collect()]
    assert np.mean(right) > 0.95
    odd = odd_documents(spark).select("text", quality_score(F.col("text"), network).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if not r.text}) == 1
    assert no_documents(spark).select(quality_score(F.col("text"), network)).count() == 0


def test_without_labels_every_score_is_even(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    network = trained_network(docs, labels, "quality", F.lit(True))
    assert network is None
    assert {r[0] for r in docs.select(quality_score(F.col("text"), network)).collect()} == {0.5}


def test_pieces_of_a_long_text_add_up(monkeypatch):
    network, text = ByteNetwork(), sentence(1, 4000)
    whole = network.score([text, "x"])
    monkeypatch.setattr(byte_quality, "PIECE", 4096)
    np.testing.assert_allclose(network.score([text, "x"]), whole, rtol=1e-3)
