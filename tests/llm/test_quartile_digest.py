"""Fingerprints follow texts, and their difference is bounded."""

import pandas as pd
from pyspark.sql import functions as F

from pooltrace.llm.quartile_digest import BOUND, BUCKETS, TRIPLETS, _counts, differences, digest, fingerprint, likeness
from tests.llm.documents import no_documents, odd_documents, sentence


def test_counts_every_triplet_once():
    import numpy as np

    data = b"abcdefgh" * 9
    expected = np.zeros(BUCKETS, int)
    for i in range(len(data) - 3):
        for kind, (a, b) in enumerate(TRIPLETS):
            value = data[i] | data[i + a] << 8 | data[i + b] << 16 | kind << 24
            expected[value * 2654435761 % 2**32 >> 24] += 1
    assert _counts(np.frombuffer(data, np.uint8)).tolist() == expected.tolist()


def test_edits_stay_nearer_than_other_texts():
    for i in range(0, 40, 2):
        text, other = sentence(i, 200), sentence(i + 1, 200)
        edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
        near, far = differences(pd.Series([digest(text)] * 2), pd.Series([digest(edited), digest(other)]))
        assert 0 < near < far <= BOUND


def test_odd_documents(spark):
    prints = odd_documents(spark).select("text", fingerprint(F.col("text")).alias("own"))
    pairs = prints.select("text", "own", likeness(F.col("own"), F.col("own")).alias("same"))
    rows = pairs.withColumn("none", likeness(F.col("own"), F.lit(None).cast("string"))).collect()
    assert {r.same for r in rows} == {1.0} and {r.none for r in rows} == {None}
    assert len({r.own for r in rows if not r.text}) == 1
    assert no_documents(spark).select(fingerprint(F.col("text"))).count() == 0
