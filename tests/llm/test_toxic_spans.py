"""The random field against sums over all tag sequences, and what it learns."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from pooltrace.llm.toxic_spans import SpanTagger, toxicity, trained_tagger
from tests.llm.documents import no_documents, odd_documents, sentence

INSULTS = ["zorblat", "zorbling", "quimpfer"]  # made up for the test


def test_marginals_equal_sums_over_all_sequences():
    rng = np.random.default_rng(0)
    tagger = SpanTagger()
    tagger.change, tagger.start = rng.normal(size=(2, 2)), rng.normal(size=2)
    scores, starts = rng.normal(size=11) * 3, np.zeros(11, bool)
    starts[[0, 4, 5]] = True
    weights = {}
    for tags in product((0, 1), repeat=11):
        total = sum(s for s, t in zip(scores, tags) if t)
        total += sum(tagger.start[t] if starts[i] else tagger.change[tags[i - 1], t] for i, t in enumerate(tags))
        weights[tags] = np.exp(total)
    expected = [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(11)]
    found, pairs = tagger._marginals(scores, starts)
    np.testing.assert_allclose(found[:, 1], expected, rtol=1e-9)
    both = sum(w for t, w in weights.items() if t[2] and t[3]) / sum(weights.values())
    np.testing.assert_allclose(pairs[3, 1, 1], both, rtol=1e-9)


def _text(i):
    words = sentence(i, 50).split()
    if i % 4 == 0:
        words[i % 47 : i % 47] = ["You", INSULTS[i // 4 % 3].upper()]
    return " ".join(words)


def test_finds_documents_and_offsets(spark):
    docs = spark.createDataFrame([(i, _text(i)) for i in range(800)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    tagger = trained_tagger(docs, labels, "toxic", F.col("doc_id") < 600)
    rows = docs.filter("doc_id >= 600").select("*", toxicity(F.col("text"), tagger).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows]) > 0.97
    found = [r.text[s.start : s.stop].lower() for r in rows for s in r.t.spans]
    assert found and sum(any(x in f for x in INSULTS) for f in found) > 0.95 * len(found)
    odd = odd_documents(spark).select("text", toxicity(F.col("text"), tagger).alias("t")).collect()
    assert all(0 <= r.t.score <= 1 for r in odd)
    assert {(r.t.score, len(r.t.spans)) for r in odd if not (r.text or "").strip()} == {(0.0, 0)}
    assert no_documents(spark).select(toxicity(F.col("text"), tagger)).count() == 0


def test_offsets_where_lower_case_is_longer():
    tagger = SpanTagger()
    tagger._for_toxic = lambda words: np.array([9.0 if w == "bad" else -9.0 for w in words])
    text = "İİ ok BAD İ Bad"
    assert [text[a:b] for a, b in tagger.tag([text, None, ""])[0][1]] == ["BAD", "Bad"]


def test_without_labels_nothing_is_toxic(spark):
    docs = odd_documents(spark)
    tagger = trained_tagger(docs, spark.createDataFrame([], "doc_id long, toxic int"), "toxic", F.lit(True))
    assert {r[0].score for r in docs.select(toxicity(F.col("text"), tagger)).collect()} == {0.0}
