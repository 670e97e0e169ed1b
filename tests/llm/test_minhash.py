"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

import random

import numpy as np

from pooltrace.llm.minhash import _perhaps_wanted, near_duplicate_groups, shingles, signature
from tests.llm.documents import no_documents, odd_documents, sentence


def _sets(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts, percent):
    """Smallest id reachable from each text, comparing all pairs."""
    sets, label = {i: _sets(t) for i, t in texts.items()}, {i: i for i in texts}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed := [(a, b) for a, b in pairs if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in texts}


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng.random(), 1)
    return " ".join(words)


def test_same_groups_as_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for i in range(12):
        base = sentence(i, rng.choice([12, 60, 200, 900]))
        texts += [_edited(rng, base, rng.choice([0, 1, 1, 2, 3, 5, 9])) for _ in range(rng.choice([1, 3, 25]))]
    base = sentence(99, 150)
    texts += [_edited(rng, base, rng.randrange(9)) for _ in range(600)]  # more than a block
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(dict(rows), 85)


def test_signatures_differ_as_sets_do():
    a = np.arange(2000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shifted = [signature(a[:1700]), signature(a[300:])]
    assert len(shingles("a b c d e f", 5)) == 2
    apart = [x for x, y in zip(*([int(c) >> 12 * k & 4095 for c in s for k in range(5)] for s in shifted)) if x != y]
    assert 9 <= len(apart) <= 30  # of 60 symbols, 18 on average


def test_few_rows_are_moved_for_the_wanted_ones(spark):
    docs = spark.range(20_000).selectExpr("nullif(id, 7) as doc_id", "id * id as text_hash", "'text' as text")
    wanted = docs.filter("text_hash % 49 = 0").select("doc_id", "text_hash")
    found = _perhaps_wanted(docs, wanted)
    assert found.columns == docs.columns
    assert wanted.exceptAll(found.select(wanted.columns)).isEmpty()
    assert wanted.count() <= found.count() < wanted.count() + 20


def test_odd_documents(spark):
    groups = near_duplicate_groups(odd_documents(spark), 5, 85).collect()
    assert len(groups) == 12
    found = {(r.doc_id, r.component_id) for r in groups}
    assert found == {(i, i) for i in (1, 3, 4, 5, 6, 7, 8, 9, None)} | {(2, 1)}
    assert near_duplicate_groups(no_documents(spark), 5, 85).count() == 0
