"""SimHash groups against all pairs of fingerprints."""

import random
from collections import Counter

import numpy as np
import xxhash

from pooltrace.llm.simhash import fingerprint_of, near_duplicate_groups, near_links, without_near_duplicates
from pooltrace.operators.graph import component_labels
from tests.llm.documents import no_documents, odd_documents, sentence


def _groups(values):
    """Smallest member of each value's group, comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_links_connect_exactly_what_is_near(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = set(centres)
    for i, centre in enumerate(centres):
        for _ in range(2 * i * i // 10):  # sparse and crowded surroundings
            flips = rng.sample(range(64), rng.choice([1, 1, 2, 3]))
            values.add(centre ^ sum(1 << b for b in flips))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "node long"))
    for src, dst in links.collect():
        assert ((src ^ dst) & (2**64 - 1)).bit_count() <= 2
    found = dict(component_labels(links).collect())
    expected = _groups([v & (2**64 - 1) for v in signed])
    own = Counter(found.get(v, v) for v in signed)
    assert sorted(own.values()) == sorted(Counter(expected.values()).values())


def test_fingerprint_of_one_shingle_is_its_hash():
    assert fingerprint_of("  Ab\tcD ", 3) & (2**64 - 1) == xxhash.xxh64_intdigest(b"ab cd", 42)
    assert fingerprint_of("Äb", 3) & (2**64 - 1) == xxhash.xxh64_intdigest("Äb".encode(), 42)
    assert fingerprint_of(None, 3) == fingerprint_of(" \n", 3) == 0


def test_odd_documents(spark):
    groups = near_duplicate_groups(odd_documents(spark), 3).collect()
    assert len(groups) == 12
    found = {(r.doc_id, r.component_id) for r in groups}
    assert {(2, 1), (3, 3), (4, 3), (5, 3), (7, 7), (8, 8), (None, 3), (None, None)} <= found
    assert near_duplicate_groups(no_documents(spark), 3).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = without_near_duplicates(docs, 3)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 6, 7, 8, 9]
    assert ids.count(None) == 2


def test_near_copies_are_linked(spark):
    text = sentence(1, 3000)
    rows = [(10, text), (11, text + " more"), (12, sentence(2, 3000))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {10: 10, 11: 10, 12: 12}


def test_texts_tell_rows_apart_where_ids_do_not(spark):
    a, b, c, d = (sentence(i, 300) for i in range(4))
    rows = [(1, a), (1, b), (1, b), (2, b), (None, a), (None, c), (None, c), (None, d), (3, d), (None, None), (None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (3, d), (None, None)])
