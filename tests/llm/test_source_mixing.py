"""Targets by repeated sharing, and what a mix takes against them."""

import random

from pyspark.sql import functions as F

from pooltrace.llm.source_mixing import mix
from tests.llm.documents import no_documents, odd_documents

MIX = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}


def _targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: MIX["weights"][i % 3] for i, s in enumerate(names)}
    left, targets, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        unit = left / sum(weights[s] for s in free)
        cut = {s for s in free if weights[s] * unit > 2 * sizes[s]}
        if not cut:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: 2.0 * sizes[s] for s in cut}
        left -= sum(2 * sizes[s] for s in cut)
        free -= cut
    return targets


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    sources = ["a", "b", "c", "d", "Z", "ä", "", None]
    rows = [(i, rng.choices(sources, range(1, 9))[0], "w " * int(rng.paretovariate(1) * 5)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix(docs, F.struct("doc_id", "source"), **MIX)
    found = mixed.collect()
    assert len(found) == len(rows) and {r.copies for r in found} == {0, 1, 2}
    sizes = {s: sum(t.count("w") for _, x, t in rows if x == s) for s in sources}
    for source, target in _targets(sizes).items():
        own = [r for r in found if r.doc.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert abs(own[0].target - target) < 1e-6 * target
        gap = target - sum(r["size"] * r.copies for r in own)
        assert abs(gap) <= 0.01 * target + 5
        # No document taken once more or once less brings the source closer.
        assert all(abs(gap - r["size"]) >= abs(gap) - 1e-6 for r in own if r.copies < 2)
        assert all(abs(gap + r["size"]) >= abs(gap) - 1e-6 for r in own if r.copies > 0)
    again = mix(docs.repartition(7), F.struct("doc_id", "source"), **MIX).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_odd_documents(spark):
    docs = odd_documents(spark)
    mixed = mix(docs, F.struct("*"), **MIX)
    assert mixed.select("doc.*").columns == docs.columns
    rows = mixed.collect()
    assert len(rows) == 12 and all(0 <= r.copies <= 2 for r in rows)
    assert {(r["size"], r.copies) for r in rows if not (r.doc.text or "").split()} == {(0, 1)}
    assert mix(no_documents(spark), F.struct("*"), **MIX).count() == 0
