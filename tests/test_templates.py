"""Message templates against a comparison of all shapes."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pooltrace import jobs
from pooltrace.operators.templates import rejection_templates


def _templates(messages, min_variants):
    shapes = [tuple("<*>" if re.search("[0-9]", w) else w for w in re.split("[ \t\n\x0b\f\r]+", m) if w) for m in messages]
    variants = defaultdict(set)
    for shape in shapes:
        for i in range(len(shape)):
            variants[i, shape[:i], shape[i + 1 :]].add(shape)
    return Counter(
        " ".join("<*>" if len(variants[i, s[:i], s[i + 1 :]]) >= min_variants else w for i, w in enumerate(s)) for s in shapes
    )


def test_templates_match_a_comparison_of_all_shapes(spark):
    rng = random.Random(2)
    # Made-up messages of few words, so that many differ in one place only.
    messages = ["", "  ", "x1", "nonce low"] + [
        rng.choice([" ", "\t "]).join(rng.choice(["a", "b", "c", "A", "é", "7", "0x1f"]) for _ in range(rng.randint(1, 4)))
        for _ in range(400)
    ]
    rows = [(m, f"2025-05-{rng.randint(1, 9):02d} 00:00") for m in messages]
    for min_variants in (3, 5):
        found = rejection_templates(spark.createDataFrame(rows, "message string, timestamp string"), min_variants).collect()
        assert {r.template: r.n_events for r in found} == _templates(messages, min_variants)
        assert min(r.first_minute for r in found) == min(minute for _, minute in rows)
        assert max(r.last_minute for r in found) == max(minute for _, minute in rows)


def test_every_unnamed_rejection_has_a_template(spark, sf_small):
    reasons = jobs.classify_rejections(spark, sf_small)
    n_other = reasons.filter("metric_name = 'invalidation_other'").count()
    assert jobs.rejection_templates(spark, sf_small).selectExpr("sum(n_events)").first()[0] == n_other
