"""Effects of set-code load against plain Python over random minutes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from pooltrace import jobs
from pooltrace.plans.panel import set_code_load_effects

START = dt.datetime(2025, 5, 4, 12)
EFFECTS = ("avg_alloc_bytes", "n_invalidations", "n_type4_invalidations")
MAX_LAG = 4


def test_correlations_match_plain_python(spark):
    rng = random.Random(6)
    paths = {"node1": "/x/node1/a.log", "node2": "/x/node2/a.log", None: "/x/a.log"}
    txs = [
        (paths[rng.choice(list(paths))], rng.choice([START + dt.timedelta(seconds=20 * rng.randrange(90)), None]), rng.choice(["a", "b", "c", "d", None]), rng.choice([True, False, None]))
        for _ in range(500)
    ]
    # The first node has no memory figures, the last no trace events.
    panel = [
        (
            node,
            START + dt.timedelta(minutes=m),
            rng.randrange(2) if node else 0,
            float(rng.randrange(10**9)) if node != "node1" else None,
            rng.randrange(5) if node else 0,
            0,
        )
        for node in paths
        for m in range(34)
        if rng.random() < 0.8
    ]

    snapshots = defaultdict(set)
    for path, at, tx, is_set_code in txs:
        if at:
            node = next(n for n, p in paths.items() if p == path)
            snapshots[node, at] |= {tx} if tx and is_set_code else set()
    loads = defaultdict(list)
    for (node, at), held in snapshots.items():
        loads[node, at.replace(second=0)].append(len(held))
    rows = {(r[0], r[1]): dict(zip(EFFECTS, r[3:])) for r in panel}
    expected = {}
    for node in paths:
        logged = [r[1] for r in panel if r[0] == node and r[2]]
        for lag in range(MAX_LAG + 1):
            for effect in EFFECTS:
                pairs = []
                for (of_node, minute), counts in loads.items():
                    later = minute + dt.timedelta(minutes=lag)
                    value = rows.get((node, later), {}).get(effect)
                    if effect != "avg_alloc_bytes":
                        value = (value or 0) if logged and min(logged) <= later <= max(logged) else None
                    if of_node == node and value is not None:
                        pairs.append((np.mean(counts), value))
                varies = all(len(set(side)) > 1 for side in zip(*pairs)) and pairs
                expected[node, effect, lag] = len(pairs), np.corrcoef(*zip(*pairs))[0, 1] if varies else None

    tx_frame = spark.createDataFrame(txs, "original_source_file string, snapshot_timestamp timestamp, tx_hash string, is_eip7702 boolean")
    panel_frame = spark.createDataFrame(
        panel, "node string, minute timestamp, n_events long, avg_alloc_bytes double, n_invalidations long, n_type4_invalidations long"
    )
    for frame in (tx_frame, tx_frame.unionByName(tx_frame)):
        found = set_code_load_effects(frame, panel_frame, MAX_LAG).collect()
        assert len(found) == len(expected)
        for r in found:
            n_pairs, correlation = expected[r.node, r.effect, r.lag_minutes]
            assert r.n_pairs == n_pairs
            assert r.correlation == (None if correlation is None else pytest.approx(correlation, abs=1e-6))


def test_every_lag_of_the_landed_tables(spark, sf_small):
    found = jobs.set_code_load_effects(spark, sf_small).groupBy("node", "effect").count().collect()
    assert found and all(r["count"] == 31 for r in found)
