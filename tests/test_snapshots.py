"""Snapshot reports against plain Python over random pools with dirty rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from pooltrace import jobs
from pooltrace.operators import analytics
from pooltrace.operators.intervals import read_intervals, rebuilt_snapshots, write_intervals
from pooltrace.operators.snapshots import nonce_gaps, pool_churn, snapshot_reconciliation
from pooltrace.plans import memstats as memstats_plan

START = dt.datetime(2025, 5, 4)
TXS = (
    "original_source_file string, snapshot_timestamp timestamp, tx_hash string, pool_status string, "
    "from_address string, nonce long"
)


@pytest.fixture(scope="module")
def rows():
    """Made-up observations; most hashes keep their sender and nonce, some have two."""
    rng = random.Random(5)

    def slot():
        return rng.choice(["0xA", "0xa", "0xB", None]), rng.choice([*range(9), None])

    hashes = {f"0x{i:02x}": [slot() for _ in range(rng.choice([1, 1, 2]))] for i in range(60)}
    hashes[None] = [("0xA", 1)]
    files = ["/x/node01/a.log", "/x/node01/b.log", "/x/node2/c.log", "/x/other/d.log"]
    made = []
    for _ in range(900):
        h = rng.choice(list(hashes))
        at = rng.choice([*(START + dt.timedelta(seconds=10 * i) for i in range(8)), None])
        made.append((rng.choice(files), at, h, rng.choice(["pending", "queued"]), *rng.choice(hashes[h])))
    return made


def _node(path):
    return next((p for p in path.split("/")[:-1] if p.startswith("node")), None)


def test_pool_churn(spark, rows):
    pools = defaultdict(lambda: defaultdict(list))
    for path, at, h, status, sender, nonce in rows:
        if at and h:
            pools[_node(path)][at].append((h, status, sender and sender.lower(), nonce))
    expected = {}
    for node, snapshots in pools.items():
        before = None
        for at in sorted(snapshots):
            now = snapshots[at]
            held = {r[0] for r in now}
            if before is None:
                expected[node, at] = (None, len(held), *[None] * 5)
            else:
                old = snapshots[before]
                old_held = {r[0] for r in old}
                slots = {r[2:] for r in now if None not in r[2:]}
                gone = old_held - held
                replaced = {r[0] for r in old if r[0] in gone and r[2:] in slots}
                waiting = old_held - {r[0] for r in old if r[1] == "pending"}
                promoted = waiting & {r[0] for r in now if r[1] == "pending"}
                alone = Counter(s for h, s in {(r[0], r[2]) for r in old} if h in gone - replaced and s)
                expected[node, at] = (
                    *(before, len(held), len(held - old_held), len(gone), len(replaced), len(promoted)),
                    max(alone.values(), default=0),
                )
            before = at
    found = pool_churn(spark.createDataFrame(rows, TXS)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected


def test_pool_intervals(spark, rows, tmp_path):
    snapshots, held = defaultdict(set), defaultdict(set)
    for path, at, h, status, *_ in rows:
        if at and h:
            snapshots[_node(path)].add(at)
            held[_node(path), h, status].add(at)
    expected = set()
    for (node, h, status), instants in held.items():
        run = []
        for at in [*sorted(snapshots[node]), None]:
            if at in instants:
                run.append(at)
            elif run:
                expected.add((node, h, status, run[0], run[-1], len(run)))
                run = []
    txs = spark.createDataFrame(rows, TXS)
    write_intervals(txs, str(tmp_path / "pools"))
    found = read_intervals(spark, str(tmp_path / "pools")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    rebuilt = rebuilt_snapshots(spark, str(tmp_path / "pools")).select(txs.columns).collect()
    stored = {r for r in rows if r[1] and r[2]}
    assert len(rebuilt) == len(stored) and set(map(tuple, rebuilt)) == stored


def test_nonce_gaps(spark, rows):
    present = defaultdict(set)
    for path, at, _, _, sender, nonce in rows:
        if None not in (at, sender, nonce):
            present[_node(path), at, sender.lower()].add(nonce)
    expected = set()
    for key, nonces in present.items():
        ordered = sorted(nonces)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                expected.add((*key, a + 1, b - 1, sum(n >= b for n in ordered)))
    found = nonce_gaps(spark.createDataFrame(rows, TXS)).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_snapshot_reconciliation(spark, rows):
    summaries = [(f, at, i % 7, i % 3) for i, (f, at, *_) in enumerate(rows[:40])] + [("new", None, 4, 5)]
    found = snapshot_reconciliation(
        spark.createDataFrame(
            summaries, "original_source_file string, snapshot_timestamp timestamp, pending_count long, queued_count long"
        ),
        spark.createDataFrame(rows, TXS),
    ).collect()
    keys = {r[:2] for r in rows} | {s[:2] for s in summaries}
    assert len(found) == len(keys)
    for r in found:
        own = [s for s in summaries if s[:2] == tuple(r[:2])]
        txs = [t for t in rows if t[:2] == tuple(r[:2])]
        pending, queued = (len({t[2] for t in txs if t[3] == s and t[2]}) for s in ("pending", "queued"))
        reported = [max((s[i] for s in own), default=None) for i in (2, 3)]
        diffs = [None if x is None else x - n for x, n in zip(reported, (pending, queued))]
        assert tuple(r[2:]) == (len(own), *reported, len(txs), pending, queued, *diffs)


def test_panel_equals_the_reports_of_each_node(spark, sf_small):
    panel = jobs.node_minute_panel(spark, sf_small).collect()
    assert len({(r.node, r.minute) for r in panel}) == len(panel)

    def total(column):
        return sum(r[column] for r in panel)

    typed = jobs.typed_transactions(spark, sf_small).filter("snapshot_timestamp is not null")
    assert total("n_observations") == typed.count()
    assert total("n_type4") == typed.filter("is_eip7702").count()
    sizes = jobs.pool_size_series(spark, sf_small).collect()
    assert total("n_snapshots") == sum(r.n_snapshots for r in sizes)
    events = jobs.build_trace_metrics(spark, sf_small).filter("timestamp not like '%02-30%'")
    assert total("n_events") == events.selectExpr("sum(count)").first()[0]

    # One node's lines alone give its memory samples.
    lines = spark.read.parquet(f"{sf_small}/node_log_lines.parquet")
    node = next(r.node for r in panel if r.n_samples)
    own = analytics.memory_hourly(memstats_plan.memstats_table(lines.filter(f"file_path like '%/{node}/%'"))).collect()
    assert sum(r.n_samples for r in own) == sum(r.n_samples for r in panel if r.node == node)
    means = sum(r.avg_alloc_bytes * r.n_samples for r in panel if r.node == node and r.n_samples)
    assert means == pytest.approx(sum(r.avg_alloc_bytes * r.n_samples for r in own))
