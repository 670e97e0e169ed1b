"""Reports checked against brute-force Python on small built inputs."""

from __future__ import annotations

import datetime as dt
import random

from pooltrace.operators import analytics, graph, merge
from pooltrace.operators.memstats import project_memstats_rpc


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: (min(ms), len(ms)) for ms in members.values() for v in ms}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    names = [f"0x{i:02x}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(45)]
    edges += [("0xfe", "0xfe"), ("0xa0", "0xa1"), ("0xa1", "0xa2"), ("0xa2", "0xa3"), ("0xa0", "0xa1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_memory_vs_pool_asof_matches_brute_force(spark):
    base = dt.datetime(2025, 5, 4, 10, 0, tzinfo=dt.timezone.utc)
    snaps = [(base + dt.timedelta(seconds=s), p, q) for s, p, q in
             [(0, 5, 1), (0, 7, 1), (0, 7, 3), (50, 2, 2), (130, 9, 9), (200, 1, 1)]]
    labels = [(base + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S+00:00") for s in (0, 30, 59, 60, 110, 125, 189, 190, 500)]
    memstats = spark.createDataFrame([(lab, 1, 2, 3, "f") for lab in labels],
                                     "timestamp string, alloc_bytes bigint, sys_bytes bigint, num_gc bigint, source_file string")
    snapshots = spark.createDataFrame(snaps, "snapshot_timestamp timestamp, pending_count bigint, queued_count bigint")
    got = {r.timestamp: (r.snapshot_timestamp, r.pending_count, r.queued_count)
           for r in analytics.memory_vs_pool_asof(memstats, snapshots).collect()}
    for lab in labels:
        at = dt.datetime.strptime(lab, "%Y-%m-%dT%H:%M:%S+00:00").replace(tzinfo=dt.timezone.utc)
        cands = [s for s in snaps if at - dt.timedelta(seconds=60) < s[0] <= at]
        if not cands:
            assert got[lab] == (None, None, None)
        else:
            best = max(cands, key=lambda s: (s[0], s[1], s[2]))
            assert got[lab] == (best[0].replace(tzinfo=None), best[1], best[2])


def _latest_rows(spark, rows):
    schema = ("tx_hash string, snapshot_timestamp timestamp, pool_status string, from_address string, "
              "nonce bigint, tx_type int, max_fee_per_gas bigint, original_source_file string, snapshot_date date")
    return merge.latest_candidates(spark.createDataFrame(rows, schema))


def test_merge_latest_is_order_independent_and_idempotent(spark):
    t0 = dt.datetime(2025, 5, 5, 10, 0)
    t1 = dt.datetime(2025, 5, 6, 10, 0)
    day1 = [("0x1", t0, "queued", "a", 1, 2, 10, "f1", t0.date()), ("0x2", t0, "pending", "b", 1, 2, 5, "f1", t0.date())]
    day2 = [("0x1", t1, "queued", "a", 1, 2, 11, "f2", t1.date()), ("0x1", t1, "pending", "a", 1, 2, 12, "f3", t1.date())]
    empty = _latest_rows(spark, [])
    a = merge.merge_latest(merge.merge_latest(empty, _latest_rows(spark, day1)), _latest_rows(spark, day2))
    b = merge.merge_latest(merge.merge_latest(empty, _latest_rows(spark, day2)), _latest_rows(spark, day1))
    c = merge.merge_latest(a, _latest_rows(spark, day2))
    rows = [sorted(map(tuple, x.select(*merge.LATEST_COLUMNS).collect())) for x in (a, b, c)]
    assert rows[0] == rows[1] == rows[2]
    winner = {r[0]: r for r in rows[0]}["0x1"]
    assert winner[1] == t0 and winner[2] == t1 and winner[3] == "pending" and winner[7] == 12


def test_replacement_events(spark):
    t = dt.datetime(2025, 5, 5, 10, 0)
    schema = "tx_hash string, snapshot_timestamp timestamp, from_address string, nonce bigint, max_fee_per_gas bigint, gas_price bigint"
    rows = [("0xb", t, "0xAA", 1, 100, None), ("0xa", t + dt.timedelta(seconds=5), "0xaa", 1, 150, None),
            ("0xc", None, "0xaa", 1, None, 300), ("0xd", t, "0xaa", 2, 1, None)]
    got = analytics.replacement_events(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.from_address, r.nonce, r.n_versions, r.first_hash, r.last_hash, r.first_fee, r.last_fee) == (
        "0xaa", 1, 3, "0xb", "0xc", 100, 300)
    assert r.fee_ratio == 3.0


def test_project_memstats_rpc(spark):
    t = dt.datetime(2025, 5, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(t, '{"result": {"Alloc": 1, "HeapAlloc": 2, "Sys": 3, "NumGC": 4, "Other": 5}}'),
            (t, '{"error": {"code": -1}}'), (t, None), (t, "not json"),
            (t, '{"result": {"Alloc": 1.5, "Sys": "3", "NumGC": 4}}')]
    polls = spark.createDataFrame(rows, "polled_at timestamp, response_json string")
    got = [(r.alloc, r.heap_alloc, r.sys, r.num_gc) for r in project_memstats_rpc(polls).collect()]
    assert got == [(1, 2, 3, 4), (None,) * 4, (None,) * 4, (None,) * 4, (None, None, None, 4)]


def test_memory_trend_fit(spark):
    labels = ["2025-05-04T10:00:00+00:00", "2025-05-04T11:00:00+00:00", "2025-05-04T12:00:00+00:00"]
    rows = [("/a/memstats.log", lab, 100 + 10 * i) for i, lab in enumerate(labels)]
    rows += [("/a/memstats.log.1", labels[0], 5)]
    df = spark.createDataFrame(rows, "file_path string, timestamp string, alloc_bytes bigint")
    got = {r.file_path: r for r in analytics.memory_trend_fit(df).collect()}
    fit = got["/a/memstats.log"]
    assert abs(fit.slope_bytes_per_hour - 10.0) < 1e-9
    assert abs(fit.intercept_bytes - 100.0) < 1e-6
    assert abs(fit.r_squared - 1.0) < 1e-9
    single = got["/a/memstats.log.1"]
    assert single.slope_bytes_per_hour is None and single.r_squared is None


def test_heavy_hitters_bounds(spark):
    rows = [("0xAA",)] * 50 + [("0xbb",)] * 2 + [(f"0x{i:04x}",) for i in range(100)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "auth_address_delegating_to string")
    got = {r.address: r.est_count for r in analytics.delegate_heavy_hitters(df).collect()}
    assert got == {"0xaa": 50, "0xbb": 2}


def test_stage_like_scratch_is_unique(spark):
    from pooltrace.session import work_path

    assert work_path(spark, "x") != work_path(spark, "x")
