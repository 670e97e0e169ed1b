"""The three flows on small hand-built inputs, including malformed rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from pooltrace.operators import envelopes as env
from pooltrace.operators import memstats as ms
from pooltrace.operators import traces as tr
from pooltrace.operators import transactions as txn
from pooltrace.plans import mempool as mempool_plan
from pooltrace.plans import memstats as memstats_plan
from pooltrace.plans import traces as traces_plan
from pooltrace.schemas import LINES
from pooltrace.session import prepare
from pooltrace.sinks import writers

# Made-up pool content: one set-code transaction with two tuples, one legacy one.
POOL = {
    "pending": {
        "0xA1": {
            "7": {
                "hash": "0x01", "type": "0x4", "from": "0xa1", "to": "0xb1", "gas": "0x5208",
                "maxFeePerGas": "0x3b9aca00", "value": "0x0", "nonce": "0x7", "input": "0xabcd",
                "authorizationList": [
                    {"chainId": "0x1", "address": "0xd1", "nonce": "0x8", "yParity": "0x0", "r": "0x1", "s": "0x2"},
                    {"chainId": "0x0", "address": "0xd2", "nonce": "0x0", "yParity": "0x1", "r": "0x3", "s": "0x4"},
                ],
                "maxFeePerBlobGas": "0x9",
            },
            "8": 5,
        },
        "0xA3": "not an object",
    },
    "queued": {"0xa2": {"9": {"hash": "0x02", "type": "0x0", "from": "0xa2", "to": None, "gas": "0x5208",
                              "gasPrice": "0x64", "value": "0x1", "nonce": "0x9", "input": "0x"}}},
    "other": {"0xa9": {"1": {"hash": "0x99"}}},
}


def _dump_lines(spark):
    ok = json.dumps({"timestamp": "2025-05-04T10:00:00.250000+00:00", "pending_count": 1,
                     "queued_count": "1", "snapshot": POOL})
    as_text = json.dumps({"timestamp": "2025-05-04T10:00:20+00:00", "pending_count": 3.9,
                          "queued_count": "0x10", "snapshot": json.dumps(POOL)})
    lines = [
        ok,
        '{"timestamp":"2025-05-04T10:00:10+00:00","error":"connection refused"}',
        "   ",
        ok[:50],
        "[1]",
        ok + " trailing",
        "{'timestamp': 'x'}",
        as_text,
        '{"timestamp":"2025-05-04T10:00:30+00:00","pending_count":0,"queued_count":0,"snapshot":null}',
        "\t" + ok + "\t",
    ]
    rows = [("/d/2025-05-04.log", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES)


def test_envelopes_and_summaries(spark):
    prepare(spark)
    stripped = env.read_dump_lines(_dump_lines(spark))
    assert stripped.count() == 9
    parsed = env.parse_envelopes(stripped).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 8, 9, 10]
    assert [r.snapshot_kind for r in parsed] == ["object", "absent", "string", "null", "object"]
    assert [(r.pending_count, r.queued_count) for r in parsed] == [(1, 1), (0, 0), (3, 0), (0, 0), (1, 1)]
    assert parsed[1].error == "connection refused"


def test_normalize_and_flatten(spark):
    prepare(spark)
    envelopes = env.parsed_envelopes(env.read_dump_lines(_dump_lines(spark)))
    norm = {r.line_no: (r.pool_ok, r.n_groups) for r in env.normalize_snapshot(envelopes).collect()}
    assert norm == {1: (True, 2), 2: (False, 0), 8: (True, 2), 9: (False, 0), 10: (True, 2)}
    groups = env.union_pool_groups(envelopes).collect()
    assert sorted((g.line_no, g.pool_status, g.n_senders) for g in groups) == [
        (1, "pending", 2), (1, "queued", 1), (8, "pending", 2), (8, "queued", 1), (10, "pending", 2), (10, "queued", 1)
    ]
    flat = env.flatten_pool_report(env.flatten_pool(envelopes)).collect()
    assert sorted((f.line_no, f.sender_key, f.nonce_key, f.hash) for f in flat) == [
        (1, "0xA1", "7", "0x01"), (1, "0xa2", "9", "0x02"),
        (8, "0xA1", "7", "0x01"), (8, "0xa2", "9", "0x02"),
        (10, "0xA1", "7", "0x01"), (10, "0xa2", "9", "0x02"),
    ]


def test_raw_dumps_to_tables(spark):
    prepare(spark)
    out = tempfile.mkdtemp(prefix="raw-tables-")
    counts = mempool_plan.raw_dumps_to_mempool_tables(_dump_lines(spark), out)
    assert counts["dump_lines_skipped"] == 4
    assert counts["envelopes"] == 5
    assert counts["transactions"] == 6
    assert counts["authorizations"] == 6
    txs = mempool_plan.read_mempool_table(spark, out, "transactions")
    first = txs.filter("tx_hash = '0x01'").first()
    assert (first.gas_limit, first.input_data_size_bytes, first.authorization_count, first.is_eip7702) == (21000, 2, 2, True)
    auths = mempool_plan.read_mempool_table(spark, out, "authorizations").filter(
        F.col("snapshot_timestamp") == F.lit(dt.datetime(2025, 5, 4, 10, 0, 0, 250000))
    )
    assert sorted((a.auth_index, a.auth_chain_id, a.auth_nonce) for a in auths.collect()) == [
        (0, 1, 8), (0, 1, 8), (1, 0, 0), (1, 0, 0)
    ]
    snaps = mempool_plan.read_mempool_table(spark, out, "snapshots").collect()
    by_time = sorted((s.snapshot_timestamp, s.type4_tx_count) for s in snaps)
    assert [n for _, n in by_time] == [2, 2, 0, 1, 0]


def test_write_shredded_round_trip(spark):
    prepare(spark)
    out = tempfile.mkdtemp(prefix="shredded-")
    envelopes = env.parsed_envelopes(env.read_dump_lines(_dump_lines(spark)))
    written = {(r.kind, r.snapshot_date): r.n_rows for r in mempool_plan.write_shredded(
        mempool_plan.shred_records(envelopes), out).collect()}
    assert written == {("transactions", "2025-05-04"): 6, ("summaries", "2025-05-04"): 5}
    from pooltrace.sources.files import read_shredded_transactions

    back = read_shredded_transactions(spark, f"{out}/kind=transactions")
    direct = env.transaction_fields(env.flatten_pool(envelopes))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    raw = spark.read.text(f"{out}/kind=transactions").first().value
    assert "maxFeePerBlobGas" in raw or '"hash":"0x02"' in raw


# Made-up trace lines in the node's log format.
TRACE = [
    'TRACE[05-04|10:00:01.120] Discarding invalid transaction hash=0x01 err="nonce too low"',
    'TRACE[05-04|10:00:59.999] Discarding invalid transaction hash=0x02 err="nonce too low"',
    'TRACE[05-04|10:01:00.000] Discarding invalid transaction hash=0x03 err="exceeds block gas limit"',
    "TRACE[05-04|10:01:02.000] Discarding freshly underpriced transaction hash=0x04",
    "INFO [05-04|10:01:03.000] Imported new chain segment",
    "TRACE[05-04|10:01:04] Discarding invalid transaction err=\"nonce too low\"",
    'TRACE[05-04|10:02:00.000] Discarding invalid transaction err="nonce too high; nonce too low"',
    'TRACE[05-04|10:02:00.000] Discarding invalid transaction err="Nonce Too Low"',
    "TRACE[05-04|10:02:00.000] nonce too low without a marker",
]


def test_trace_metrics(spark):
    rows = [("/logs/2025-05-04/geth.log", i + 1, line) for i, line in enumerate(TRACE)]
    rows += [("/logs/2025-05-04/geth.log.gz", 1, TRACE[0]), ("/logs/nohup.out", 1, TRACE[0])]
    lines = spark.createDataFrame(rows, LINES)
    metrics = {(r.timestamp, r.metric_name, r.source_file): r["count"]
               for r in traces_plan.trace_metrics(lines).collect()}
    assert metrics == {
        ("2025-05-04 10:00", "invalidation_nonce_low", "geth.log"): 2,
        ("2025-05-04 10:00", "invalidation_nonce_low", "geth.log.gz"): 1,
        ("2025-05-04 10:01", "exceeds_block_gas", "geth.log"): 1,
        ("2025-05-04 10:01", "mempool_underpriced", "geth.log"): 1,
        ("2025-05-04 10:02", "invalidation_nonce_low", "geth.log"): 1,
        ("2025-05-04 10:02", "invalidation_other", "geth.log"): 1,
    }
    summary = tr.summarize_metrics(traces_plan.trace_metrics(lines))
    top = [(r.metric_name, r.total) for r in tr.top_invalidation_reasons(summary).collect()]
    assert top == [("invalidation_nonce_low", 4), ("invalidation_other", 1)]
    total = summary.agg(F.sum("total_count")).first()[0]
    assert total == traces_plan.trace_metrics(lines).agg(F.sum("count")).first()[0] == 7


def test_dedup_metrics_keeps_existing(spark):
    existing = spark.createDataFrame([("t", "a", "a_x", 5, "f")], "timestamp string, metric_category string, metric_name string, count bigint, source_file string")
    new = spark.createDataFrame([("t", "a", "a_x", 7, "f"), ("u", "a", "a_x", 1, "f")], existing.schema)
    merged = sorted(map(tuple, tr.dedup_metrics(existing, new).collect()))
    assert merged == [("t", "a", "a_x", 5, "f"), ("u", "a", "a_x", 1, "f")]
    again = sorted(map(tuple, tr.dedup_metrics(tr.dedup_metrics(existing, new), new).collect()))
    assert again == merged


# Made-up memory log: a preamble, pretty and compact bodies, invalid records.
MEMLOG = [
    "starting collector",
    "2025-05-04T10:00:00+02:00 {",
    '  "Alloc": 1048576,',
    '  "HeapAlloc": 1048576,',
    '  "Sys": 4194304,',
    '  "NumGC": 0',
    "}",
    "2025-05-04T10:00:10+02:00",
    '2025-05-04T10:00:20+02:00 {"Alloc": null, "HeapAlloc": null, "Sys": null, "NumGC": null}',
    '2025-05-04T10:00:30+02:00 {"Alloc": "abc", "Sys": 1, "NumGC": 1}',
    '2025-05-04T10:00:40+02:00 {"Alloc": 3.9, "Sys": "7", "NumGC": true} 2025-05-04T10:00:50+02:00 null',
    '2025-05-04T10:01:00Z {"Alloc": 1, "Sys": 1, "NumGC": 1}',
]


def test_memstats_records_and_dedup(spark):
    prepare(spark)
    rows = [("/var/log/memstats.log", i + 1, line) for i, line in enumerate(MEMLOG)]
    rows += [("/var/log/memstats.log.10", 1, '2025-05-04T11:00:00+02:00 {"Alloc": 9, "Sys": 9, "NumGC": 9}')]
    rows += [("/var/log/memstats.log.2", 1, '2025-05-04T11:00:00+02:00 {"Alloc": 8, "Sys": 8, "NumGC": 8}')]
    rows += [("/var/log/memstats.log.2", 2, '2025-05-04T10:00:00+02:00 {"Alloc": 7, "Sys": 7, "NumGC": 7}')]
    lines = spark.createDataFrame(rows, LINES)
    records = ms.split_memstats_records(lines).filter("source_file = 'memstats.log'").orderBy("position").collect()
    assert [r.timestamp for r in records] == [
        "2025-05-04T10:00:00+02:00", "2025-05-04T10:00:10+02:00", "2025-05-04T10:00:20+02:00",
        "2025-05-04T10:00:30+02:00", "2025-05-04T10:00:40+02:00", "2025-05-04T10:00:50+02:00",
    ]
    assert records[0].body.startswith("{") and records[0].body.endswith("}")
    assert records[1].body == ""
    assert records[5].body.startswith("null")
    valid = {(r.source_file, r.timestamp): (r.alloc_bytes, r.sys_bytes, r.num_gc)
             for r in ms.extract_memstats(ms.split_memstats_records(lines)).collect()}
    assert valid[("memstats.log", "2025-05-04T10:00:00+02:00")] == (1048576, 4194304, 0)
    assert valid[("memstats.log", "2025-05-04T10:00:40+02:00")] == (3, 7, 1)
    assert len(valid) == 5
    table = {r.timestamp: (r.alloc_bytes, r.source_file) for r in memstats_plan.memstats_table(lines).collect()}
    assert table == {
        "2025-05-04T10:00:00+02:00": (1048576, "memstats.log"),
        "2025-05-04T10:00:40+02:00": (3, "memstats.log"),
        "2025-05-04T11:00:00+02:00": (9, "memstats.log.10"),
    }


def test_memstats_split_is_stable_under_repartitioning(spark):
    prepare(spark)
    rows = [("/var/log/memstats.log", i + 1, line) for i, line in enumerate(MEMLOG)]
    lines = spark.createDataFrame(rows, LINES)
    one = sorted(map(tuple, ms.split_memstats_records(lines.coalesce(1)).collect()))
    many = sorted(map(tuple, ms.split_memstats_records(lines.repartition(7)).collect()))
    assert one == many


def test_write_partitioned_replaces_only_present_dates(spark):
    path = tempfile.mkdtemp(prefix="partitioned-") + "/t"
    schema = "v bigint, snapshot_date date"
    d1, d2 = dt.date(2025, 5, 5), dt.date(2025, 5, 6)
    writers.write_partitioned(spark.createDataFrame([(1, d1), (2, d2)], schema), path)
    writers.write_partitioned(spark.createDataFrame([(3, d2)], schema), path)
    writers.write_partitioned(spark.createDataFrame([], schema), path)
    got = sorted((r.v, r.snapshot_date) for r in spark.read.parquet(path).collect())
    assert got == [(1, d1), (3, d2)]


def test_no_python_workers_in_plans(spark, sf_small):
    from pooltrace import jobs

    for name in ("type_transactions", "raw_dumps_to_mempool_tables", "trace_metrics_summary", "extract_memstats"):
        plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
