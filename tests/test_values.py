"""Results of single operators on rows whose outcome is known by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pooltrace import functions as fx
from pooltrace import jobs
from pooltrace.operators import analytics
from pooltrace.operators import envelopes as env
from pooltrace.operators import memstats as ms
from pooltrace.session import prepare
from pooltrace.sinks import writers
from pooltrace.sources import files, logs

LINES = "file_path string, line_no long, line string"
UTC = dt.timezone.utc
DAY = dt.datetime(2025, 5, 4, tzinfo=UTC)


def _at(**after):
    return DAY + dt.timedelta(**after)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _utc(rows):
    """Rows with instants in UTC; Spark returns them in the machine's zone, without naming it."""
    return [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row) for row in rows]


def test_flag_oversized(spark):
    lines = spark.createDataFrame([("f", 1, "ä" * 5), ("f", 2, "b" * 6), ("f", 3, "c" * 9)], LINES)
    assert _rows(env.flag_oversized(lines, limit=5)) == [("f", 2, 6), ("f", 3, 9)]


def test_read_whole_logs(spark):
    lines = [("/n/memstats.log", 2, "b"), ("/n/memstats.log", 1, "a�"), ("/n/geth.log", 1, "x")]
    found = logs.read_whole_logs(spark.createDataFrame(lines, LINES))
    assert _rows(found) == [("/n/memstats.log", "memstats.log", 2, "a\nb\n")]


def test_replaced_table_keeps_nothing(spark, tmp_path):
    writers.replace_table(spark.range(9), f"{tmp_path}/t")
    assert writers.replace_table(spark.range(2), f"{tmp_path}/t", view="replaced_numbers") == 2
    assert _rows(spark.table("replaced_numbers")) == [(0,), (1,)]


def test_files_of_a_clustered_table_do_not_overlap(spark, tmp_path):
    rows = spark.range(3000).select((F.col("id") * 7 % 1000).alias("minute"), F.col("id").alias("metric"))
    assert writers.write_clustered(rows, f"{tmp_path}/t", ["minute", "metric"], n_files=4) == 3000
    stored = spark.read.parquet(f"{tmp_path}/t").groupBy(F.input_file_name())
    key = F.struct("minute", "metric")
    ranges = sorted((r[1], r[2]) for r in stored.agg(F.min(key), F.max(key)).collect())
    assert len(ranges) == 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


POLLS = "polled_at timestamp, status_json string, content_json string, error string"


def _polls(spark):
    good, pool = '{"pending":"0x2","queued":"0x1"}', '{"pending":{},"queued":{}}'
    rows = [
        (_at(minutes=5), good, pool, None),
        (_at(minutes=5), good, pool, None),
        (_at(minutes=5), good, "{}", None),
        (_at(minutes=6), good + " x", pool, None),  # made-up damage
        (_at(hours=26, microseconds=5), None, None, "timeout"),
    ]
    return spark.createDataFrame(rows, POLLS)


def test_memstats_from_polls(spark):
    prepare(spark)

    def response(alloc, rest=""):
        return json.dumps({"result": {"Alloc": alloc, "Sys": 9, "NumGC": 1, "HeapAlloc": 2}}) + rest

    rows = [
        (_at(seconds=1, microseconds=9), response(5)),
        (_at(seconds=1, microseconds=2), response(7)),
        (_at(seconds=1, microseconds=2), response(6)),
        (_at(seconds=2), response(5, " trailing")),  # made-up damage
        (_at(seconds=3), None),
    ]
    rpc = ms.project_memstats_rpc(spark.createDataFrame(rows, "polled_at timestamp, response_json string"))
    assert _rows(ms.memstats_from_polls(rpc)) == [("2025-05-04T00:00:01+00:00", 6, 9, 1, "memstats_polls")]


MEMSTATS = "timestamp string, alloc_bytes long, sys_bytes long, num_gc long, source_file string"


def test_memory_by_hour_and_forecast(spark):
    rows = [(f"2025-05-04T{h + 2:02}:{m}:00+02:00", 100 * h + m, 10 * h, 1, "f") for h in range(5) for m in (10, 30)]
    series = spark.createDataFrame(rows, MEMSTATS)
    assert _utc(_rows(analytics.memory_hourly(series)))[1] == (_at(hours=1), 2, 120.0, 130, 10)
    forecast = _utc(_rows(analytics.memory_forecast(series, hours=2)))
    assert [(r[0], r[1]) for r in forecast] == [(_at(hours=5), 1), (_at(hours=6), 2)]
    assert [v for r in forecast for v in r[2:]] == pytest.approx([520.0] * 3 + [620.0] * 3, abs=1e-3)


def test_sketches_keep_their_promised_error(spark):
    rows = spark.range(20_000).select(
        F.lit("2025-05-04").cast("date").alias("snapshot_date"),
        (F.col("id") % 5000).cast("string").alias("tx_hash"),
        F.concat(F.lit("0xA"), F.col("id") % 700).alias("from_address"),
        (F.col("id") * 7919 % 20_000).alias("max_fee_per_gas"),
    )
    _, hashes, senders = analytics.approx_daily_distincts(rows).first()
    assert abs(hashes - 5000) <= 250 and abs(senders - 700) <= 35
    _, n, *quantiles = analytics.approx_fee_quantiles(rows).first()
    assert n == 20_000
    assert all(abs(value - q * n) <= 0.01 * n for value, q in zip(quantiles, (0.5, 0.9, 0.99)))


def test_stage_counts_equal_the_tables(spark, sf_small):
    counts = dict(jobs.stage_counts(spark, sf_small).collect())
    assert counts["transactions"] == spark.read.parquet(f"{sf_small}/shredded_txs.parquet").count()
    assert counts["snapshots"] == spark.read.parquet(f"{sf_small}/shredded_summaries.parquet").count()
    assert counts["envelopes"] == jobs.parse_envelopes(spark, sf_small).count()
    assert counts["dump_transactions"] == jobs.shred_dumps(spark, sf_small).count()
    assert counts["memstats"] == jobs.build_memstats(spark, sf_small).count()
    assert counts["geth_metrics"] == jobs.build_trace_metrics(spark, sf_small).count()


def test_shredded_snapshots_from_files(spark, tmp_path):
    folder = tmp_path / "summaries"
    folder.mkdir()
    summary = {"snapshot_timestamp": "t", "pending_count": 1, "queued_count": 2, "original_source_file": "f", "more": 3}
    (folder / "part.json").write_text(json.dumps(summary) + "\n")
    assert _rows(files.read_shredded_snapshots(spark, str(folder))) == [("t", 1, 2, "f")]


# --- times do not depend on the session's zone -----------------------------------


def test_times_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2025-03-09T02:30:00", "2025-03-09T02:30:00.000007+00:00", "2025-03-09", "12:30", "2025", "now", None]
        instants = spark.createDataFrame([(t,) for t in texts], "t string").select(fx.iso_instant(F.col("t")).alias("ts"))
        shown = instants.select(fx.utc_text(F.col("ts")), fx.utc_text(F.col("ts"), micros=True))
        assert [tuple(r) for r in shown.collect()] == [
            ("2025-03-09T02:30:00+00:00", "2025-03-09T02:30:00.000000+00:00"),
            ("2025-03-09T02:30:00+00:00", "2025-03-09T02:30:00.000007+00:00"),
            ("2025-03-09T00:00:00+00:00", "2025-03-09T00:00:00.000000+00:00"),
            *[(None, None)] * 4,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


# --- dump lines ------------------------------------------------------------------


@pytest.mark.parametrize("report", [env.parse_envelopes, "normalize_snapshot", "union_pool_groups", "flatten_pool"])
def test_long_lines_give_the_same_rows(spark, sf_small, monkeypatch, report):
    lines = env.read_dump_lines(spark.read.parquet(f"{sf_small}/dump_lines.parquet"))
    prepare(spark)

    def result():
        if callable(report):
            return _rows(report(lines).na.fill("-"))
        found = getattr(env, report)(env.parsed_envelopes(lines))
        return _rows((env.flatten_pool_report(found) if report == "flatten_pool" else found).na.fill("-"))

    expected = result()
    monkeypatch.setattr(env, "MAX_VARIANT_CHARS", 1000)
    assert expected and result() == expected


def test_long_lines_name_the_same_kinds(spark, monkeypatch):
    prepare(spark)
    snapshots = ['{"pending":{"snapshot":"x"}}', '"{\\"pending\\":{}}"', '"[1]"', "null", "[1,{}]", "12", "true", '""', "{}"]
    texts = ['{"timestamp":"t"}', '{"timestamp":{"snapshot":"x"}}', *(f'{{"snapshot":{s},"error":"snapshot"}}' for s in snapshots)]
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], LINES)

    def kinds():
        envelopes = env.parsed_envelopes(lines)
        usable = {r.line_no: r.pool_ok for r in env.normalize_snapshot(envelopes).collect()}
        return [(r.snapshot_kind, usable[r.line_no]) for r in sorted(envelopes.drop("snapshot").collect(), key=lambda r: r.line_no)]

    short = kinds()
    assert [k for k, _ in short] == ["absent", "absent", "object", "string", "string", "null", "other", "other", "other", "string", "object"]
    monkeypatch.setattr(env, "MAX_VARIANT_CHARS", 1)
    assert kinds() == short


def test_sender_too_long_for_a_variant(spark):
    prepare(spark)
    tx = """concat('"', i, '":{"hash":"', i, '","input":"', repeat('ab', 50000), '"}')"""
    long_sender = f"""concat('"A":{{', array_join(transform(sequence(1, 1400), i -> {tx}), ','), '}}')"""
    line = f"""concat('{{"snapshot":{{"pending":{{', {long_sender}, ',"B":{{"7":{{"hash":"b"}},"8":1}},"C":2}}}}}}')"""
    lines = spark.range(1).select(F.lit("f").alias("file_path"), "id", F.expr(line).alias("line")).withColumnRenamed("id", "line_no")
    envelopes = env.parsed_envelopes(lines)
    found = env.flatten_pool_report(env.flatten_pool(envelopes)).select("sender_key", "nonce_key", "hash").collect()
    assert sorted(map(tuple, found)) == sorted([("A", str(i), str(i)) for i in range(1, 1401)] + [("B", "7", "b")])
    assert [r.n_senders for r in env.union_pool_groups(envelopes).collect()] == [3]


def test_text_after_an_object_is_rejected(spark):
    prepare(spark)
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}] {"x":2}', '{"a":1}, {"x":2}', "[1]", "{'a':1}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    short = fx.strict_json_object(F.col("t")).isNotNull()
    long = fx.large_json_object(F.col("t"), "a: string").isNotNull()
    assert [tuple(r) for r in df.select(short, long).collect()] == [(True, True)] + [(False, False)] * 5
