"""Raw-file readers: plain and gzip files, prefix selection, whole-file logs."""

from __future__ import annotations

import gzip
import json
import tempfile
from pathlib import Path

from pooltrace.operators import envelopes as env
from pooltrace.plans import memstats as memstats_plan
from pooltrace.plans import traces as traces_plan
from pooltrace.plans.ingest import ingest_folders, rows_by_file
from pooltrace.sources import files
from pooltrace.sources.logs import source_file_names


def _write(path: Path, text: str, compress: bool = False) -> None:
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        path.write_text(text, encoding="utf-8")


def test_dump_files_plain_and_gzip(spark):
    folder = Path(tempfile.mkdtemp(prefix="dumps-"))
    # Made-up envelopes: one good poll and one failed poll.
    good = json.dumps({"timestamp": "2025-05-04T10:00:00+00:00", "pending_count": 1, "queued_count": 0,
                       "snapshot": {"pending": {"0xA": {"1": {"hash": "0x1", "type": "0x4"}}}, "queued": {}}})
    failed = json.dumps({"timestamp": "2025-05-04T10:00:10+00:00", "error": "refused"})
    _write(folder / "2025-05-04.log", good + "\n\n" + failed + "\n")
    _write(folder / "2025-05-05.log.gz", good + "\n", compress=True)
    lines = files.read_dump_files(spark, str(folder))
    stripped = env.read_dump_lines(lines)
    assert stripped.count() == 3
    summaries = env.snapshot_summaries(env.parsed_envelopes(stripped)).collect()
    assert sorted((s.pending_count, Path(s.original_source_file).name) for s in summaries) == [
        (0, "2025-05-04.log"), (1, "2025-05-04.log"), (1, "2025-05-05.log.gz")
    ]


def test_log_folder_selection_and_metrics(spark):
    folder = Path(tempfile.mkdtemp(prefix="logs-"))
    # Made-up trace and memory logs plus unrelated collector output.
    trace = 'TRACE[05-04|10:00:01.120] Discarding invalid transaction hash=0x01 err="nonce too low"\n'
    _write(folder / "geth.log", trace * 2)
    _write(folder / "geth.log.1.gz", trace, compress=True)
    _write(folder / "nohup.out", trace)
    memory = '2025-05-04T10:00:00+02:00 {\n  "Alloc": 5,\n  "Sys": 6,\n  "NumGC": 1\n}\n'
    _write(folder / "memstats.log", "preamble\n" + memory)
    _write(folder / "memstats.log.2.gz", memory.replace("\"Alloc\": 5", "\"Alloc\": 9"), compress=True)
    geth = files.read_log_folder(spark, str(folder), "geth")
    counts = {r.source_file: r["count"] for r in traces_plan.trace_metrics(geth).collect()}
    assert counts == {"geth.log": 2, "geth.log.1.gz": 1}
    mem = files.read_log_folder(spark, str(folder), "memstats")
    names = {r.source_file: r.n_lines for r in source_file_names(mem).collect()}
    assert names == {"memstats.log": 6, "memstats.log.2.gz": 5}
    table = [(r.timestamp, r.alloc_bytes, r.source_file) for r in memstats_plan.memstats_table(mem).collect()]
    assert table == [("2025-05-04T10:00:00+02:00", 5, "memstats.log")]


def test_folders_go_into_all_tables_under_their_own_names(spark, tmp_path):
    dumps, logs = tmp_path / "dumps" / "node1", tmp_path / "logs" / "node1"
    dumps.mkdir(parents=True)
    logs.mkdir(parents=True)
    # Made-up telemetry in files with unusual names.
    pool = {"pending": {"0xA": {"1": {"hash": "0x1", "type": "0x4"}, "2": {"hash": "0x2"}}}}
    _write(dumps / "2025-05-04.log", json.dumps({"timestamp": "2025-05-04T10:00:00+00:00", "snapshot": pool}) + "\nbad\n")
    trace = 'TRACE[05-04|10:00:01.120] Discarding invalid transaction err="nonce too low"\n'
    _write(logs / "geth a%20b+c.log.gz", trace, compress=True)
    _write(logs / "memstats ä.log", '2025-05-04T10:00:00+02:00 {"Alloc":5,"Sys":6,"NumGC":1}\n')
    out = f"{tmp_path}/tables"
    counts = ingest_folders(spark, f"{tmp_path}/dumps", f"{tmp_path}/logs", out)
    assert counts["dump_lines_skipped"] == 1
    assert sorted(map(tuple, rows_by_file(spark, out).collect())) == [
        ("geth_metrics", "geth a%20b+c.log.gz", 1),
        ("memstats", "memstats ä.log", 1),
        ("snapshots", "2025-05-04.log", 1),
        ("transactions", "2025-05-04.log", 2),
    ]
