"""Fields of pool dumps: rules on small lines, and counts that agree with the flattened pools."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pooltrace import jobs
from pooltrace.operators.fields import dump_field_drift

DAY = dt.date(2025, 5, 4)


def _fields(spark, lines):
    rows = dump_field_drift(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    return {(r.path, r.json_type): (r.n_values, r.first_day, r.last_day) for r in rows}


def test_fields_of_small_lines(spark):
    # Made-up envelopes: a pool as object and as text, a failed poll, and lines that are no envelope.
    pool = {"pending": {"0xa": {"1": {"hash": "h", "list": [{"k": 1}, 2, None]}, "2": True}}, "other": {"0xb": {}}}
    lines = [
        json.dumps({"timestamp": "2025-05-04T23:00:00+00:00", "snapshot": pool}),
        json.dumps({"timestamp": "2025-05-05T01:00:00+03:00", "snapshot": json.dumps(pool)}),
        json.dumps({"timestamp": "2025-05-06T00:00:00Z", "snapshot": "[1]", "pending": {"x": 1.5}}),
        '{"timestamp": 7, "a": 1, "a": "last", "b": ' + "9" * 5000 + ', "\\ud800": null}',
        '{"a": NaN}',
        '{"a": 1} {"a": 1}',
        "[1]",
        "",
    ]
    both = (2, DAY, DAY)
    late = (1, dt.date(2025, 5, 6), dt.date(2025, 5, 6))
    assert _fields(spark, lines) == {
        ("timestamp", "string"): (3, DAY, dt.date(2025, 5, 6)),
        ("timestamp", "number"): (1, None, None),
        ("snapshot", "object"): both,
        ("snapshot", "string"): late,
        ("snapshot.pending", "object"): both,
        ("snapshot.pending.*", "object"): both,
        ("snapshot.pending.*.*", "object"): both,
        ("snapshot.pending.*.*", "boolean"): both,
        ("snapshot.pending.*.*.hash", "string"): both,
        ("snapshot.pending.*.*.list", "array"): both,
        ("snapshot.pending.*.*.list[]", "object"): both,
        ("snapshot.pending.*.*.list[]", "number"): both,
        ("snapshot.pending.*.*.list[]", "null"): both,
        ("snapshot.pending.*.*.list[].k", "number"): both,
        ("snapshot.other", "object"): both,
        ("snapshot.other.0xb", "object"): both,
        ("pending", "object"): late,
        ("pending.x", "number"): late,
        ("a", "string"): (1, None, None),
        ("b", "number"): (1, None, None),
        ("?", "null"): (1, None, None),
    }
    assert _fields(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_agree_with_flattened_pools(spark, data_root, folder):
    path = str(data_root / folder)
    found = {(r.path, r.json_type): r.n_values for r in jobs.dump_field_drift(spark, path).collect()}
    for group in ("pending", "queued"):
        txs = jobs.flatten_pool(spark, path).filter(f"pool_status = '{group}'")
        assert found[f"snapshot.{group}.*.*", "object"] == txs.count()
        assert found[f"snapshot.{group}.*.*.hash", "string"] == txs.filter("hash IS NOT NULL").count()
    envelopes = jobs.parse_envelopes(spark, path)
    for kind in ("null", "string", "object"):
        n = found.get(("snapshot", kind), 0)
        usable = jobs.normalize_snapshot(spark, path).filter("pool_ok").count()
        n_kind = envelopes.filter(f"snapshot_kind = '{kind}'").count()
        n_read = usable - envelopes.filter("snapshot_kind = 'object'").count()
        assert n == n_kind + {"object": n_read, "string": -n_read, "null": 0}[kind]
