"""Distinct counts of day ranges against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pooltrace.operators.sketches import distincts_of_ranges, store_daily_sketches

DAYS = [dt.date(2025, 5, d) for d in (1, 2, 5, 6)]


def test_ranges_are_estimated_from_stored_days(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (rng.choice([*DAYS, None]), rng.choice([f"0x{rng.randrange(9000):x}", None]), rng.choice("aAbB") + str(rng.randrange(700)))
        for _ in range(30_000)
    ]
    txs = spark.createDataFrame(rows, "snapshot_date date, tx_hash string, from_address string")
    path = str(tmp_path / "sketches")
    later = F.col("snapshot_date") > DAYS[1]
    store_daily_sketches(txs.filter(later), path)
    # The first days come last, one of them at first with few of its rows, and all days twice.
    store_daily_sketches(txs.filter(~later).limit(50), path)
    store_daily_sketches(txs.filter(~later), path)
    store_daily_sketches(txs.unionByName(txs), path)

    found = {(r.first_date, r.last_date): (r.approx_txs, r.approx_senders) for r in distincts_of_ranges(spark, path).collect()}
    assert set(found) == {(a, b) for a in DAYS for b in DAYS if a <= b}
    for (first, last), estimates in found.items():
        held = [r for r in rows if r[0] and first <= r[0] <= last]
        exact = len({r[1] for r in held if r[1]}), len({r[2].lower() for r in held})
        assert all(abs(e - n) <= 0.05 * n for e, n in zip(estimates, exact)), (first, last)


def test_no_days(spark, tmp_path):
    txs = spark.createDataFrame([(None, "0x1", "a")], "snapshot_date date, tx_hash string, from_address string")
    store_daily_sketches(txs, str(tmp_path / "sketches"))
    assert distincts_of_ranges(spark, str(tmp_path / "sketches")).collect() == []
