"""Level shifts against a search of all cuts, and on planted shifts."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from pooltrace import jobs
from pooltrace.operators.levels import level_shifts, level_starts


def _cheapest_cut(values):
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2

    def cost(starts):
        levels = np.split(values, starts[1:])
        return sum(((x - x.mean()) ** 2).sum() for x in levels) + 3 * noise * np.log(n) * len(starts)

    cuts = [[0, *rest] for k in range(n) for rest in combinations(range(1, n), k)]
    least = min(map(cost, cuts))
    return min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))


def test_cut_is_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(2, 11))
        values = rng.integers(0, 4, n) + 10.0 * (np.arange(n) >= rng.integers(0, n))
        if np.ptp(values):
            assert level_starts(values) == _cheapest_cut(values), values


def test_constant_and_short_series_are_one_level():
    assert level_starts(np.full(50, 7.0)) == [0]
    assert level_starts(np.array([3.0])) == [0]


def test_planted_shifts_are_found_within_two_hours(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.normal(mean, 1, n) for mean, n in ((50, 400), (55, 300), (47, 500))])
    rows = [(node, "memory", 3600 * i, float(v)) for node in ("node1", None) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "node string, series string, s long, value double").selectExpr(
        "node", "series", "timestamp_seconds(s) AS hour", "value"
    )
    found = level_shifts(series).selectExpr("node", "unix_seconds(first_hour) / 3600 AS start", "n_hours").collect()
    for node in ("node1", None):
        levels = sorted((r.start, r.n_hours) for r in found if r.node == node)
        assert np.allclose([start for start, _ in levels], [0, 400, 700], atol=2)
        assert sum(n for _, n in levels) == len(values)


def test_levels_cover_each_hour_of_the_logs(spark, sf_small):
    series = jobs.hourly_series(spark, sf_small)
    assert jobs.level_shifts(spark, sf_small).selectExpr("sum(n_hours)").first()[0] == series.count()
    memory = series.filter("series = 'memory'").groupBy("hour").count()
    assert memory.count() == jobs.memory_hourly(spark, sf_small).count()
