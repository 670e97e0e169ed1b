"""Hours at which a node's memory use or its rejections moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import label_instant, minute_label_instant, node_of_path, truncate_utc
from pooltrace.rules import INVALIDATION_CATEGORY

PENALTY = 3.0


def level_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the levels of a series start, in the cheapest cut of the series.

    A cut costs the squared distances of all values from their level's mean,
    and for each level ``penalty * v * ln(n)``, where v is half the mean squared
    difference of neighbours, an estimate of the noise that level shifts hardly
    touch.  Of equally cheap cuts, that with fewer levels counts, then that whose levels
    start earlier.  A constant series is one level.

    The search goes from the end to the start and drops every end of a level
    that can never again be part of the cheapest cut, so its time is near linear
    in the number of values if levels are short.
    """
    n = len(values)
    steps = np.diff(values.astype(float))
    if not steps.any():
        return [0] if n else []
    noise = np.mean(steps**2) / 2
    scaled = (values - np.mean(values)) / np.sqrt(noise)
    per_level = penalty * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    tie = 1e-9 * max(1.0, squares[-1])

    cost, n_levels, next_start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(apart, 0) + cost[ends]
        cheapest = ends[total <= total.min() + tie]
        best = min(cheapest, key=lambda end: (n_levels[end], end))
        cost[start], n_levels[start], next_start[start] = total.min() + per_level, n_levels[best] + 1, best
        ends = np.append(ends[total <= cost[start] + tie], start)
    starts = [0]
    while next_start[starts[-1]] < n:
        starts.append(int(next_start[starts[-1]]))
    return starts


def hourly_series(samples: DataFrame, events: DataFrame) -> DataFrame:
    """``node, series, hour, value`` from valid memory samples and classified trace events.

    ``memory`` is the mean of allocated bytes; of samples with one label a
    node's first counts, as in the memory table.  ``invalidations`` counts
    rejected transactions.  Hours without samples or without events have no value.
    """
    first = F.min_by("alloc_bytes", F.struct("source_file", "file_path", "position"))
    node = node_of_path(F.col("file_path")).alias("node")
    hour = truncate_utc(label_instant(F.col("timestamp")), 3600).alias("hour")
    memory = samples.groupBy(node, "timestamp").agg(first.alias("bytes")).groupBy("node", hour).agg(F.avg("bytes").alias("value"))
    hour = truncate_utc(minute_label_instant(F.col("timestamp")), 3600).alias("hour")
    rejected = F.count_if(F.col("metric_category") == INVALIDATION_CATEGORY).cast("double")
    invalidations = events.groupBy(node, hour).agg(rejected.alias("value"))
    series = [memory.withColumn("series", F.lit("memory")), invalidations.withColumn("series", F.lit("invalidations"))]
    return series[0].unionByName(series[1]).filter(F.col("hour").isNotNull()).select("node", "series", "hour", "value")


def level_shifts(series: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The levels of each hourly series: first and last hour, number of values and their mean.

    A task holds one series, which has 8,760 values a year.
    """

    def levels(values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("hour", ignore_index=True)
        starts = level_starts(values["value"].to_numpy(), penalty)
        level = np.searchsorted(starts, np.arange(len(values)), side="right")
        found = values.groupby(level).agg(
            node=("node", lambda nodes: nodes.iloc[0]),
            series=("series", "first"),
            first_hour=("hour", "min"),
            last_hour=("hour", "max"),
            n_hours=("hour", "size"),
            mean_value=("value", "mean"),
        )
        return found

    # Whole seconds, as pandas would take timestamps through the session's time zone.
    seconds = series.withColumn("hour", F.unix_seconds("hour"))
    found = seconds.groupBy("node", "series").applyInPandas(
        levels, "node string, series string, first_hour long, last_hour long, n_hours long, mean_value double"
    )
    return found.withColumns({name: F.timestamp_seconds(name) for name in ("first_hour", "last_hour")})
