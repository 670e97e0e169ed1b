"""Pool, discarded transactions and memory of every node, minute by minute, and how they go together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import label_instant, minute_label_instant, node_of_path, truncate_utc
from pooltrace.rules import INVALIDATION_CATEGORY, REJECTION_RULES

#: Rejection rules from this one on concern set-code transactions.
FIRST_SET_CODE_METRIC = "invalidation_auth_list_empty"
_NAMES = [name for _, name in REJECTION_RULES]
SET_CODE_METRICS = _NAMES[_NAMES.index(FIRST_SET_CODE_METRIC) :]


def _by_minute(rows: DataFrame, path: str, instant: Column, **figures: Column) -> DataFrame:
    """Aggregates per node and minute; rows without an instant are left out."""
    node, minute = node_of_path(F.col(path)).alias("node"), truncate_utc(instant, 60).alias("minute")
    return (
        rows.filter(instant.isNotNull())
        .groupBy(node, minute)
        .agg(*[figure.alias(name) for name, figure in figures.items()])
    )


def node_minute_panel(
    snapshots: DataFrame, txs: DataFrame, events: DataFrame, samples: DataFrame
) -> DataFrame:
    """One row per node and minute in which any of its logs has something.

    Takes typed snapshots and transactions, classified trace events and valid
    memory samples.  Of samples with one label, a node's first counts, as in
    the memory table.  Counts are 0 and means NULL where a flow has nothing.
    Each flow is aggregated by itself, so only small tables meet.
    """
    seen = F.col("snapshot_timestamp")
    rows, category = F.count(F.lit(1)), F.col("metric_category")
    pools = _by_minute(
        snapshots,
        "original_source_file",
        seen,
        n_snapshots=rows,
        avg_pending=F.avg("pending_count"),
        avg_queued=F.avg("queued_count"),
    )
    observed = _by_minute(
        txs, "original_source_file", seen, n_observations=rows, n_type4=F.count_if(F.col("is_eip7702"))
    )
    discarded = _by_minute(
        events,
        "file_path",
        minute_label_instant(F.col("timestamp")),
        n_events=rows,
        n_invalidations=F.count_if(category == INVALIDATION_CATEGORY),
        n_type4_invalidations=F.count_if(F.col("metric_name").isin(SET_CODE_METRICS)),
    )
    first = F.min_by(F.struct("file_path", "alloc_bytes"), F.struct("source_file", "file_path", "position"))
    labelled = samples.groupBy(node_of_path(F.col("file_path")), "timestamp").agg(first.alias("first"))
    memory = _by_minute(
        labelled.select("timestamp", "first.*"),
        "file_path",
        label_instant(F.col("timestamp")),
        n_samples=rows,
        avg_alloc_bytes=F.avg("alloc_bytes"),
    )
    flows = [pools, observed, discarded, memory]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flows).groupBy("node", "minute")
    figures = [c for flow in flows for c in flow.columns[2:]]
    joined = together.agg(*[F.max(c).alias(c) for c in figures])
    return joined.select(
        "node", "minute", *[F.coalesce(c, F.lit(0)).alias(c) if c.startswith("n_") else F.col(c) for c in figures]
    )


def set_code_load(txs: DataFrame) -> DataFrame:
    """``node, minute, load``: mean number of set-code transactions in the minute's snapshots.

    A transaction counts once a snapshot, and a snapshot without any counts as 0.
    """
    set_code = F.when(F.col("is_eip7702"), F.col("tx_hash"))
    snapshots = (
        txs.filter(F.col("snapshot_timestamp").isNotNull())
        .groupBy(node_of_path(F.col("original_source_file")).alias("node"), "snapshot_timestamp")
        .agg(F.count_distinct(set_code).alias("n"))
    )
    return snapshots.groupBy("node", truncate_utc(F.col("snapshot_timestamp"), 60).alias("minute")).agg(F.avg("n").alias("load"))


def set_code_load_effects(txs: DataFrame, panel: DataFrame, max_lag: int = 30) -> DataFrame:
    """Correlation of each node's set-code load with what follows up to ``max_lag`` minutes later.

    Effects are the panel's mean memory, where there is one, and its rejections,
    which are 0 in quiet minutes between a node's first and last trace event.
    One row per node, effect and lag; the correlation is NULL if one side does not vary.
    """
    counts, effects = ("n_invalidations", "n_type4_invalidations"), ("avg_alloc_bytes", "n_invalidations", "n_type4_invalidations")
    logged = F.when(F.col("n_events") > 0, F.col("minute"))
    # Nodes are joined by text, as unnamed ones belong together too.
    named = F.coalesce("node", F.lit(""))
    spans = panel.groupBy(named.alias("node")).agg(F.min(logged).alias("begin"), F.max(logged).alias("end"))
    later = F.timestamp_seconds(F.unix_seconds("minute") + F.col("lag_minutes") * 60)
    loads = (
        set_code_load(txs)
        .withColumn("lag_minutes", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .select(named.alias("node"), "lag_minutes", "load", later.alias("minute"))
    )
    after = loads.join(panel.select(named.alias("node"), "minute", *effects), ["node", "minute"], "left").join(spans, "node", "left")
    in_log = F.col("minute").between(F.col("begin"), F.col("end"))
    values = {name: F.when(in_log, F.coalesce(name, F.lit(0))) if name in counts else F.col(name) for name in effects}
    pairs = after.select(
        "node",
        "lag_minutes",
        "load",
        F.inline(F.array(*[F.struct(F.lit(n).alias("effect"), v.cast("double").alias("value")) for n, v in values.items()])),
    )
    load, value = F.when(F.col("value").isNotNull(), F.col("load")), F.col("value")
    varies = (F.min(load) < F.max(load)) & (F.min(value) < F.max(value))
    # ``corr`` itself fails on a side that does not vary.
    correlation = F.try_divide(F.covar_pop(load, value), F.stddev_pop(load) * F.stddev_pop(value))
    return pairs.groupBy("node", "effect", "lag_minutes").agg(
        F.count("value").alias("n_pairs"), F.when(varies, F.round(correlation, 6)).alias("correlation")
    ).withColumn("node", F.nullif("node", F.lit("")))
