"""Reports over the typed mempool, trace and memory tables.

All are grouped aggregations with map-side partial aggregation.  Hot keys (one
sender holding a large share of rows, a few popular delegation targets) are
absorbed by the partial aggregates; distinct counts are planned by Spark as a
first aggregation on (group, value), which spreads a hot group over the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pooltrace.functions import (
    decode_hex_int,
    decode_hex_long,
    label_instant,
    minute_label_instant,
    truncate_utc,
)
from pooltrace.rules import INVALIDATION_CATEGORY

# Relative standard deviation asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile sketches: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10_000


def _micros_diff_seconds(later, earlier):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast(
        "bigint"
    )


def approx_daily_distincts(txs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct transactions and (lower-cased) senders per day."""
    return (
        txs.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.approx_count_distinct("tx_hash", rsd).cast("bigint").alias("approx_hashes"),
            F.approx_count_distinct(F.lower("from_address"), rsd)
            .cast("bigint")
            .alias("approx_senders"),
        )
    )


def approx_fee_quantiles(txs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Daily median, 90th and 99th percentile of the max fee per gas (sketched)."""
    q = F.percentile_approx("max_fee_per_gas", [0.5, 0.9, 0.99], accuracy)
    daily = (
        txs.filter(F.col("snapshot_date").isNotNull() & F.col("max_fee_per_gas").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return daily.select(
        "snapshot_date",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def delegate_heavy_hitters(authorizations: DataFrame, share: float = 0.01) -> DataFrame:
    """Delegation targets taking at least ``share`` of all authorization rows.

    Counting per address with map-side combining costs one shuffled row per
    address and task, like a sketch would, and yields exact counts; the total
    is the sum of these counts, a scalar subquery evaluated once.
    """
    rows = authorizations.filter(F.col("auth_address_delegating_to").isNotNull()).select(
        F.lower("auth_address_delegating_to").alias("address")
    )
    counts = rows.groupBy("address").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.filter(F.col("est_count") >= F.lit(share) * total)


def authorization_chain_scope(authorizations: DataFrame) -> DataFrame:
    """Tuples and transactions per authorization chain id, with the tuple share."""
    per_chain = authorizations.groupBy("auth_chain_id").agg(
        F.count_distinct(F.struct("tx_hash", "auth_index")).alias("n_tuples"),
        F.count_distinct("tx_hash").alias("n_txs"),
    )
    # The total is a scalar subquery, evaluated once, so no single-partition window.
    total = per_chain.select(F.sum("n_tuples")).scalar()
    return per_chain.select(
        "auth_chain_id",
        "n_tuples",
        "n_txs",
        (F.col("n_tuples") / total).cast("double").alias("share"),
    )


def authorizations_with_sender(txs: DataFrame) -> DataFrame:
    """Authorization tuples of type-4 observations, each with its sender.

    The sender is on the same observation row, so it travels through the
    explode instead of being joined back.
    """
    carrying = txs.filter(
        (F.col("is_eip7702") == F.lit(True)) & (F.col("authorization_count") > 0)
    )
    return carrying.select(
        "tx_hash",
        "snapshot_timestamp",
        "from_address",
        F.posexplode("raw_authorization_list").alias("auth_index", "auth"),
    ).select(
        "tx_hash",
        "snapshot_timestamp",
        "from_address",
        "auth_index",
        F.col("auth.address").alias("address"),
    )


def delegate_target_popularity(auth_senders: DataFrame) -> DataFrame:
    """Per delegation target: distinct tuples, transactions, senders and first sighting."""
    return auth_senders.groupBy(F.lower("address").alias("address")).agg(
        F.count_distinct(F.struct("tx_hash", "auth_index")).alias("n_tuples"),
        F.count_distinct("tx_hash").alias("n_txs"),
        F.count_distinct(F.lower("from_address")).alias("n_senders"),
        F.min("snapshot_timestamp").alias("first_seen"),
    )


def set_code_daily_share(txs: DataFrame) -> DataFrame:
    """Per day: observations, type-4 observations, distinct hashes and the type-4 share."""
    is_set_code = F.col("is_eip7702") == F.lit(True)
    return txs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_if(is_set_code).alias("n_type4_observations"),
        F.count_distinct("tx_hash").alias("n_hashes"),
        F.count_distinct(F.when(is_set_code, F.col("tx_hash"))).alias("n_type4_hashes"),
        (F.count_if(is_set_code) / F.count(F.lit(1))).cast("double").alias("type4_share"),
    )


def heavy_senders(txs: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` senders per day by observations, ties broken by address.

    A ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the shuffle, so only ``k`` candidates per day and task move.
    """
    per_sender = (
        txs.filter(F.col("snapshot_date").isNotNull() & F.col("from_address").isNotNull())
        .groupBy("snapshot_date", F.lower("from_address").alias("from_address"))
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.count_distinct("tx_hash").alias("n_txs"),
        )
    )
    order = Window.partitionBy("snapshot_date").orderBy(
        F.col("n_observations").desc(), F.col("from_address").asc()
    )
    ranked = per_sender.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "snapshot_date", F.col("rank").cast("int"), "from_address", "n_observations", "n_txs"
    )


def tx_residency(txs: DataFrame) -> DataFrame:
    """First and last sighting, observations, snapshots and queued flag per hash."""
    per_hash = txs.filter(F.col("tx_hash").isNotNull()).groupBy("tx_hash").agg(
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_observations"),
        F.count_distinct("snapshot_timestamp").alias("n_snapshots"),
        F.max(F.col("pool_status") == F.lit("queued")).alias("ever_queued"),
    )
    return per_hash.select(
        "tx_hash",
        "first_seen",
        "last_seen",
        "n_observations",
        "n_snapshots",
        F.coalesce("ever_queued", F.lit(False)).alias("ever_queued"),
        _micros_diff_seconds(F.col("last_seen"), F.col("first_seen")).alias("residency_seconds"),
    )


def queued_promotions(txs: DataFrame) -> DataFrame:
    """Hashes first seen queued and later pending, with the wait in seconds."""
    seen = txs.filter(F.col("tx_hash").isNotNull() & F.col("snapshot_timestamp").isNotNull())
    first_queued = (
        seen.filter(F.col("pool_status") == "queued")
        .groupBy("tx_hash")
        .agg(F.min("snapshot_timestamp").alias("first_queued"))
    )
    pending = seen.filter(F.col("pool_status") == "pending").select(
        "tx_hash", F.col("snapshot_timestamp").alias("pending_at")
    )
    after = (
        pending.join(first_queued, "tx_hash")
        .filter(F.col("pending_at") > F.col("first_queued"))
        .groupBy("tx_hash", "first_queued")
        .agg(F.min("pending_at").alias("first_pending_after"))
    )
    return after.select(
        "tx_hash",
        "first_queued",
        "first_pending_after",
        _micros_diff_seconds(F.col("first_pending_after"), F.col("first_queued")).alias(
            "wait_seconds"
        ),
    )


def replacement_events(txs: DataFrame) -> DataFrame:
    """One sender and nonce seen with several hashes: versions, first/last hash and fee bump."""
    rows = txs.filter(
        F.col("from_address").isNotNull() & F.col("nonce").isNotNull() & F.col("tx_hash").isNotNull()
    )
    per_hash = rows.groupBy(F.lower("from_address").alias("from_address"), "nonce", "tx_hash").agg(
        F.min("snapshot_timestamp").alias("first_seen"),
        F.coalesce(F.max("max_fee_per_gas"), F.max("gas_price")).alias("fee"),
    )
    undated = F.col("first_seen").isNull().cast("int")
    micros = F.coalesce(F.unix_micros("first_seen"), F.lit(0))
    version = F.struct(F.col("tx_hash").alias("hash"), F.col("fee").alias("fee"))
    earliest = F.struct(undated, micros, F.col("tx_hash"))
    latest = F.struct(-undated, -micros, F.col("tx_hash"))
    grouped = per_hash.groupBy("from_address", "nonce").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(version, earliest).alias("first"),
        F.min_by(version, latest).alias("last"),
    )
    first_fee, last_fee = F.col("first.fee"), F.col("last.fee")
    ratio = F.when(first_fee != 0, last_fee / first_fee).cast("double")
    return grouped.filter(F.col("n_versions") >= 2).select(
        "from_address",
        "nonce",
        "n_versions",
        F.col("first.hash").alias("first_hash"),
        F.col("last.hash").alias("last_hash"),
        first_fee.alias("first_fee"),
        last_fee.alias("last_fee"),
        ratio.alias("fee_ratio"),
    )


HEX_REPORT_FIELDS = ("gas", "gasPrice", "maxFeePerGas", "maxPriorityFeePerGas", "nonce", "type")


def hex_decode_failures(shredded: DataFrame) -> DataFrame:
    """Present-but-undecodable hex fields per hash, field and text, with row counts."""
    checks = []
    for name in HEX_REPORT_FIELDS:
        decoded = decode_hex_int(F.col(name)) if name == "type" else decode_hex_long(F.col(name))
        failed = F.col(name).isNotNull() & decoded.isNull()
        checks.append(
            F.struct(
                F.lit(name).alias("field"), F.col(name).alias("raw"), failed.alias("failed")
            )
        )
    flagged = shredded.select(F.col("hash").alias("tx_hash"), F.inline(F.array(*checks)))
    return (
        flagged.filter("failed")
        .groupBy("tx_hash", "field", "raw")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def pool_size_series(snapshots: DataFrame) -> DataFrame:
    """Per UTC minute: snapshots, mean pending and queued counts, peak pending."""
    minute = truncate_utc(F.col("snapshot_timestamp"), 60)
    return (
        snapshots.filter(F.col("snapshot_timestamp").isNotNull())
        .groupBy(minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.avg("pending_count").cast("double").alias("avg_pending"),
            F.avg("queued_count").cast("double").alias("avg_queued"),
            F.max("pending_count").alias("max_pending"),
        )
    )


def invalidation_rate_vs_pool(summary: DataFrame, pool_sizes: DataFrame) -> DataFrame:
    """Per event minute: all events, invalidations, and the pool size seen then."""
    events = (
        summary.withColumn("minute", minute_label_instant(F.col("timestamp")))
        .filter(F.col("minute").isNotNull())
        .groupBy("minute")
        .agg(
            F.sum("total_count").cast("bigint").alias("n_events"),
            F.coalesce(
                F.sum(F.when(F.col("metric_category") == INVALIDATION_CATEGORY, F.col("total_count"))),
                F.lit(0),
            )
            .cast("bigint")
            .alias("n_invalidations"),
        )
    )
    joined = events.join(pool_sizes.select("minute", "n_snapshots", "avg_pending"), "minute", "left")
    return joined.select(
        "minute",
        "n_events",
        "n_invalidations",
        F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
        "avg_pending",
    )


def rejection_spikes(summary: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Summary rows far above their metric's mean per-minute count.

    Per-metric statistics have one row per metric name, so Spark broadcasts
    them when it has seen their size.
    """
    stats = summary.groupBy("metric_name").agg(
        F.avg("total_count").cast("double").alias("mean_count"),
        F.stddev_pop("total_count").cast("double").alias("stddev_count"),
    )
    joined = summary.join(stats, "metric_name")
    spikes = joined.filter(
        (F.col("stddev_count") > 0)
        & (F.col("total_count") > F.col("mean_count") + F.lit(sigmas) * F.col("stddev_count"))
    )
    return spikes.select("metric_name", "timestamp", "total_count", "mean_count", "stddev_count")


def memory_hourly(memstats: DataFrame) -> DataFrame:
    """Per UTC hour: samples, mean and peak allocation, peak system memory."""
    instant = label_instant(F.col("timestamp"))
    return (
        memstats.withColumn("hour", truncate_utc(instant, 3600))
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.avg("alloc_bytes").cast("double").alias("avg_alloc_bytes"),
            F.max("alloc_bytes").alias("max_alloc_bytes"),
            F.max("sys_bytes").alias("max_sys_bytes"),
        )
    )


def memory_trend_fit(samples: DataFrame) -> DataFrame:
    """Least-squares line of allocated bytes over time, per memory log file.

    Slope and r² do not depend on where time starts, and the intercept at the
    file's first label follows from the means, so one grouped aggregation
    (no join back to a per-file minimum) fits every file.
    """
    x = F.unix_micros(label_instant(F.col("timestamp"))) / F.lit(1_000_000.0)
    y = F.col("alloc_bytes").cast("double")
    fitted = (
        samples.withColumn("x", x)
        .withColumn("y", y)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.regr_slope("y", "x").alias("b"),
            F.regr_r2("y", "x").alias("r2"),
            F.regr_avgx("y", "x").alias("mean_x"),
            F.regr_avgy("y", "x").alias("mean_y"),
            F.min("x").alias("min_x"),
            F.var_pop(F.when(F.col("x").isNotNull(), F.col("y"))).alias("var_y"),
        )
    )
    slope = F.col("b")
    intercept = F.col("mean_y") - slope * (F.col("mean_x") - F.col("min_x"))
    r2 = F.when(slope.isNotNull() & (F.col("var_y") > 0), F.col("r2"))
    return fitted.select(
        "file_path",
        "n_samples",
        (slope * 3600).cast("double").alias("slope_bytes_per_hour"),
        F.when(slope.isNotNull(), intercept).cast("double").alias("intercept_bytes"),
        r2.cast("double").alias("r_squared"),
    )


def memory_forecast(memstats: DataFrame, hours: int = 6) -> DataFrame:
    """Forecast hourly mean allocation for the next ``hours`` hours.

    A straight line is fitted to the hourly means of the whole series; the
    band is ±2 residual standard deviations.  The fit is one global
    aggregation of partial sums; the future hours are generated from its
    single result row.
    """
    hourly = memory_hourly(memstats)
    x = F.unix_micros("hour") / F.lit(3_600_000_000.0)
    fit = hourly.select(x.alias("x"), F.col("avg_alloc_bytes").alias("y"), "hour").agg(
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"),
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.max("x").alias("last_x"),
    )
    residual_sd = F.sqrt(
        F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
        / F.greatest(F.col("n") - 2, F.lit(1))
    )
    future = fit.filter(F.col("b").isNotNull()).select(
        "a", "b", residual_sd.alias("sd"), "last_x", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step")
    )
    at = F.col("last_x") + F.col("step")
    value = F.col("a") + F.col("b") * at
    return future.select(
        F.timestamp_micros((at * 3_600_000_000).cast("bigint")).alias("hour"),
        F.col("step").alias("hours_ahead"),
        value.alias("forecast_alloc_bytes"),
        (value - 2 * F.col("sd")).alias("lower_alloc_bytes"),
        (value + 2 * F.col("sd")).alias("upper_alloc_bytes"),
    )


def memory_vs_pool_asof(memstats: DataFrame, snapshots: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Each memory sample with the latest snapshot at most ``within_seconds`` before it.

    An as-of join written as an equi-join: snapshots are keyed by their
    minute bucket and each sample looks in its own bucket and the ones its
    window reaches back into, so no pair outside the window is formed.
    Snapshots sharing an instant are first reduced to the best one.
    """
    step = within_seconds * 1_000_000
    samples = memstats.select(
        "timestamp", label_instant(F.col("timestamp")).alias("sample_instant"), "alloc_bytes"
    )
    best_at_instant = (
        snapshots.filter(F.col("snapshot_timestamp").isNotNull())
        .groupBy("snapshot_timestamp")
        .agg(F.max(F.struct("pending_count", "queued_count")).alias("counts"))
        .withColumn("bucket", F.floor(F.unix_micros("snapshot_timestamp") / F.lit(step)))
    )
    probe = samples.withColumn(
        "bucket",
        F.explode(
            F.array(
                F.floor(F.unix_micros("sample_instant") / F.lit(step)),
                F.floor(F.unix_micros("sample_instant") / F.lit(step)) - 1,
            )
        ),
    )
    in_window = (F.col("snapshot_timestamp") <= F.col("sample_instant")) & (
        F.unix_micros("snapshot_timestamp") > F.unix_micros("sample_instant") - F.lit(step)
    )
    candidates = probe.join(best_at_instant, "bucket", "left").withColumn(
        "match", F.when(in_window, F.struct("snapshot_timestamp", "counts"))
    )
    best = candidates.groupBy("timestamp", "sample_instant", "alloc_bytes").agg(
        F.max("match").alias("m")
    )
    return best.select(
        "timestamp",
        "sample_instant",
        "alloc_bytes",
        F.col("m.snapshot_timestamp").alias("snapshot_timestamp"),
        F.col("m.counts.pending_count").alias("pending_count"),
        F.col("m.counts.queued_count").alias("queued_count"),
    )
