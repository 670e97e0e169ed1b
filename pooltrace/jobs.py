"""Named jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per landed table, and returns a DataFrame.  Jobs whose
purpose is to write tables write them below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pooltrace import session
from pooltrace import functions as fx
from pooltrace.operators import analytics, fields, graph, intervals, levels, merge, polls, sketches, snapshots, templates
from pooltrace.operators import envelopes as env
from pooltrace.operators import memstats as ms
from pooltrace.operators import traces as tr
from pooltrace.operators import transactions as txn
from pooltrace.plans import mempool as mempool_plan
from pooltrace.plans import memstats as memstats_plan
from pooltrace.plans import panel
from pooltrace.plans import traces as traces_plan
from pooltrace.rules import OTHER_REJECTION
from pooltrace.schemas import (
    AUTHORIZATIONS,
    GETH_METRICS,
    MEMSTATS,
    SHREDDED_SUMMARY,
    SHREDDED_TX,
    TRANSACTIONS,
)
from pooltrace.sinks import writers
from pooltrace.sinks.writers import read_table
from pooltrace.sources import logs
from pooltrace.sources.tables import load


# --- shared inputs ---------------------------------------------------------


def _dump_lines(spark, data_dir):
    return env.read_dump_lines(load(spark, data_dir, "dump_lines"))


def _envelopes(spark, data_dir):
    return env.parsed_envelopes(_dump_lines(spark, data_dir))


def _shredded(spark, data_dir):
    return load(spark, data_dir, "shredded_txs").select(*SHREDDED_TX.fieldNames())


def _summaries(spark, data_dir):
    return load(spark, data_dir, "shredded_summaries").select(*SHREDDED_SUMMARY.fieldNames())


def typed_transactions(spark, data_dir) -> DataFrame:
    """The transactions table computed from the landed shredded rows."""
    return txn.type_transactions(_shredded(spark, data_dir))


def _node_lines(spark, data_dir):
    return load(spark, data_dir, "node_log_lines")


# --- pool dumps ------------------------------------------------------------


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped, non-blank dump lines."""
    return _dump_lines(spark, data_dir)


def flag_oversized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines over 50 Mi characters (still processed everywhere else)."""
    return env.flag_oversized(_dump_lines(spark, data_dir))


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope time, counts, error and snapshot encoding of each valid line."""
    return env.parse_envelopes(_dump_lines(spark, data_dir))


def normalize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable-pool flag and number of object-valued groups per envelope."""
    return env.normalize_snapshot(_envelopes(spark, data_dir))


def union_pool_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and queued groups of every usable pool with their sender counts."""
    return env.union_pool_groups(_envelopes(spark, data_dir))


def flatten_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction object with its group, sender and nonce keys."""
    return env.flatten_pool_report(env.flatten_pool(_envelopes(spark, data_dir)))


def snapshot_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per parsed envelope, failed polls included."""
    return env.snapshot_summaries(_envelopes(spark, data_dir))


def dump_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the dumps with its JSON types and first and last day."""
    return fields.dump_field_drift(_dump_lines(spark, data_dir))


def shred_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten dumps to gzip JSON lines and return the transactions read back."""
    out = session.work_path(spark, "shredded")
    mempool_plan.write_shredded(mempool_plan.shred_records(_envelopes(spark, data_dir)), out)
    schema = T.StructType(SHREDDED_TX.fields + [T.StructField("snapshot_date", T.StringType())])
    back = spark.read.schema(schema).json(f"{out}/kind={mempool_plan.TRANSACTION_KIND}")
    return back.select(
        "hash",
        "from",
        "nonce",
        "type",
        F.col("_snapshot_timestamp").alias("snapshot_timestamp"),
        F.col("_original_source_file").alias("original_source_file"),
        F.col("_pool_status").alias("pool_status"),
        "snapshot_date",
    )


def write_shredded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written per kind and file date by the shredded writer."""
    out = session.work_path(spark, "shredded")
    return mempool_plan.write_shredded(
        mempool_plan.shred_records(_envelopes(spark, data_dir)), out
    )


def date_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition date of each dump file, from its name."""
    files = load(spark, data_dir, "dump_lines").select("file_path").distinct()
    return files.select("file_path", fx.date_from_file_name(F.col("file_path")).alias("file_date"))


# --- typed mempool tables ----------------------------------------------------


def read_shredded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shredded transactions with exactly the 24 known fields."""
    return _shredded(spark, data_dir)


def read_shredded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shredded summaries with their four fields."""
    return _summaries(spark, data_dir)


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transaction observations."""
    return typed_transactions(spark, data_dir)


def type_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary instants and their UTC dates."""
    return txn.type_snapshots(_summaries(spark, data_dir))


def _hex_fields(shredded: DataFrame) -> DataFrame:
    top = [
        F.struct(F.lit(name).alias("field"), F.col(name).alias("raw"))
        for name in ("gas", "gasPrice", "maxFeePerGas", "maxPriorityFeePerGas", "nonce")
    ]
    pairs = shredded.select(F.inline(F.array(*top)))
    tuples = shredded.select(F.explode("authorizationList").alias("a")).select(
        F.inline(
            F.array(
                F.struct(F.lit("auth.chainId").alias("field"), F.col("a.chainId").alias("raw")),
                F.struct(F.lit("auth.nonce").alias("field"), F.col("a.nonce").alias("raw")),
            )
        )
    )
    return pairs.unionByName(tuples)


def decode_hex_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (field, raw hex) pair with its 64-bit value.

    Pairs are made distinct first (a map-side partial aggregate), so each
    distinct text is decoded once.
    """
    distinct = _hex_fields(_shredded(spark, data_dir)).distinct()
    return distinct.select("field", "raw", fx.decode_hex_long(F.col("raw")).alias("value"))


def decode_hex_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction type text with its 32-bit value."""
    raw = _shredded(spark, data_dir).select(F.col("type").alias("raw")).distinct()
    return raw.select("raw", fx.decode_hex_int(F.col("raw")).alias("value"))


def build_mempool_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three typed tables and return the transactions table read back."""
    out = session.work_path(spark, "mempool")
    mempool_plan.build_mempool_tables(_shredded(spark, data_dir), _summaries(spark, data_dir), out)
    return mempool_plan.read_mempool_table(spark, out, "transactions").select(
        *TRANSACTIONS.fieldNames()
    )


def build_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with their type-4 observation counts."""
    return txn.build_snapshots(_summaries(spark, data_dir), typed_transactions(spark, data_dir))


def build_authorizations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per authorization tuple of each type-4 observation."""
    return txn.explode_authorizations(typed_transactions(spark, data_dir))


def raw_dumps_to_mempool_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dump lines to the typed tables; returns the transactions written."""
    out = session.work_path(spark, "mempool-raw")
    mempool_plan.raw_dumps_to_mempool_tables(load(spark, data_dir, "dump_lines"), out)
    cols = [c for c in TRANSACTIONS.fieldNames() if c != "raw_authorization_list"]
    return mempool_plan.read_mempool_table(spark, out, "transactions").select(*cols)


def count_set_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-4 observations per snapshot instant."""
    return txn.count_set_code(typed_transactions(spark, data_dir))


def filter_set_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-4 observations (default: with or without tuples)."""
    return txn.filter_set_code(typed_transactions(spark, data_dir)).select(
        "tx_hash", "snapshot_timestamp", "from_address", "pool_status", "authorization_count"
    )


def sample_set_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten type-4 observations in time, hash and count order."""
    return txn.sample_set_code(typed_transactions(spark, data_dir))


# --- trace logs --------------------------------------------------------------


def _trace_lines(spark, data_dir):
    return logs.read_log_lines(_node_lines(spark, data_dir), logs.TRACE_PREFIX)


def parse_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute label and message of every stamped trace line."""
    parsed = tr.parse_trace_lines(_trace_lines(spark, data_dir))
    return parsed.select("file_path", "line_no", "timestamp", "message")


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines routed by the three discard markers."""
    events = tr.classify_events(tr.parse_trace_lines(_trace_lines(spark, data_dir)))
    return events.select("file_path", "line_no", "timestamp", "event")


def classify_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection reason of every invalid-transaction trace line."""
    events = tr.classify_events(tr.parse_trace_lines(_trace_lines(spark, data_dir)))
    return tr.classify_rejections(events).select(
        "file_path", "line_no", "timestamp", "metric_name", "metric_category"
    )


def build_trace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both metric tables; return the per-file table read back."""
    out = session.work_path(spark, "traces")
    traces_plan.build_trace_metrics(_node_lines(spark, data_dir), out)
    return read_table(spark, f"{out}/geth_metrics", GETH_METRICS, partition_column=False)


def trace_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute totals per metric across files."""
    return tr.summarize_metrics(traces_plan.trace_metrics(_node_lines(spark, data_dir)))


def top_invalidation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalidation reasons ranked by total count."""
    return tr.top_invalidation_reasons(trace_metrics_summary(spark, data_dir))


def total_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per metric of the invalidation category."""
    return tr.total_by_reason(trace_metrics_summary(spark, data_dir))


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary sorted by minute and metric; return it read back."""
    out = session.work_path(spark, "summary-clustered")
    writers.write_clustered(trace_metrics_summary(spark, data_dir), out, traces_plan.SUMMARY_KEYS)
    return spark.read.parquet(out)



# --- node log files ----------------------------------------------------------


def select_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of trace and memory files tagged with their flow."""
    return logs.select_log_files(_node_lines(spark, data_dir))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the trace files."""
    return _trace_lines(spark, data_dir)


def read_whole_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each memory log file as one text value."""
    return logs.read_whole_logs(_node_lines(spark, data_dir), logs.MEMORY_PREFIX)


def source_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base name and line count of every node log file."""
    return logs.source_file_names(_node_lines(spark, data_dir))


# --- memory logs -------------------------------------------------------------


def split_memstats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory log records: label and following text."""
    return ms.split_memstats_records(memstats_plan.memstats_lines(_node_lines(spark, data_dir)))


def extract_memstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid memory records with their figures."""
    return memstats_plan.valid_samples(_node_lines(spark, data_dir))


def build_memstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the memstats table and return it read back."""
    out = session.work_path(spark, "memstats")
    memstats_plan.build_memstats(_node_lines(spark, data_dir), out)
    return read_table(spark, f"{out}/memstats", MEMSTATS, partition_column=False)


def project_memstats_rpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory figures of every captured memory-statistics response."""
    return ms.project_memstats_rpc(load(spark, data_dir, "memstats_polls"))


def memstats_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memstats rows built from captured responses, one per second."""
    return ms.memstats_from_polls(project_memstats_rpc(spark, data_dir))


# --- captured polls ----------------------------------------------------------


def build_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump envelopes from captured pool polls."""
    return polls.build_envelopes(load(spark, data_dir, "txpool_polls"))


def append_daily_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append envelopes to daily dump folders; report lines and errors per day."""
    out = session.work_path(spark, "daily-dumps")
    polls.append_daily_dumps(build_envelopes(spark, data_dir), out)
    written = spark.read.schema("value string, dump_date date").text(out)
    return written.groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.get_json_object("value", "$.error").isNotNull()).alias("n_errors"),
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly polling health."""
    return polls.poll_health(load(spark, data_dir, "txpool_polls"))


# --- reports -----------------------------------------------------------------


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transactions and senders per day."""
    return analytics.approx_daily_distincts(typed_transactions(spark, data_dir))


def distinct_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transactions and senders of every range of days, from stored daily sketches."""
    path = session.work_path(spark, "daily-sketches")
    sketches.store_daily_sketches(typed_transactions(spark, data_dir), path)
    return sketches.distincts_of_ranges(spark, path)


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched daily fee quantiles."""
    return analytics.approx_fee_quantiles(typed_transactions(spark, data_dir))


def approx_delegate_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delegation targets with at least 1 % of authorization rows."""
    return analytics.delegate_heavy_hitters(build_authorizations_table(spark, data_dir))


def authorization_chain_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorization tuples by chain-id scope."""
    return analytics.authorization_chain_scope(build_authorizations_table(spark, data_dir))


def delegate_target_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delegation targets by distinct tuples, transactions and senders."""
    return analytics.delegate_target_popularity(
        analytics.authorizations_with_sender(typed_transactions(spark, data_dir))
    )


def delegation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of addresses linked by delegations."""
    session.shared_dir(spark)
    pairs = analytics.authorizations_with_sender(typed_transactions(spark, data_dir))
    edges = pairs.filter(F.col("from_address").isNotNull() & F.col("address").isNotNull()).select(
        F.lower("from_address").alias("src"), F.lower("address").alias("dst")
    )
    components = graph.connected_components(edges.distinct())
    return components.select(
        F.col("vertex").alias("address"), "component_id", "component_size"
    )


def set_code_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of set-code observations and transactions."""
    return analytics.set_code_daily_share(typed_transactions(spark, data_dir))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten senders per day."""
    return analytics.heavy_senders(typed_transactions(spark, data_dir))


def tx_residency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each transaction stayed in the pool."""
    return analytics.tx_residency(typed_transactions(spark, data_dir))


def queued_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued transactions later seen pending, with the wait."""
    return analytics.queued_promotions(typed_transactions(spark, data_dir))


def replacement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender/nonce pairs seen with several hashes, with the fee bump."""
    return analytics.replacement_events(typed_transactions(spark, data_dir))


def hex_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable hex fields to a quarantine table; return it read back."""
    out = session.work_path(spark, "quarantine")
    failures = analytics.hex_decode_failures(_shredded(spark, data_dir))
    writers.replace_table(failures, f"{out}/hex_decode_failures")
    return spark.read.parquet(f"{out}/hex_decode_failures")


def merge_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's observations into one current row per hash."""
    out = session.work_path(spark, "latest-transactions")
    return merge_daily_loads(spark, typed_transactions(spark, data_dir), out)


def merge_daily_loads(spark: SparkSession, txs: DataFrame, out: str) -> DataFrame:
    """Apply one load per snapshot date to a stored table, each version written anew.

    Candidate rows are typed and written once, by date, and each load reads
    its own date only.  A run that failed can be repeated with the same ``out``:
    what was written completely is taken up again.
    """
    rows = merge.latest_candidates(txs).withColumn("load_date", fx.utc_date(F.col("last_seen")))
    writers.write_once(rows, f"{out}/candidates", ["load_date"])
    loads = read_table(spark, f"{out}/candidates", rows.schema, partition_col="load_date")
    stored = spark.createDataFrame([], _latest_schema())
    # One entry for each day, the only thing that the driver sees.
    for (day,) in sorted(loads.select("load_date").distinct().collect()):
        load_rows = loads.filter(F.col("load_date") == F.lit(day)).drop("load_date")
        writers.write_once(merge.merge_latest(stored, load_rows), f"{out}/upto-{day}")
        stored = spark.read.schema(_latest_schema()).parquet(f"{out}/upto-{day}")
    return stored.select(*merge.LATEST_COLUMNS)


def _latest_schema():
    return T.StructType(
        [
            T.StructField("tx_hash", T.StringType()),
            T.StructField("first_seen", T.TimestampType()),
            T.StructField("last_seen", T.TimestampType()),
            T.StructField("last_pool_status", T.StringType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("nonce", T.LongType()),
            T.StructField("tx_type", T.IntegerType()),
            T.StructField("max_fee_per_gas", T.LongType()),
            T.StructField("original_source_file", T.StringType()),
        ]
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported pool counts of every snapshot beside the transactions stored for it."""
    return snapshots.snapshot_reconciliation(
        type_snapshots(spark, data_dir), typed_transactions(spark, data_dir)
    )


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing nonces that hold up later transactions of their sender."""
    return snapshots.nonce_gaps(typed_transactions(spark, data_dir))


def pool_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """What came, went, was replaced or promoted from snapshot to snapshot of each node."""
    return snapshots.pool_churn(typed_transactions(spark, data_dir))


def pool_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals in which each node's pool held each transaction, read back from where they are stored."""
    path = session.work_path(spark, "intervals")
    intervals.write_intervals(typed_transactions(spark, data_dir), path)
    return intervals.read_intervals(spark, path)


def node_minute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool, discarded transactions and memory of every node, minute by minute."""
    lines = _node_lines(spark, data_dir)
    return panel.node_minute_panel(
        type_snapshots(spark, data_dir),
        typed_transactions(spark, data_dir),
        traces_plan.classified_events(lines),
        memstats_plan.valid_samples(lines),
    )


def set_code_load_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of set-code transactions in the pool with later memory use and rejections."""
    return panel.set_code_load_effects(typed_transactions(spark, data_dir), node_minute_panel(spark, data_dir))


def pool_size_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute pool size from snapshot summaries."""
    return analytics.pool_size_series(type_snapshots(spark, data_dir))


def invalidation_rate_vs_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute discard events next to the pool size."""
    return analytics.invalidation_rate_vs_pool(
        trace_metrics_summary(spark, data_dir), pool_size_series(spark, data_dir)
    )


def rejection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes where a rejection metric is far above its usual level."""
    return analytics.rejection_spikes(trace_metrics_summary(spark, data_dir))


def rejection_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message templates of the rejections that no rule names."""
    events = tr.classify_events(tr.parse_trace_lines(_trace_lines(spark, data_dir)))
    unnamed = tr.classify_rejections(events).filter(F.col("metric_name") == OTHER_REJECTION)
    return templates.rejection_templates(unnamed)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly memory use and rejections of every node."""
    lines = _node_lines(spark, data_dir)
    return levels.hourly_series(memstats_plan.valid_samples(lines), traces_plan.classified_events(lines))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting levels of every node's hourly memory use and rejections."""
    return levels.level_shifts(hourly_series(spark, data_dir))


def memory_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly roll-up of the memory series."""
    return analytics.memory_hourly(memstats_plan.memstats_table(_node_lines(spark, data_dir)))


def memory_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation trend per memory log file."""
    return analytics.memory_trend_fit(memstats_plan.valid_samples(_node_lines(spark, data_dir)))


def memory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated-memory forecast for the coming hours."""
    return analytics.memory_forecast(memstats_plan.memstats_table(_node_lines(spark, data_dir)))


def memory_vs_pool_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each memory sample with the latest snapshot within a minute before it."""
    return analytics.memory_vs_pool_asof(
        memstats_plan.memstats_table(_node_lines(spark, data_dir)), type_snapshots(spark, data_dir)
    )


STAGES = [
    "dump_lines_skipped",
    "envelopes",
    "dump_transactions",
    "snapshots",
    "transactions",
    "type4_transactions",
    "authorizations",
    "geth_metrics",
    "geth_metrics_summary",
    "memstats_valid_records",
    "memstats",
]


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three flows' writing jobs and report the rows of every stage.

    Counts are gathered with observations during the writes; the eleven
    numbers are the only values brought to the driver.
    """
    out = session.work_path(spark, "stage-counts")
    counts: dict[str, int] = {}
    staged = mempool_plan.shred_to_staging(load(spark, data_dir, "dump_lines"), f"{out}/shredded")
    counts.update({k: v for k, v in staged.items() if k in STAGES})
    counts.update(
        mempool_plan.build_mempool_tables(
            _shredded(spark, data_dir), _summaries(spark, data_dir), f"{out}/mempool"
        )
    )
    counts.update(traces_plan.build_trace_metrics(_node_lines(spark, data_dir), f"{out}/traces"))
    counts.update(memstats_plan.build_memstats(_node_lines(spark, data_dir), f"{out}/memstats"))
    rows = [(stage, int(counts.get(stage, 0))) for stage in STAGES]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")
