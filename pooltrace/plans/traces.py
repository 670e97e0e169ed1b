"""Trace log lines -> per-minute discard metrics, per file and summed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import minute_label_instant
from pooltrace.operators import traces as tr
from pooltrace.sinks.writers import replace_table, write_clustered
from pooltrace.sources.logs import TRACE_PREFIX, read_log_lines

SUMMARY_KEYS = ("timestamp", "metric_name")


def classified_events(node_log_lines: DataFrame) -> DataFrame:
    """Classified discard events of trace files: one row per counted line."""
    lines = read_log_lines(node_log_lines, TRACE_PREFIX)
    return tr.classify_metrics(tr.classify_events(tr.parse_trace_lines(lines)))


def trace_metrics(node_log_lines: DataFrame) -> DataFrame:
    """Events per minute label, metric and source file."""
    return tr.count_events_per_minute(classified_events(node_log_lines))


def build_trace_metrics(node_log_lines: DataFrame, out_root: str) -> dict[str, int]:
    """Rebuild ``geth_metrics`` and ``geth_metrics_summary`` from scratch.

    The per-file table replaces any earlier run; the summary is computed from
    the written per-file table (no second pass over the logs) and laid out
    sorted by minute and metric.  Both are registered as views for SQL.
    Returns the rows written per table.
    """
    root = out_root.rstrip("/")
    spark = node_log_lines.sparkSession
    n_metrics = replace_table(trace_metrics(node_log_lines), f"{root}/geth_metrics", "geth_metrics")
    written = spark.read.parquet(f"{root}/geth_metrics")
    n_summary = write_clustered(
        tr.summarize_metrics(written), f"{root}/geth_metrics_summary", SUMMARY_KEYS
    )
    spark.read.parquet(f"{root}/geth_metrics_summary").createOrReplaceTempView(
        "geth_metrics_summary"
    )
    return {"geth_metrics": n_metrics, "geth_metrics_summary": n_summary}


def event_minutes(events: DataFrame) -> DataFrame:
    """Add ``event_time``: the minute label as a UTC instant, dropping impossible labels."""
    return events.withColumn("event_time", minute_label_instant(F.col("timestamp"))).filter(
        F.col("event_time").isNotNull()
    )
