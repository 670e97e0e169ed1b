"""Event-time windowed counts of classified trace events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pooltrace.operators import traces as tr
from pooltrace.plans.traces import event_minutes
from pooltrace.sources.logs import TRACE_PREFIX, read_log_lines
from pooltrace.streaming.common import start

DEFAULT_DELAY = "1 hour"


def trace_events(lines: DataFrame) -> DataFrame:
    """Classified events with ``event_time`` (minute label as UTC), bad labels dropped."""
    clean = read_log_lines(lines, TRACE_PREFIX)
    metrics = tr.classify_metrics(tr.classify_events(tr.parse_trace_lines(clean)))
    return event_minutes(metrics)


def windowed_trace_counts(lines: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """One-minute tumbling counts per metric over all files."""
    events = trace_events(lines).withWatermark("event_time", delay)
    counted = events.groupBy(
        F.window("event_time", "1 minute"), "metric_category", "metric_name"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    return counted.select(
        F.col("window.start").alias("window_start"), "metric_category", "metric_name", "event_count"
    )


def stream_trace_metrics(
    lines: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None
) -> StreamingQuery:
    """Append each closed minute window once to a Parquet sink."""
    writer = windowed_trace_counts(lines, delay).writeStream.outputMode("append").format(
        "parquet"
    ).option("path", out)
    return start(writer, checkpoint, trigger)


def sliding_rejection_counts(lines: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Five-minute windows sliding every minute, per invalidation reason."""
    events = trace_events(lines).filter(F.col("event") == tr.INVALID_EVENT)
    counted = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "5 minutes", "1 minute"), "metric_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "metric_name",
        "event_count",
    )


def stream_sliding_rejections(
    lines: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None
) -> StreamingQuery:
    """Append each closed sliding window once to a Parquet sink."""
    writer = sliding_rejection_counts(lines, delay).writeStream.outputMode("append").format(
        "parquet"
    ).option("path", out)
    return start(writer, checkpoint, trigger)
