"""Node trace logs -> classified discard events -> per-minute metric counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import strip_white_space, year_from_path
from pooltrace.rules import (
    DISCARD_MARKERS,
    INVALID_EVENT,
    INVALIDATION_CATEGORY,
    OTHER_REJECTION,
    REJECTION_RULES,
)
from pooltrace.schemas import GETH_METRICS, GETH_METRICS_SUMMARY

# First bracketed ``[MM-DD|HH:MM:SS.mmm]`` stamp anywhere in the line (20 characters).
_STAMP = r"\[[0-9]{2}-[0-9]{2}\|[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\]"
_STAMP_CHARS = 20

METRIC_KEY = ["timestamp", "metric_name", "source_file"]


def parse_trace_lines(lines: DataFrame) -> DataFrame:
    """Minute label and message of each line that carries a stamp.

    The label is ``<year>-<MM-DD> <HH:MM>`` with the year taken from the path
    (2025 by default) and no calendar check; the message is the text after the
    stamp with surrounding white space removed.  Other columns pass through.
    """
    line = F.col("line")
    # The label parts sit at fixed offsets in the stamp and the message starts
    # right after its first occurrence.  A generated column keeps the optimizer
    # from repeating the match wherever the stamp is used.
    stamp = F.col("stamp")
    label = F.concat(
        year_from_path(F.col("file_path")),
        F.lit("-"),
        F.substring(stamp, 2, 5),
        F.lit(" "),
        F.substring(stamp, 8, 5),
    )
    after = F.substr(line, F.instr(line, stamp) + _STAMP_CHARS)
    return (
        lines.withColumn("stamp", F.explode(F.array(F.regexp_extract(line, _STAMP, 0))))
        .filter(stamp != "")
        .withColumn("timestamp", label)
        .withColumn("message", strip_white_space(after))
        .drop("line", "stamp")
    )


def _first_match(text: Column, rules, default=None) -> Column:
    """CASE WHEN over literal substrings; the first matching rule wins."""
    expr = None
    for needle, name in rules:
        test = F.contains(text, F.lit(needle))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def classify_events(parsed: DataFrame, markers=DISCARD_MARKERS) -> DataFrame:
    """Route messages by the discard markers; other messages are dropped."""
    return parsed.withColumn("event", _first_match(F.col("message"), markers)).filter(
        F.col("event").isNotNull()
    )


def metric_category(name: Column) -> Column:
    """Metric name up to its first underscore."""
    return F.substring_index(name, "_", 1)


def classify_rejections(events: DataFrame, rules=REJECTION_RULES) -> DataFrame:
    """Rejection reason of each invalid-transaction event (first rule wins)."""
    reason = _first_match(F.col("message"), rules, OTHER_REJECTION)
    return (
        events.filter(F.col("event") == INVALID_EVENT)
        .withColumn("metric_name", reason)
        .withColumn("metric_category", metric_category(F.col("metric_name")))
    )


def classify_metrics(events: DataFrame, rules=REJECTION_RULES) -> DataFrame:
    """Metric of every discard event: the reason for invalid ones, else the event."""
    reason = _first_match(F.col("message"), rules, OTHER_REJECTION)
    name = F.when(F.col("event") == INVALID_EVENT, reason).otherwise(F.col("event"))
    return events.withColumn("metric_name", name).withColumn(
        "metric_category", metric_category(F.col("metric_name"))
    )


def count_events_per_minute(metrics: DataFrame) -> DataFrame:
    """Events per minute label, metric and source file; quiet minutes have no row.

    ``HashAggregate`` combines counts inside each task before the shuffle, so a
    busy minute costs one shuffled row per task, not one per event.
    """
    counted = metrics.groupBy("timestamp", "metric_category", "metric_name", "source_file").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(*GETH_METRICS.fieldNames())


def summarize_metrics(geth_metrics: DataFrame) -> DataFrame:
    """Per-minute totals per metric, summed across files."""
    summed = geth_metrics.groupBy("timestamp", "metric_category", "metric_name").agg(
        F.sum("count").cast("bigint").alias("total_count")
    )
    return summed.select(*GETH_METRICS_SUMMARY.fieldNames())


def total_by_reason(summary: DataFrame, category: str = INVALIDATION_CATEGORY) -> DataFrame:
    """Total events per metric within one category (exact, case-sensitive match)."""
    return (
        summary.filter(F.col("metric_category") == F.lit(category))
        .groupBy("metric_name")
        .agg(F.sum("total_count").cast("bigint").alias("total"))
    )


def top_invalidation_reasons(summary: DataFrame, k: int | None = None) -> DataFrame:
    """Invalidation reasons ranked by total, descending, then by name."""
    ranked = total_by_reason(summary).orderBy(F.col("total").desc(), F.col("metric_name").asc())
    return ranked.limit(k) if k is not None else ranked


def dedup_metrics(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing rows unchanged plus new rows whose key is absent from them.

    The anti-join shuffles both sides on the key; an existing row always wins.
    """
    fresh = new.join(existing.select(*METRIC_KEY), METRIC_KEY, "left_anti")
    return existing.select(*GETH_METRICS.fieldNames()).unionByName(
        fresh.select(*GETH_METRICS.fieldNames())
    )
