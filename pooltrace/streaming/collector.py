"""Sessions of the memory collector: runs of polls without a gap over a minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pooltrace.operators.memstats import project_memstats_rpc
from pooltrace.streaming.common import start

DEFAULT_DELAY = "1 hour"
# A poll more than this long after the previous one starts a new session.
SESSION_GAP = "60 seconds"
COLLECTOR = "memstats"


def collector_sessions(polls: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Session start, end, distinct polls and successful polls.

    Identical repeated rows are dropped first; the dedup state is keyed by the
    full row including its event time, so the watermark evicts it.
    """
    distinct = polls.withWatermark("polled_at", delay).dropDuplicates(
        ["polled_at", "response_json"]
    )
    figures = project_memstats_rpc(distinct)
    ok = F.col("alloc").isNotNull() & F.col("sys").isNotNull() & F.col("num_gc").isNotNull()
    # Sessions follow one collector's timeline; the source carries a single
    # collector, so its polls share one key.
    keyed = figures.withColumn("collector", F.lit(COLLECTOR))
    sessions = keyed.groupBy("collector", F.session_window("timestamp", SESSION_GAP)).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(ok).alias("n_ok"),
    )
    return sessions.select("session_start", "session_end", "n_polls", "n_ok")


def stream_collector_sessions(
    polls: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None
) -> StreamingQuery:
    """Append each closed session once to a Parquet sink.

    Polls are merged into sessions within each task before they meet under
    the collector's key.
    """
    polls.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    writer = collector_sessions(polls, delay).writeStream.outputMode("append").format(
        "parquet"
    ).option("path", out)
    return start(writer, checkpoint, trigger)
