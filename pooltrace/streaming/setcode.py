"""Per-minute pool and set-code observation counts as shredded rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pooltrace.operators.transactions import type_transactions
from pooltrace.schemas import SHREDDED_TX
from pooltrace.streaming.common import start

DEFAULT_DELAY = "1 hour"


def set_code_per_minute(shredded: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """One-minute tumbling windows of observations and type-4 observations."""
    typed = type_transactions(shredded.select(*SHREDDED_TX.fieldNames())).filter(
        F.col("snapshot_timestamp").isNotNull()
    )
    counted = (
        typed.withWatermark("snapshot_timestamp", delay)
        .groupBy(F.window("snapshot_timestamp", "1 minute"))
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.count_if(F.col("is_eip7702") == F.lit(True)).alias("n_type4"),
        )
    )
    return counted.select(F.col("window.start").alias("window_start"), "n_observations", "n_type4")


def stream_set_code_per_minute(
    shredded: DataFrame, out: str, checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None
) -> StreamingQuery:
    """Append each closed minute once to a Parquet sink."""
    writer = set_code_per_minute(shredded, delay).writeStream.outputMode("append").format(
        "parquet"
    ).option("path", out)
    return start(writer, checkpoint, trigger)
