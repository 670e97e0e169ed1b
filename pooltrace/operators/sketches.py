"""Distinct counts of any range of days from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrace.schemas import DATE_PARTITION
from pooltrace.sinks.writers import read_table, write_partitioned

# 2^14 registers: at most 16 KiB a sketch, with a standard error below 1 %.
LOG_REGISTERS = 14

_SCHEMA = f"txs binary, senders binary, {DATE_PARTITION} date"


def store_daily_sketches(txs: DataFrame, path: str) -> int:
    """Store one sketch of hashes and one of senders for each day; return the number of days.

    A day that is loaded again replaces its own sketches and no others, so
    ``txs`` has to hold all rows of the days that it has.
    """
    daily = (
        txs.filter(F.col(DATE_PARTITION).isNotNull())
        .groupBy(DATE_PARTITION)
        .agg(
            F.hll_sketch_agg("tx_hash", LOG_REGISTERS).alias("txs"),
            F.hll_sketch_agg(F.lower("from_address"), LOG_REGISTERS).alias("senders"),
        )
    )
    return write_partitioned(daily, path)


def distincts_of_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct transactions and senders from each stored day to each later one.

    A range's sketch is that of the range one day shorter, merged with the last
    day's, so every pair of days costs one merge.  The transactions are not read.
    """
    days = read_table(spark, path, spark.createDataFrame([], _SCHEMA).schema)
    # One row for each day: the days up to it are where its ranges can start.
    starts = F.collect_list(DATE_PARTITION).over(Window.orderBy(DATE_PARTITION))
    ranges = days.withColumn("starts", starts).select(
        F.explode("starts").alias("first_date"), F.col(DATE_PARTITION).alias("last_date"), "txs", "senders"
    )
    so_far = Window.partitionBy("first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select(
        "first_date",
        "last_date",
        *[
            F.hll_sketch_estimate(F.expr(f"hll_union_agg({name})").over(so_far)).cast("double").alias(f"approx_{name}")
            for name in ("txs", "senders")
        ],
    )
