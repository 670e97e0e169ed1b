"""Readers of the landed Parquet tables a node's raw output is stored in.

``root`` is the folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pooltrace.session import prepare

RAW_TABLES = (
    "dump_lines",
    "shredded_txs",
    "shredded_summaries",
    "node_log_lines",
    "txpool_polls",
    "memstats_polls",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes its columns and pushes filters into the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))
