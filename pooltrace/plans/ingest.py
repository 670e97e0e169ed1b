"""A node's folders of raw files -> every output table, in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrace.functions import base_name
from pooltrace.plans.mempool import raw_dumps_to_mempool_tables, table_paths
from pooltrace.plans.memstats import build_memstats
from pooltrace.plans.traces import build_trace_metrics
from pooltrace.sources.files import read_dump_files, read_log_folder
from pooltrace.sources.logs import MEMORY_PREFIX, TRACE_PREFIX


def ingest_folders(spark: SparkSession, dumps: str, logs: str, out_root: str) -> dict[str, int]:
    """Load plain and gzip files below two folders into the tables below ``out_root``.

    Dates of the pool tables that are in the input are replaced, as are the
    metrics and memory tables as a whole.  Returns the rows written per table
    and the dump lines skipped.
    """
    counts = raw_dumps_to_mempool_tables(read_dump_files(spark, dumps), out_root)
    counts |= build_trace_metrics(read_log_folder(spark, logs, TRACE_PREFIX), out_root)
    return counts | build_memstats(read_log_folder(spark, logs, MEMORY_PREFIX), out_root)


def rows_by_file(spark: SparkSession, out_root: str) -> DataFrame:
    """``table_name, source_file, n_rows`` of the ingested tables, by base name."""
    pools = table_paths(out_root)
    tables = {
        "transactions": (pools.transactions, "original_source_file"),
        "snapshots": (pools.snapshots, "original_source_file"),
        "geth_metrics": (f"{out_root}/geth_metrics", "source_file"),
        "memstats": (f"{out_root}/memstats", "source_file"),
    }
    counted = [
        spark.read.parquet(path)
        .groupBy(F.lit(name).alias("table_name"), base_name(F.col(column)).alias("source_file"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for name, (path, column) in tables.items()
    ]
    return reduce(DataFrame.unionByName, counted)
