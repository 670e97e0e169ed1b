"""Memory log lines -> deduplicated memory-statistics series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pooltrace.operators import memstats as ms
from pooltrace.sinks.writers import write_clustered
from pooltrace.sources.logs import MEMORY_PREFIX, read_log_lines


def memstats_lines(node_log_lines: DataFrame) -> DataFrame:
    """Clean lines of the memory log files."""
    return read_log_lines(node_log_lines, MEMORY_PREFIX).drop("source_file")


def valid_samples(node_log_lines: DataFrame) -> DataFrame:
    """Every valid memory record, repeated ones included."""
    return ms.extract_memstats(ms.split_memstats_records(memstats_lines(node_log_lines)))


def memstats_table(node_log_lines: DataFrame) -> DataFrame:
    """One row per distinct label text, first valid record winning."""
    return ms.dedup_memstats(valid_samples(node_log_lines))


def build_memstats(node_log_lines: DataFrame, out_root: str) -> dict[str, int]:
    """Replace the ``memstats`` table, sorted by label for cheap lookups.

    Returns the rows written and the valid records seen, both counted while
    the table is written.
    """
    path = f"{out_root.rstrip('/')}/memstats"
    seen = Observation("memstats_valid_records")
    samples = valid_samples(node_log_lines).observe(seen, F.count(F.lit(1)).alias("n"))
    n = write_clustered(ms.dedup_memstats(samples), path, ["timestamp"])
    node_log_lines.sparkSession.read.parquet(path).createOrReplaceTempView("memstats")
    return {"memstats": n, "memstats_valid_records": int(seen.get.get("n", 0))}
