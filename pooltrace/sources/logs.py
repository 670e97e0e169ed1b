"""Selection and clean-up of node log lines.

A node's log folder holds trace files (``geth*``), memory files
(``memstats*``) and unrelated output.  Files are chosen by base-name prefix,
case-sensitively and with any extension; a compressed copy of a file is a file
of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import base_name, drop_replacement_chars

TRACE_PREFIX = "geth"
MEMORY_PREFIX = "memstats"
FLOWS = {TRACE_PREFIX: "trace", MEMORY_PREFIX: "memory"}


def with_source_file(lines: DataFrame) -> DataFrame:
    """Add ``source_file``: the base name of ``file_path``, exactly as written."""
    return lines.withColumn("source_file", base_name(F.col("file_path")))


def select_log_files(lines: DataFrame) -> DataFrame:
    """Lines of trace and memory files, tagged with their flow and base name."""
    tagged = with_source_file(lines)
    flow = None
    for prefix, name in FLOWS.items():
        test = F.startswith(F.col("source_file"), F.lit(prefix))
        flow = F.when(test, F.lit(name)) if flow is None else flow.when(test, F.lit(name))
    return tagged.withColumn("flow", flow).filter(F.col("flow").isNotNull()).select(
        "flow", "file_path", "source_file", "line_no", "line"
    )


def read_log_lines(lines: DataFrame, prefix: str = TRACE_PREFIX) -> DataFrame:
    """Lines of one flow's files with replacement characters removed."""
    tagged = with_source_file(lines).filter(F.startswith(F.col("source_file"), F.lit(prefix)))
    return tagged.select(
        "file_path",
        "source_file",
        "line_no",
        drop_replacement_chars(F.col("line")).alias("line"),
    )


def read_whole_logs(lines: DataFrame, prefix: str = MEMORY_PREFIX) -> DataFrame:
    """Each file of one flow as one text value, every line followed by a line feed.

    This gathers a whole file into one row, which is what a whole-file view
    means; the memory flow itself does not need it and works line by line.
    """
    clean = read_log_lines(lines, prefix)
    grouped = clean.groupBy("file_path", "source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
    )
    text = F.concat(F.array_join(F.transform("parts", lambda p: p["line"]), "\n"), F.lit("\n"))
    return grouped.select("file_path", "source_file", "n_lines", text.alias("text"))


def source_file_names(lines: DataFrame) -> DataFrame:
    """One row per file: its base name and number of lines."""
    return with_source_file(lines).groupBy("file_path", "source_file").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
