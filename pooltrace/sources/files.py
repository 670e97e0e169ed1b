"""Readers of raw files: dumps, node logs and shredded JSON lines.

Spark decompresses ``.gz`` by extension.  Paths may be files, globs or
folders, which are read with all folders below them.  A text scan has no line numbers, so ``line_no`` is NULL unless the
file is read whole (memory logs), where lines are numbered from the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrace.functions import drop_replacement_chars
from pooltrace.schemas import SHREDDED_SUMMARY, SHREDDED_TX
from pooltrace.session import prepare


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _file_path():
    """Path of the file as it is on disk; Spark gives it as a URL, in which ``+`` is no space."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")


def _decoded(c):
    """Text with undecodable bytes dropped (they become U+FFFD, then go)."""
    return drop_replacement_chars(F.make_valid_utf8(c))


def read_text_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """Lines of plain or gzip text files as ``file_path, line_no, line``."""
    prepare(spark)
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(_paths(paths))
    return df.select(
        _file_path(),
        F.lit(None).cast("bigint").alias("line_no"),
        _decoded(F.col("value")).alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """Lines of whole-read files with their 1-based line numbers.

    Used for memory logs, whose records span lines; each file is one task.
    """
    prepare(spark)
    reader = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(_paths(paths))
    text = _decoded(F.col("value"))
    body = F.regexp_replace(text, r"\n\z", "")
    lines = df.select(
        _file_path(),
        F.posexplode(F.split(body, "\n")).alias("idx", "line"),
    )
    return lines.select("file_path", (F.col("idx") + 1).cast("bigint").alias("line_no"), "line")


def read_dump_files(spark: SparkSession, paths) -> DataFrame:
    """Raw pool dump files (plain or gzip) as lines."""
    return read_text_lines(spark, paths)


def read_log_folder(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Lines of the files in one log folder whose name starts with ``prefix``."""
    if prefix.startswith("memstats"):
        return read_numbered_lines(spark, folder, glob=f"{prefix}*")
    return read_text_lines(spark, folder, glob=f"{prefix}*")


def read_shredded_transactions(spark: SparkSession, paths) -> DataFrame:
    """Shredded transaction JSON lines with the fixed 24-field schema."""
    prepare(spark)
    return spark.read.schema(SHREDDED_TX).option("mode", "PERMISSIVE").json(_paths(paths)).select(
        *SHREDDED_TX.fieldNames()
    )


def read_shredded_snapshots(spark: SparkSession, paths) -> DataFrame:
    """Shredded summary JSON lines with the fixed four-field schema."""
    prepare(spark)
    return spark.read.schema(SHREDDED_SUMMARY).json(_paths(paths)).select(
        *SHREDDED_SUMMARY.fieldNames()
    )
