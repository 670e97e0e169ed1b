"""Memory-statistics logs -> records -> validated samples -> deduplicated series.

A memory log is a timestamp label followed by a (possibly multi-line) JSON
object, repeated.  Records are cut by label anywhere in the text.  The files
arrive as lines; instead of gathering a whole file into one task, each line is
split at labels and every fragment is assigned to its record with a two-level
running count: label counts per block of lines are summed across blocks
(a tiny table), then within each block.  Only the fragments of one record are
ever gathered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pooltrace.functions import (
    base_name,
    label_instant,
    strict_json_object,
    strip_white_space,
    utc_text,
    variant_field,
)
from pooltrace.schemas import MEMSTATS

# ``YYYY-MM-DDTHH:MM:SS`` then ``+`` or ``-`` and ``HH:MM``; no ``Z``, no fraction.
LABEL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"
LABEL_CHARS = 25

# Lines per block of the running label count.
BLOCK_LINES = 1 << 16

FIGURES = {"alloc_bytes": "Alloc", "sys_bytes": "Sys", "num_gc": "NumGC"}


def _fragments(lines: DataFrame) -> DataFrame:
    """Split each line before every label; flag the fragments that start with one."""
    pieces = lines.select(
        "file_path",
        "line_no",
        F.posexplode(F.split(F.col("line"), f"(?={LABEL})")).alias("piece_no", "piece"),
    )
    return pieces.withColumn("is_label", F.col("piece").rlike(f"^{LABEL}")).withColumn(
        "block", F.floor(F.col("line_no") / F.lit(BLOCK_LINES))
    )


def _record_positions(fragments: DataFrame) -> DataFrame:
    """Attach ``position``: the 0-based rank of the record each fragment belongs to.

    Fragments before a file's first label get -1 and are ignored later.
    """
    per_block = fragments.groupBy("file_path", "block").agg(
        F.count_if("is_label").alias("block_labels")
    )
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_block.select(
        "file_path",
        "block",
        F.coalesce(F.sum("block_labels").over(before), F.lit(0)).alias("labels_before"),
    )
    within = Window.partitionBy("file_path", "block").orderBy("line_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = fragments.withColumn(
        "labels_so_far", F.sum(F.col("is_label").cast("bigint")).over(within)
    )
    joined = counted.join(offsets, ["file_path", "block"])
    return joined.withColumn(
        "position", (F.col("labels_before") + F.col("labels_so_far") - 1).cast("int")
    )


def split_memstats_records(lines: DataFrame) -> DataFrame:
    """One row per label occurrence with the stripped text that follows it.

    ``lines`` holds ``file_path``, ``line_no`` and ``line`` of memory log files.
    The file text is its lines in order joined by line feeds; a record's body
    runs from after its label to the next label or the end of the file.
    """
    return records_with_start(lines).drop("start_line")


def records_with_start(lines: DataFrame) -> DataFrame:
    """Records as ``split_memstats_records`` plus ``start_line``, the label's line."""
    placed = _record_positions(_fragments(lines)).filter(F.col("position") >= 0)
    text = F.when(F.col("is_label"), F.substr("piece", F.lit(LABEL_CHARS + 1))).otherwise(
        F.col("piece")
    )
    label = F.when(F.col("is_label"), F.substring("piece", 1, LABEL_CHARS))
    grouped = placed.groupBy("file_path", "position").agg(
        F.max(label).alias("timestamp"),
        F.array_sort(F.collect_list(F.struct("line_no", "piece_no", text.alias("text")))).alias(
            "parts"
        ),
    )
    body = strip_white_space(F.array_join(F.transform("parts", lambda p: p["text"]), "\n"))
    return grouped.select(
        "file_path",
        base_name(F.col("file_path")).alias("source_file"),
        "position",
        "timestamp",
        body.alias("body"),
        F.col("parts")[0]["line_no"].alias("start_line"),
    )


def extract_memstats(records: DataFrame) -> DataFrame:
    """Valid records with their figures as integers.

    A body is valid when it is exactly one JSON object whose ``Alloc``, ``Sys``
    and ``NumGC`` are present, non-null and convertible to integers (numbers
    truncated toward zero, booleans as 1/0, decimal-integer strings).
    Anything else makes the record invalid; it never fails the job.
    """
    body = strict_json_object(F.col("body"))
    with_body = records.withColumn("parsed", body)
    figures = [
        variant_field(F.col("parsed"), f"$.{member}", "bigint").alias(name)
        for name, member in FIGURES.items()
    ]
    extracted = with_body.select(
        "file_path", "source_file", "position", "timestamp", *figures
    )
    return extracted.dropna(subset=list(FIGURES))


def dedup_memstats(samples: DataFrame) -> DataFrame:
    """First valid sample per label text: by base name, then full path, then position.

    ``min_by`` is a partial aggregate, so even a label repeated across many
    rotated copies shuffles one row per task.
    """
    order = F.struct("source_file", "file_path", "position")
    winner = F.struct("alloc_bytes", "sys_bytes", "num_gc", "source_file")
    best = samples.groupBy("timestamp").agg(F.min_by(winner, order).alias("w"))
    return best.select(
        "timestamp",
        F.col("w.alloc_bytes").alias("alloc_bytes"),
        F.col("w.sys_bytes").alias("sys_bytes"),
        F.col("w.num_gc").alias("num_gc"),
        F.col("w.source_file").alias("source_file"),
    )


def project_memstats_rpc(polls: DataFrame) -> DataFrame:
    """The four memory figures of each captured response, NULL when absent."""
    response = strict_json_object(F.col("response_json"))
    result = variant_field(response, "$.result")
    members = {"alloc": "Alloc", "heap_alloc": "HeapAlloc", "sys": "Sys", "num_gc": "NumGC"}
    return polls.select(
        F.col("polled_at").alias("timestamp"),
        *[
            _integer_member(result, member).alias(name)
            for name, member in members.items()
        ],
    )


def _integer_member(obj, member: str):
    """An object member that is a JSON integer; NULL for any other type."""
    value = variant_field(obj, f"$.{member}")
    kind = F.schema_of_variant(value)
    is_integer = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(is_integer, variant_field(value, "$", "bigint"))


def memstats_from_polls(rpc: DataFrame) -> DataFrame:
    """Memstats rows from projected responses, one per UTC second label.

    The earliest poll of a second wins, then the smallest figures.
    """
    valid = rpc.dropna(subset=["alloc", "sys", "num_gc"])
    label = utc_text(F.col("timestamp"))
    order = F.struct("timestamp", "alloc", "sys", "num_gc")
    best = (
        valid.withColumn("label", label)
        .groupBy("label")
        .agg(F.min(order).alias("w"))
    )
    return best.select(
        F.col("label").alias("timestamp"),
        F.col("w.alloc").alias("alloc_bytes"),
        F.col("w.sys").alias("sys_bytes"),
        F.col("w.num_gc").alias("num_gc"),
        F.lit("memstats_polls").alias("source_file"),
    ).select(*MEMSTATS.fieldNames())


def sample_instants(memstats: DataFrame) -> DataFrame:
    """Add ``sample_instant``: the label read with its own offset."""
    return memstats.withColumn("sample_instant", label_instant(F.col("timestamp")))
