"""Pool dumps -> shredded rows -> transactions, snapshots and authorizations.

Each dump line is parsed exactly once.  One pass emits, per envelope, a
summary record followed by one record per transaction object; both kinds are
written together, partitioned by kind and date, and the typed tables are built
from that output.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pooltrace.functions import (
    date_from_file_name,
    decode_hex_int,
    is_json_object,
    iso_instant,
    utc_date,
    variant_field,
)
from pooltrace.operators import envelopes as env
from pooltrace.operators import transactions as txn
from pooltrace.schemas import (
    AUTHORIZATIONS,
    SHREDDED_SUMMARY,
    SHREDDED_TX,
    SNAPSHOTS,
    TRANSACTIONS,
)
from pooltrace.sinks.writers import clear_partitions, read_table, write_json_lines, write_partitioned

_MEMBERS = "map<string,variant>"
SUMMARY_KIND = "summaries"
TRANSACTION_KIND = "transactions"


def shred_records(envelopes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One summary record per envelope followed by its transaction records.

    Summary records have a NULL ``pool_status``.  Columns: ``file_path,
    line_no, timestamp, pending_count, queued_count, pool_status, tx`` and those
    named in ``carry``.
    Senders and transactions are unnested one level at a time, so no row holds
    a second copy of a whole pool.
    """
    kept = ["file_path", "line_no", "timestamp", "pending_count", "queued_count", *carry]
    groups = [
        F.struct(F.lit(g).alias("pool_status"), F.col("pool")[g].alias("group")) for g in env.POOL_GROUPS
    ]
    summary = F.struct(F.lit(None).cast("string").alias("pool_status"), F.lit(None).cast(_MEMBERS).alias("group"))
    senders = (
        env.with_pool(envelopes)
        .select(*kept, F.inline(F.array(summary, *groups)))
        .select(*kept, "pool_status", F.explode_outer("group").alias("sender_key", "sender"))
    )
    members = variant_field(F.col("sender"), "$", _MEMBERS)
    records = senders.select(*kept, "pool_status", F.explode_outer(members).alias("nonce_key", "tx"))
    is_record = F.col("pool_status").isNull() | is_json_object(F.col("tx"))
    return records.filter(is_record).drop("nonce_key")


def _set_code_objects(group: Column) -> Column:
    """Number of set-code transactions in one pool group."""

    def is_set_code(tx):
        kind = decode_hex_int(variant_field(tx, '$["type"]', "string"))
        return is_json_object(tx) & (kind == F.lit(4))

    def of_sender(total, sender):
        txs = F.coalesce(F.map_values(F.try_variant_get(sender, "$", _MEMBERS)), F.array())
        return total + F.size(F.filter(txs, is_set_code))

    return F.coalesce(F.aggregate(F.map_values(group), F.lit(0), of_sender), F.lit(0))


def line_snapshots(envelopes: DataFrame) -> DataFrame:
    """One snapshot row per envelope, counting the set-code objects of that line.

    The count is taken over the line's own transaction objects inside the
    row, so it needs no shuffle and repeated lines never add to each other.
    """
    ts = iso_instant(F.col("timestamp"))
    set_code = sum(_set_code_objects(F.col("pool")[g]) for g in env.POOL_GROUPS)
    return env.with_pool(envelopes).select(
        ts.alias("snapshot_timestamp"),
        "pending_count",
        "queued_count",
        set_code.cast("bigint").alias("type4_tx_count"),
        F.col("file_path").alias("original_source_file"),
        utc_date(ts).alias("snapshot_date"),
    )


def _kind() -> Column:
    return F.when(F.col("pool_status").isNull(), F.lit(SUMMARY_KIND)).otherwise(
        F.lit(TRANSACTION_KIND)
    )


def _summary_json() -> Column:
    return F.to_json(
        F.struct(
            F.col("timestamp").alias("snapshot_timestamp"),
            "pending_count",
            "queued_count",
            F.col("file_path").alias("original_source_file"),
        )
    )


def write_shredded(records: DataFrame, out_dir: str) -> DataFrame:
    """Write transactions and summaries as gzip JSON lines in one pass.

    Layout: ``out_dir/kind=transactions/snapshot_date=<file date>/`` and
    ``out_dir/kind=summaries/snapshot_date=<file date>/``; the date comes from
    the dump file's name (``unknown_date`` when it has none).  Returns one row
    per (kind, snapshot_date) with the lines written, read from the output.
    """
    value = F.when(F.col("pool_status").isNull(), _summary_json()).otherwise(
        env.shredded_json(records)
    )
    rows = records.select(
        _kind().alias("kind"),
        date_from_file_name(F.col("file_path")).alias("snapshot_date"),
        value.alias("value"),
    )
    write_json_lines(rows, out_dir, ["kind", "snapshot_date"])
    spark = records.sparkSession
    written = (
        spark.read.option("basePath", out_dir)
        .option("recursiveFileLookup", "false")
        .text(out_dir)
    )
    return (
        written.groupBy(F.col("kind").cast("string"), F.col("snapshot_date").cast("string"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("kind", "snapshot_date", "n_rows")
    )


def stage_records(records: DataFrame, out_dir: str, carry: Sequence[str] = ()) -> tuple[str, str, int]:
    """Write shredded rows as Parquet, both kinds in one pass, with the columns named in ``carry``.

    Returns the transaction and summary paths and the number of transaction
    records, counted during the write.
    """
    staged = records.select(
        _kind().alias("kind"),
        F.col("timestamp").alias("snapshot_timestamp"),
        "pending_count",
        "queued_count",
        F.col("file_path").alias("original_source_file"),
        *env.transaction_columns(),
        *carry,
    )
    obs = Observation("staged_records")
    staged = staged.observe(obs, F.count_if(F.col("kind") == TRANSACTION_KIND).alias("txs"))
    staged.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    n_txs = int(obs.get.get("txs", 0))
    return f"{out_dir}/kind={TRANSACTION_KIND}", f"{out_dir}/kind={SUMMARY_KIND}", n_txs


def shred_to_staging(dump_lines: DataFrame, out_dir: str) -> dict:
    """Parse dump lines once and stage their shredded rows; return paths and counts."""
    stripped = env.read_dump_lines(dump_lines)
    parse_stats = Observation("dump_parse")
    records = shred_records(env.parsed_envelopes(stripped, parse_stats))
    tx_path, summary_path, n_txs = stage_records(records, out_dir)
    stats = parse_stats.get
    return {
        "transactions_path": tx_path,
        "summaries_path": summary_path,
        "dump_transactions": n_txs,
        "dump_lines_skipped": int(stats.get("skipped", 0)),
        "envelopes": int(stats.get("envelopes", 0)),
    }


@dataclass
class MempoolTables:
    transactions: str
    snapshots: str
    authorizations: str


def table_paths(out_root: str) -> MempoolTables:
    root = out_root.rstrip("/")
    return MempoolTables(f"{root}/transactions", f"{root}/snapshots", f"{root}/authorizations")


def build_mempool_tables(
    shredded_txs: DataFrame,
    shredded_summaries: DataFrame,
    out_root: str,
    overwrite: str = "dynamic",
) -> dict[str, int]:
    """Write the three typed tables partitioned by ``snapshot_date``.

    Only the dates present in the input are replaced, in all three tables: one
    that has no rows for such a date loses the rows of earlier runs.  An empty
    table is not written.  Returns the number of rows written per table,
    counted during the writes.  Each table re-reads only the shredded columns
    it needs.
    """
    paths = table_paths(out_root)
    typed = txn.type_transactions(shredded_txs.select(*SHREDDED_TX.fieldNames()))
    summaries = shredded_summaries.select(*SHREDDED_SUMMARY.fieldNames())
    tables = {
        "transactions": (typed.select(*TRANSACTIONS.fieldNames()), TRANSACTIONS),
        "snapshots": (txn.build_snapshots(summaries, typed), SNAPSHOTS),
        "authorizations": (txn.explode_authorizations(typed), AUTHORIZATIONS),
    }
    counts, dates = {}, {}
    for name, (table, _) in tables.items():
        # One entry for each day of input; a null date is a string too, as sets leave nulls out.
        day = F.coalesce(F.col("snapshot_date").cast("string"), F.lit(""))
        metrics = {"dates": F.collect_set(day)}
        if name == "transactions":
            metrics["type4"] = F.count_if(F.col("is_eip7702") == F.lit(True))
        stats = write_partitioned(table, getattr(paths, name), overwrite=overwrite, observed_metrics=metrics)
        counts[name], dates[name] = stats["n_rows"], {date.fromisoformat(d) if d else None for d in stats.get("dates", [])}
        if name == "transactions":
            counts["type4_transactions"] = stats.get("type4", 0)
    if overwrite == "dynamic":
        given = set().union(*dates.values())
        for name, (_, schema) in tables.items():
            if given - dates[name]:
                clear_partitions(shredded_txs.sparkSession, getattr(paths, name), given - dates[name], schema)
    return counts


def read_mempool_table(spark: SparkSession, out_root: str, name: str, partition_column=True):
    schema = {"transactions": TRANSACTIONS, "snapshots": SNAPSHOTS, "authorizations": AUTHORIZATIONS}[
        name
    ]
    return read_table(spark, getattr(table_paths(out_root), name), schema, partition_column)


def raw_dumps_to_mempool_tables(
    dump_lines: DataFrame, out_root: str, overwrite: str = "dynamic"
) -> dict[str, int]:
    """Raw dump lines -> the three typed tables, parsing each line once.

    Shredded rows are staged as Parquet below ``out_root`` and the tables are
    built from them.  The partition date is the UTC date of each snapshot.
    Returns rows written per table plus the skipped (non-blank, malformed)
    line count.
    """
    spark = dump_lines.sparkSession
    staged = shred_to_staging(dump_lines, f"{out_root.rstrip('/')}/_shredded")
    counts = build_mempool_tables(
        spark.read.parquet(staged["transactions_path"]),
        spark.read.parquet(staged["summaries_path"]),
        out_root,
        overwrite,
    )
    for key in ("dump_transactions", "dump_lines_skipped", "envelopes"):
        counts[key] = staged[key]
    return counts
