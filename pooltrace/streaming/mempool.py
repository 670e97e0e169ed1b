"""Keep the mempool tables current as dump lines arrive.

Each envelope is one line, so no state spans lines: every micro-batch is
processed with the batch operators inside ``foreachBatch``.  Every table is
written below ``batch_id=<id>/snapshot_date=<date>``; a retried batch
overwrites exactly its own folder, so restarts neither lose nor repeat rows,
and no batch ever overwrites a whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pooltrace.functions import decode_hex_int, iso_instant, utc_date
from pooltrace.operators import envelopes as env
from pooltrace.operators import transactions as txn
from pooltrace.plans.mempool import SUMMARY_KIND, TRANSACTION_KIND, shred_records, stage_records
from pooltrace.schemas import SHREDDED_SUMMARY, SHREDDED_TX, SNAPSHOTS, TRANSACTIONS
from pooltrace.sinks.writers import read_table
from pooltrace.streaming.common import start

STAGED = StructType([*SHREDDED_TX, *SHREDDED_SUMMARY]).add("line_id", "long").add("kind", "string")


def process_batch(lines: DataFrame, batch_id: int, out_root: str) -> None:
    """Write one micro-batch of dump lines into the three tables.

    Pools are unnested once, into a staging folder that every batch overwrites.
    Lines are dealt to all cores first, as a batch may be a single file.
    Set-code transactions are counted by line, as repeated lines are snapshots
    of their own.
    """
    root, spark = out_root.rstrip("/"), lines.sparkSession
    dealt = lines.repartition(spark.sparkContext.defaultParallelism)
    envelopes = env.parsed_envelopes(env.read_dump_lines(dealt)).withColumn("line_id", F.monotonically_increasing_id())
    stage_records(shred_records(envelopes, ["line_id"]), f"{root}/_shredded", ["line_id"])
    staged = read_table(spark, f"{root}/_shredded", STAGED, partition_col="kind")
    txs = staged.filter(F.col("kind") == TRANSACTION_KIND)
    typed = txn.type_transactions(txs.select(*SHREDDED_TX.fieldNames()))
    set_code = txs.filter(decode_hex_int(F.col("type")) == 4).groupBy("line_id").agg(F.count(F.lit(1)).alias("type4_tx_count"))
    counted = staged.filter(F.col("kind") == SUMMARY_KIND).join(set_code, "line_id", "left")
    at = iso_instant(F.col("snapshot_timestamp"))
    summaries = counted.withColumns(
        {"snapshot_timestamp": at, "snapshot_date": utc_date(at), "type4_tx_count": F.coalesce("type4_tx_count", F.lit(0).cast("long"))}
    )
    outputs = {
        "transactions": typed.select(*TRANSACTIONS.fieldNames()),
        "snapshots": summaries.select(*SNAPSHOTS.fieldNames()),
        "authorizations": txn.explode_authorizations(typed),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{root}/{name}/batch_id={batch_id}")


def stream_mempool(
    lines: DataFrame, out_root: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Start the stream; ``lines`` has ``file_path``, ``line_no`` and ``line``."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, out_root)
    )
    return start(writer, checkpoint, trigger)
