"""Pool snapshots stored as intervals of presence.

Consecutive snapshots share most of their transactions, so instead of a row for
each transaction in each snapshot, three small tables are kept:

* ``snapshots``: the instants of every node's snapshots, numbered in time;
* ``transactions``: the fields of each transaction, once;
* ``stays``: from which to which snapshot a transaction was in a pool group.

The rows they were made from can be built again from these tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrace.functions import node_of_path, utc_date

# What changes from snapshot to snapshot; all other columns are fields of the transaction.
PRESENCE = ("snapshot_timestamp", "snapshot_date", "pool_status")


def _runs(rows: DataFrame, key: list[str]) -> DataFrame:
    """``first, last`` of each longest run of consecutive places of a key."""
    in_order = Window.partitionBy(key).orderBy("place")
    numbered = rows.select(*key, "place").distinct().withColumn("run", F.col("place") - F.row_number().over(in_order))
    return numbered.groupBy(*key, "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).drop("run")


def write_intervals(txs: DataFrame, path: str) -> None:
    """Store typed transactions as intervals below ``path``.

    Rows without a hash or an instant are left out, and repeated rows are
    stored once.
    """
    fields = [c for c in txs.columns if c not in PRESENCE]
    node = F.coalesce(node_of_path(F.col("original_source_file")), F.lit("")).alias("node")
    rows = txs.filter(F.col("tx_hash").isNotNull() & F.col("snapshot_timestamp").isNotNull()).select(
        node, "snapshot_timestamp", "pool_status", F.xxhash64(*fields).alias("fields_hash"), *fields
    )
    instants = rows.select("node", "snapshot_timestamp").distinct()
    place = F.row_number().over(Window.partitionBy("node").orderBy("snapshot_timestamp"))
    instants.withColumn("place", place).write.parquet(f"{path}/snapshots")
    snapshots = txs.sparkSession.read.parquet(f"{path}/snapshots")

    one = rows.groupBy("tx_hash", "fields_hash").agg(*[F.first(c).alias(c) for c in fields if c != "tx_hash"])
    one.write.parquet(f"{path}/transactions")
    placed = rows.select("node", "snapshot_timestamp", "pool_status", "tx_hash", "fields_hash").join(
        snapshots, ["node", "snapshot_timestamp"]
    )
    _runs(placed, ["node", "tx_hash", "fields_hash", "pool_status"]).write.parquet(f"{path}/stays")


def read_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Every longest run of a node's snapshots that hold a transaction in one pool group.

    Columns: ``node, tx_hash, pool_status, first_snapshot, last_snapshot,
    n_snapshots``.  A transaction whose fields changed on the way is in one run.
    """
    key = ["node", "tx_hash", "pool_status"]
    in_order = Window.partitionBy(key).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    stays = spark.read.parquet(f"{path}/stays").withColumn("begins", begins)
    runs = (
        stays.withColumn("run", F.sum("begins").over(in_order))
        .groupBy(*key, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def instants(place: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/snapshots").select("node", F.col("place").alias(place), F.col("snapshot_timestamp").alias(name))

    dated = runs.join(instants("first", "first_snapshot"), ["node", "first"]).join(instants("last", "last_snapshot"), ["node", "last"])
    return dated.select(
        _node(), "tx_hash", "pool_status", "first_snapshot", "last_snapshot", (F.col("last") - F.col("first") + 1).cast("bigint").alias("n_snapshots")
    )


def _node() -> Column:
    return F.nullif("node", F.lit("")).alias("node")


def rebuilt_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The rows that were stored, each once: fields of the transaction, instant, date and pool group."""
    stays, snapshots, transactions = (spark.read.parquet(f"{path}/{name}") for name in ("stays", "snapshots", "transactions"))
    held = stays.withColumn("place", F.explode(F.sequence("first", "last"))).join(snapshots, ["node", "place"])
    rows = held.join(transactions, ["tx_hash", "fields_hash"]).withColumn("snapshot_date", utc_date(F.col("snapshot_timestamp")))
    return rows.select(*[c for c in transactions.columns if c != "fields_hash"], *PRESENCE)
