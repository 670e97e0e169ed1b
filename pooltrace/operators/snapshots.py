"""Checks and changes of pool snapshots: counts that disagree, gaps, and what came and went.

A snapshot is what one node held at one instant.  Every report starts from a
grouping on snapshot and hash or sender, so repeated rows are combined before
the shuffle and no key is larger than one pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pooltrace.functions import node_of_path


def snapshot_reconciliation(summaries: DataFrame, txs: DataFrame) -> DataFrame:
    """Reported pool counts of each file and instant beside the transactions stored for it.

    Snapshots with only summaries or only transactions are listed too, and
    rows without an instant are one group per file.  ``n_pending`` and
    ``n_queued`` count distinct hashes.
    """
    key = ["original_source_file", "snapshot_timestamp"]
    reported = summaries.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_summaries"),
        F.max("pending_count").alias("reported_pending"),
        F.max("queued_count").alias("reported_queued"),
    )
    by_hash = txs.groupBy(*key, "tx_hash", "pool_status").agg(F.count(F.lit(1)).alias("n"))

    def hashes(status: str):
        return F.count_if((F.col("pool_status") == status) & F.col("tx_hash").isNotNull())

    stored = by_hash.groupBy(key).agg(
        F.sum("n").alias("n_rows"), hashes("pending").alias("n_pending"), hashes("queued").alias("n_queued")
    )
    both = reported.unionByName(stored, allowMissingColumns=True).groupBy(key)
    counted = both.agg(
        F.coalesce(F.max("n_summaries"), F.lit(0)).alias("n_summaries"),
        F.max("reported_pending").alias("reported_pending"),
        F.max("reported_queued").alias("reported_queued"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_rows", "n_pending", "n_queued")],
    )
    return counted.select(
        "*",
        (F.col("reported_pending") - F.col("n_pending")).alias("diff_pending"),
        (F.col("reported_queued") - F.col("n_queued")).alias("diff_queued"),
    )


def nonce_gaps(txs: DataFrame) -> DataFrame:
    """Runs of missing nonces of each sender in a snapshot, and how many nonces wait behind them."""
    sender = ["node", "snapshot_timestamp", "from_address"]
    present = (
        txs.select(
            node_of_path(F.col("original_source_file")).alias("node"),
            "snapshot_timestamp",
            F.lower("from_address").alias("from_address"),
            "nonce",
        )
        .dropna(subset=["snapshot_timestamp", "from_address", "nonce"])
        .distinct()
    )
    rising = Window.partitionBy(sender).orderBy("nonce")
    falling = Window.partitionBy(sender).orderBy(F.desc("nonce"))
    placed = present.select(
        *sender, "nonce", F.lag("nonce").over(rising).alias("before"), F.row_number().over(falling).alias("n_behind")
    )
    return placed.filter(F.col("nonce") - F.col("before") > 1).select(
        *sender,
        (F.col("before") + 1).alias("first_missing"),
        (F.col("nonce") - 1).alias("last_missing"),
        F.col("n_behind").cast("bigint").alias("n_behind"),
    )


def pool_churn(txs: DataFrame) -> DataFrame:
    """What entered, left, was replaced or promoted since each node's previous snapshot.

    A hash whose last snapshot is not the one before has entered, and one
    whose next snapshot is not the one after has left.  Both follow from its
    own row of snapshots, so whole pools are never compared.
    """
    rows = txs.filter(F.col("tx_hash").isNotNull() & F.col("snapshot_timestamp").isNotNull()).select(
        node_of_path(F.col("original_source_file")).alias("node"),
        "snapshot_timestamp",
        "tx_hash",
        (F.col("pool_status") == "pending").alias("pending"),
        F.struct(F.lower("from_address").alias("sender"), "nonce").alias("slot"),
    )
    # NULL is a node like any other; joins need a value for it.
    rows = rows.withColumn("node", F.coalesce("node", F.lit("")))
    held = rows.groupBy("node", "snapshot_timestamp", "tx_hash").agg(
        F.coalesce(F.max("pending"), F.lit(False)).alias("pending"), F.collect_set("slot").alias("slots")
    )
    in_time = Window.partitionBy("node").orderBy("snapshot_timestamp")
    snapshots = (
        held.groupBy("node", "snapshot_timestamp")
        .agg(F.count(F.lit(1)).alias("n_txs"))
        .select(
            "*",
            F.row_number().over(in_time).alias("place"),
            F.lag("snapshot_timestamp").over(in_time).alias("previous_timestamp"),
        )
    )
    placed = held.join(snapshots.select("node", "snapshot_timestamp", "place"), ["node", "snapshot_timestamp"])
    life = Window.partitionBy("node", "tx_hash").orderBy("place")
    lived = placed.select(
        "node",
        "place",
        "tx_hash",
        "slots",
        (F.lag("place").over(life) == F.col("place") - 1).alias("stayed"),
        (F.col("pending") & ~F.lag("pending").over(life)).alias("now_pending"),
        (F.lead("place").over(life) == F.col("place") + 1).alias("stays"),
    )
    stayed = F.coalesce("stayed", F.lit(False))
    came = lived.groupBy("node", "place").agg(
        F.count_if(~stayed).alias("n_entered"), F.count_if(stayed & F.col("now_pending")).alias("n_promoted")
    )
    gone = lived.filter(~F.coalesce("stays", F.lit(False))).select(
        "node", (F.col("place") + 1).alias("place"), "tx_hash", F.explode("slots").alias("slot")
    )
    taken = lived.select("node", "place", F.explode("slots").alias("slot")).select("node", "place", "slot.*")
    taken = taken.dropna().distinct().withColumn("taken", F.lit(True))
    left = (
        gone.select("node", "place", "tx_hash", "slot.*")
        .join(taken, ["node", "place", "sender", "nonce"], "left")
        .groupBy("node", "place", "tx_hash")
        .agg(F.max("taken").isNotNull().alias("replaced"), F.collect_set("sender").alias("senders"))
    )
    # A hash counts for each of its senders, but only once in the totals.
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    by_sender = (
        left.select("node", "place", "replaced", F.posexplode_outer("senders").alias("pos", "sender"))
        .groupBy("node", "place", "sender")
        .agg(
            F.count_if(first).alias("n_left"),
            F.count_if(first & F.col("replaced")).alias("n_replaced"),
            F.count_if(~F.col("replaced") & F.col("sender").isNotNull()).alias("alone"),
        )
    )
    went = by_sender.groupBy("node", "place").agg(
        F.sum("n_left").alias("n_left"),
        F.sum("n_replaced").alias("n_replaced"),
        F.max("alone").alias("max_left_one_sender"),
    )
    joined = snapshots.join(came, ["node", "place"]).join(went, ["node", "place"], "left")
    counts = ("n_entered", "n_left", "n_replaced", "n_promoted", "max_left_one_sender")
    return joined.select(
        F.nullif("node", F.lit("")).alias("node"),
        "snapshot_timestamp",
        "previous_timestamp",
        "n_txs",
        *[F.when(F.col("place") > 1, F.coalesce(c, F.lit(0))).alias(c) for c in counts],
    )
