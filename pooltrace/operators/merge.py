"""Upsert of daily transaction observations into one current row per hash.

The merge keeps, per hash, the observation that is greatest in a total order
(later instant, then ``pending`` over ``queued``, then the smaller source
file, then the remaining columns) and the earliest instant ever seen.  Both
are associative, commutative and idempotent, so loads may be applied in any
order, and applying one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_COLUMNS = [
    "tx_hash",
    "first_seen",
    "last_seen",
    "last_pool_status",
    "from_address",
    "nonce",
    "tx_type",
    "max_fee_per_gas",
]


def latest_candidates(txs: DataFrame) -> DataFrame:
    """Typed observations as rows of the current-state table (not yet merged)."""
    rows = txs.filter(F.col("tx_hash").isNotNull() & F.col("snapshot_timestamp").isNotNull())
    return rows.select(
        "tx_hash",
        F.col("snapshot_timestamp").alias("first_seen"),
        F.col("snapshot_timestamp").alias("last_seen"),
        F.col("pool_status").alias("last_pool_status"),
        "from_address",
        "nonce",
        "tx_type",
        "max_fee_per_gas",
        "original_source_file",
    )


def _rank_key():
    """Ascending key whose minimum is the winning observation."""
    status_rank = F.when(F.col("last_pool_status") == "pending", 0).otherwise(1)
    return F.struct(
        (-F.unix_micros("last_seen")).alias("k1"),
        status_rank.alias("k2"),
        F.col("original_source_file").alias("k3"),
        F.col("from_address").alias("k4"),
        F.col("nonce").alias("k5"),
        F.col("tx_type").alias("k6"),
        F.col("max_fee_per_gas").alias("k7"),
    )


def merge_latest(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Stored current rows upserted with one load of candidate rows.

    One shuffle on ``tx_hash``; ``min_by`` and ``min`` are partial aggregates,
    so repeated observations of one hash are combined before the shuffle.
    """
    both = stored.unionByName(load)
    winner = F.struct(
        "last_seen",
        "last_pool_status",
        "from_address",
        "nonce",
        "tx_type",
        "max_fee_per_gas",
        "original_source_file",
    )
    merged = both.groupBy("tx_hash").agg(
        F.min("first_seen").alias("first_seen"), F.min_by(winner, _rank_key()).alias("w")
    )
    return merged.select("tx_hash", "first_seen", "w.*")
