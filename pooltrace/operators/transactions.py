"""Typed mempool tables: transactions, snapshots and authorizations.

Decoding is done with native column expressions, so typing a shredded row is a
single projection fused into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrace.functions import decode_hex_int, decode_hex_long, iso_instant, utc_date
from pooltrace.schemas import AUTHORIZATIONS, SNAPSHOTS, TRANSACTIONS

SET_CODE_TYPE = 4

# Published transaction columns; calldata itself is not kept, only its size.
TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()


def calldata_size(input_hex):
    """Bytes of calldata: (characters - 2) div 2, at least 0; 0 for NULL."""
    size = F.greatest(F.char_length(input_hex) - 2, F.lit(0)) / 2
    return F.coalesce(F.floor(size).cast("int"), F.lit(0))


def type_transactions(shredded: DataFrame) -> DataFrame:
    """Rename and decode shredded fields; derive flag, tuple count and calldata size.

    One output row per input row, repeated rows kept.
    """
    ts = iso_instant(F.col("_snapshot_timestamp"))
    tx_type = decode_hex_int(F.col("type"))
    is_set_code = tx_type == F.lit(SET_CODE_TYPE)
    auth = F.col("authorizationList")
    auth_count = F.when(is_set_code & auth.isNotNull(), F.size(auth)).otherwise(F.lit(0))
    return shredded.select(
        F.col("hash").alias("tx_hash"),
        ts.alias("snapshot_timestamp"),
        F.col("type").alias("tx_type_hex"),
        tx_type.alias("tx_type"),
        F.col("from").alias("from_address"),
        F.col("to").alias("to_address"),
        decode_hex_long(F.col("gas")).alias("gas_limit"),
        decode_hex_long(F.col("gasPrice")).alias("gas_price"),
        decode_hex_long(F.col("maxFeePerGas")).alias("max_fee_per_gas"),
        decode_hex_long(F.col("maxPriorityFeePerGas")).alias("max_priority_fee_per_gas"),
        F.col("value").alias("value_hex"),
        decode_hex_long(F.col("nonce")).alias("nonce"),
        calldata_size(F.col("input")).alias("input_data_size_bytes"),
        is_set_code.alias("is_eip7702"),
        auth.alias("raw_authorization_list"),
        auth_count.cast("int").alias("authorization_count"),
        utc_date(ts).alias("snapshot_date"),
        F.col("_original_source_file").alias("original_source_file"),
        F.col("_pool_status").alias("pool_status"),
    )


def type_snapshots(summaries: DataFrame) -> DataFrame:
    """Summary timestamps read as instants, with their UTC date."""
    ts = iso_instant(F.col("snapshot_timestamp"))
    return summaries.select(
        ts.alias("snapshot_timestamp"),
        "pending_count",
        "queued_count",
        "original_source_file",
        utc_date(ts).alias("snapshot_date"),
    )


def filter_set_code(txs: DataFrame, with_authorizations: bool = False) -> DataFrame:
    """Type-4 rows (a NULL flag is dropped), optionally only those with tuples."""
    keep = F.col("is_eip7702") == F.lit(True)
    if with_authorizations:
        keep = keep & (F.col("authorization_count") > 0)
    return txs.filter(keep)


def count_set_code(txs: DataFrame) -> DataFrame:
    """Type-4 observations per snapshot instant, pending and queued together.

    Partial counts are combined map-side, so a snapshot holding many rows
    shuffles one row per task.
    """
    return (
        filter_set_code(txs)
        .groupBy("snapshot_timestamp")
        .agg(F.count(F.lit(1)).alias("type4_tx_count"))
    )


def enrich_snapshots(snapshots: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join per-instant type-4 counts onto every summary; a miss gives 0.

    ``counts`` has one row per instant, so repeated summaries each get the full
    count and the join never multiplies rows.  A NULL instant never matches.
    """
    joined = snapshots.join(
        counts.filter(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp", "left"
    )
    return joined.select(
        "snapshot_timestamp",
        "pending_count",
        "queued_count",
        F.coalesce("type4_tx_count", F.lit(0)).cast("bigint").alias("type4_tx_count"),
        "original_source_file",
        "snapshot_date",
    )


def build_snapshots(summaries: DataFrame, txs: DataFrame) -> DataFrame:
    """The snapshots table from shredded summaries and typed transactions."""
    return enrich_snapshots(type_snapshots(summaries), count_set_code(txs)).select(
        *SNAPSHOTS.fieldNames()
    )


def explode_authorizations(txs: DataFrame) -> DataFrame:
    """One row per authorization tuple of each type-4 observation.

    ``auth_index`` is the 0-based list position; chain id and nonce are decoded,
    signature parts are dropped.  Rows of other types give nothing, even when
    they carry a list.
    """
    carrying = filter_set_code(txs, with_authorizations=True)
    exploded = carrying.select(
        "tx_hash",
        "snapshot_timestamp",
        "snapshot_date",
        F.posexplode("raw_authorization_list").alias("auth_index", "auth"),
    )
    return exploded.select(
        "tx_hash",
        "snapshot_timestamp",
        "snapshot_date",
        F.col("auth_index").cast("int").alias("auth_index"),
        decode_hex_long(F.col("auth.chainId")).alias("auth_chain_id"),
        F.col("auth.address").alias("auth_address_delegating_to"),
        decode_hex_long(F.col("auth.nonce")).alias("auth_nonce"),
    ).select(*AUTHORIZATIONS.fieldNames())


def sample_set_code(txs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` type-4 observations in a total order, with their tuple counts.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps ``n`` rows and
    only those reach the final merge.
    """
    ordered = filter_set_code(txs).orderBy(
        F.col("snapshot_timestamp").asc_nulls_last(),
        F.col("tx_hash").asc_nulls_last(),
        F.col("authorization_count").desc(),
    )
    return ordered.limit(n).select("tx_hash", "authorization_count")
