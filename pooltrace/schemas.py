"""Fixed schemas: shredded inputs and the published output tables."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()

AUTHORIZATION_TUPLE = T.StructType(
    [T.StructField(n, S) for n in ("chainId", "address", "nonce", "yParity", "r", "s")]
)
AUTHORIZATION_LIST = T.ArrayType(AUTHORIZATION_TUPLE)

# The 24 fields a flattened pool transaction is read with; other members are ignored.
SHREDDED_TX = T.StructType(
    [
        T.StructField("blockHash", S),
        T.StructField("blockNumber", S),
        T.StructField("from", S),
        T.StructField("gas", S),
        T.StructField("gasPrice", S),
        T.StructField("maxFeePerGas", S),
        T.StructField("maxPriorityFeePerGas", S),
        T.StructField("hash", S),
        T.StructField("input", S),
        T.StructField("nonce", S),
        T.StructField("to", S),
        T.StructField("transactionIndex", S),
        T.StructField("value", S),
        T.StructField("type", S),
        T.StructField("accessList", T.ArrayType(S)),
        T.StructField("chainId", S),
        T.StructField("v", S),
        T.StructField("r", S),
        T.StructField("s", S),
        T.StructField("yParity", S),
        T.StructField("authorizationList", AUTHORIZATION_LIST),
        T.StructField("_snapshot_timestamp", S),
        T.StructField("_original_source_file", S),
        T.StructField("_pool_status", S),
    ]
)

PROVENANCE_FIELDS = ("_snapshot_timestamp", "_original_source_file", "_pool_status")

SHREDDED_SUMMARY = T.StructType(
    [
        T.StructField("snapshot_timestamp", S),
        T.StructField("pending_count", L),
        T.StructField("queued_count", L),
        T.StructField("original_source_file", S),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_hash", S),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("tx_type_hex", S),
        T.StructField("tx_type", I),
        T.StructField("from_address", S),
        T.StructField("to_address", S),
        T.StructField("gas_limit", L),
        T.StructField("gas_price", L),
        T.StructField("max_fee_per_gas", L),
        T.StructField("max_priority_fee_per_gas", L),
        T.StructField("value_hex", S),
        T.StructField("nonce", L),
        T.StructField("input_data_size_bytes", I),
        T.StructField("is_eip7702", T.BooleanType()),
        T.StructField("raw_authorization_list", AUTHORIZATION_LIST),
        T.StructField("authorization_count", I),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("original_source_file", S),
        T.StructField("pool_status", S),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("pending_count", L),
        T.StructField("queued_count", L),
        T.StructField("type4_tx_count", L),
        T.StructField("original_source_file", S),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

AUTHORIZATIONS = T.StructType(
    [
        T.StructField("tx_hash", S),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("auth_index", I),
        T.StructField("auth_chain_id", L),
        T.StructField("auth_address_delegating_to", S),
        T.StructField("auth_nonce", L),
    ]
)

GETH_METRICS = T.StructType(
    [
        T.StructField("timestamp", S),
        T.StructField("metric_category", S),
        T.StructField("metric_name", S),
        T.StructField("count", L),
        T.StructField("source_file", S),
    ]
)

GETH_METRICS_SUMMARY = T.StructType(
    [
        T.StructField("timestamp", S),
        T.StructField("metric_category", S),
        T.StructField("metric_name", S),
        T.StructField("total_count", L),
    ]
)

MEMSTATS = T.StructType(
    [
        T.StructField("timestamp", S),
        T.StructField("alloc_bytes", L),
        T.StructField("sys_bytes", L),
        T.StructField("num_gc", L),
        T.StructField("source_file", S),
    ]
)

LINES = T.StructType(
    [T.StructField("file_path", S), T.StructField("line_no", L), T.StructField("line", S)]
)

# Partition column of the mempool tables.
DATE_PARTITION = "snapshot_date"

TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "snapshots": SNAPSHOTS,
    "authorizations": AUTHORIZATIONS,
    "geth_metrics": GETH_METRICS,
    "geth_metrics_summary": GETH_METRICS_SUMMARY,
    "memstats": MEMSTATS,
}
