"""DuckDB SQL stating what several jobs return, used to test them.

Each constant computes one job's result straight from the landed tables
(registered as views under their table names), without sharing any code with
the Spark implementation.
"""

from __future__ import annotations

from pooltrace.rules import DISCARD_MARKERS, REJECTION_RULES


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _hex_long(x: str) -> str:
    """DuckDB expression: 64-bit value of ``0x`` hex text, NULL when invalid."""
    digits = f"coalesce(nullif(ltrim(substr({x}, 3), '0'), ''), '0')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '0x[0-9a-fA-F]+') AND length({digits}) <= 16 "
        f"AND try_cast('0x' || {digits} AS UBIGINT) <= 9223372036854775807 "
        f"THEN try_cast('0x' || {digits} AS UBIGINT)::BIGINT END)"
    )


def _hex_int(x: str) -> str:
    return f"(CASE WHEN {_hex_long(x)} <= 2147483647 THEN {_hex_long(x)}::INTEGER END)"


def _utc(x: str) -> str:
    return f"timezone('UTC', try_cast({x} AS TIMESTAMPTZ))"


_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_MARKER_CASE = (
    "CASE "
    + " ".join(f"WHEN contains(message, {_sql_text(m)}) THEN {_sql_text(e)}" for m, e in DISCARD_MARKERS)
    + " END"
)
_REASON_CASE = (
    "CASE "
    + " ".join(f"WHEN contains(message, {_sql_text(s)}) THEN {_sql_text(n)}" for s, n in REJECTION_RULES)
    + " ELSE 'invalidation_other' END"
)

_STAMP = r"\[([0-9]{2}-[0-9]{2})\|([0-9]{2}:[0-9]{2}):[0-9]{2}\.[0-9]{3}\](.*)"

TRACE_EVENTS_CTE = f"""
trace_lines AS (
  SELECT file_path, line_no, regexp_extract(file_path, '[^/]*$') AS source_file,
         replace(line, chr(65533), '') AS line
  FROM node_log_lines
  WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'geth')
),
parsed AS (
  SELECT file_path, line_no, source_file,
         coalesce(nullif(regexp_extract(file_path, '([0-9]{{4}})-[0-9]{{2}}-[0-9]{{2}}', 1), ''), '2025')
           || '-' || regexp_extract(line, '(?s){_STAMP}', 1)
           || ' ' || regexp_extract(line, '(?s){_STAMP}', 2) AS timestamp,
         {_strip("regexp_extract(line, '(?s)" + _STAMP + "', 3)")} AS message
  FROM trace_lines
  WHERE regexp_matches(line, '(?s){_STAMP}')
),
events AS (
  SELECT *, {_MARKER_CASE} AS event FROM parsed
),
metrics AS (
  SELECT *, CASE WHEN event = 'discard_invalid' THEN {_REASON_CASE} ELSE event END AS metric_name
  FROM events WHERE event IS NOT NULL
)"""

GETH_METRICS_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT timestamp, split_part(metric_name, '_', 1) AS metric_category, metric_name,
       count(*)::BIGINT AS count, source_file
FROM metrics GROUP BY ALL
"""

TRACE_METRICS_SUMMARY_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT timestamp, split_part(metric_name, '_', 1) AS metric_category, metric_name,
       count(*)::BIGINT AS total_count
FROM metrics GROUP BY ALL
"""

TOP_INVALIDATION_REASONS_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT metric_name, count(*)::BIGINT AS total
FROM metrics WHERE split_part(metric_name, '_', 1) = 'invalidation'
GROUP BY metric_name ORDER BY total DESC, metric_name
"""

CLASSIFY_EVENTS_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT file_path, line_no, timestamp, event FROM events WHERE event IS NOT NULL
"""

CLASSIFY_REJECTIONS_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT file_path, line_no, timestamp, metric_name, split_part(metric_name, '_', 1) AS metric_category
FROM metrics WHERE event = 'discard_invalid'
"""

PARSE_TRACE_LINES_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT file_path, line_no, timestamp, message FROM parsed
"""

SOURCE_FILE_NAME_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS source_file, count(*)::BIGINT AS n_lines
FROM node_log_lines GROUP BY ALL
"""

TYPED_TRANSACTIONS_CTE = f"""
typed AS (
  SELECT hash AS tx_hash,
         {_utc('_snapshot_timestamp')} AS snapshot_timestamp,
         type AS tx_type_hex,
         {_hex_int('type')} AS tx_type,
         "from" AS from_address,
         "to" AS to_address,
         {_hex_long('gas')} AS gas_limit,
         {_hex_long('gasPrice')} AS gas_price,
         {_hex_long('maxFeePerGas')} AS max_fee_per_gas,
         {_hex_long('maxPriorityFeePerGas')} AS max_priority_fee_per_gas,
         value AS value_hex,
         {_hex_long('nonce')} AS nonce,
         CASE WHEN input IS NULL THEN 0 ELSE greatest(length(input) - 2, 0) // 2 END::INTEGER
           AS input_data_size_bytes,
         ({_hex_int('type')} = 4) AS is_eip7702,
         authorizationList AS raw_authorization_list,
         CASE WHEN {_hex_int('type')} = 4 AND authorizationList IS NOT NULL
              THEN len(authorizationList) ELSE 0 END::INTEGER AS authorization_count,
         CAST({_utc('_snapshot_timestamp')} AS DATE) AS snapshot_date,
         _original_source_file AS original_source_file,
         _pool_status AS pool_status
  FROM shredded_txs
)"""

COUNT_SET_CODE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE}
SELECT snapshot_timestamp, count(*)::BIGINT AS type4_tx_count
FROM typed WHERE is_eip7702 GROUP BY snapshot_timestamp
"""

FILTER_SET_CODE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE}
SELECT tx_hash, snapshot_timestamp, from_address, pool_status, authorization_count
FROM typed WHERE is_eip7702
"""

SAMPLE_SET_CODE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE}
SELECT tx_hash, authorization_count FROM typed WHERE is_eip7702
ORDER BY snapshot_timestamp ASC NULLS LAST, tx_hash ASC NULLS LAST, authorization_count DESC
LIMIT 10
"""

SNAPSHOTS_TABLE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
counts AS (
  SELECT snapshot_timestamp, count(*) AS n FROM typed
  WHERE is_eip7702 AND snapshot_timestamp IS NOT NULL GROUP BY snapshot_timestamp
)
SELECT {_utc('s.snapshot_timestamp')} AS snapshot_timestamp, s.pending_count, s.queued_count,
       coalesce(c.n, 0)::BIGINT AS type4_tx_count, s.original_source_file,
       CAST({_utc('s.snapshot_timestamp')} AS DATE) AS snapshot_date
FROM shredded_summaries s LEFT JOIN counts c ON {_utc('s.snapshot_timestamp')} = c.snapshot_timestamp
"""

AUTHORIZATIONS_TABLE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
tuples AS (
  SELECT tx_hash, snapshot_timestamp, snapshot_date,
         unnest(raw_authorization_list) AS a, unnest(range(len(raw_authorization_list))) AS i
  FROM typed WHERE is_eip7702 AND authorization_count > 0
)
SELECT tx_hash, snapshot_timestamp, snapshot_date, i::INTEGER AS auth_index,
       {_hex_long('a.chainId')} AS auth_chain_id, a.address AS auth_address_delegating_to,
       {_hex_long('a.nonce')} AS auth_nonce
FROM tuples
"""

DECODE_HEX_INT_SQL = f"""
SELECT raw, {_hex_int('raw')} AS value FROM (SELECT DISTINCT type AS raw FROM shredded_txs)
"""

DECODE_HEX_LONG_SQL = f"""
WITH pairs AS (
  SELECT 'gas' AS field, gas AS raw FROM shredded_txs
  UNION ALL SELECT 'gasPrice', gasPrice FROM shredded_txs
  UNION ALL SELECT 'maxFeePerGas', maxFeePerGas FROM shredded_txs
  UNION ALL SELECT 'maxPriorityFeePerGas', maxPriorityFeePerGas FROM shredded_txs
  UNION ALL SELECT 'nonce', nonce FROM shredded_txs
  UNION ALL SELECT 'auth.chainId', a.chainId FROM (SELECT unnest(authorizationList) AS a FROM shredded_txs)
  UNION ALL SELECT 'auth.nonce', a.nonce FROM (SELECT unnest(authorizationList) AS a FROM shredded_txs)
)
SELECT field, raw, {_hex_long('raw')} AS value FROM (SELECT DISTINCT field, raw FROM pairs)
"""

TYPE_SNAPSHOTS_SQL = f"""
SELECT {_utc('snapshot_timestamp')} AS snapshot_timestamp, pending_count, queued_count,
       original_source_file, CAST({_utc('snapshot_timestamp')} AS DATE) AS snapshot_date
FROM shredded_summaries
"""

TX_RESIDENCY_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE}
SELECT tx_hash, min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
       count(*)::BIGINT AS n_observations, count(DISTINCT snapshot_timestamp)::BIGINT AS n_snapshots,
       coalesce(bool_or(pool_status = 'queued'), false) AS ever_queued,
       floor(epoch_us(max(snapshot_timestamp)) / 1e6 - epoch_us(min(snapshot_timestamp)) / 1e6)::BIGINT
         AS residency_seconds
FROM typed WHERE tx_hash IS NOT NULL GROUP BY tx_hash
"""

SET_CODE_DAILY_SHARE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE}
SELECT snapshot_date, count(*)::BIGINT AS n_observations,
       count(*) FILTER (WHERE is_eip7702)::BIGINT AS n_type4_observations,
       count(DISTINCT tx_hash)::BIGINT AS n_hashes,
       count(DISTINCT tx_hash) FILTER (WHERE is_eip7702)::BIGINT AS n_type4_hashes,
       (count(*) FILTER (WHERE is_eip7702))::DOUBLE / count(*) AS type4_share
FROM typed GROUP BY snapshot_date
"""

HEAVY_SENDERS_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
per_sender AS (
  SELECT snapshot_date, lower(from_address) AS from_address, count(*)::BIGINT AS n_observations,
         count(DISTINCT tx_hash)::BIGINT AS n_txs
  FROM typed WHERE snapshot_date IS NOT NULL AND from_address IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, rank::INTEGER AS rank, from_address, n_observations, n_txs FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY n_observations DESC, from_address) AS rank
  FROM per_sender) WHERE rank <= 10
"""

DELEGATE_TARGET_POPULARITY_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
tuples AS (
  SELECT tx_hash, snapshot_timestamp, from_address,
         unnest(raw_authorization_list) AS a, unnest(range(len(raw_authorization_list))) AS i
  FROM typed WHERE is_eip7702 AND authorization_count > 0
)
SELECT lower(a.address) AS address, count(DISTINCT (tx_hash, i))::BIGINT AS n_tuples,
       count(DISTINCT tx_hash)::BIGINT AS n_txs, count(DISTINCT lower(from_address))::BIGINT AS n_senders,
       min(snapshot_timestamp) AS first_seen
FROM tuples GROUP BY lower(a.address)
"""

AUTHORIZATION_CHAIN_SCOPE_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
tuples AS (
  SELECT tx_hash, unnest(raw_authorization_list) AS a, unnest(range(len(raw_authorization_list))) AS i
  FROM typed WHERE is_eip7702 AND authorization_count > 0
),
per_chain AS (
  SELECT {_hex_long('a.chainId')} AS auth_chain_id, count(DISTINCT (tx_hash, i))::BIGINT AS n_tuples,
         count(DISTINCT tx_hash)::BIGINT AS n_txs
  FROM tuples GROUP BY 1
)
SELECT auth_chain_id, n_tuples, n_txs, n_tuples::DOUBLE / sum(n_tuples) OVER () AS share FROM per_chain
"""

POOL_SIZE_SERIES_SQL = f"""
SELECT time_bucket(INTERVAL 1 minute, {_utc('snapshot_timestamp')}) AS minute,
       count(*)::BIGINT AS n_snapshots, avg(pending_count)::DOUBLE AS avg_pending,
       avg(queued_count)::DOUBLE AS avg_queued, max(pending_count) AS max_pending
FROM shredded_summaries WHERE {_utc('snapshot_timestamp')} IS NOT NULL GROUP BY 1
"""

TOTAL_BY_REASON_SQL = f"""
WITH {TRACE_EVENTS_CTE}
SELECT metric_name, count(*)::BIGINT AS total
FROM metrics WHERE split_part(metric_name, '_', 1) = 'invalidation' GROUP BY metric_name
"""

SELECT_LOG_FILES_SQL = """
SELECT CASE WHEN starts_with(regexp_extract(file_path, '[^/]*$'), 'geth') THEN 'trace' ELSE 'memory' END AS flow,
       file_path, regexp_extract(file_path, '[^/]*$') AS source_file, line_no, line
FROM node_log_lines
WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'geth')
   OR starts_with(regexp_extract(file_path, '[^/]*$'), 'memstats')
"""

READ_LOG_LINES_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS source_file, line_no,
       replace(line, chr(65533), '') AS line
FROM node_log_lines WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'geth')
"""

QUEUED_PROMOTIONS_SQL = f"""
WITH {TYPED_TRANSACTIONS_CTE},
seen AS (SELECT * FROM typed WHERE tx_hash IS NOT NULL AND snapshot_timestamp IS NOT NULL),
fq AS (SELECT tx_hash, min(snapshot_timestamp) AS first_queued FROM seen
       WHERE pool_status = 'queued' GROUP BY tx_hash),
fp AS (SELECT fq.tx_hash, fq.first_queued, min(s.snapshot_timestamp) AS first_pending_after
       FROM fq JOIN seen s ON s.tx_hash = fq.tx_hash AND s.pool_status = 'pending'
        AND s.snapshot_timestamp > fq.first_queued GROUP BY ALL)
SELECT tx_hash, first_queued, first_pending_after,
       floor((epoch_us(first_pending_after) - epoch_us(first_queued)) / 1e6)::BIGINT AS wait_seconds
FROM fp
"""

HEX_DECODE_FAILURES_SQL = f"""
WITH checks AS (
  SELECT hash AS tx_hash, 'gas' AS field, gas AS raw, {_hex_long('gas')} IS NULL AS failed FROM shredded_txs
  UNION ALL SELECT hash, 'gasPrice', gasPrice, {_hex_long('gasPrice')} IS NULL FROM shredded_txs
  UNION ALL SELECT hash, 'maxFeePerGas', maxFeePerGas, {_hex_long('maxFeePerGas')} IS NULL FROM shredded_txs
  UNION ALL SELECT hash, 'maxPriorityFeePerGas', maxPriorityFeePerGas, {_hex_long('maxPriorityFeePerGas')} IS NULL FROM shredded_txs
  UNION ALL SELECT hash, 'nonce', nonce, {_hex_long('nonce')} IS NULL FROM shredded_txs
  UNION ALL SELECT hash, 'type', type, {_hex_int('type')} IS NULL FROM shredded_txs
)
SELECT tx_hash, field, raw, count(*)::BIGINT AS n_rows FROM checks
WHERE raw IS NOT NULL AND failed GROUP BY ALL
"""

REJECTION_SPIKES_SQL = f"""
WITH {TRACE_EVENTS_CTE},
summary AS (
  SELECT timestamp, metric_name, count(*)::BIGINT AS total_count FROM metrics GROUP BY ALL
),
stats AS (
  SELECT metric_name, avg(total_count)::DOUBLE AS mean_count, stddev_pop(total_count)::DOUBLE AS stddev_count
  FROM summary GROUP BY metric_name
)
SELECT s.metric_name, s.timestamp, s.total_count, t.mean_count, t.stddev_count
FROM summary s JOIN stats t USING (metric_name)
WHERE t.stddev_count > 0 AND s.total_count > t.mean_count + 3 * t.stddev_count
"""

INVALIDATION_RATE_VS_POOL_SQL = f"""
WITH {TRACE_EVENTS_CTE},
events_per_minute AS (
  SELECT try_cast(timestamp || ':00+00:00' AS TIMESTAMPTZ) AS minute_tz,
         count(*)::BIGINT AS n_events,
         (count(*) FILTER (WHERE split_part(metric_name, '_', 1) = 'invalidation'))::BIGINT AS n_invalidations
  FROM metrics GROUP BY 1
),
pool AS (
  SELECT time_bucket(INTERVAL 1 minute, {_utc('snapshot_timestamp')}) AS minute,
         count(*)::BIGINT AS n_snapshots, avg(pending_count)::DOUBLE AS avg_pending
  FROM shredded_summaries WHERE {_utc('snapshot_timestamp')} IS NOT NULL GROUP BY 1
)
SELECT timezone('UTC', e.minute_tz) AS minute, e.n_events, e.n_invalidations,
       coalesce(p.n_snapshots, 0)::BIGINT AS n_snapshots, p.avg_pending
FROM events_per_minute e LEFT JOIN pool p ON timezone('UTC', e.minute_tz) = p.minute
WHERE e.minute_tz IS NOT NULL
"""

ORACLE_SQL = {
    "build_trace_metrics": GETH_METRICS_SQL,
    "trace_metrics_summary": TRACE_METRICS_SUMMARY_SQL,
    "top_invalidation_reasons": TOP_INVALIDATION_REASONS_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL,
    "classify_rejections": CLASSIFY_REJECTIONS_SQL,
    "parse_trace_lines": PARSE_TRACE_LINES_SQL,
    "source_file_name": SOURCE_FILE_NAME_SQL,
    "count_set_code": COUNT_SET_CODE_SQL,
    "filter_set_code": FILTER_SET_CODE_SQL,
    "sample_set_code": SAMPLE_SET_CODE_SQL,
    "build_snapshots_table": SNAPSHOTS_TABLE_SQL,
    "build_authorizations_table": AUTHORIZATIONS_TABLE_SQL,
    "decode_hex_int": DECODE_HEX_INT_SQL,
    "decode_hex_long": DECODE_HEX_LONG_SQL,
    "type_snapshots": TYPE_SNAPSHOTS_SQL,
    "tx_residency": TX_RESIDENCY_SQL,
    "set_code_daily_share": SET_CODE_DAILY_SHARE_SQL,
    "heavy_senders": HEAVY_SENDERS_SQL,
    "delegate_target_popularity": DELEGATE_TARGET_POPULARITY_SQL,
    "authorization_chain_scope": AUTHORIZATION_CHAIN_SCOPE_SQL,
    "pool_size_series": POOL_SIZE_SERIES_SQL,
    "total_by_reason": TOTAL_BY_REASON_SQL,
    "select_log_files": SELECT_LOG_FILES_SQL,
    "read_log_lines": READ_LOG_LINES_SQL,
    "queued_promotions": QUEUED_PROMOTIONS_SQL,
    "hex_decode_failures": HEX_DECODE_FAILURES_SQL,
    "rejection_spikes": REJECTION_SPIKES_SQL,
    "invalidation_rate_vs_pool": INVALIDATION_RATE_VS_POOL_SQL,
}
