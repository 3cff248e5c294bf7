"""Shared loading of the raw game logs into typed record sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weftlog.operators import records
from weftlog.sources.files import read_table

MATCH_LOGS = "match_logs"
PLAYER_STATS = "player_stats"
ORDER_LINES = "order_lines"
TX_LINES = "tx_lines"
CHAT_LINES = "chat_lines"
PLAIN_ROWS = "plain_rows"


def raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid settlement records (``typed_settlements``)."""
    return records.typed_settlements(raw(spark, data_dir, MATCH_LOGS))


def settlement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid settlement records without the field array: log_id, received_at,
    world_id, player_key, settle_time (a much narrower dedupe shuffle)."""
    return records.settlement_keys(raw(spark, data_dir, MATCH_LOGS))


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid statistics records (``parse_stats``)."""
    return records.parse_stats(raw(spark, data_dir, PLAYER_STATS))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_orders(raw(spark, data_dir, ORDER_LINES))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_transactions(raw(spark, data_dir, TX_LINES))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements that state the same record sets declaratively.  Query modules build
# their reference SQL from these common table expressions; tests compare each job with it.

_STRIP = r"list_transform({0}, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"


def _split_sql(text: str, sep: str) -> str:
    esc = "\\" + sep if sep == "|" else sep
    trimmed = f"regexp_replace({text}, '{esc}+$', '')"
    return f"(CASE WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, '{sep}') END)"


SETTLEMENTS_CHECKED_CTE = f"""
settle_raw AS (
  SELECT log_id, timezone('UTC', received_at) AS received_at, value,
         split_part(value, '|', 1) AS header,
         strpos(value, '|') > 0 AS has_body,
         CASE WHEN strpos(value, '|') > 0 THEN split_part(value, '|', 2) ELSE '' END AS body
  FROM match_logs
),
settle_norm AS (
  SELECT *, list_concat([regexp_extract(header, 'worldid=([^&]*)', 1)],
                        {_STRIP.format(_split_sql('body', ','))}) AS fields
  FROM settle_raw
),
settle_checked AS (
  SELECT *,
    CASE WHEN NOT has_body THEN 'no_body'
         WHEN strpos(header, 'worldid=') = 0 THEN 'no_world_id'
         WHEN len(fields) <> 57 THEN 'field_count'
         WHEN fields[4] = '' THEN 'empty_key'
         WHEN NOT regexp_full_match(fields[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              OR try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         ELSE 'valid' END AS status
  FROM settle_norm
)"""

SETTLEMENTS_CTE = SETTLEMENTS_CHECKED_CTE + """,
settlements AS (
  SELECT DISTINCT ON (log_id) log_id, received_at, fields[1] AS world_id, fields[4] AS player_key,
         try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS settle_time, fields
  FROM settle_checked WHERE status = 'valid'
)"""

STATS_CHECKED_CTE = f"""
stats_checked AS (
  SELECT stat_id, timezone('UTC', received_at) AS received_at, value,
         {_split_sql('value', '|')} AS fields
  FROM player_stats
)"""

STATS_CTE = STATS_CHECKED_CTE + """,
stats AS (
  SELECT DISTINCT ON (stat_id) stat_id, received_at, date_trunc('second', received_at) AS ingest_time,
         fields[9] AS player_key, fields
  FROM stats_checked WHERE len(fields) = 9 AND fields[9] <> ''
)"""

ORDERS_CHECKED_CTE = f"""
orders_split AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at, value,
         {_STRIP.format(_split_sql('value', ','))} AS f
  FROM order_lines
),
orders_checked AS (
  SELECT *, len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '[+-]?[0-9]+')
            AND TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND 253402300799 AS ok
  FROM orders_split
)"""

ORDERS_CTE = ORDERS_CHECKED_CTE + """,
orders AS (
  SELECT DISTINCT ON (line_id) line_id, received_at, TRY_CAST(f[1] AS BIGINT) AS order_id,
         f[2] AS event_type, NULLIF(f[3], '') AS tx_id,
         make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000000) AS event_time
  FROM orders_checked WHERE ok
)"""

TRANSACTIONS_CHECKED_CTE = f"""
tx_split AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at, value,
         {_STRIP.format(_split_sql('value', ','))} AS f
  FROM tx_lines
),
tx_checked AS (
  SELECT *, len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[3], '[+-]?[0-9]+')
            AND TRY_CAST(f[3] AS BIGINT) BETWEEN 0 AND 253402300799 AS ok
  FROM tx_split
)"""

TRANSACTIONS_CTE = TRANSACTIONS_CHECKED_CTE + """,
transactions AS (
  SELECT DISTINCT ON (line_id) line_id, received_at, f[1] AS tx_id, NULLIF(f[2], '') AS channel,
         make_timestamp(TRY_CAST(f[3] AS BIGINT) * 1000000) AS event_time
  FROM tx_checked WHERE ok
)"""

TOKENS_CTE = r"""
chat_tokens AS (
  SELECT msg_id, timezone('UTC', sent_at) AS sent_at,
         unnest(list_transform(
           list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]'), lambda x: x <> ''),
           lambda x, i: {'position': i - 1, 'word': x})) AS tok
  FROM chat_lines WHERE value IS NOT NULL
),
tokens AS (
  SELECT msg_id, sent_at, CAST(tok.position AS INTEGER) AS position, tok.word AS word FROM chat_tokens
)"""

