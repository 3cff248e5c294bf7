"""Cross-log data-quality reports: validation outcomes and repeated deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.time import utc_date
from weftlog.operators import records
from weftlog.plans import inputs

# The delivery-id column of each raw log.
LOG_IDS = {
    inputs.MATCH_LOGS: "log_id",
    inputs.PLAYER_STATS: "stat_id",
    inputs.ORDER_LINES: "line_id",
    inputs.TX_LINES: "line_id",
}


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of accepted and rejected distinct lines per log and outcome."""

    def outcomes(table: str, checked: DataFrame, detailed: bool) -> DataFrame:
        outcome = F.col("status") if detailed else F.when(F.col("status") == "valid", "valid").otherwise("invalid")
        return checked.select(
            F.lit(table).alias("source"),
            F.col(LOG_IDS[table]).alias("id"),
            utc_date("received_at").alias("day"),
            outcome.alias("outcome"),
        )

    parts = [
        outcomes(inputs.MATCH_LOGS, records.check_settlements(inputs.raw(spark, data_dir, inputs.MATCH_LOGS)), True),
        outcomes(inputs.PLAYER_STATS, records.check_stats(inputs.raw(spark, data_dir, inputs.PLAYER_STATS)), False),
        outcomes(inputs.ORDER_LINES, records.check_orders(inputs.raw(spark, data_dir, inputs.ORDER_LINES)), False),
        outcomes(inputs.TX_LINES, records.check_transactions(inputs.raw(spark, data_dir, inputs.TX_LINES)), False),
    ]
    lines = reduce(DataFrame.unionByName, parts).dropDuplicates(["source", "id"])
    return lines.groupBy("source", "day", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and distinct raw line: first delivery, deliveries and distinct ids.

    Two-level aggregation: per (source, value, id) first (which collapses exact
    repeats map-side), then per (source, value); a value repeated very often, such as
    a blank line, is still combined map-side at both levels.
    """
    tables = [inputs.PLAYER_STATS, inputs.ORDER_LINES, inputs.TX_LINES]
    rows = reduce(
        DataFrame.unionByName,
        [
            inputs.raw(spark, data_dir, t).select(
                F.lit(t).alias("source"), "value", F.col(LOG_IDS[t]).alias("id"), "received_at"
            )
            for t in tables
        ],
    )
    per_id = rows.groupBy("source", "value", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at")
    )
    per_line = per_id.groupBy("source", "value").agg(
        F.min(F.struct("received_at", "id")).alias("_first"),
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    return per_line.select(
        "source",
        "value",
        F.col("_first.id").alias("first_id"),
        F.col("_first.received_at").alias("first_received"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "distinct_ids",
    )


# --------------------------------------------------------------------------- reference SQL

VALIDATION_REPORT_SQL = f"""
WITH {inputs.SETTLEMENTS_CHECKED_CTE}, {inputs.STATS_CHECKED_CTE},
{inputs.ORDERS_CHECKED_CTE}, {inputs.TRANSACTIONS_CHECKED_CTE},
lines AS (
  SELECT DISTINCT ON (log_id) 'match_logs' AS source, CAST(received_at AS DATE) AS day, status AS outcome
  FROM settle_checked
  UNION ALL
  SELECT DISTINCT ON (stat_id) 'player_stats', CAST(received_at AS DATE),
         CASE WHEN len(fields) = 9 AND fields[9] <> '' THEN 'valid' ELSE 'invalid' END
  FROM stats_checked
  UNION ALL
  SELECT DISTINCT ON (line_id) 'order_lines', CAST(received_at AS DATE), CASE WHEN ok THEN 'valid' ELSE 'invalid' END
  FROM orders_checked
  UNION ALL
  SELECT DISTINCT ON (line_id) 'tx_lines', CAST(received_at AS DATE), CASE WHEN ok THEN 'valid' ELSE 'invalid' END
  FROM tx_checked
)
SELECT source, day, outcome, count(*) AS lines FROM lines GROUP BY ALL
"""

DEDUPE_LOG_LINES_SQL = """
WITH rows AS (
  SELECT 'player_stats' AS source, value, stat_id AS id, received_at FROM player_stats
  UNION ALL SELECT 'order_lines', value, line_id, received_at FROM order_lines
  UNION ALL SELECT 'tx_lines', value, line_id, received_at FROM tx_lines
)
SELECT source, value, arg_min(id, (received_at, id)) AS first_id,
       timezone('UTC', min(received_at)) AS first_received,
       count(*) AS deliveries, count(DISTINCT id) AS distinct_ids
FROM rows GROUP BY source, value
"""
