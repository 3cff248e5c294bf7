"""Where the logs' rows pile up: the largest join keys per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.time import floor_time, utc_date
from weftlog.operators import aggregates
from weftlog.plans import inputs


def settlement_hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest join keys of each log and UTC day, to choose salts and time buckets.

    Settlements group by world and player, orders and transactions by tx_id.  Returns source,
    day, rank, world_id, key, records, share (of the source's records of that day) and
    peak_hour_records (the most records the key has in one hour).  Rows are counted per key
    and hour before anything is ranked, so a hot key is a handful of rows from then on.
    """

    def keyed(df: DataFrame, source: str, world: Column, key: str, time: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), world.alias("world_id"), F.col(key).alias("key"),
                         floor_time(time, "1 hour").alias("hour"))

    no_world = F.lit(None).cast("string")
    orders = inputs.orders(spark, data_dir).where(F.col("tx_id").isNotNull())
    rows = keyed(inputs.settlement_keys(spark, data_dir), "settlements", F.col("world_id"), "player_key", "settle_time")
    rows = rows.unionByName(keyed(orders, "orders", no_world, "tx_id", "event_time"))
    rows = rows.unionByName(keyed(inputs.transactions(spark, data_dir), "transactions", no_world, "tx_id", "event_time"))
    hours = rows.groupBy("source", "world_id", "key", "hour").agg(F.count(F.lit(1)).alias("n"))
    groups = hours.groupBy("source", utc_date("hour").alias("day"), "world_id", "key").agg(
        F.sum("n").alias("records"), F.max("n").alias("peak_hour_records"))
    totals = groups.groupBy("source", "day").agg(F.sum("records").alias("_total"))
    largest = aggregates.top_k_per_group(
        groups, ["source", "day"], k, [F.desc("records"), F.asc("world_id"), F.asc("key")], F.xxhash64("world_id", "key"))
    return largest.join(totals, ["source", "day"]).select(
        "source", "day", "rank", "world_id", "key", "records", (F.col("records") / F.col("_total")).alias("share"),
        "peak_hour_records")


# --------------------------------------------------------------------------- reference SQL

SETTLEMENT_HOT_KEYS_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}, {inputs.ORDERS_CTE}, {inputs.TRANSACTIONS_CTE},
keyed AS (
  SELECT 'settlements' AS source, world_id, player_key AS key, settle_time AS t FROM settlements
  UNION ALL SELECT 'orders', NULL, tx_id, event_time FROM orders WHERE tx_id IS NOT NULL
  UNION ALL SELECT 'transactions', NULL, tx_id, event_time FROM transactions
),
hours AS (SELECT source, world_id, key, date_trunc('hour', t) AS hour, count(*) AS n FROM keyed GROUP BY ALL),
sized AS (
  SELECT source, CAST(hour AS DATE) AS day, world_id, key, CAST(sum(n) AS BIGINT) AS records,
         max(n) AS peak_hour_records
  FROM hours GROUP BY ALL
),
ranked AS (
  SELECT *, records / sum(records) OVER (PARTITION BY source, day) AS share,
         row_number() OVER (PARTITION BY source, day ORDER BY records DESC, world_id, key) AS rank
  FROM sized
)
SELECT source, day, CAST(rank AS INTEGER) AS rank, world_id, key, records, share, peak_hour_records
FROM ranked WHERE rank <= 10
"""
