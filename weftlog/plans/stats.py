"""Jobs over the player-statistics log alone.

A statistics line is nine ``|``-separated integers; field 8 is the player key and the
arrival clock stands in as the record's event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftlog.functions.time import utc_date
from weftlog.operators import records
from weftlog.plans import inputs
from weftlog.sources.files import read_lines, write_lines
from weftlog.sources.workspace import work_dir


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw(spark, data_dir, inputs.PLAYER_STATS)


def parse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid statistics records; rejected lines go to a quarantine folder."""
    raw = _raw(spark, data_dir)
    checked = records.check_stats(raw)
    bad = checked.where(F.col("status") != "valid").select(
        "stat_id", "received_at", F.col("status").alias("reason"), "value"
    )
    bad.dropDuplicates(["stat_id"]).write.parquet(work_dir(spark, "stats_quarantine"))
    return records.parse_stats(raw)


def stats_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected statistics lines per UTC arrival day and reason.

    Columns: ``day, reason, lines`` (distinct rejected lines), ``share_of_day`` (their
    share of that day's distinct lines), ``example_id`` and ``example`` (the rejected
    line with the smallest id), so an operator can see what broke, when and how much.
    Counting and the examples are plain aggregates, combined map-side before the
    shuffle; only the small per-day result is windowed for the day's total.
    """
    lines = records.distinct_deliveries(_raw(spark, data_dir), ["stat_id", "received_at", "value"])
    checked = records.check_stats(lines).select(
        utc_date("received_at").alias("day"), "status", "stat_id", "value"
    )
    per_status = checked.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("stat_id").alias("example_id"),
        F.min_by("value", "stat_id").alias("example"),
    )
    day_lines = F.sum("lines").over(Window.partitionBy("day"))
    return per_status.select(
        "day",
        F.col("status").alias("reason"),
        "lines",
        (F.col("lines") / day_lines).alias("share_of_day"),
        "example_id",
        "example",
    ).where(F.col("reason") != "valid")


def drop_marked_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows whose first field is not exactly the text ``null``."""
    return records.drop_marked(_raw(spark, data_dir)).select("stat_id", "received_at", "value")


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistics line with its arrival second appended as a field."""
    return records.stamp_ingest_time(_raw(spark, data_dir)).select("stat_id", "ingest_time", "line")


def copy_lines(
    spark: SparkSession, data_dir: str, label: str | None = None, files: int = 1
) -> DataFrame:
    """Copy the raw statistics lines to a text folder of exactly ``files`` files,
    optionally labelled; returns the lines read back from the sink."""
    path = work_dir(spark, "copy_lines")
    raw = _raw(spark, data_dir).select(F.col("value").alias("line"))
    write_lines(raw, path, label=label, num_files=files)
    return read_lines(spark, path).select(F.col("value").alias("line"))




# --------------------------------------------------------------------------- reference SQL

PARSE_STATS_SQL = f"""
WITH {inputs.STATS_CTE}
SELECT stat_id, received_at, ingest_time, player_key, fields FROM stats
"""

DROP_MARKED_STATS_SQL = """
SELECT stat_id, timezone('UTC', received_at) AS received_at, value FROM player_stats
WHERE split_part(value, '|', 1) <> 'null'
"""

STAMP_INGEST_TIME_SQL = """
SELECT stat_id, date_trunc('second', timezone('UTC', received_at)) AS ingest_time,
       value || '|' || strftime(date_trunc('second', timezone('UTC', received_at)), '%Y-%m-%d %H:%M:%S') AS line
FROM player_stats
"""

COPY_LINES_SQL = "SELECT value AS line FROM player_stats"

STATS_QUARANTINE_REPORT_SQL = f"""
WITH {inputs.STATS_CHECKED_CTE},
lines AS (
  SELECT DISTINCT ON (stat_id) stat_id, CAST(received_at AS DATE) AS day, value,
         CASE WHEN coalesce(len(fields), 0) <> 9 THEN 'field_count'
              WHEN fields[9] = '' THEN 'empty_key' ELSE 'valid' END AS status
  FROM stats_checked
),
per_status AS (
  SELECT day, status, count(*) AS lines, min(stat_id) AS example_id,
         arg_min(value, stat_id) AS example
  FROM lines GROUP BY day, status
)
SELECT day, status AS reason, lines, lines / sum(lines) OVER (PARTITION BY day) AS share_of_day,
       example_id, example
FROM per_status QUALIFY status <> 'valid'
"""
