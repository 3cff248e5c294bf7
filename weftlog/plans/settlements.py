"""Jobs over the match-settlement log alone: validation, typing, ETL and profiles.

A settlement line is ``header|body|trailer``: an ``&``-separated ``key=value`` header
holding the world id, a body of 56 comma-separated fields, and ignored ``|null``
segments.  Normalised, it is 57 fields: the world id then the trimmed body fields; the
player key is field 3 and the settle time (UTC wall clock) field 4.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftlog.functions.time import duration_micros, floor_time, utc_date
from weftlog.operators import aggregates, records, state
from weftlog.plans import inputs
from weftlog.sources.files import write_lines
from weftlog.sources.workspace import work_dir

TOP_PLAYERS = 10


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw(spark, data_dir, inputs.MATCH_LOGS)


def normalize_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed envelope as log_id, received_at, fields (repeats kept)."""
    return records.normalize_envelopes(_raw(spark, data_dir)).select("log_id", "received_at", "fields")


def quarantine_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct settlement line labelled ``valid`` or with its first failing check.

    Writes the valid records, typed, to a clean table (by settle day) and the other
    lines with their reason to a quarantine folder; returns every line's label.
    """
    out_dir = work_dir(spark, "quarantine_settlements")
    q = records.quarantine_settlements(_raw(spark, data_dir))
    q.write.partitionBy("status").parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    checked.where(F.col("status") != "valid").write.parquet(f"{out_dir}/quarantine")
    clean = records.typed_from_valid(checked.where(F.col("status") == "valid").drop("status"))
    write_typed_settlements(
        clean.select("log_id", "received_at", "world_id", "player_key", "settle_time", "fields"),
        f"{out_dir}/clean",
    )
    return checked.select("log_id", "received_at", "status", "value")


def write_typed_settlements(typed: DataFrame, path: str) -> None:
    """Store typed settlements partitioned by UTC settlement day; rewriting replaces only
    the days present in ``typed`` (dynamic partition overwrite)."""
    (
        typed.withColumn("settle_day", utc_date("settle_time"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("settle_day")
        .parquet(path)
    )


def typed_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid settlements parsed once into a typed table stored by settlement day."""
    path = work_dir(spark, "typed_settlements")
    write_typed_settlements(inputs.settlements(spark, data_dir), path)
    return spark.read.parquet(path).select(
        "log_id", "received_at", "world_id", "player_key", "settle_time", "fields"
    )


def parse_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header of every distinct settlement line as a map, plus the world id."""
    return records.parse_headers(_raw(spark, data_dir))


def settlement_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid settlements as normalised pipe-delimited lines, written to a text folder by
    settlement day; failing lines are written to a quarantine folder with their reason."""
    out_dir = work_dir(spark, "settlement_etl")
    lines = records.distinct_deliveries(_raw(spark, data_dir), ["log_id", "received_at", "value"])
    checked = records.check_settlements(lines)
    checked.where(F.col("status") != "valid").select(
        "log_id", "received_at", F.col("status").alias("reason"), "value"
    ).write.parquet(f"{out_dir}/quarantine")
    typed = records.typed_from_valid(checked.where(F.col("status") == "valid").drop("status"))
    good = records.settlement_lines(typed)
    good.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    write_lines(rows.withColumn("settle_day", utc_date("settle_time")), f"{out_dir}/lines",
                partition_by=["settle_day"])
    return rows.select("log_id", "settle_time", "line")


def event_time_windows(spark: SparkSession, data_dir: str, size: str = "1 day") -> DataFrame:
    """Each valid settlement with the epoch-aligned tumbling window it falls in."""
    t = inputs.settlement_keys(spark, data_dir)
    start = floor_time("settle_time", size)
    return t.select(
        "log_id",
        "settle_time",
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(size))).alias("window_end"),
    )


def settlement_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised field position: records, empty, integer-like, decimal-like,
    longest value (code points) and distinct values.

    Two-level aggregation: first per (position, value) with map-side combining, then
    per position, so no distinct-count expansion of the full data is needed.
    """
    t = inputs.settlements(spark, data_dir)
    cells = t.select(F.posexplode("fields").alias("position", "value"))
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    v = F.col("value")
    prof = per_value.groupBy("position").agg(
        F.sum(n).alias("records"),
        F.sum(F.when(v == "", n).otherwise(0)).alias("empty"),
        F.sum(F.when(v.rlike(r"^-?[0-9]+\z"), n).otherwise(0)).alias("integer"),
        F.sum(F.when(v.rlike(r"^-?[0-9]+\.[0-9]+\z"), n).otherwise(0)).alias("decimal"),
        F.max(F.length(v)).alias("max_length"),
        F.count(F.lit(1)).alias("distinct"),
    )
    return prof.select(
        F.col("position").cast("int").alias("position"),
        F.col("records").cast("bigint").alias("records"),
        F.col("empty").cast("bigint").alias("empty"),
        F.col("integer").cast("bigint").alias("integer"),
        F.col("decimal").cast("bigint").alias("decimal"),
        F.col("max_length").cast("int").alias("max_length"),
        F.col("distinct").cast("bigint").alias("distinct"),
    )


def top_players_by_day(spark: SparkSession, data_dir: str, k: int = TOP_PLAYERS) -> DataFrame:
    """The k players with most settlements per UTC day and their share of the day."""
    t = inputs.settlement_keys(spark, data_dir).select(utc_date("settle_time").alias("day"), "player_key")
    counts = t.groupBy("day", "player_key").agg(F.count(F.lit(1)).alias("settlements"))
    totals = counts.groupBy("day").agg(F.sum("settlements").alias("_day_total"))
    best = aggregates.top_k_per_group(
        counts, ["day"], k, [F.desc("settlements"), F.asc("player_key")], salt_of=F.xxhash64("player_key")
    )
    return best.join(totals, "day").select(
        "day", "rank", "player_key", "settlements",
        (F.col("settlements") / F.col("_day_total")).alias("share"),
    )


def approx_distinct_players_by_world_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per world and UTC day: exact settlements and estimated distinct players."""
    t = inputs.settlement_keys(spark, data_dir)
    return t.groupBy("world_id", utc_date("settle_time").alias("day")).agg(
        F.count(F.lit(1)).alias("settlements"),
        F.approx_count_distinct("player_key", 0.01).alias("players_approx"),
    )


def settlement_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC settle day: records, approximate lag quantiles and the largest lag (s)."""
    t = inputs.settlement_keys(spark, data_dir).withColumn(
        "lag", (F.unix_micros("received_at") - F.unix_micros("settle_time")) / F.lit(1e6)
    )
    return t.groupBy(utc_date("settle_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        *aggregates.quantile_summary(t, [], "lag"),
        F.max("lag").alias("max_lag"),
    )


def ascending_watermarks(
    rows: DataFrame, arrival: list[str], event_time: str, slice_size: str | int = "1 minute"
) -> DataFrame:
    """Each row's watermark: the greatest ``event_time`` among rows strictly earlier in
    ``arrival`` order, minus one millisecond (NULL for the first row).

    A distributed prefix maximum: rows are cut into slices of arrival time; a running
    maximum is taken inside each slice, and each slice adds the maximum of all earlier
    slices from a small per-slice table.  No step sees the whole table in one task.
    """
    width = duration_micros(slice_size)
    s = rows.withColumn("_slice", F.floor(F.unix_micros(F.col(arrival[0])) / F.lit(width)))
    inside = Window.partitionBy("_slice").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_in", F.max(event_time).over(inside))
    per_slice = s.groupBy("_slice").agg(F.max(event_time).alias("_m"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("_slice", F.max("_m").over(earlier).alias("_before"))
    s = s.join(offsets, "_slice")
    mark = F.greatest(F.col("_in"), F.col("_before"))
    return s.withColumn("watermark", F.timestamp_micros(F.unix_micros(mark) - F.lit(1000))).drop(
        "_slice", "_in", "_before"
    )


def late_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements a day-window stream with an ascending watermark (no allowed
    lateness) would drop: those whose day had ended at or before their watermark."""
    t = inputs.settlement_keys(spark, data_dir).select("log_id", "settle_time", "received_at")
    w = ascending_watermarks(t, ["received_at", "log_id"], "settle_time")
    day_end = F.timestamp_micros(F.unix_micros(floor_time("settle_time", "1 day")) + F.lit(duration_micros("1 day")))
    return w.where(day_end <= F.col("watermark")).select("log_id", "settle_time", "received_at", "watermark")


def dedupe_settlement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct settlement line: its earliest delivery."""
    raw = _raw(spark, data_dir)
    first = raw.groupBy("value").agg(F.min(F.struct("received_at", "log_id")).alias("_first"))
    return first.select(F.col("_first.log_id").alias("log_id"), F.col("_first.received_at").alias("received_at"), "value")


def upsert_settlement_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """A settlement table keyed by (world, room, player), merged in batches of a delivery
    day, of which the latest delivery of a key wins.

    With ``table_dir`` the table lives on there, and the next call goes on after the last merged
    batch.  Without it the table gets a new folder.
    """
    key = ["world_id", "room_id", "player_key"]
    table = state.SnapshotTable(spark, table_dir or work_dir(spark, "upsert_settlement_table"))

    def latest(rows: DataFrame) -> DataFrame:
        return state.latest_per_key(rows, key, ["received_at", "log_id"])

    def keyed(raw: DataFrame, *kept: str) -> DataFrame:
        """Valid settlements; repeated deliveries stay, as the latest row of a key is one row anyway."""
        room = F.get(F.col("fields"), records.SETTLEMENT_ROOM).alias("room_id")
        valid = records.check_settlements(raw).where(F.col("status") == "valid")
        return records.typed_from_valid(valid).select(
            "world_id", room, "player_key", "log_id", "received_at", "settle_time", "fields", *kept)

    raw = _raw(spark, data_dir)
    state.merge_arrivals(table, raw, lambda rows: keyed(rows, state.ARRIVAL_DAY), latest, key)
    current = table.read()
    return (latest(keyed(raw)) if current is None else current).select(*key, "log_id", "received_at", "settle_time", "fields")


# --------------------------------------------------------------------------- reference SQL

NORMALIZE_ENVELOPES_SQL = f"""
WITH {inputs.SETTLEMENTS_CHECKED_CTE}
SELECT log_id, received_at, fields FROM settle_checked
WHERE has_body AND strpos(header, 'worldid=') > 0
"""

QUARANTINE_SETTLEMENTS_SQL = f"""
WITH {inputs.SETTLEMENTS_CHECKED_CTE}
SELECT DISTINCT ON (log_id) log_id, received_at, status, value FROM settle_checked
"""

TYPED_SETTLEMENTS_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}
SELECT log_id, received_at, world_id, player_key, settle_time, fields FROM settlements
"""

SETTLEMENT_ETL_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}
SELECT log_id, settle_time, array_to_string(fields, '|') AS line FROM settlements
"""

EVENT_TIME_WINDOWS_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}
SELECT log_id, settle_time, date_trunc('day', settle_time) AS window_start,
       date_trunc('day', settle_time) + INTERVAL 1 DAY AS window_end
FROM settlements
"""

SETTLEMENT_FIELD_PROFILE_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE},
cells AS (
  SELECT CAST(c.i - 1 AS INTEGER) AS position, c.v AS value
  FROM (SELECT unnest(list_transform(fields, lambda x, i: {{'i': i, 'v': x}})) AS c FROM settlements)
)
SELECT position, count(*) AS records,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS integer,
       count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\\.[0-9]+')) AS decimal,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       count(DISTINCT value) AS distinct
FROM cells GROUP BY position
"""

TOP_PLAYERS_BY_DAY_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE},
counts AS (
  SELECT CAST(settle_time AS DATE) AS day, player_key, count(*) AS settlements
  FROM settlements GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY settlements DESC, player_key) AS INTEGER) AS rank,
         settlements / sum(settlements) OVER (PARTITION BY day) AS share
  FROM counts
)
SELECT day, rank, player_key, settlements, share FROM ranked WHERE rank <= 10
"""

LATE_SETTLEMENTS_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE},
marked AS (
  SELECT log_id, settle_time, received_at,
         max(settle_time) OVER (ORDER BY received_at, log_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MILLISECOND AS watermark
  FROM settlements
)
SELECT * FROM marked WHERE date_trunc('day', settle_time) + INTERVAL 1 DAY <= watermark
"""

DEDUPE_SETTLEMENT_LINES_SQL = """
SELECT arg_min(log_id, (received_at, log_id)) AS log_id,
       timezone('UTC', min(received_at)) AS received_at, value
FROM match_logs GROUP BY value
"""

UPSERT_SETTLEMENT_TABLE_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}
SELECT DISTINCT ON (world_id, fields[3], player_key)
       world_id, fields[3] AS room_id, player_key, log_id, received_at, settle_time, fields
FROM settlements ORDER BY world_id, fields[3], player_key, received_at DESC, log_id DESC
"""

PARSE_HEADERS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (log_id) log_id,
         list_transform(list_filter(string_split(split_part(value, '|', 1), '&'), lambda p: p <> ''),
                        lambda p: {'k': split_part(p, '=', 1),
                                   'v': CASE WHEN strpos(p, '=') > 0 THEN p[strpos(p, '=') + 1:] ELSE '' END}) AS e
  FROM match_logs
),
d AS (
  SELECT log_id, list_filter(e, lambda x, i: NOT list_contains(list_transform(e[i + 1:], lambda y: y.k), x.k)) AS e
  FROM h
)
SELECT log_id, map_from_entries(list_transform(e, lambda x: (x.k, x.v))) AS header,
       list_extract(list_filter(e, lambda x: x.k = '__addcol1__worldid'), 1).v AS world_id
FROM d
"""

TABLE_APPEND_STREAM_SQL = "SELECT value FROM match_logs"

SETTLEMENTS_PER_WORLD_DAY_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}
SELECT world_id, date_trunc('day', settle_time) AS window_start, count(*) AS settlements,
       count(DISTINCT player_key) AS players
FROM settlements GROUP BY ALL
"""
