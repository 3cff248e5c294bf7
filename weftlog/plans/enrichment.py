"""Settlement x statistics correlation: windowed joins, co-groups and timeout pairing.

Left side: valid settlement records keyed by player (normalised field 3) at their settle
time.  Right side: valid player-statistics records keyed by field 8 at their arrival
time.  Keys compare as exact text, so a key with a leading zero or trailing blank finds
no partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.text import join_fields
from weftlog.functions.time import floor_time, utc_date
from weftlog.operators import aggregates, joins, records, sequences
from weftlog.plans import inputs
from weftlog.sources.files import write_lines
from weftlog.sources.workspace import work_dir

KEY = "player_key"
DAY = "1 day"
PAD = "-1"
ENRICHED_RIGHT_WIDTH = 10


def _left(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.settlements(spark, data_dir).select(
        "log_id", KEY, "settle_time", "world_id", "fields"
    )


def _left_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.settlement_keys(spark, data_dir).select("log_id", KEY, "settle_time", "world_id")


def _right(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stats(spark, data_dir).select(
        "stat_id", KEY, "received_at", "ingest_time", "fields"
    )


def window_left_join_rows(left: DataFrame, right: DataFrame, size: str = DAY) -> DataFrame:
    """Typed windowed left join of settlements to statistics."""
    j = joins.window_left_join(
        left.select("log_id", KEY, "settle_time"),
        right.select("stat_id", KEY, F.col("received_at").alias("right_time")),
        key=KEY,
        left_time="settle_time",
        right_time="right_time",
        size=size,
    )
    return j.select(
        KEY,
        "window_start",
        F.col("left.log_id").alias("log_id"),
        F.col("left.settle_time").alias("settle_time"),
        F.col("right.stat_id").alias("stat_id"),
        F.col("right.right_time").alias("right_time"),
        "status",
    )


def window_left_join(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Settlements left-joined to statistics of the same player and UTC day.

    Columns: player_key, window_start, log_id, settle_time, stat_id, right_time, status.
    """
    return window_left_join_rows(_left_keys(spark, data_dir), _right(spark, data_dir), size)


def window_left_join_first_only(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """The windowed left join where only the earliest settlement of a group that has
    statistics is paired; the group's later settlements give no row."""
    j = joins.window_left_join_first_only(
        _left_keys(spark, data_dir).select("log_id", KEY, "settle_time"),
        _right(spark, data_dir).select("stat_id", KEY, F.col("received_at").alias("right_time")),
        key=KEY,
        left_time="settle_time",
        right_time="right_time",
        left_seq="log_id",
        size=size,
    )
    return j.select(
        KEY,
        "window_start",
        F.col("left.log_id").alias("log_id"),
        F.col("left.settle_time").alias("settle_time"),
        F.col("right.stat_id").alias("stat_id"),
        F.col("right.right_time").alias("right_time"),
        "status",
    )


def _render(left_line: F.Column, right_line: F.Column, pad_width: int) -> F.Column:
    padded = F.coalesce(right_line, join_fields(F.array_repeat(F.lit(PAD), pad_width)))
    return F.concat(left_line, F.lit("|"), padded)


def enrich_rows(left: DataFrame, right: DataFrame, pad_width: int = ENRICHED_RIGHT_WIDTH) -> DataFrame:
    """Settlement lines joined with the day's statistics lines of the same player."""
    rs = right.select("stat_id", KEY, "received_at", records.stats_with_time(right).alias("rfields"))
    j = joins.window_left_join(
        left.select("log_id", KEY, "settle_time", F.col("fields").alias("lfields")),
        rs, key=KEY, left_time="settle_time", right_time="received_at", size=DAY,
    )
    return j.select(
        F.col("left.log_id").alias("log_id"),
        F.col("right.stat_id").alias("stat_id"),
        "status",
        _render(join_fields(F.col("left.lfields")), join_fields(F.col("right.rfields")), pad_width).alias("line"),
    )


def enrich_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship enrichment: each valid settlement with every statistics line of the
    same player on the same UTC day (67 fields), or padded with ten ``-1`` fields.

    Also writes the invalid lines of both inputs, with reasons, to a quarantine folder
    and the output lines to a text folder; returns log_id, stat_id, status, line.
    """
    out_dir = work_dir(spark, "enrich_settlements")
    quarantine_invalid(spark, data_dir, f"{out_dir}/quarantine")
    result = enrich_rows(_left(spark, data_dir), _right(spark, data_dir))
    result.write.parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    write_lines(written, f"{out_dir}/lines")
    return written


def quarantine_invalid(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the invalid settlement and statistics lines with their reasons."""
    sett = records.check_settlements(inputs.raw(spark, data_dir, inputs.MATCH_LOGS))
    stat = records.check_stats(inputs.raw(spark, data_dir, inputs.PLAYER_STATS))
    bad = (
        sett.where(F.col("status") != "valid")
        .select(F.lit(inputs.MATCH_LOGS).alias("source"), F.col("log_id").alias("id"),
                "received_at", F.col("status").alias("reason"), "value")
        .unionByName(
            stat.where(F.col("status") != "valid").select(
                F.lit(inputs.PLAYER_STATS).alias("source"), F.col("stat_id").alias("id"),
                "received_at", F.col("status").alias("reason"), "value")
        )
        .dropDuplicates(["source", "id"])
    )
    bad.write.partitionBy("source").parquet(path)


def enrich_settlements_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy job's literal output: in a (player, day) group with statistics only
    the earliest settlement is emitted (once per statistics line); settlements of a
    group without statistics are padded with nine ``-1`` fields (66 fields)."""
    left = _left(spark, data_dir)
    right = _right(spark, data_dir)
    rs = right.select("stat_id", KEY, "received_at", join_fields(records.stats_with_time(right)).alias("line"))
    j = joins.window_left_join_first_only(
        left.select("log_id", KEY, "settle_time", join_fields(F.col("fields")).alias("line")),
        rs, key=KEY, left_time="settle_time", right_time="received_at", left_seq="log_id", size=DAY,
    )
    return j.select(
        F.col("left.log_id").alias("log_id"),
        F.col("right.stat_id").alias("stat_id"),
        "status",
        _render(F.col("left.line"), F.col("right.line"), 9).alias("line"),
    )


def window_cogroup(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Per player and UTC day, the settlement ids and the statistics ids of the window,
    each ordered by time then id."""
    g = joins.window_cogroup(
        _left_keys(spark, data_dir), _right(spark, data_dir), key=KEY,
        left_time="settle_time", right_time="received_at", left_id="log_id", right_id="stat_id",
        size=size,
    )
    return g.select(KEY, "window_start", "left_ids", "right_ids")


def tag_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements and statistics as one side-tagged record set."""
    u = joins.tag_union(
        _left(spark, data_dir), _right(spark, data_dir), key=KEY,
        left_time="settle_time", right_time="ingest_time", left_id="log_id", right_id="stat_id",
        payload=("fields", "fields"),
    )
    return u.select("side", "id", KEY, "event_time", F.col("payload").alias("fields"))


def _partner_counts(left: DataFrame, right: DataFrame, *by: str) -> DataFrame:
    """Settlements per player and day (and ``by``), with the statistics records they find there.

    Both sides are counted before they are joined, so neither the fan-out of the join nor a
    hot player's rows meet in one task.
    """
    own = left.groupBy(*by, KEY, floor_time("settle_time", DAY).alias("window_start")).agg(
        F.count(F.lit(1)).alias("settlements")
    )
    counts = right.groupBy(KEY, floor_time("received_at", DAY).alias("window_start")).agg(
        F.count(F.lit(1)).alias("partners")
    )
    return own.join(counts, [KEY, "window_start"], "left").withColumn(
        "partners", F.coalesce(F.col("partners"), F.lit(0)).cast("bigint")
    )


def partner_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many settlements find 0, 1, 2, ... statistics records in their day window."""
    pc = _partner_counts(_left_keys(spark, data_dir), _right(spark, data_dir))
    return pc.groupBy("partners").agg(F.sum("settlements").alias("settlements"))


def enrichment_rate_by_world_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of settlements per world and UTC day that found statistics."""
    pc = _partner_counts(_left_keys(spark, data_dir), _right(spark, data_dir), "world_id")
    agg = pc.groupBy("world_id", "window_start").agg(
        F.sum("settlements").alias("settlements"),
        F.sum(F.when(F.col("partners") > 0, F.col("settlements")).otherwise(0)).alias("matched"),
    )
    return agg.withColumn("rate", F.col("matched") / F.col("settlements"))


def player_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and UTC day: settlements, statistics, settlements that found
    statistics, and statistics whose first field is the text ``null``."""
    left = _left_keys(spark, data_dir)
    right = _right(spark, data_dir)
    ls = left.groupBy(KEY, utc_date("settle_time").alias("day")).agg(F.count(F.lit(1)).alias("settlements"))
    rs = right.groupBy(KEY, utc_date("ingest_time").alias("day")).agg(
        F.count(F.lit(1)).alias("stats"),
        F.count(F.when(F.get(F.col("fields"), 0) == records.NULL_MARK, 1)).alias("null_marked"),
    )
    j = ls.join(rs, [KEY, "day"], "full")
    return j.select(
        KEY,
        "day",
        F.coalesce("settlements", F.lit(0)).alias("settlements"),
        F.coalesce("stats", F.lit(0)).alias("stats"),
        F.when(F.coalesce("stats", F.lit(0)) > 0, F.coalesce("settlements", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("matched_settlements"),
        F.coalesce("null_marked", F.lit(0)).alias("null_marked"),
    )


def stats_without_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics records with no settlement of the same player on the same UTC day."""
    left_days = _left_keys(spark, data_dir).select(KEY, floor_time("settle_time", DAY).alias("window_start")).distinct()
    right = _right(spark, data_dir).withColumn("window_start", floor_time("received_at", DAY))
    lone = right.join(left_days, [KEY, "window_start"], "left_anti")
    return lone.select("stat_id", KEY, "window_start", "received_at")


def stats_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a settlement its player's statistics line is ingested, per UTC
    day of the settle time, to choose the pairing timeout.

    delay = seconds from the settle time to the first statistics record of the same
    player ingested at or after it on the same UTC day.  Per day: settlements that have
    such a record, approximate p50/p90/p99 of the delay and the exact largest delay.
    Settlements and statistics of a player and day are ordered by time (settlements
    first on ties, so a statistics record at the same second counts) and each settlement takes the next statistics time, bucket by bucket,
    so no pairs are formed and a hot player is spread over its hours.
    """
    left = _left_keys(spark, data_dir).select(KEY, F.col("settle_time").alias("t"), F.lit(0).alias("side"))
    right = _right(spark, data_dir).select(KEY, F.col("ingest_time").alias("t"), F.lit(1).alias("side"))
    rows = left.unionByName(right).withColumn("day", utc_date("t"))
    first = sequences.first_at_or_after(
        rows, [KEY, "day"], ["t", "side"], floor_time("t", "1 hour"),
        F.when(F.col("side") == 1, F.col("t")), "first_stats",
    ).where((F.col("side") == 0) & F.col("first_stats").isNotNull()).withColumnRenamed("t", "settle_time")
    delays = first.select(
        utc_date("settle_time").alias("day"),
        ((F.unix_micros("first_stats") - F.unix_micros("settle_time")) / F.lit(1e6)).alias("delay"),
    )
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("settlements"),
        *aggregates.quantile_summary(delays, [], "delay"),
        F.max("delay").alias("max_delay"),
    )


def pair_rows(left: DataFrame, right: DataFrame, right_time: str, timeout: str) -> DataFrame:
    return joins.pair_adjacent(
        left, right, key=KEY, left_time="settle_time", right_time=right_time,
        left_seq="log_id", right_seq="stat_id", timeout=timeout,
    )


def pair_with_timeout(spark: SparkSession, data_dir: str, timeout: str = "3 seconds") -> DataFrame:
    """Each settlement paired with the adjacent statistics record of the same player
    within ``timeout``; lone records of both sides are reported."""
    left = _left_keys(spark, data_dir).select("log_id", KEY, "settle_time")
    right = _right(spark, data_dir).select("stat_id", KEY, "ingest_time")
    p = pair_rows(left, right, "ingest_time", timeout)
    return p.select(
        KEY,
        F.col("left.log_id").alias("log_id"),
        F.col("left.settle_time").alias("left_time"),
        F.col("right.stat_id").alias("stat_id"),
        F.col("right.ingest_time").alias("right_time"),
        "status",
    )


def pair_settlements(spark: SparkSession, data_dir: str, timeout: str = "3 seconds") -> DataFrame:
    """The pairing job: settlements and non-``null``-marked statistics lines of the same
    player within three seconds, rendered as lines; lone lines are unpadded.

    Writes invalid input lines to a quarantine folder and the output lines to a text
    folder; returns log_id, stat_id, status, line.
    """
    out_dir = work_dir(spark, "pair_settlements")
    quarantine_invalid(spark, data_dir, f"{out_dir}/quarantine")
    left = _left(spark, data_dir).select("log_id", KEY, "settle_time", "fields")
    stats = _right(spark, data_dir)
    right = stats.where(F.get(F.col("fields"), 0) != records.NULL_MARK).select(
        "stat_id", KEY, "ingest_time", records.stats_with_time(stats).alias("rfields")
    )
    p = pair_rows(left, right, "ingest_time", timeout)
    line = F.concat(
        F.coalesce(F.col("left.fields"), F.array().cast("array<string>")),
        F.coalesce(F.col("right.rfields"), F.array().cast("array<string>")),
    )
    result = p.select(
        F.col("left.log_id").alias("log_id"),
        F.col("right.stat_id").alias("stat_id"),
        "status",
        join_fields(line).alias("line"),
    )
    result.write.parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    write_lines(written, f"{out_dir}/lines")
    return written


# --------------------------------------------------------------------------- reference SQL

_BOTH = f"WITH {inputs.SETTLEMENTS_CTE}, {inputs.STATS_CTE}"

WINDOW_LEFT_JOIN_SQL = f"""{_BOTH}
SELECT l.player_key, date_trunc('day', l.settle_time) AS window_start, l.log_id, l.settle_time,
       r.stat_id, r.received_at AS right_time,
       CASE WHEN r.stat_id IS NULL THEN 'left_only' ELSE 'matched' END AS status
FROM settlements l LEFT JOIN stats r
  ON l.player_key = r.player_key AND date_trunc('day', l.settle_time) = date_trunc('day', r.received_at)
"""

_FIRST_ONLY_CTE = """
grp AS (
  SELECT l.*, date_trunc('day', l.settle_time) AS window_start,
         row_number() OVER (PARTITION BY l.player_key, date_trunc('day', l.settle_time)
                            ORDER BY l.settle_time, l.log_id) AS rn,
         EXISTS (SELECT 1 FROM stats r WHERE r.player_key = l.player_key
                 AND date_trunc('day', r.received_at) = date_trunc('day', l.settle_time)) AS has_right
  FROM settlements l
),
kept AS (SELECT * FROM grp WHERE NOT has_right OR rn = 1)"""

WINDOW_LEFT_JOIN_FIRST_ONLY_SQL = f"""{_BOTH}, {_FIRST_ONLY_CTE}
SELECT k.player_key, k.window_start, k.log_id, k.settle_time, r.stat_id, r.received_at AS right_time,
       CASE WHEN r.stat_id IS NULL THEN 'left_only' ELSE 'matched' END AS status
FROM kept k LEFT JOIN stats r
  ON k.player_key = r.player_key AND k.window_start = date_trunc('day', r.received_at)
"""

ENRICH_SETTLEMENTS_SQL = f"""{_BOTH}
SELECT l.log_id, r.stat_id, CASE WHEN r.stat_id IS NULL THEN 'left_only' ELSE 'matched' END AS status,
       array_to_string(list_concat(l.fields,
         CASE WHEN r.stat_id IS NULL THEN list_transform(range(10), lambda i: '-1')
              ELSE list_concat(r.fields, [strftime(r.ingest_time, '%Y-%m-%d %H:%M:%S')]) END), '|') AS line
FROM settlements l LEFT JOIN stats r
  ON l.player_key = r.player_key AND date_trunc('day', l.settle_time) = date_trunc('day', r.received_at)
"""

ENRICH_SETTLEMENTS_AS_IS_SQL = f"""{_BOTH}, {_FIRST_ONLY_CTE}
SELECT k.log_id, r.stat_id, CASE WHEN r.stat_id IS NULL THEN 'left_only' ELSE 'matched' END AS status,
       array_to_string(list_concat(k.fields,
         CASE WHEN r.stat_id IS NULL THEN list_transform(range(9), lambda i: '-1')
              ELSE list_concat(r.fields, [strftime(r.ingest_time, '%Y-%m-%d %H:%M:%S')]) END), '|') AS line
FROM kept k LEFT JOIN stats r
  ON k.player_key = r.player_key AND k.window_start = date_trunc('day', r.received_at)
"""

WINDOW_COGROUP_SQL = f"""{_BOTH},
tagged AS (
  SELECT player_key, date_trunc('day', settle_time) AS window_start, 0 AS side, settle_time AS t, log_id AS id FROM settlements
  UNION ALL
  SELECT player_key, date_trunc('day', received_at), 1, received_at, stat_id FROM stats
)
SELECT player_key, window_start,
       coalesce(list(id ORDER BY t, id) FILTER (WHERE side = 0), []::BIGINT[]) AS left_ids,
       coalesce(list(id ORDER BY t, id) FILTER (WHERE side = 1), []::BIGINT[]) AS right_ids
FROM tagged GROUP BY player_key, window_start
"""

TAG_UNION_SQL = f"""{_BOTH}
SELECT 'left' AS side, log_id AS id, player_key, settle_time AS event_time, fields FROM settlements
UNION ALL
SELECT 'right', stat_id, player_key, ingest_time, fields FROM stats
"""

_PARTNERS_CTE = """
partners AS (
  SELECT l.log_id, l.world_id, date_trunc('day', l.settle_time) AS window_start,
         (SELECT count(*) FROM stats r WHERE r.player_key = l.player_key
            AND date_trunc('day', r.received_at) = date_trunc('day', l.settle_time)) AS partners
  FROM settlements l
)"""

PARTNER_COUNT_HISTOGRAM_SQL = f"""{_BOTH}, {_PARTNERS_CTE}
SELECT partners, count(*) AS settlements FROM partners GROUP BY partners
"""

ENRICHMENT_RATE_BY_WORLD_DAY_SQL = f"""{_BOTH}, {_PARTNERS_CTE}
SELECT world_id, window_start, count(*) AS settlements, count(*) FILTER (WHERE partners > 0) AS matched,
       (count(*) FILTER (WHERE partners > 0)) / count(*) AS rate
FROM partners GROUP BY world_id, window_start
"""

PLAYER_DAY_SUMMARY_SQL = f"""{_BOTH},
l AS (SELECT player_key, CAST(settle_time AS DATE) AS day, count(*) AS settlements FROM settlements GROUP BY ALL),
r AS (SELECT player_key, CAST(ingest_time AS DATE) AS day, count(*) AS stats,
             count(*) FILTER (WHERE fields[1] = 'null') AS null_marked FROM stats GROUP BY ALL)
SELECT coalesce(l.player_key, r.player_key) AS player_key, coalesce(l.day, r.day) AS day,
       coalesce(settlements, 0) AS settlements, coalesce(stats, 0) AS stats,
       CASE WHEN coalesce(stats, 0) > 0 THEN coalesce(settlements, 0) ELSE 0 END AS matched_settlements,
       coalesce(null_marked, 0) AS null_marked
FROM l FULL JOIN r ON l.player_key = r.player_key AND l.day = r.day
"""

STATS_WITHOUT_SETTLEMENT_SQL = f"""{_BOTH}
SELECT r.stat_id, r.player_key, date_trunc('day', r.received_at) AS window_start, r.received_at
FROM stats r
WHERE NOT EXISTS (SELECT 1 FROM settlements l WHERE l.player_key = r.player_key
                  AND date_trunc('day', l.settle_time) = date_trunc('day', r.received_at))
"""


def _pairing_sql(right_filter: str, timeout_s: int, select: str) -> str:
    return f"""{_BOTH},
u AS (
  SELECT player_key, settle_time AS t, 0 AS side, log_id AS seq, log_id, settle_time AS left_time,
         NULL::BIGINT AS stat_id, NULL::TIMESTAMP AS right_time, fields AS lf, NULL::VARCHAR[] AS rf
  FROM settlements
  UNION ALL
  SELECT player_key, ingest_time, 1, stat_id, NULL, NULL, stat_id, ingest_time, NULL,
         list_concat(fields, [strftime(ingest_time, '%Y-%m-%d %H:%M:%S')])
  FROM stats WHERE {right_filter}
),
n AS (
  SELECT *,
    lag(side) OVER w AS p_side, lag(t) OVER w AS p_t, lag(log_id) OVER w AS p_log, lag(left_time) OVER w AS p_lt,
    lag(stat_id) OVER w AS p_stat, lag(right_time) OVER w AS p_rt, lag(lf) OVER w AS p_lf, lag(rf) OVER w AS p_rf,
    lead(side) OVER w AS n_side, lead(t) OVER w AS n_t
  FROM u WINDOW w AS (PARTITION BY player_key ORDER BY t, side, seq)
),
f AS (
  SELECT *,
    coalesce(p_side <> side AND t - p_t <= INTERVAL {timeout_s} SECOND, false) AS pp,
    coalesce(n_side <> side AND n_t - t <= INTERVAL {timeout_s} SECOND, false) AS pn
  FROM n
),
o AS (
  SELECT player_key,
    CASE WHEN pp AND side = 1 THEN p_log ELSE log_id END AS log_id,
    CASE WHEN pp AND side = 1 THEN p_lt ELSE left_time END AS left_time,
    CASE WHEN pp AND side = 0 THEN p_stat ELSE stat_id END AS stat_id,
    CASE WHEN pp AND side = 0 THEN p_rt ELSE right_time END AS right_time,
    CASE WHEN pp AND side = 1 THEN p_lf ELSE lf END AS lf,
    CASE WHEN pp AND side = 0 THEN p_rf ELSE rf END AS rf,
    CASE WHEN pp THEN 'matched' WHEN side = 0 THEN 'left_only' ELSE 'right_only' END AS status
  FROM f WHERE pp OR NOT pn
)
SELECT {select} FROM o
"""


PAIR_WITH_TIMEOUT_SQL = _pairing_sql(
    "true", 3, "player_key, log_id, left_time, stat_id, right_time, status"
)

PAIR_SETTLEMENTS_SQL = _pairing_sql(
    "fields[1] <> 'null'", 3,
    "log_id, stat_id, status, array_to_string(list_concat(coalesce(lf, []::VARCHAR[]), coalesce(rf, []::VARCHAR[])), '|') AS line",
)
