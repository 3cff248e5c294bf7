"""What players did: play sessions, and abuse reports by the world they were playing in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftlog.functions.text import nth_field
from weftlog.functions.time import duration_micros, floor_time, utc_date
from weftlog.operators import records
from weftlog.operators.sequences import first_at_or_after
from weftlog.plans import inputs

SESSION_GAP = "30 minutes"
ABUSE_FIELD = 7
PLAYER, DAY = "player_key", "day"


def merge_intervals(rows: DataFrame, key: str, start: str, end: str, gap: str, bucket: str = "1 day") -> DataFrame:
    """Add ``session_start``: where the chain of intervals begins that each row's interval belongs to.

    Intervals of one ``key`` belong together if they overlap or the break between them is at most
    ``gap``, directly or through others.  Rows are ordered by start within ``(key, bucket)``.  The
    largest end and the last beginning of earlier buckets come from small per-bucket tables, so a
    busy key is spread over tasks, however long its intervals are.
    """
    by_time = ["_s", "_e"]
    t = rows.withColumns({"_s": F.unix_micros(start), "_e": F.unix_micros(end), "_b": floor_time(start, bucket)})
    inside = Window.partitionBy(key, "_b").orderBy(*by_time)
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, column: str, name: str) -> DataFrame:
        """Add ``name``: the largest ``column`` of the key's earlier buckets."""
        per = df.groupBy(key, "_b").agg(F.max(column).alias("_m")).select(key, "_b", F.max("_m").over(earlier).alias(name))
        return df.join(per, [key, "_b"])

    t = carried(t, "_e", "_before").withColumn(
        "_open", F.greatest("_before", F.max("_e").over(inside.rowsBetween(Window.unboundedPreceding, -1))))
    begins = F.col("_open").isNull() | (F.col("_s") > F.col("_open") + duration_micros(gap))
    t = carried(t.withColumn("_new", F.when(begins, F.col("_s"))), "_new", "_last")
    own = F.max("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return t.withColumn("session_start", F.timestamp_micros(F.coalesce(own, "_last"))).drop(
        *by_time, "_b", "_before", "_open", "_new", "_last")


def player_sessions(spark: SparkSession, data_dir: str, gap: str = SESSION_GAP) -> DataFrame:
    """Each player's play sessions: matches whose times overlap or lie at most ``gap`` apart.

    A match whose start time is unreadable or after its settle time counts as starting there.
    """
    played = records.settlement_intervals(inputs.raw(spark, data_dir, inputs.MATCH_LOGS))
    per_match = merge_intervals(played, PLAYER, "start", "settle_time", gap).groupBy(
        PLAYER, "session_start", "world_id", "room_id").agg(F.max("settle_time").alias("end"))
    return per_match.groupBy(PLAYER, "session_start").agg(
        F.max("end").alias("session_end"), F.count("*").alias("matches"), F.count_distinct("world_id").alias("worlds"))


def nearest_settlement(stats: DataFrame, settlements: DataFrame) -> DataFrame:
    """``stats`` (player_key, t, score) with the ``world_id`` of the player's nearest settlement of the same UTC day.

    Settlements (player_key, t, log_id, world_id) may lie before or after; of equally near ones the
    earlier counts, then the smaller id.  Both directions are looked up per hour of a player's day.
    """
    both = stats.withColumn("side", F.lit(0)).unionByName(settlements.withColumn("side", F.lit(1)), allowMissingColumns=True)
    both = both.withColumns({DAY: utc_date("t"), "us": F.unix_micros("t"), "back": -F.unix_micros("t")})
    hour = F.floor(F.col("us") / duration_micros("1 hour"))
    at = lambda time: F.when(F.col("side") == 1, F.struct(F.col(time).alias("us"), "log_id", "world_id"))
    both = first_at_or_after(both, [PLAYER, DAY], ["us", "side"], hour, at("us"), "after")
    both = first_at_or_after(both, [PLAYER, DAY], ["back", "side"], -hour, at("back"), "before")
    wait, ago = F.col("after.us") - F.col("us"), F.col("us") + F.col("before.us")
    nearest = F.when(F.col("after").isNull() | (ago <= wait), F.col("before.world_id")).otherwise(F.col("after.world_id"))
    return both.where("side = 0").withColumn("world_id", nearest).select(*stats.columns, DAY, "world_id")


def _abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, second of arrival and abuse score (null if unreadable) of every valid statistics line."""
    text = nth_field(F.col("value"), "|", ABUSE_FIELD)
    raw = records.distinct_deliveries(inputs.raw(spark, data_dir, inputs.PLAYER_STATS), ["stat_id", "received_at", "value"])
    return raw.where(records.stats_status("value") == "valid").select(
        nth_field(F.col("value"), "|", records.STATS_KEY).alias(PLAYER), records.ingest_second("received_at").alias("t"),
        F.when(text.rlike(r"^[0-9]{1,9}\z"), text.cast("int")).alias("score"))


def abuse_by_world_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abuse scores per world and UTC day; a statistics line counts for the world of its player's nearest settlement."""
    stats = _abuse_scores(spark, data_dir)
    settlements = inputs.settlement_keys(spark, data_dir).select(PLAYER, F.col("settle_time").alias("t"), "log_id", "world_id")
    return nearest_settlement(stats, settlements).groupBy("world_id", DAY).agg(
        F.count("*").alias("stats"), F.count_distinct(PLAYER).alias("players"), F.count("score").alias("scored"),
        F.count_if(F.col("score") > 0).alias("abusive"), F.avg("score").alias("mean_score"))


def attach_messages(cases: DataFrame, chat: DataFrame) -> DataFrame:
    """``cases`` (player_key, day and any others) with a row per message that the player sent that UTC day.

    ``chat`` has msg_id, player_id, sent_at and value.  Repeated deliveries count once, and null
    texts are no messages; a case without messages has one row with nulls.  Cases meet messages
    by the hour, so the messages of a player who writes all day are spread over tasks.
    """
    hour = F.floor(F.pmod(F.unix_micros("sent_at"), F.lit(duration_micros("1 day"))) / duration_micros("1 hour"))
    sent = chat.where("value is not null").select(
        F.col("player_id").cast("string").alias(PLAYER), utc_date("sent_at").alias(DAY), hour.alias("_hour"), "msg_id", "sent_at", "value")
    hourly = cases.withColumn("_hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
    found = hourly.join(sent, [PLAYER, DAY, "_hour"]).distinct().drop("_hour")
    silent = cases.join(sent.select(PLAYER, DAY).distinct(), [PLAYER, DAY], "left_anti")
    return found.unionByName(silent, allowMissingColumns=True)


def abuse_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moderators need of each player and day with an abuse score above 0: the reports, matches and messages."""
    reported = _abuse_scores(spark, data_dir).where("score > 0").groupBy(PLAYER, utc_date("t").alias(DAY)).agg(
        F.count("*").alias("reports"), F.max("score").alias("worst_score"))
    played = inputs.settlement_keys(spark, data_dir).groupBy(PLAYER, utc_date("settle_time").alias(DAY)).agg(
        F.count("*").alias("settlements"))
    cases = reported.join(played, [PLAYER, DAY], "left").fillna(0, ["settlements"])
    return attach_messages(cases, inputs.raw(spark, data_dir, inputs.CHAT_LINES))


# --------------------------------------------------------------------------- reference SQL

PLAYER_SESSIONS_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE},
m AS (
  SELECT player_key, world_id, fields[3] AS room_id, settle_time,
         CASE WHEN regexp_full_match(fields[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') END AS begun
  FROM settlements
),
i AS (SELECT * EXCLUDE begun, CASE WHEN begun <= settle_time THEN begun ELSE settle_time END AS start FROM m),
o AS (
  SELECT *, max(settle_time) OVER (PARTITION BY player_key ORDER BY start, settle_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open FROM i
),
s AS (
  SELECT *, sum(CASE WHEN open IS NULL OR start > open + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY player_key ORDER BY start, settle_time ROWS UNBOUNDED PRECEDING) AS session FROM o
)
SELECT player_key, min(start) AS session_start, max(settle_time) AS session_end,
       count(DISTINCT (world_id, room_id)) AS matches, count(DISTINCT world_id) AS worlds
FROM s GROUP BY player_key, session
"""

ABUSE_BY_WORLD_DAY_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}, {inputs.STATS_CTE},
near AS (
  SELECT p.stat_id, arg_min(s.world_id, (abs(epoch_us(s.settle_time) - epoch_us(p.ingest_time)), s.settle_time, s.log_id)) AS world_id
  FROM stats p JOIN settlements s ON s.player_key = p.player_key AND CAST(s.settle_time AS DATE) = CAST(p.ingest_time AS DATE)
  GROUP BY ALL
),
r AS (
  SELECT world_id, CAST(ingest_time AS DATE) AS day, player_key,
         CASE WHEN regexp_full_match(fields[8], '[0-9]{{1,9}}') THEN CAST(fields[8] AS INTEGER) END AS score
  FROM stats LEFT JOIN near USING (stat_id)
)
SELECT world_id, day, count(*) AS stats, count(DISTINCT player_key) AS players, count(score) AS scored,
       count(*) FILTER (WHERE score > 0) AS abusive, avg(score) AS mean_score
FROM r GROUP BY ALL
"""

ABUSE_CASES_SQL = f"""
WITH {inputs.SETTLEMENTS_CTE}, {inputs.STATS_CTE},
cases AS (
  SELECT player_key, CAST(ingest_time AS DATE) AS day, count(*) AS reports, max(CAST(fields[8] AS INTEGER)) AS worst_score
  FROM stats WHERE CASE WHEN regexp_full_match(fields[8], '[0-9]{{1,9}}') THEN CAST(fields[8] AS INTEGER) > 0 ELSE false END
  GROUP BY ALL
),
sent AS (
  SELECT DISTINCT ON (msg_id) msg_id, timezone('UTC', sent_at) AS sent_at, CAST(player_id AS VARCHAR) AS player_key, value
  FROM chat_lines WHERE value IS NOT NULL
)
SELECT c.player_key, c.day, reports, worst_score,
       (SELECT count(*) FROM settlements s WHERE s.player_key = c.player_key AND CAST(s.settle_time AS DATE) = c.day) AS settlements,
       msg_id, sent_at, value
FROM cases c LEFT JOIN sent ON sent.player_key = c.player_key AND CAST(sent.sent_at AS DATE) = c.day
"""
