"""Reproductions of the legacy jobs' literal behaviour, for parity checks.

These keep the legacy jobs' quirks on purpose; the corrected jobs live in
``enrichment`` and ``payments``.

Legacy pairing: settlements are keyed by normalised field 8 and statistics by field
3; statistics lines get the wall-clock time appended; matching follows arrival order, so
a record pairs with the previous record of its key when that one came from the other
side, with no time bound; paired lines are concatenated without a separator.  Its
timers fire only when bounded input ends.  A match cancels the timer of the record that waited
last, so a key has a timer left only if a waiting record's next record is none or of its own
side.  Then, if the key's last record is a settlement, every settlement that arrived while
no statistics line was waiting is released again (even if it was paired later), and if it is
a statistics line, that line is released.  Timers of one key are taken to differ in time.

Legacy reconciliation: orders (create lines included, under the empty tx_id) and
transactions are matched in arrival order; the arriving record of a match is stored
again and the pending timer, never cancelled, later raises a false alert for it.  A
stored record alerts when its key's next record is absent or comes more than 180 s
after the time of the record that set the pending timer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.text import join_fields, split_fields
from weftlog.functions.time import duration_micros, floor_time, format_utc
from weftlog.operators import records
from weftlog.operators.sequences import neighbours
from weftlog.plans import inputs

PAIR_LEFT_KEY = 8
PAIR_RIGHT_KEY = 3


def pair_settlements_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy pairing job's behaviour (see module docstring)."""
    left = records.normalize_envelopes(inputs.raw(spark, data_dir, inputs.MATCH_LOGS)).select(
        F.get(F.col("fields"), PAIR_LEFT_KEY).alias("key"),
        "received_at",
        F.lit(0).alias("side"),
        F.col("log_id").alias("id"),
        join_fields(F.col("fields")).alias("line"),
    )
    stats = records.drop_marked(inputs.raw(spark, data_dir, inputs.PLAYER_STATS))
    right = stats.select(
        F.get(split_fields(F.col("value"), "|"), PAIR_RIGHT_KEY).alias("key"),
        "received_at",
        F.lit(1).alias("side"),
        F.col("stat_id").alias("id"),
        F.concat(F.col("value"), F.lit("|"), format_utc(F.current_timestamp())).alias("line"),
    )
    return pair_in_arrival_order(left.unionByName(right).where(F.col("key").isNotNull()))


def pair_in_arrival_order(rows: DataFrame) -> DataFrame:
    """Pairs and released rows of ``rows`` (key, received_at, side 0 or 1, id, line)."""
    n = neighbours(rows, "key", ["received_at", "side", "id"], floor_time("received_at", "1 hour"),
                   ["side", "id", "line"])
    prev, nxt = F.col("_prev"), F.col("_next")
    matched = prev.isNotNull() & (prev["side"] != F.col("side"))
    pairs = n.where(matched).select(
        "key",
        F.when(F.col("side") == 1, prev["id"]).otherwise(F.col("id")).alias("log_id"),
        F.when(F.col("side") == 0, prev["id"]).otherwise(F.col("id")).alias("stat_id"),
        F.lit("matched").alias("status"),
        F.when(F.col("side") == 1, F.concat(prev["line"], F.col("line")))
        .otherwise(F.concat(F.col("line"), prev["line"])).alias("line"),
    )
    waiting = n.where(~matched)
    timed = waiting.where(nxt.isNull() | (nxt["side"] == F.col("side"))).select("key").distinct()
    last = n.where(nxt.isNull()).join(timed, "key", "left_semi")
    ends_left = last.where(F.col("side") == 0).select("key")
    released_left = waiting.where(F.col("side") == 0).join(ends_left, "key", "left_semi").select(
        "key", F.col("id").alias("log_id"), F.lit(None).cast("long").alias("stat_id"),
        F.lit("left_only").alias("status"), "line",
    )
    released_right = last.where(F.col("side") == 1).select(
        "key", F.lit(None).cast("long").alias("log_id"), F.col("id").alias("stat_id"),
        F.lit("right_only").alias("status"), "line",
    )
    return pairs.unionByName(released_left).unionByName(released_right)


def reconcile_logs_as_is(spark: SparkSession, data_dir: str, wait: str = "180 seconds") -> DataFrame:
    """The legacy reconciliation's behaviour (see module docstring)."""
    wait_us = duration_micros(wait)
    o = records.check_orders(inputs.raw(spark, data_dir, inputs.ORDER_LINES)).where(F.col("status") == "valid")
    t = records.check_transactions(inputs.raw(spark, data_dir, inputs.TX_LINES)).where(F.col("status") == "valid")
    rows = o.select(
        F.coalesce("tx_id", F.lit("")).alias("tx_id"), "received_at", F.lit(0).alias("side"),
        "line_id", F.unix_micros("event_time").alias("t"),
    ).unionByName(
        t.select("tx_id", "received_at", F.lit(1).alias("side"), "line_id", F.unix_micros("event_time").alias("t"))
    )
    n = neighbours(rows, "tx_id", ["received_at", "side", "line_id"], floor_time("received_at", "1 hour"),
                   ["side", "line_id", "t"])
    prev, nxt = F.col("_prev"), F.col("_next")
    matched = prev.isNotNull() & (prev["side"] != F.col("side"))
    timer_from = F.when(matched, prev["t"]).otherwise(F.col("t"))
    alerts = nxt.isNull() | (nxt["t"] > timer_from + F.lit(wait_us))
    out = n.select(
        "tx_id", "side", "line_id",
        F.when(matched, F.lit("matched")).alias("m"),
        F.when(alerts, F.when(F.col("side") == 0, "missing_transaction").otherwise("missing_order")).alias("a"),
    )
    rows_out = out.select(
        "tx_id", "side", "line_id", F.explode(F.filter(F.array("m", "a"), lambda x: x.isNotNull())).alias("status")
    )
    msg = (
        F.when(F.col("status") == "matched", F.format_string("tx %s reconciled", "tx_id"))
        .when(F.col("status") == "missing_transaction", F.format_string("tx %s has no transaction", "tx_id"))
        .otherwise(F.format_string("tx %s has no order", "tx_id"))
    )
    return rows_out.select(
        "tx_id",
        F.when(F.col("side") == 0, "order").otherwise("transaction").alias("record"),
        "line_id", "status", msg.alias("message"),
    )
