"""Typed, watermarked, deduplicated record streams from raw log streams.

The order of steps matters: validity filters keep the end-of-input marker, the
watermark is defined on the event time, the marker is removed by a filter on that same
event-time column (so Catalyst cannot push it below the watermark), and only then are
repeated deliveries dropped within the watermark.

For windowed jobs the watermark runs on ``opens``, the start of a record's window, and
lags by the window's length plus the allowed lateness.  A record is then late only when
its whole window ended longer ago than that, however early in the window it falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftlog.functions.time import duration_micros, floor_time
from weftlog.operators import records
from weftlog.streaming.replay import END_OF_INPUT, end_time

LATENESS = "3 days"


def _marked(df: DataFrame) -> F.Column:
    return F.col(END_OF_INPUT)


def watermarked(df: DataFrame, event_time: str, lateness: str) -> DataFrame:
    """Watermark ``event_time`` and drop the end-of-input marker after it."""
    return df.withWatermark(event_time, lateness).where(F.col(event_time) < end_time())


def _distinct_records(typed: DataFrame, id_col: str, event_time: str, lateness: str | None, window: str | None) -> DataFrame:
    """One row per id, watermarked on the event time or, with ``window``, on ``opens``."""
    if window is None:
        marked = watermarked(typed, event_time, lateness)
    else:
        delay = duration_micros(window) + (duration_micros(lateness) if lateness else 0)
        marked = watermarked(typed.withColumn("opens", floor_time(event_time, window)), "opens", f"{delay} microseconds")
    return marked.dropDuplicatesWithinWatermark([id_col]).drop(END_OF_INPUT)


def settlement_stream(raw: DataFrame, lateness: str | None = LATENESS, window: str | None = None) -> DataFrame:
    """Valid settlements, event time ``settle_time``, one row per ``log_id``."""
    checked = records.check_settlements(raw)
    kept = checked.where((F.col("status") == "valid") | _marked(checked)).drop("status")
    typed = records.typed_from_valid(kept).select(
        "log_id", "received_at", "world_id", "player_key", "settle_time", "fields", END_OF_INPUT
    )
    typed = typed.withColumn(
        "settle_time", F.when(F.col(END_OF_INPUT), end_time()).otherwise(F.col("settle_time"))
    )
    return _distinct_records(typed, "log_id", "settle_time", lateness, window)


def stats_stream(raw: DataFrame, lateness: str | None = LATENESS, window: str | None = None,
                 event_time: str = "received_at") -> DataFrame:
    """Valid statistics records, one row per ``stat_id``; ``event_time`` may also be ``ingest_time``."""
    checked = records.check_stats(raw)
    kept = checked.where((F.col("status") == "valid") | _marked(checked))
    typed = records.stats_from_valid(kept)
    return _distinct_records(typed, "stat_id", event_time, lateness, window)


def order_stream(raw: DataFrame, lateness: str | None = LATENESS, window: str | None = None) -> DataFrame:
    """Valid order records, event time ``event_time``, one row per ``line_id``."""
    checked = records.check_orders(raw)
    typed = checked.where((F.col("status") == "valid") | _marked(checked)).select(
        "line_id", "received_at", "order_id", "event_type", "tx_id",
        F.when(F.col(END_OF_INPUT), end_time()).otherwise(F.col("event_time")).alias("event_time"),
        END_OF_INPUT,
    )
    return _distinct_records(typed, "line_id", "event_time", lateness, window)


def transaction_stream(raw: DataFrame, lateness: str | None = LATENESS, window: str | None = None) -> DataFrame:
    """Valid transaction records, event time ``event_time``, one row per ``line_id``."""
    checked = records.check_transactions(raw)
    typed = checked.where((F.col("status") == "valid") | _marked(checked)).select(
        "line_id", "received_at", "tx_id", "channel",
        F.when(F.col(END_OF_INPUT), end_time()).otherwise(F.col("event_time")).alias("event_time"),
        END_OF_INPUT,
    )
    return _distinct_records(typed, "line_id", "event_time", lateness, window)
