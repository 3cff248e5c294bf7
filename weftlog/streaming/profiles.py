"""Lifetime profiles of players, kept current from both logs as text files arrive.

The state has one small row per player and match and one per player with abuse scores, so
no row grows with a player's history.  Merging takes minima, maxima and distinct keys only:
repeated lines, replayed batches and any cut into files, batches and calls give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.text import nth_field
from weftlog.operators import records
from weftlog.operators.state import SnapshotTable
from weftlog.sources import stream_lines

ABUSE_FIELD = 7
STATE_KEY = ["player_key", "world_id", "room_id"]


def abuse_score(text: Column) -> Column:
    """A score of 1 to 9 ASCII digits as a number; null for any other text."""
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), text.cast("int"))


def _checked(lines: DataFrame) -> DataFrame:
    """Only valid lines keep their ``value``; that of the others is in ``rejected``."""
    valid, value = F.col("status") == "valid", F.col("value")
    return lines.select("log", "status", F.when(~valid, value).alias("rejected"), F.when(valid, value).alias("value"))


def checked_lines(settlements: DataFrame, stats: DataFrame) -> DataFrame:
    """The lines of both logs with ``log`` and ``status``: valid, or the first reason against them.

    A valid line comes as the columns of its state, without its text, so that a batch stays small
    while it is kept for both tables.  A rejected line has its text in ``rejected``.
    """
    played = _checked(records.check_settlements(settlements.select(F.lit("settlements").alias("log"), "value")))
    reported = _checked(records.check_stats(stats.select(F.lit("stats").alias("log"), "value")))
    value, none = F.col("value"), F.lit(None)
    return records.typed_from_valid(played).select(
        "log", "status", "rejected", "player_key", "world_id", F.get("fields", records.SETTLEMENT_ROOM).alias("room_id"),
        F.col("settle_time").alias("first_settle"), F.col("settle_time").alias("last_settle"),
        none.cast("int").alias("worst_abuse"),
    ).unionByName(reported.select(
        "log", "status", "rejected", nth_field(value, "|", records.STATS_KEY).alias("player_key"),
        none.cast("string").alias("world_id"), none.cast("string").alias("room_id"),
        none.cast("timestamp").alias("first_settle"), none.cast("timestamp").alias("last_settle"),
        abuse_score(nth_field(value, "|", ABUSE_FIELD)).alias("worst_abuse"),
    ))


def _merge(states: DataFrame) -> DataFrame:
    return states.groupBy(*STATE_KEY).agg(*(f(c).alias(c) for c, f in (
        ("first_settle", F.min), ("last_settle", F.max), ("worst_abuse", F.max))))


def profile_states(valid: DataFrame) -> DataFrame:
    """Partial states of valid lines: a row per player and match, or per player without a world for statistics."""
    return _merge(valid)


def profiles(states: DataFrame) -> DataFrame:
    """One row per player: distinct matches, first and last settle time, world of the last one, worst abuse score."""
    latest = F.when(F.col("last_settle").isNotNull(), F.struct((-F.unix_micros("last_settle")).alias("time"), "world_id"))
    return states.groupBy("player_key").agg(
        F.count("last_settle").alias("matches"),
        F.min("first_settle").alias("first_settle"),
        F.max("last_settle").alias("last_settle"),
        F.min(latest).getField("world_id").alias("last_world"),
        F.max("worst_abuse").alias("worst_abuse"),
    )


def _table(spark: SparkSession, table_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{table_dir}/players")


def _rejects(spark: SparkSession, table_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{table_dir}/rejected")


def player_profiles(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The last good profile table, or None before the first batch."""
    states = _table(spark, table_dir).read()
    return None if states is None else profiles(states)


def rejected_lines(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The distinct lines that were left out: ``log``, ``value`` and ``reason``."""
    return _rejects(spark, table_dir).read()


def update_player_profiles(spark: SparkSession, settlements_dir: str, stats_dir: str, checkpoint: str, table_dir: str,
                           files_per_batch: int | None = None) -> DataFrame | None:
    """Merge all text files that arrived since the last call into the profile table, and return it.

    Later calls with the same ``checkpoint`` and ``table_dir`` go on where the last one ended.  If
    one fails, the last good table stays, and the next call takes the failed batch again.  A lost
    checkpoint is harmless too: reading all files anew changes nothing.
    """
    table, rejects = _table(spark, table_dir), _rejects(spark, table_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.where("status <> 'valid'").select("log", F.col("rejected").alias("value"), F.col("status").alias("reason")).distinct()
            rejects.merge(bad, lambda df: df.distinct(), ["log", "value"])
            table.merge(profile_states(batch.where("status = 'valid'")), _merge, STATE_KEY[:1])
        finally:
            batch.unpersist()

    lines = checked_lines(stream_lines(spark, settlements_dir, files_per_batch), stream_lines(spark, stats_dir, files_per_batch))
    query = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()
    return player_profiles(spark, table_dir)
