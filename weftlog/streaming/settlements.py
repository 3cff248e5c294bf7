"""Streaming counts over the settlement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.plans import inputs
from weftlog.streaming.inputs import LATENESS, settlement_stream
from weftlog.streaming.runner import Replay, Source


def settlements_per_world_day_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Settlements and distinct players per world and UTC day, each day emitted once
    its window closes.

    Distinct players are counted exactly by two chained windowed aggregations: first
    per (world, day, player), then per (world, day) over the first one's closed
    windows, so no group ever holds a set of players.
    """
    rp = Replay(spark, "settlements_per_world_day_stream",
                {"match_logs": Source(inputs.raw(spark, data_dir, inputs.MATCH_LOGS), "received_at", ["received_at"])})

    def start(streams):
        s = settlement_stream(streams["match_logs"], lateness, "1 day")
        per_player = s.groupBy("world_id", F.window("opens", "1 day").alias("window"), "player_key").agg(
            F.count(F.lit(1)).alias("n")
        )
        per_world = per_player.groupBy("world_id", F.window(F.window_time("window"), "1 day").alias("window")).agg(
            F.sum("n").alias("settlements"), F.count(F.lit(1)).alias("players")
        )
        out = per_world.select(
            "world_id", F.col("window.start").alias("window_start"),
            F.col("settlements").cast("bigint").alias("settlements"), "players",
        )
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)
