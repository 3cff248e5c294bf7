"""Streaming word counts over chat text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.operators import aggregates, state
from weftlog.plans import inputs
from weftlog.streaming.inputs import watermarked
from weftlog.streaming.replay import END_OF_INPUT
from weftlog.streaming.runner import Replay, Source


def _replay(spark: SparkSession, data_dir: str, name: str) -> Replay:
    chat = inputs.raw(spark, data_dir, inputs.CHAT_LINES)
    return Replay(spark, name, {"chat_lines": Source(chat, "sent_at", ["sent_at"])})


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-word totals, updated per micro-batch (update mode).

    Each micro-batch writes the totals of the words it changed into its own folder
    (overwritten if the batch is replayed); a word's current total is the one from its
    latest batch.
    """
    rp = _replay(spark, data_dir, "word_count_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rp.sink}/batch={batch_id}")

    def start(streams):
        chat = streams["chat_lines"].where(~F.col(END_OF_INPUT))
        counts = aggregates.tokenize(chat).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return counts.writeStream.outputMode("update").foreachBatch(write_batch)

    rp.run(start)
    return current_totals(spark.read.parquet(rp.sink))


def current_totals(changes: DataFrame) -> DataFrame:
    """The latest total per word from a per-batch changelog of totals."""
    return state.latest_per_key(changes.select("word", "count", "batch"), ["word"], ["batch"]).select("word", "count")


def word_count_by_day_stream(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Per-day word counts, each (day, word) emitted once after its window closes."""
    rp = _replay(spark, data_dir, "word_count_by_day_stream")

    def start(streams):
        chat = watermarked(streams["chat_lines"], "sent_at", lateness)
        t = aggregates.tokenize(chat, keep=("sent_at",))
        agg = t.groupBy(F.window("sent_at", "1 day"), "word").agg(F.count(F.lit(1)).alias("count"))
        out = agg.select(F.col("window.start").alias("window_start"), "word", "count")
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)
