"""Streaming settlement x statistics jobs: windowed joins, co-groups and pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.text import join_fields
from weftlog.operators import records
from weftlog.plans import inputs
from weftlog.plans.enrichment import ENRICHED_RIGHT_WIDTH, KEY, PAD
from weftlog.sources.files import write_lines
from weftlog.streaming import pairing
from weftlog.streaming.inputs import LATENESS, settlement_stream, stats_stream
from weftlog.streaming.runner import Replay, Source

DAY = "1 day"


def _replay(spark: SparkSession, data_dir: str, name: str) -> Replay:
    return Replay(
        spark,
        name,
        {
            "match_logs": Source(inputs.raw(spark, data_dir, inputs.MATCH_LOGS), "received_at", ["received_at"]),
            "player_stats": Source(inputs.raw(spark, data_dir, inputs.PLAYER_STATS), "received_at", ["received_at"]),
        },
    )


def _sides(streams: dict[str, DataFrame], lateness: str | None, window: str | None = DAY) -> tuple[DataFrame, DataFrame]:
    return settlement_stream(streams["match_logs"], lateness, window), stats_stream(streams["player_stats"], lateness, window)


def plain_time(col: str) -> F.Column:
    """A copy of an event-time column without its watermark marking, so that a stream
    side has a single event-time column (here the window) for state eviction."""
    return F.timestamp_micros(F.unix_micros(F.col(col)))


def windowed_left_join_stream(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Stream-stream join of settlements and statistics on player and UTC day window.

    Matches are emitted as soon as both records have arrived; with ``how="left"`` an
    unmatched settlement is emitted once the watermark closes its window.  Both sides'
    state is evicted by the watermark on the window.
    """
    lw = left.withColumn("window", F.window("opens", DAY)).drop("opens")
    rw = right.withColumn("window", F.window("opens", DAY)).drop("opens")
    l_ = lw.alias("l")
    r_ = rw.alias("r")
    cond = (F.col("l.player_key") == F.col("r.player_key")) & (F.col("l.window") == F.col("r.window"))
    return l_.join(r_, cond, how)


def _join_rows(j: DataFrame) -> DataFrame:
    return j.select(
        F.col("l.player_key").alias(KEY),
        F.col("l.window.start").alias("window_start"),
        F.col("l.log_id").alias("log_id"),
        F.col("l.settle_time").alias("settle_time"),
        F.col("r.stat_id").alias("stat_id"),
        F.col("r.received_at").alias("right_time"),
        F.when(F.col("r.stat_id").isNull(), "left_only").otherwise("matched").alias("status"),
    )


def window_left_join_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """The windowed left join over both logs read as streams."""
    rp = _replay(spark, data_dir, "window_left_join_stream")

    def start(streams):
        left, right = _sides(streams, lateness)
        out = _join_rows(windowed_left_join_stream(left, right))
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)


def early_emit_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Windowed-join matches emitted as soon as both records have arrived (inner join:
    nothing waits for the day window to close)."""
    rp = _replay(spark, data_dir, "early_emit_stream")

    def start(streams):
        left, right = _sides(streams, lateness)
        out = _join_rows(windowed_left_join_stream(left, right, how="inner"))
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    return spark.read.parquet(rp.sink)


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-window left join with an ascending watermark and no allowed lateness,
    so that records of days already over are dropped; returns, per micro-batch, the rows read,
    the rows dropped behind the watermark and the state kept."""
    rp = _replay(spark, data_dir, "late_rows_stream")

    def start(streams):
        left, right = _sides(streams, None)
        out = _join_rows(windowed_left_join_stream(left, right))
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    return rp.metrics_frame()


def enrich_settlements_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """The flagship enrichment as a streaming job; each micro-batch's rows are written
    idempotently (per batch id) as Parquet rows and as text lines."""
    rp = _replay(spark, data_dir, "enrich_settlements_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{rp.sink}/rows/batch={batch_id}")
        write_lines(batch, f"{rp.sink}/lines/batch={batch_id}", mode="overwrite")
        batch.unpersist()

    def start(streams):
        left, right = _sides(streams, lateness)
        right = right.withColumn("rfields", records.stats_with_time(right))
        j = windowed_left_join_stream(left, right)
        padded = F.coalesce(F.col("r.rfields"), F.array_repeat(F.lit(PAD), ENRICHED_RIGHT_WIDTH))
        out = j.select(
            F.col("l.log_id").alias("log_id"),
            F.col("r.stat_id").alias("stat_id"),
            F.when(F.col("r.stat_id").isNull(), "left_only").otherwise("matched").alias("status"),
            join_fields(F.concat(F.col("l.fields"), padded)).alias("line"),
        )
        return out.writeStream.foreachBatch(write_batch)

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(f"{rp.sink}/rows").select("log_id", "stat_id", "status", "line")


def window_cogroup_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Per player and day window, both sides' ids, emitted once the window closes."""
    rp = _replay(spark, data_dir, "window_cogroup_stream")

    def start(streams):
        left, right = _sides(streams, lateness)
        tagged = left.select(KEY, "opens", F.col("settle_time").alias("t"), F.col("log_id").alias("id"), F.lit(0).alias("side"))
        tagged = tagged.unionByName(
            right.select(KEY, "opens", F.col("received_at").alias("t"), F.col("stat_id").alias("id"), F.lit(1).alias("side"))
        )

        def ids(side: int):
            items = F.collect_list(F.when(F.col("side") == side, F.struct("t", "id")))
            return F.transform(F.array_sort(items), lambda x: x["id"])

        g = tagged.groupBy(KEY, F.window("opens", DAY).alias("window")).agg(
            ids(0).alias("left_ids"), ids(1).alias("right_ids")
        )
        out = g.select(KEY, F.col("window.start").alias("window_start"), "left_ids", "right_ids")
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)


def _pairing_replay(spark: SparkSession, data_dir: str, name: str) -> Replay:
    rp = _replay(spark, data_dir, name)
    rp.session.conf.set("spark.sql.streaming.stateStore.providerClass", pairing.STATE_STORE)
    return rp


def _pairing_sides(streams: dict[str, DataFrame], lateness: str) -> tuple[DataFrame, DataFrame]:
    """Both logs, each watermarked on the very time that it is paired by."""
    return settlement_stream(streams["match_logs"], lateness), stats_stream(
        streams["player_stats"], lateness, event_time="ingest_time")


def _pairs(left: DataFrame, right: DataFrame, right_time: str, lpay: str, rpay: str, timeout: str,
           key_buckets: int) -> DataFrame:
    return pairing.pair_stream(
        left, right, key=KEY, left_time="settle_time", right_time=right_time,
        left_seq="log_id", right_seq="stat_id", left_payload=lpay, right_payload=rpay, timeout=timeout,
        key_buckets=key_buckets,
    )


def _ts(us_col: str) -> F.Column:
    return F.timestamp_micros(F.col(us_col))


def pair_with_timeout_stream(
    spark: SparkSession, data_dir: str, timeout: str = "3 seconds", lateness: str = LATENESS,
    key_buckets: int = pairing.KEY_BUCKETS,
) -> DataFrame:
    """Timeout pairing over both logs read as streams; what was dropped as late is counted in ``metrics``."""
    rp = _pairing_replay(spark, data_dir, "pair_with_timeout_stream")

    def start(streams):
        left, right = _pairing_sides(streams, lateness)
        left = left.withColumn("_p", F.lit(""))
        right = right.withColumn("_p", F.lit(""))
        p = _pairs(left, right, "ingest_time", "_p", "_p", timeout, key_buckets)
        out = p.select(
            F.col("key").alias(KEY),
            F.col("left_seq").alias("log_id"),
            _ts("left_time_us").alias("left_time"),
            F.col("right_seq").alias("stat_id"),
            _ts("right_time_us").alias("right_time"),
            "status",
        )
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)


def pair_settlements_stream(
    spark: SparkSession, data_dir: str, timeout: str = "3 seconds", lateness: str = LATENESS,
    key_buckets: int = pairing.KEY_BUCKETS,
) -> DataFrame:
    """The pairing job as a stream: statistics marked ``null`` are dropped, pairs and
    lone records are rendered as lines and written per micro-batch."""
    rp = _pairing_replay(spark, data_dir, "pair_settlements_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{rp.sink}/rows/batch={batch_id}")
        write_lines(batch, f"{rp.sink}/lines/batch={batch_id}", mode="overwrite")
        batch.unpersist()

    def start(streams):
        left, right = _pairing_sides(streams, lateness)
        left = left.withColumn("_p", join_fields(F.col("fields")))
        right = right.where(F.get(F.col("fields"), 0) != records.NULL_MARK)
        right = right.withColumn("_p", join_fields(records.stats_with_time(right)))
        p = _pairs(left, right, "ingest_time", "_p", "_p", timeout, key_buckets)
        line = F.concat_ws("|", F.col("left_payload"), F.col("right_payload"))
        out = p.select(F.col("left_seq").alias("log_id"), F.col("right_seq").alias("stat_id"), "status", line.alias("line"))
        return out.writeStream.foreachBatch(write_batch)

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(f"{rp.sink}/rows").select("log_id", "stat_id", "status", "line")


