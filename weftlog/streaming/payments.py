"""Streaming order and transaction jobs: reconciliation, hourly counts, order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.time import duration_micros
from weftlog.operators import records, state
from weftlog.plans import inputs
from weftlog.plans.payments import MATCHED, NO_ORDER, NO_TX, RECONCILE_LOG_COLUMNS, TOLERANCE, with_messages
from weftlog.sources.workspace import work_dir
from weftlog.streaming.correlation import plain_time
from weftlog.streaming.inputs import LATENESS, order_stream, transaction_stream
from weftlog.streaming.replay import END_OF_INPUT
from weftlog.streaming.runner import Replay, Source


def _replay(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> Replay:
    return Replay(
        spark, name,
        {t: Source(inputs.raw(spark, data_dir, t), "received_at", ["received_at"]) for t in tables},
    )


def reconcile_stream_rows(orders: DataFrame, txs: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Stream-stream full outer join of paid orders and transactions on tx_id with
    event times at most ``tolerance`` apart.

    A match is emitted as soon as both records are there; a record without partner is
    emitted (with NULLs for the other side) once the watermark passes its time plus the
    tolerance, which is also when its state is evicted.  A matched record never raises
    an alert.
    """
    tol = duration_micros(tolerance) // 1_000_000
    o = orders.where(F.col("tx_id").isNotNull()).select(
        F.col("tx_id").alias("o_tx_id"), F.col("line_id").alias("order_line_id"), "order_id",
        F.col("event_time").alias("order_time"),
    )
    t = txs.select(
        F.col("tx_id").alias("t_tx_id"), F.col("line_id").alias("tx_line_id"), "channel",
        F.col("event_time").alias("tx_time"),
    )
    cond = (
        (F.col("o_tx_id") == F.col("t_tx_id"))
        & (F.col("tx_time") >= F.col("order_time") - F.expr(f"INTERVAL {tol} SECONDS"))
        & (F.col("tx_time") <= F.col("order_time") + F.expr(f"INTERVAL {tol} SECONDS"))
    )
    j = o.join(t, cond, "full")
    status = (
        F.when(F.col("order_line_id").isNull(), NO_ORDER)
        .when(F.col("tx_line_id").isNull(), NO_TX)
        .otherwise(MATCHED)
    )
    return j.select(
        F.coalesce("o_tx_id", "t_tx_id").alias("tx_id"),
        "order_line_id", "order_id", plain_time("order_time").alias("order_time"),
        "tx_line_id", plain_time("tx_time").alias("tx_time"), "channel",
        status.alias("status"),
    )


def reconcile_stream(spark: SparkSession, data_dir: str, tolerance: str = TOLERANCE,
                     lateness: str = LATENESS) -> DataFrame:
    """Typed order/transaction matching over both logs read as streams."""
    rp = _replay(spark, data_dir, "reconcile_stream", [inputs.ORDER_LINES, inputs.TX_LINES])

    def start(streams):
        r = reconcile_stream_rows(order_stream(streams[inputs.ORDER_LINES], lateness),
                                  transaction_stream(streams[inputs.TX_LINES], lateness), tolerance)
        out = r.select("tx_id", "order_line_id", "order_time", "tx_line_id", "tx_time", "status")
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)


def reconcile_logs_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """The reconciliation job as a stream; each status goes to its own sink folder,
    written per micro-batch so a replayed batch overwrites rather than repeats."""
    rp = _replay(spark, data_dir, "reconcile_logs_stream", [inputs.ORDER_LINES, inputs.TX_LINES])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*RECONCILE_LOG_COLUMNS).write.mode("overwrite").partitionBy("status").parquet(
            f"{rp.sink}/batch={batch_id}"
        )

    def start(streams):
        r = reconcile_stream_rows(order_stream(streams[inputs.ORDER_LINES], lateness),
                                  transaction_stream(streams[inputs.TX_LINES], lateness))
        return with_messages(r).writeStream.foreachBatch(write_batch)

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink).select(*RECONCILE_LOG_COLUMNS)


def order_counts_by_hour_stream(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Order creations and payments per UTC hour, each hour emitted once closed."""
    rp = _replay(spark, data_dir, "order_counts_by_hour_stream", [inputs.ORDER_LINES])

    def start(streams):
        o = order_stream(streams[inputs.ORDER_LINES], lateness, "1 hour")
        kind = F.lower(F.col("event_type"))
        o = o.where(kind.isin("create", "pay")).withColumn("event_type", kind)
        agg = o.groupBy(F.window("opens", "1 hour"), "event_type").agg(F.count(F.lit(1)).alias("records"))
        out = agg.select(F.col("window.start").alias("hour"), "event_type", "records")
        return out.writeStream.format("parquet").option("path", rp.sink).outputMode("append")

    rp.run(start)
    rp.metrics_frame().write.parquet(f"{rp.root}/metrics")
    return spark.read.parquet(rp.sink)


def order_status_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order state table kept current from the order log read as a stream: each
    micro-batch is reduced to partial order states and merged (idempotently) into the
    snapshot table; malformed lines are quarantined per batch."""
    rp = _replay(spark, data_dir, "order_status_table_stream", [inputs.ORDER_LINES])
    table = state.SnapshotTable(spark, work_dir(spark, "order_status_table_stream_table"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = records.check_orders(batch.where(~F.col(END_OF_INPUT)))
        checked.persist()
        checked.where(F.col("status") != "valid").select(
            "line_id", "received_at", F.col("status").alias("reason"), "value"
        ).write.mode("overwrite").parquet(f"{rp.sink}/quarantine/batch={batch_id}")
        valid = checked.where(F.col("status") == "valid")
        table.merge(state.order_partials(valid), state.merge_order_states, ["order_id"], batch_id=str(batch_id))
        checked.unpersist()

    def start(streams):
        return streams[inputs.ORDER_LINES].writeStream.foreachBatch(write_batch)

    rp.run(start)
    return state.order_status(table.read())
