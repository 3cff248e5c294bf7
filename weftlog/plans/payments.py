"""Order and payment-transaction logs: parsing, reconciliation and order state.

Orders carry ``order_id, event_type, tx_id, epoch seconds``; transactions carry
``tx_id, channel, epoch seconds``.  A paid order and its transaction share the tx_id,
compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftlog.functions.time import duration_micros, floor_time, utc_date
from weftlog.operators import aggregates, joins, records, state
from weftlog.plans import inputs
from weftlog.sources.workspace import work_dir

TOLERANCE = "180 seconds"
MATCHED, NO_TX, NO_ORDER = "matched", "missing_transaction", "missing_order"


def _quarantine(checked: DataFrame, id_col: str, path: str) -> None:
    bad = checked.where(F.col("status") != "valid").select(
        id_col, "received_at", F.col("status").alias("reason"), "value"
    )
    bad.dropDuplicates([id_col]).write.parquet(path)


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order records; rejected lines go to a quarantine folder with a reason."""
    raw = inputs.raw(spark, data_dir, inputs.ORDER_LINES)
    _quarantine(records.check_orders(raw), "line_id", work_dir(spark, "order_quarantine"))
    return records.parse_orders(raw)


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction records; rejected lines go to a quarantine folder."""
    raw = inputs.raw(spark, data_dir, inputs.TX_LINES)
    _quarantine(records.check_transactions(raw), "line_id", work_dir(spark, "tx_quarantine"))
    return records.parse_transactions(raw)


def reconcile_rows(orders: DataFrame, txs: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Band-join reconciliation of paid order records and transaction records.

    Columns: tx_id, order_line_id, order_id, order_time, tx_line_id, tx_time, channel,
    status.
    """
    o = orders.where(F.col("tx_id").isNotNull()).select(
        "tx_id", F.col("line_id").alias("order_line_id"), "order_id", F.col("event_time").alias("order_time")
    )
    t = txs.select("tx_id", F.col("line_id").alias("tx_line_id"), "channel", F.col("event_time").alias("tx_time"))
    r = joins.reconcile(o, t, key="tx_id", left_time="order_time", right_time="tx_time",
                        tolerance=tolerance, labels=(MATCHED, NO_TX, NO_ORDER))
    return r.select(
        "tx_id",
        F.col("left.order_line_id").alias("order_line_id"),
        F.col("left.order_id").alias("order_id"),
        F.col("left.order_time").alias("order_time"),
        F.col("right.tx_line_id").alias("tx_line_id"),
        F.col("right.tx_time").alias("tx_time"),
        F.col("right.channel").alias("channel"),
        "status",
    )


def reconcile(spark: SparkSession, data_dir: str, tolerance: str = TOLERANCE) -> DataFrame:
    """Orders matched to transactions by tx_id within the tolerance, plus the unmatched
    records of both sides."""
    r = reconcile_rows(inputs.orders(spark, data_dir), inputs.transactions(spark, data_dir), tolerance)
    return r.select("tx_id", "order_line_id", "order_time", "tx_line_id", "tx_time", "status")


def with_messages(rows: DataFrame) -> DataFrame:
    """Add the alert text of each reconciliation outcome."""
    msg = (
        F.when(F.col("status") == MATCHED, F.format_string("tx %s reconciled", "tx_id"))
        .when(F.col("status") == NO_TX, F.format_string("tx %s has no transaction", "tx_id"))
        .otherwise(F.format_string("tx %s has no order", "tx_id"))
    )
    return rows.withColumn("message", msg)


RECONCILE_LOG_COLUMNS = [
    "tx_id", "order_line_id", "order_id", "order_time", "tx_line_id", "tx_time", "status", "message",
]


def reconcile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation job: parse both raw logs (quarantining bad lines), reconcile
    within 180 s and write matches and each alert kind to their own folder."""
    out_dir = work_dir(spark, "reconcile_logs")
    raw_o = inputs.raw(spark, data_dir, inputs.ORDER_LINES)
    raw_t = inputs.raw(spark, data_dir, inputs.TX_LINES)
    _quarantine(records.check_orders(raw_o), "line_id", f"{out_dir}/quarantine/orders")
    _quarantine(records.check_transactions(raw_t), "line_id", f"{out_dir}/quarantine/transactions")
    rows = with_messages(reconcile_rows(records.parse_orders(raw_o), records.parse_transactions(raw_t)))
    rows.select(*RECONCILE_LOG_COLUMNS).write.partitionBy("status").parquet(f"{out_dir}/by_status")
    return spark.read.parquet(f"{out_dir}/by_status").select(*RECONCILE_LOG_COLUMNS)


def pair_orders_transactions(spark: SparkSession, data_dir: str, timeout: str = TOLERANCE) -> DataFrame:
    """Orders and transactions paired by the latest-record rule: neighbouring records
    of opposite sides per tx_id within the timeout."""
    o = inputs.orders(spark, data_dir).where(F.col("tx_id").isNotNull()).select(
        "tx_id", F.col("line_id").alias("order_line_id"), F.col("event_time").alias("order_time")
    )
    t = inputs.transactions(spark, data_dir).select(
        "tx_id", F.col("line_id").alias("tx_line_id"), F.col("event_time").alias("tx_time")
    )
    p = joins.pair_adjacent(o, t, key="tx_id", left_time="order_time", right_time="tx_time",
                            left_seq="order_line_id", right_seq="tx_line_id", timeout=timeout,
                            labels=(MATCHED, NO_TX, NO_ORDER))
    return p.select(
        "tx_id",
        F.col("left.order_line_id").alias("order_line_id"),
        F.col("left.order_time").alias("order_time"),
        F.col("right.tx_line_id").alias("tx_line_id"),
        F.col("right.tx_time").alias("tx_time"),
        "status",
    )


def reconcile_summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of reconciled payments and of each alert kind, by channel."""
    r = reconcile_rows(inputs.orders(spark, data_dir), inputs.transactions(spark, data_dir))
    hour_of = F.when(F.col("status") == NO_ORDER, F.col("tx_time")).otherwise(F.col("order_time"))
    channel = F.when(F.col("status") == NO_TX, F.lit(None).cast("string")).otherwise(F.col("channel"))
    return r.groupBy(floor_time(hour_of, "1 hour").alias("hour"), "status", channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def payment_alert_outcomes(spark: SparkSession, data_dir: str, wait: str = TOLERANCE) -> DataFrame:
    """Every alert that live reconciliation raises ``wait`` after a record's arrival, and how it ended.

    Records match on event time, alerts run on arrival time: one is raised unless a partner has
    arrived by then, and is ``resolved`` if a partner came later.  The first arrival of a partner is
    looked up within (tx_id, hour) and its surroundings, so repeated tx_ids form no pairs.
    """
    reach = duration_micros(wait)
    side = lambda df, alert: df.where("tx_id is not null").select(
        F.lit(alert).alias("alert"), "line_id", "tx_id", "event_time", "received_at", F.unix_micros("event_time").alias("t"))
    rows = side(inputs.orders(spark, data_dir), NO_TX).unionByName(side(inputs.transactions(spark, data_dir), NO_ORDER))
    near = Window.partitionBy("tx_id", "_v").orderBy("t").rangeBetween(-reach, reach)
    first = lambda alert: F.min(F.when(F.col("alert") == alert, F.col("received_at"))).over(near)
    seen = joins.with_halo_views(rows, "t", duration_micros("1 hour"), reach).withColumns({"_order": first(NO_TX), "_tx": first(NO_ORDER)})
    raised = F.timestamp_micros(F.unix_micros("received_at") + reach)
    found = seen.where("_own").select(
        "alert", "line_id", "tx_id", "event_time", raised.alias("raised_at"),
        F.when(F.col("alert") == NO_TX, F.col("_tx")).otherwise(F.col("_order")).alias("resolved_at"))
    outcome = F.when(F.col("resolved_at").isNull(), "open").otherwise("resolved").alias("outcome")
    late = found.where("resolved_at is null or resolved_at > raised_at")
    return late.select("alert", "line_id", "tx_id", "event_time", "raised_at", outcome, "resolved_at")


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """tx_ids carried by two or more transaction records, with their spread."""
    t = inputs.transactions(spark, data_dir)
    g = t.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("event_time").alias("distinct_times"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
    )
    return g.where(F.col("records") >= 2)


def _order_partials(raw_batch: DataFrame) -> DataFrame:
    return state.order_partials(records.parse_orders(raw_batch))


def merge_order_batch(table: state.SnapshotTable, raw_batch: DataFrame, version: int | None = None,
                      batch_id: str | None = None) -> None:
    """Merge one delivery batch of raw order lines into the order state table."""
    table.merge(_order_partials(raw_batch), state.merge_order_states, ["order_id"], version=version, batch_id=batch_id)


def order_status_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current-state row per order, merged from the order log in batches of a delivery day.

    With ``table_dir`` the table lives on there: the next call goes on after the last merged
    batch, and one that was stopped resumes from it.  Without it the table gets a new folder.
    """
    table = state.SnapshotTable(spark, table_dir or work_dir(spark, "order_status_table"))
    raw = inputs.raw(spark, data_dir, inputs.ORDER_LINES)

    def daily(rows: DataFrame) -> DataFrame:
        orders = records.parse_orders(rows).withColumn(state.ARRIVAL_DAY, utc_date("received_at"))
        return state.order_partials(orders, state.ARRIVAL_DAY)

    state.merge_arrivals(table, raw, daily, state.merge_order_states, ["order_id"])
    current = table.read()
    return state.order_status(_order_partials(raw) if current is None else current)


def order_pay_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of creation: orders paid, approximate latency quantiles and the
    largest latency in seconds."""
    orders = state.order_status(state.merge_order_states(state.order_partials(inputs.orders(spark, data_dir))))
    paid = orders.where(F.col("created_at").isNotNull() & F.col("paid_at").isNotNull()).withColumn(
        "latency", (F.unix_micros("paid_at") - F.unix_micros("created_at")) / F.lit(1e6)
    )
    return paid.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        *aggregates.quantile_summary(paid, [], "latency"),
        F.max("latency").alias("max_latency"),
    )


# --------------------------------------------------------------------------- reference SQL

_BOTH = f"WITH {inputs.ORDERS_CTE}, {inputs.TRANSACTIONS_CTE}"

_RECONCILE_CTE = """
o AS (SELECT tx_id, line_id AS order_line_id, order_id, event_time AS order_time FROM orders WHERE tx_id IS NOT NULL),
t AS (SELECT tx_id, line_id AS tx_line_id, channel, event_time AS tx_time FROM transactions),
p AS (
  SELECT o.tx_id, o.order_line_id, o.order_id, o.order_time, t.tx_line_id, t.tx_time, t.channel
  FROM o JOIN t ON o.tx_id = t.tx_id AND abs(epoch(o.order_time) - epoch(t.tx_time)) <= 180
),
r AS (
  SELECT *, 'matched' AS status FROM p
  UNION ALL
  SELECT tx_id, order_line_id, order_id, order_time, NULL, NULL, NULL, 'missing_transaction'
  FROM o WHERE order_line_id NOT IN (SELECT order_line_id FROM p)
  UNION ALL
  SELECT tx_id, NULL, NULL, NULL, tx_line_id, tx_time, channel, 'missing_order'
  FROM t WHERE tx_line_id NOT IN (SELECT tx_line_id FROM p)
)"""

PARSE_ORDERS_SQL = f"""
WITH {inputs.ORDERS_CTE}
SELECT line_id, received_at, order_id, event_type, tx_id, event_time FROM orders
"""

PARSE_TRANSACTIONS_SQL = f"""
WITH {inputs.TRANSACTIONS_CTE}
SELECT line_id, received_at, tx_id, channel, event_time FROM transactions
"""

RECONCILE_SQL = f"""{_BOTH}, {_RECONCILE_CTE}
SELECT tx_id, order_line_id, order_time, tx_line_id, tx_time, status FROM r
"""

RECONCILE_LOGS_SQL = f"""{_BOTH}, {_RECONCILE_CTE}
SELECT tx_id, order_line_id, order_id, order_time, tx_line_id, tx_time, status,
       CASE status WHEN 'matched' THEN 'tx ' || tx_id || ' reconciled'
                   WHEN 'missing_transaction' THEN 'tx ' || tx_id || ' has no transaction'
                   ELSE 'tx ' || tx_id || ' has no order' END AS message
FROM r
"""

RECONCILE_SUMMARY_BY_HOUR_SQL = f"""{_BOTH}, {_RECONCILE_CTE}
SELECT date_trunc('hour', CASE WHEN status = 'missing_order' THEN tx_time ELSE order_time END) AS hour,
       status, CASE WHEN status = 'missing_transaction' THEN NULL ELSE channel END AS channel, count(*) AS rows
FROM r GROUP BY ALL
"""

PAIR_ORDERS_TRANSACTIONS_SQL = f"""{_BOTH},
u AS (
  SELECT tx_id, event_time AS t, 0 AS side, line_id AS seq FROM orders WHERE tx_id IS NOT NULL
  UNION ALL
  SELECT tx_id, event_time, 1, line_id FROM transactions
),
n AS (
  SELECT *, lag(side) OVER w AS p_side, lag(t) OVER w AS p_t, lag(seq) OVER w AS p_seq,
         lead(side) OVER w AS n_side, lead(t) OVER w AS n_t
  FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY t, side, seq)
),
f AS (
  SELECT *, coalesce(p_side <> side AND t - p_t <= INTERVAL 180 SECOND, false) AS pp,
            coalesce(n_side <> side AND n_t - t <= INTERVAL 180 SECOND, false) AS pn
  FROM n
)
SELECT tx_id,
  CASE WHEN side = 0 THEN seq WHEN pp THEN p_seq END AS order_line_id,
  CASE WHEN side = 0 THEN t WHEN pp THEN p_t END AS order_time,
  CASE WHEN side = 1 THEN seq WHEN pp THEN p_seq END AS tx_line_id,
  CASE WHEN side = 1 THEN t WHEN pp THEN p_t END AS tx_time,
  CASE WHEN pp THEN 'matched' WHEN side = 0 THEN 'missing_transaction' ELSE 'missing_order' END AS status
FROM f WHERE pp OR NOT pn
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH {inputs.TRANSACTIONS_CTE}
SELECT tx_id, count(*) AS records, count(DISTINCT event_time) AS distinct_times,
       min(event_time) AS first_time, max(event_time) AS last_time,
       list_sort(coalesce(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL), []::VARCHAR[])) AS channels
FROM transactions GROUP BY tx_id HAVING count(*) >= 2
"""

ORDER_STATUS_TABLE_SQL = f"""
WITH {inputs.ORDERS_CTE},
k AS (SELECT *, lower(event_type) AS kind FROM orders WHERE lower(event_type) IN ('create', 'pay'))
SELECT order_id,
       CASE WHEN min(event_time) FILTER (WHERE kind = 'pay') IS NOT NULL THEN 'paid' ELSE 'created' END AS status,
       min(event_time) FILTER (WHERE kind = 'create') AS created_at,
       min(event_time) FILTER (WHERE kind = 'pay') AS paid_at,
       arg_min(tx_id, (event_time, line_id)) FILTER (WHERE kind = 'pay') AS tx_id,
       count(DISTINCT line_id) AS lines
FROM k GROUP BY order_id
"""

ORDER_COUNTS_BY_HOUR_SQL = f"""
WITH {inputs.ORDERS_CTE}
SELECT date_trunc('hour', event_time) AS hour, lower(event_type) AS event_type, count(*) AS records
FROM orders WHERE lower(event_type) IN ('create', 'pay') GROUP BY ALL
"""

PAYMENT_ALERT_OUTCOMES_SQL = f"""
{_BOTH},
r AS (
  SELECT 'missing_transaction' AS alert, line_id, tx_id, event_time, received_at FROM orders WHERE tx_id IS NOT NULL
  UNION ALL
  SELECT 'missing_order', line_id, tx_id, event_time, received_at FROM transactions
),
a AS (
  SELECT r.alert, r.line_id, r.tx_id, r.event_time, r.received_at + INTERVAL 180 SECOND AS raised_at,
         min(p.received_at) AS resolved_at
  FROM r LEFT JOIN r p ON p.tx_id = r.tx_id AND p.alert <> r.alert AND abs(epoch(p.event_time) - epoch(r.event_time)) <= 180
  GROUP BY ALL
)
SELECT alert, line_id, tx_id, event_time, raised_at,
       CASE WHEN resolved_at IS NULL THEN 'open' ELSE 'resolved' END AS outcome, resolved_at
FROM a WHERE resolved_at IS NULL OR resolved_at > raised_at
"""
