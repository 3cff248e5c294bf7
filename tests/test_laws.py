"""Laws the jobs promise, checked on the table copy with repeats and dirty lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from weftlog.plans import chat, enrichment, inputs, payments, rows, settlements


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_left_join_keeps_every_settlement(spark, odd):
    left = {r.log_id for r in inputs.settlements(spark, odd).collect()}
    joined = enrichment.window_left_join(spark, odd)
    assert {r.log_id for r in joined.select("log_id").collect()} == left
    assert joined.where((F.col("status") == "left_only") & F.col("stat_id").isNotNull()).count() == 0


def _ids(df, col, status_col="status"):
    out = {}
    for r in df.select(col, status_col).where(F.col(col).isNotNull()).collect():
        out.setdefault(r[col], set()).add(r[status_col])
    return out


def test_pairing_keeps_every_record_once(spark, odd):
    p = enrichment.pair_with_timeout(spark, odd)
    left = _ids(p, "log_id")
    right = _ids(p, "stat_id")
    assert set(left) == {r.log_id for r in inputs.settlements(spark, odd).collect()}
    assert set(right) == {r.stat_id for r in inputs.stats(spark, odd).collect()}
    for statuses in list(left.values()) + list(right.values()):
        assert statuses == {"matched"} or len(statuses) == 1
    assert p.where(F.col("status") == "left_only").select("log_id").distinct().count() == \
        p.where(F.col("status") == "left_only").count()


def test_reconcile_keeps_every_record_once(spark, odd):
    r = payments.reconcile(spark, odd)
    orders = _ids(r, "order_line_id")
    txs = _ids(r, "tx_line_id")
    paid = inputs.orders(spark, odd).where(F.col("tx_id").isNotNull())
    assert set(orders) == {x.line_id for x in paid.collect()}
    assert set(txs) == {x.line_id for x in inputs.transactions(spark, odd).collect()}
    assert all(len(s) == 1 for s in list(orders.values()) + list(txs.values()))


def test_histogram_sums_to_settlements(spark, odd):
    total = enrichment.partner_count_histogram(spark, odd).agg(F.sum("settlements")).first()[0]
    assert total == inputs.settlements(spark, odd).count()


def test_word_counts_add_up_and_running_max_is_total(spark, odd):
    counts = {r.word: r["count"] for r in chat.word_count(spark, odd).collect()}
    assert sum(counts.values()) == chat.tokenize(spark, odd).count()
    running = chat.running_sum(spark, odd).groupBy("word").agg(F.max("running_count").alias("m"))
    assert {r.word: r.m for r in running.collect()} == counts


def test_from_lines_inverts_to_lines_for_plain_values(spark, odd):
    plain = inputs.raw(spark, odd, inputs.PLAIN_ROWS)
    clean = plain.where(
        F.greatest(*[F.col(c).isNull() | (F.col(c) == "") | F.col(c).contains("|") for c in ["f1", "f2", "f3", "f4"]])
        == F.lit(False)
    )
    back = rows.from_lines(spark, odd).select("fields").collect()
    expected = [[str(r.f0), r.f1, r.f2, r.f3, r.f4] for r in clean.collect()]
    got = [r.fields for r in back]
    for e in expected:
        assert e in got


def test_settlement_etl_lines_have_57_fields(spark, odd):
    lines = settlements.settlement_etl(spark, odd)
    assert lines.where(F.size(F.split("line", r"\|", -1)) != 57).count() == 0
