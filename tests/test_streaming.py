"""Streaming jobs equal their batch twins, for different cuts into micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from weftlog.plans import chat, enrichment, payments
from weftlog.streaming import chat as chat_stream
from weftlog.streaming import correlation, payments as payments_stream
from weftlog.streaming import runner


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("slices,restart_after", [(2, 1), (4, 3)])
def test_pairing_stream_equals_batch_for_any_cut(spark, small, monkeypatch, slices, restart_after):
    original = runner.Replay.__post_init__

    def cut(self):
        self.slices, self.restart_after = slices, restart_after
        original(self)

    monkeypatch.setattr(runner.Replay, "__post_init__", cut)
    streamed = correlation.pair_with_timeout_stream(spark, small, timeout="1 hour")
    assert _rows(streamed) == _rows(enrichment.pair_with_timeout(spark, small, timeout="1 hour"))


def test_windowed_left_join_stream_equals_batch(spark, small):
    assert _rows(correlation.window_left_join_stream(spark, small)) == _rows(enrichment.window_left_join(spark, small))


def test_reconcile_stream_equals_batch(spark, small):
    assert _rows(payments_stream.reconcile_stream(spark, small)) == _rows(payments.reconcile(spark, small))


def test_word_count_by_day_stream_equals_batch(spark, small):
    assert _rows(chat_stream.word_count_by_day_stream(spark, small)) == _rows(chat.word_count_by_day(spark, small))


def test_late_rows_are_counted_with_no_allowed_lateness(spark, small):
    metrics = correlation.late_rows_stream(spark, small)
    assert metrics.count() > 0
    assert metrics.agg(F.sum("input_rows")).first()[0] > 0


@pytest.mark.parametrize("stream,batch", [
    (correlation.pair_settlements_stream, enrichment.pair_settlements),
    (correlation.window_cogroup_stream, enrichment.window_cogroup),
    (correlation.enrich_settlements_stream, enrichment.enrich_settlements),
    (payments_stream.reconcile_logs_stream, payments.reconcile_logs),
    (payments_stream.order_status_table_stream, payments.order_status_table),
    (chat_stream.word_count_stream, chat.word_count),
], ids=lambda job: job.__name__)
def test_stream_equals_batch(spark, small, stream, batch):
    assert _rows(stream(spark, small)) == _rows(batch(spark, small))
