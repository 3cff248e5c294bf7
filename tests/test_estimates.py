"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from weftlog.functions.time import utc_date
from weftlog.plans import chat, inputs, settlements


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_top_words_bounds(spark, data_dir):
    k, eps = 100, 0.0005
    exact = {r.word: r["count"] for r in chat.word_count(spark, data_dir).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in chat.approx_top_words(spark, data_dir, k=k, eps=eps).collect()}
    assert len(got) <= k
    for w, est in got.items():
        assert abs(est - exact[w]) <= eps * n
    c = sorted(exact.values(), reverse=True)[k - 1]
    assert all(w in got for w, v in exact.items() if v > c + 2 * eps * n)
    assert not any(exact[w] < c - 2 * eps * n for w in got)


def test_heavy_hitters_bound_with_a_coarse_sketch(spark, data_dir):
    """With eps large enough to force pruning, estimates still stay within eps*N."""
    eps = 0.01
    exact = {r.word: r["count"] for r in chat.word_count(spark, data_dir).collect()}
    n = sum(exact.values())
    got = chat.approx_top_words(spark, data_dir, k=20, eps=eps).collect()
    for r in got:
        assert exact[r.word] - eps * n <= r.est_count <= exact[r.word]


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_approx_distinct_words_by_day(spark, data_dir):
    t = chat.tokenize(spark, data_dir)
    sent = inputs.raw(spark, data_dir, inputs.CHAT_LINES).select("msg_id", "sent_at").distinct()
    exact = t.join(sent, "msg_id").groupBy(utc_date("sent_at").alias("day")).agg(
        F.count_distinct("word").alias("d")
    )
    approx = chat.approx_distinct_words_by_day(spark, data_dir)
    rows = approx.join(exact, "day").collect()
    assert rows and all(_within(r.words_approx, r.d, 0.05) for r in rows)


def test_approx_distinct_players(spark, data_dir):
    t = inputs.settlements(spark, data_dir)
    exact = t.groupBy("world_id", utc_date("settle_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("player_key").alias("d")
    )
    approx = settlements.approx_distinct_players_by_world_day(spark, data_dir)
    rows = approx.join(exact, ["world_id", "day"]).collect()
    assert len(rows) == exact.count()
    assert all(r.settlements == r.n and _within(r.players_approx, r.d, 0.05) for r in rows)


def _rank_ok(values, q, reported):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_lag_quantiles(spark, data_dir):
    t = inputs.settlements(spark, data_dir).select(
        utc_date("settle_time").alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("settle_time")) / 1e6).alias("lag"),
    )
    lags = {}
    for r in t.collect():
        lags.setdefault(r.day, []).append(r.lag)
    for r in settlements.settlement_arrival_lag_quantiles(spark, data_dir).collect():
        vals = lags[r.day]
        assert r.records == len(vals) and r.max_lag == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_stats_delay_quantiles(spark, data_dir):
    from weftlog.plans import enrichment

    left = inputs.settlements(spark, data_dir).select("log_id", "player_key", "settle_time").collect()
    right = inputs.stats(spark, data_dir).select("player_key", "ingest_time").collect()
    by_key = {}
    for r in right:
        by_key.setdefault(r.player_key, []).append(r.ingest_time)
    delays = {}
    for r in left:
        later = [t for t in by_key.get(r.player_key, []) if t >= r.settle_time and t.date() == r.settle_time.date()]
        if later:
            delays.setdefault(r.settle_time.date(), []).append((min(later) - r.settle_time).total_seconds())
    rows = enrichment.stats_delay_quantiles(spark, data_dir).collect()
    assert {r.day for r in rows} == set(delays)
    for r in rows:
        vals = delays[r.day]
        assert r.settlements == len(vals) and r.max_delay == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)
