"""Sessions, nearest settlements and payment alerts against plain comparisons, one key holding most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from weftlog.plans import payments, players

START = dt.datetime(2026, 3, 2, 20)


def at(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_intervals_merge_over_midnight_and_under_long_ones(spark):
    rng = random.Random(1)
    rows = [("hot", s, s + rng.randrange(0, 1500)) for s in (rng.randrange(0, 400_000) for _ in range(250))]
    rows += [("hot", 450_000, 700_000), ("hot", 460_000, 460_010), ("hot", 701_800, 701_900), ("hot", 703_701, 703_800)]
    rows += [("one", 5, 5), ("one", 1805, 1900), ("one", 3701, 3702)]
    expected = set()
    for key in ("hot", "one"):
        begin, open_until = None, None
        for _, s, e in sorted(r for r in rows if r[0] == key):
            if open_until is None or s > open_until + 1800:
                begin, open_until = s, e
            open_until = max(open_until, e)
            expected.add((key, at(s), at(e), at(begin)))
    table = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in rows], "k string, a timestamp, b timestamp")
    found = players.merge_intervals(table, "k", "a", "b", "30 minutes").select("k", "a", "b", "session_start").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_nearest_settlement_looks_both_ways(spark):
    rng = random.Random(2)
    key = lambda: "hot" if rng.random() < 0.8 else rng.choice("ab")
    settled = [(key(), at(60 * rng.randrange(600)), n, f"w{n % 7}") for n in range(300)]
    reports = [(key(), at(60 * rng.randrange(600)), n) for n in range(200)] + [("alone", at(0), 999)]
    expected = {}
    for player, t, score in reports:
        near = [s for s in settled if s[0] == player and s[1].date() == t.date()]
        best = min(near, key=lambda s: (abs(s[1] - t), s[1], s[2]), default=None)
        expected[score] = best and best[3]
    found = players.nearest_settlement(spark.createDataFrame(reports, "player_key string, t timestamp, score int"),
                                       spark.createDataFrame(settled, "player_key string, t timestamp, log_id long, world_id string"))
    assert {r.score: r.world_id for r in found.collect()} == expected


def test_cases_have_each_message_once(spark):
    """Made-up chat: one player writes all day, one at midnight only, one sends no text."""
    day = START.date()
    cases = spark.createDataFrame([("7", day, 2), ("8", day, 1), ("9", day, 1), ("07", day, 1)], "player_key string, day date, reports long")
    midnight = dt.datetime.combine(day, dt.time())
    sent = [(n, 7, midnight + dt.timedelta(seconds=97 * n), f"m{n}") for n in range(850)]
    sent += [(900, 7, midnight + dt.timedelta(days=1), "next day"), (901, 8, midnight, ""), (902, 9, midnight, None)]
    chat = spark.createDataFrame(sent + sent[:50], "msg_id long, player_id long, sent_at timestamp, value string")
    found = players.attach_messages(cases, chat)
    expected = [("7", day, 2, n, t, text) for n, _, t, text in sent[:850]] + [("8", day, 1, 901, midnight, "")]
    expected += [("9", day, 1, None, None, None), ("07", day, 1, None, None, None)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_alerts_end_when_a_partner_arrives(spark, tmp_path):
    """Made-up payments: partners at the limit, a moment later, and 181 s apart in event time."""
    order = lambda n, tx, event, arrival: (n, at(arrival), f"{n},pay,{tx},{int(at(event).replace(tzinfo=dt.timezone.utc).timestamp())}")
    paid = lambda n, tx, event, arrival: (n, at(arrival), f"{tx},card,{int(at(event).replace(tzinfo=dt.timezone.utc).timestamp())}")
    schema = "line_id long, received_at timestamp, value string"
    spark.createDataFrame([order(1, "limit", 0, 0), order(2, "late", 0, 0), order(3, "far", 0, 0)], schema).write.parquet(
        f"{tmp_path}/order_lines.parquet")
    spark.createDataFrame([paid(1, "limit", 180, 180), paid(2, "late", 5, 181), paid(3, "far", 181, 5)], schema).write.parquet(
        f"{tmp_path}/tx_lines.parquet")
    found = payments.payment_alert_outcomes(spark, str(tmp_path))
    assert sorted((r.alert, r.line_id, r.outcome, r.resolved_at) for r in found.collect()) == [
        ("missing_order", 3, "open", None), ("missing_transaction", 2, "resolved", at(181)), ("missing_transaction", 3, "open", None)]


def test_open_alerts_are_the_unmatched_records(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    alerts = payments.payment_alert_outcomes(spark, data_dir).where("outcome = 'open'").select("alert", "line_id")
    unmatched = payments.reconcile(spark, data_dir).where("status <> 'matched'").select(
        "status", F.coalesce("order_line_id", "tx_line_id"))
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, unmatched.collect()))
