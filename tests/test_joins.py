"""Windowed join, timeout pairing and reconciliation on the documented small cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from weftlog.operators import joins
from weftlog.operators.sequences import neighbours

DAY0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return DAY0 + dt.timedelta(seconds=seconds)


def _sides(spark, left, right):
    lt = spark.createDataFrame([(k, i, at(t)) for k, i, t in left], "k string, lid long, lt timestamp")
    rt = spark.createDataFrame([(k, i, at(t)) for k, i, t in right], "k string, rid long, rt timestamp")
    return lt, rt


def test_window_left_join_cases(spark):
    left = [("a", 1, 10), ("a", 2, 20), ("b", 3, 10), ("b", 4, 20), ("c", 5, 86399)]
    right = [("a", 1, 30), ("a", 2, 40), ("c", 3, 86400), ("d", 4, 10)]
    lt, rt = _sides(spark, left, right)
    j = joins.window_left_join(lt, rt, "k", "lt", "rt")
    got = sorted((r.left.lid, r.right.rid if r.right else None, r.status) for r in j.collect())
    assert got == [(1, 1, "matched"), (1, 2, "matched"), (2, 1, "matched"), (2, 2, "matched"),
                   (3, None, "left_only"), (4, None, "left_only"), (5, None, "left_only")]
    f = joins.window_left_join_first_only(lt, rt, "k", "lt", "rt", "lid")
    got = sorted((r.left.lid, r.right.rid if r.right else None) for r in f.collect())
    assert got == [(1, 1), (1, 2), (3, None), (4, None), (5, None)]


def test_first_only_join_leaves_out_rows_without_key_or_time_and_keeps_equal_rows(spark):
    left = spark.createDataFrame(
        [("a", 1, at(5)), ("a", 1, at(5)), ("b", 2, at(5)), ("b", 2, at(5)), ("a", None, at(9)), (None, 3, at(5)), ("b", 4, None)],
        "k string, lid long, lt timestamp")
    right = spark.createDataFrame([("a", 7, at(1)), ("a", 7, at(1)), (None, 8, at(5)), ("b", 9, None)], "k string, rid long, rt timestamp")
    f = joins.window_left_join_first_only(left, right, "k", "lt", "rt", "lid")
    got = sorted((r.left.lid, r.right.rid if r.right else None, r.status) for r in f.collect())
    assert got == [(1, 7, "matched"), (1, 7, "matched"), (2, None, "left_only"), (2, None, "left_only")]


def test_first_only_join_prepares_each_side_once(spark):
    lt, rt = _sides(spark, [("a", 1, 10), ("b", 2, 10)], [("a", 1, 30)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows shared shuffles before it runs
    try:
        f = joins.window_left_join_first_only(lt.distinct(), rt.distinct(), "k", "lt", "rt", "lid")
        plan = f._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == 2


def test_window_cogroup_lists(spark):
    lt, rt = _sides(spark, [("a", 2, 20), ("a", 1, 20), ("b", 3, 5)], [("a", 9, 1), ("c", 8, 3)])
    g = joins.window_cogroup(lt, rt, "k", "lt", "rt", "lid", "rid")
    got = sorted((r.k, r.left_ids, r.right_ids) for r in g.collect())
    assert got == [("a", [1, 2], [9]), ("b", [3], []), ("c", [], [8])]


PAIR_CASES = {
    "a": ([0], [3], {("L0", "R0")}),
    "b": ([1], [0], {("L0", "R0")}),
    "c": ([0], [4], {("L0", None), (None, "R0")}),
    "d": ([0, 1], [2], {("L0", None), ("L1", "R0")}),
    "e": ([0, 2], [1], {("L0", "R0"), ("L1", "R0")}),
    "f": ([0], [1, 2], {("L0", "R0"), (None, "R1")}),
    "g": ([2], [0, 1], {(None, "R0"), ("L0", "R1")}),
}


def test_pair_adjacent_cases(spark):
    left, right, expect = [], [], set()
    for key, (ls, rs, pairs) in PAIR_CASES.items():
        left += [(key, f"{key}L{i}", t) for i, t in enumerate(ls)]
        right += [(key, f"{key}R{i}", t) for i, t in enumerate(rs)]
        expect |= {(f"{key}{a}" if a else None, f"{key}{b}" if b else None) for a, b in pairs}
    lt = spark.createDataFrame([(k, i, at(t)) for k, i, t in left], "k string, lid string, lt timestamp")
    rt = spark.createDataFrame([(k, i, at(t)) for k, i, t in right], "k string, rid string, rt timestamp")
    p = joins.pair_adjacent(lt, rt, "k", "lt", "rt", "lid", "rid", timeout="3 seconds", bucket="2 seconds")
    got = {(r.left.lid if r.left else None, r.right.rid if r.right else None) for r in p.collect()}
    assert got == expect


def _brute_pairs(rows, timeout):
    out = []
    by_key = itertools.groupby(sorted(rows), key=lambda r: r[0])
    for _, grp in by_key:
        g = sorted(grp, key=lambda r: (r[1], r[2], r[3]))
        for i, (k, t, side, seq) in enumerate(g):
            prev = g[i - 1] if i else None
            nxt = g[i + 1] if i + 1 < len(g) else None
            pp = prev is not None and prev[2] != side and t - prev[1] <= timeout
            pn = nxt is not None and nxt[2] != side and nxt[1] - t <= timeout
            if pp:
                pair = (prev[3], seq) if side == 1 else (seq, prev[3])
                out.append(pair)
            elif not pn:
                out.append((seq, None) if side == 0 else (None, seq))
    return sorted(out, key=repr)


def test_pair_adjacent_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for n in range(600):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(20)}"
        rows.append((key, rnd.randrange(0, 200), rnd.randrange(2), n))
    left = spark.createDataFrame([(k, s, at(t)) for k, t, side, s in rows if side == 0], "k string, lid long, lt timestamp")
    right = spark.createDataFrame([(k, s, at(t)) for k, t, side, s in rows if side == 1], "k string, rid long, rt timestamp")
    p = joins.pair_adjacent(left, right, "k", "lt", "rt", "lid", "rid", timeout=3, bucket=5)
    got = [((r.left.lid if r.left else None), (r.right.rid if r.right else None)) for r in p.collect()]
    assert sorted(got, key=repr) == _brute_pairs(rows, 3)


def test_reconcile_cases(spark):
    orders = [("t1", 1, 0), ("t2", 2, 100), ("t3", 3, 0), ("t4", 4, 0), ("t5", 5, 0)]
    txs = [("t1", 1, 60), ("t2", 2, 0), ("t3", 3, 180), ("t4", 4, 181), ("t6", 6, 0)]
    lt, rt = _sides(spark, orders, txs)
    r = joins.reconcile(lt, rt, "k", "lt", "rt", tolerance="180 seconds",
                        labels=("matched", "missing_transaction", "missing_order"))
    got = sorted((r.k, r.status) for r in r.collect())
    assert got == [("t1", "matched"), ("t2", "matched"), ("t3", "matched"),
                   ("t4", "missing_order"), ("t4", "missing_transaction"),
                   ("t5", "missing_transaction"), ("t6", "missing_order")]


def test_reconcile_gives_all_pairs_in_range(spark):
    lt, rt = _sides(spark, [("x", 1, 0), ("x", 2, 500)], [("x", 1, 10), ("x", 2, 100), ("x", 3, 1000)])
    r = joins.reconcile(lt, rt, "k", "lt", "rt", tolerance=180)
    got = sorted(((r.left.lid if r.left else None, r.right.rid if r.right else None, r.status) for r in r.collect()), key=repr)
    assert got == sorted([(1, 1, "matched"), (1, 2, "matched"), (2, None, "missing_right"),
                          (None, 3, "missing_left")], key=repr)


def test_neighbours_match_plain_lag_and_lead(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(5)}", rnd.randrange(0, 50_000), n) for n in range(500)]
    df = spark.createDataFrame([(k, at(t), n) for k, t, n in rows], "k string, ts timestamp, n long")
    got = neighbours(df, "k", ["ts", "n"], (F.unix_seconds("ts") / 3600).cast("long"), ["n"])
    got = {r.n: (r._prev.n if r._prev else None, r._next.n if r._next else None) for r in got.collect()}
    expect = {}
    for _, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        g = sorted(grp, key=lambda r: (r[1], r[2]))
        for i, (_, _, n) in enumerate(g):
            expect[n] = (g[i - 1][2] if i else None, g[i + 1][2] if i + 1 < len(g) else None)
    assert got == expect


def test_first_at_or_after_matches_brute_force(spark):
    from weftlog.operators.sequences import first_at_or_after

    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(4)}", rnd.randrange(0, 20_000), rnd.randrange(2), n)
            for n in range(400)]
    df = spark.createDataFrame([(k, at(t), s, n) for k, t, s, n in rows], "k string, ts timestamp, side int, n long")
    got = first_at_or_after(df, ["k"], ["ts", "side"], (F.unix_seconds("ts") / 1800).cast("long"),
                            F.when(F.col("side") == 1, F.col("ts")), "nxt")
    got = {r.n: r.nxt for r in got.collect()}
    for k, t, s, n in rows:
        later = [u for kk, u, ss, _ in rows if kk == k and ss == 1 and (u, ss) >= (t, s)]
        assert got[n] == (at(min(later)).replace(tzinfo=None) if later else None)
