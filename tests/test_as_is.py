"""The legacy pairing's results for hand-worked sequences of arrivals."""

from __future__ import annotations

import datetime as dt

import pytest

from weftlog.plans.as_is import pair_in_arrival_order

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("sides,expected", [
    ("LR", {"0+1"}),  # the match cancels the only timer
    ("LRL", {"0+1", "2+1"}),
    ("L", {"0"}),
    ("R", {"0"}),
    ("LLR", {"1+2", "2"}),  # the first record's timer is left and finds the last one waiting
    ("LRLL", {"0+1", "2+1", "0", "3"}),  # a paired settlement is released again
])
def test_pairs_and_releases(spark, sides, expected):
    rows = [("k", START + dt.timedelta(minutes=40 * i), "LR".index(s), i, str(i)) for i, s in enumerate(sides)]
    df = spark.createDataFrame(rows, "key string, received_at timestamp, side int, id long, line string")
    got = [(r.log_id, r.stat_id) for r in pair_in_arrival_order(df).collect()]
    assert sorted("+".join(str(x) for x in pair if x is not None) for pair in got) == sorted(expected)
