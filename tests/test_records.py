"""Parsing of raw log lines into typed records: small hand-built cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weftlog.functions.text import split_fields, split_stripped
from weftlog.operators import records

UTC = dt.timezone.utc

# Every log line in this module is made up for the test; many are malformed on purpose.


def _lines(spark, values, id_col="log_id"):
    rows = [(i + 1, dt.datetime(2026, 3, 2, tzinfo=UTC), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{id_col} long, received_at timestamp, value string")


def test_split_drops_trailing_empty_fields_only(spark):
    df = spark.createDataFrame([("a|b||c||",), ("",), ("|||",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"), "|")).collect()]
    assert got == [["a", "b", "", "c"], [], [], ["x"], None]


def test_split_stripped_trims_after_dropping_trailing_empties(spark):
    df = spark.createDataFrame([("a, b ,\t,",), ("a,b, ",), (" ",), ("a, ,,",)], "v string")
    got = [r[0] for r in df.select(split_stripped(F.col("v"), ",")).collect()]
    assert got == [["a", "b", ""], ["a", "b", ""], [""], ["a", ""]]


def test_normalize_envelopes_cases(spark):
    lines = [
        "tm=1&__addcol1__worldid=7&id=2|1,50, 900 ,2021-03-04 10:20:30,,x|null|null",
        "worldid=7|a,b,,",
        "worldid=7|a,b, ",
        "worldid=&id=2|a",
        "tm=1|a,b",
        "worldid=7",
    ]
    got = {r.log_id: r.fields for r in records.normalize_envelopes(_lines(spark, lines)).collect()}
    assert got == {
        1: ["7", "1", "50", "900", "2021-03-04 10:20:30", "", "x"],
        2: ["7", "a", "b"],
        3: ["7", "a", "b", ""],
        4: ["", "a"],
    }


def _settlement(key="1001", time="2026-03-02 10:00:00", world="5", fields=56):
    body = ["0"] * fields
    body[2] = key
    body[3] = time
    return f"tm=1&__addcol1__worldid={world}&id=9|" + ",".join(body) + "|null"


def test_settlement_status_order(spark):
    lines = [
        "no pipe here",
        "tm=1&id=2|" + ",".join(["0"] * 56),
        _settlement(fields=55),
        _settlement(key=" \t"),
        _settlement(time="2026-02-30 10:00:00"),
        _settlement(time="2026-3-02 10:00:00"),
        _settlement(world=""),
        _settlement(key=" 007 ") + "\r",
    ]
    got = {r.log_id: r.status for r in records.quarantine_settlements(_lines(spark, lines)).collect()}
    assert got == {1: "no_body", 2: "no_world_id", 3: "field_count", 4: "empty_key",
                   5: "bad_time", 6: "bad_time", 7: "valid", 8: "valid"}
    typed = {r.log_id: (r.world_id, r.player_key, r.settle_time)
             for r in records.typed_settlements(_lines(spark, lines)).collect()}
    assert typed[8][1] == "007"
    assert typed[7] == ("", "1001", dt.datetime(2026, 3, 2, 10, 0))


def test_repeated_deliveries_collapse(spark):
    line = _settlement()
    rows = [(1, dt.datetime(2026, 3, 2, tzinfo=UTC), line)] * 3 + [(2, dt.datetime(2026, 3, 3, tzinfo=UTC), line)]
    df = spark.createDataFrame(rows, "log_id long, received_at timestamp, value string")
    assert sorted(r.log_id for r in records.typed_settlements(df).collect()) == [1, 2]


def test_stats_marker_and_parse(spark):
    values = ["null|1|2|3|4|5|6|7|k", "NULL|1|2|3|4|5|6|7|k", "1|null|2|3|4|5|6|7|k",
              "1,2,3,4,5,6,7,8,9", "1|2|3", "", "1|2|3|4|5|6|7|8|k |", "1|2|3|4|5|6|7|8|"]
    df = _lines(spark, values, "stat_id")
    kept = [r.stat_id for r in records.drop_marked(df).collect()]
    assert kept == [2, 3, 4, 5, 6, 7, 8]
    parsed = {r.stat_id: r.player_key for r in records.parse_stats(df).collect()}
    assert parsed == {1: "k", 2: "k", 3: "k", 7: "k "}


def test_orders_and_transactions(spark):
    orders = ["5,create,,1772439629", " 6 , PAY , ab12\r, 1772439700 ", "7,pay,x,1772439629000",
              "8,pay,x", "9,pay,x,N/A", "", "+10,pay,y,1772439629"]
    o = {r.line_id: (r.order_id, r.event_type, r.tx_id, r.event_time)
         for r in records.parse_orders(_lines(spark, orders, "line_id")).collect()}
    assert o == {
        1: (5, "create", None, dt.datetime(2026, 3, 2, 8, 20, 29)),
        2: (6, "PAY", "ab12", dt.datetime(2026, 3, 2, 8, 21, 40)),
        7: (10, "pay", "y", dt.datetime(2026, 3, 2, 8, 20, 29)),
    }
    txs = ["ab12,wallet,1772439700", "cd,,1772439700", "ef,card", "gh,card,", ",card,1"]
    t = {r.line_id: (r.tx_id, r.channel) for r in records.parse_transactions(_lines(spark, txs, "line_id")).collect()}
    assert t == {1: ("ab12", "wallet"), 2: ("cd", None)}


def test_to_lines_and_back(spark):
    df = spark.createDataFrame([(1, "a", None, "b", "c"), (2, "null", " x ", "p|q", "")],
                               "f0 int, f1 string, f2 string, f3 string, f4 string")
    lines = records.to_lines(df)
    assert [r.line for r in lines.collect()] == ["1|a|null|b|c", "2|null| x |p|q|"]
    back = [r.fields for r in records.from_lines(lines).collect()]
    assert back == [["1", "a", "null", "b", "c"], ["2", "null", " x ", "p", "q"]]


def test_headers_last_value_wins(spark):
    # Made-up headers, including an empty piece, a repeated key and a key without a value.
    values = ["tm=1&&a=1&a=2&flag&__addcol1__worldid=3|x", "noworld=1|x", "k=v=w"]
    got = {r.log_id: (dict(r.header), r.world_id) for r in records.parse_headers(_lines(spark, values)).collect()}
    assert got[1] == ({"tm": "1", "a": "2", "flag": "", "__addcol1__worldid": "3"}, "3")
    assert got[2] == ({"noworld": "1"}, None)
    assert got[3] == ({"k": "v=w"}, None)


def test_stamp_ingest_time_uses_utc_seconds(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=UTC), "a|b")],
                                   "stat_id long, received_at timestamp, value string")
        row = records.stamp_ingest_time(df).collect()[0]
        assert row.line == "a|b|2026-03-02 23:59:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stats_quarantine_report_counts_distinct_rejects_per_day(spark, tmp_path):
    from weftlog.plans import stats

    day1 = dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=UTC)
    day2 = dt.datetime(2026, 3, 3, 0, 0, 1, tzinfo=UTC)
    rows = [
        (1, day1, "1|2|3|4|5|6|7|8|k"),
        (2, day1, "1|2|3"),
        (2, day1, "1|2|3"),  # a repeated delivery counts once
        (3, day1, "1|2|3|4|5|6|7|8|"),  # the trailing empty key is dropped: 8 fields
        (4, day1, "1|2|3|4|5|6|7|8|k"),
        (5, day2, None),
        (6, day2, ""),
        (7, day2, "1|2|3|4|5|6|7|8|9|10"),
    ]
    spark.createDataFrame(rows, "stat_id long, received_at timestamp, value string").write.parquet(
        str(tmp_path / "player_stats.parquet")
    )
    got = {
        (r.day, r.reason): (r.lines, round(r.share_of_day, 9), r.example_id, r.example)
        for r in stats.stats_quarantine_report(spark, str(tmp_path)).collect()
    }
    assert got == {
        (dt.date(2026, 3, 2), "field_count"): (2, 0.5, 2, "1|2|3"),
        (dt.date(2026, 3, 3), "field_count"): (3, 1.0, 5, None),
    }
