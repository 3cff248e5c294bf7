"""Delimited-text helpers agree with a plain Python statement of their rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weftlog.functions.text import field_count, nth_field, split_fields, split_stripped, strip_controls

# Made-up field text: separators, blanks, control characters and a few letters.
ALPHABET = st.sampled_from(["a", "b", ",", "|", " ", "\t", "\r", "\x00", "\x0b", "é", "x y"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=60)


def split_model(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strip_model(text: str) -> str:
    lo, hi = 0, len(text)
    while lo < hi and ord(text[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(text[hi - 1]) <= 0x20:
        hi -= 1
    return text[lo:hi]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_helpers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    v = F.col("v")
    rows = df.select(
        "v",
        split_fields(v, ",").alias("comma"),
        split_fields(v, "|").alias("pipe"),
        split_stripped(v, ",").alias("stripped"),
        field_count(v, ",").alias("n"),
        strip_controls(nth_field(v, ",", 1)).alias("second"),
    ).collect()
    for r in rows:
        comma = split_model(r.v, ",")
        assert r.comma == comma
        assert r.pipe == split_model(r.v, "|")
        assert r.stripped == [strip_model(x) for x in comma]
        assert r.n == len(comma)
        if len(comma) > 1:
            assert r.second == strip_model(comma[1])
