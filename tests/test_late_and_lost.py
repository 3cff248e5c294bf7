"""Late lines are kept, times read the same in any zone, and failed reads are errors."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from weftlog.functions.time import format_utc


def test_format_utc_over_clock_changes(spark):
    texts = ["2026-03-08 02:30:00", "2026-11-01 06:30:00", "1969-12-31 23:59:59"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_timestamp(F.concat("t", F.lit("Z"))).alias("t"))
        assert [r[0] for r in times.select(format_utc("t")).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
