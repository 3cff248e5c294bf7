"""State tables merged from delivery batches: order-independent and idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from weftlog.functions.time import utc_date
from weftlog.operators import records
from weftlog.plans import inputs, settlements


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_reasons_cover_every_invalid_line(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = inputs.raw(spark, data_dir, inputs.MATCH_LOGS)
    q = records.quarantine_settlements(raw)
    typed = records.typed_settlements(raw)
    assert q.where(F.col("status") == "valid").count() == typed.count()
    assert q.count() == raw.select("log_id").distinct().count()


def test_typed_settlements_rewrite_replaces_only_its_days(spark, data_root):
    from weftlog.plans.settlements import write_typed_settlements

    typed = records.typed_settlements(inputs.raw(spark, os.path.join(data_root, "sf0.001"), inputs.MATCH_LOGS))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    write_typed_settlements(typed, path)
    first_day = typed.select(utc_date("settle_time").alias("d")).agg(F.min("d")).first()[0]
    one_day = typed.where(utc_date("settle_time") == F.lit(first_day)).limit(1)
    write_typed_settlements(one_day, path)
    back = spark.read.parquet(path)
    assert back.where(F.col("settle_day") == F.lit(first_day)).count() == 1
    assert back.where(F.col("settle_day") != F.lit(first_day)).count() == typed.where(
        utc_date("settle_time") != F.lit(first_day)).count()
