"""Left join of any two folders of delimited text logs by key and time window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.text import split_stripped
from weftlog.functions.time import floor_time, parse_utc
from weftlog.operators import records
from weftlog.sources import read_lines, write_lines

PAD = "-1"
TIME_FORMATS = {"epoch_seconds": records.epoch_time, "yyyy-MM-dd HH:mm:ss": parse_utc}


@dataclass(frozen=True)
class Layout:
    """How many fields a log's lines have, and the 0-based positions of key and time."""

    fields: int
    key: int
    time: int


def parse_log(lines: DataFrame, layout: Layout, separator: str, time_format: str, window: str) -> DataFrame:
    """``lines`` (value) with ``fields``, ``key``, ``window`` (its start) and ``status``: valid, or what is wrong."""
    fields = split_stripped(F.col("value"), separator)
    parsed = lines.withColumn("fields", fields).withColumn("time", TIME_FORMATS[time_format](F.get("fields", layout.time)))
    status = F.when(F.size("fields") != layout.fields, "field_count").when(F.col("time").isNull(), "bad_time").otherwise("valid")
    return parsed.select("value", "fields", F.get("fields", layout.key).alias("key"), floor_time("time", window).alias("window"),
                         status.alias("status"))


def _valid(parsed: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed == "drop":
        return parsed.where("status = 'valid'")
    problem: Column = F.raise_error(F.concat(F.lit("malformed line ("), "status", F.lit("): "), "value")).cast("boolean")
    return parsed.where(F.when(F.col("status") == "valid", F.lit(True)).otherwise(problem))


def join_text_logs(spark: SparkSession, left_dir: str, right_dir: str, out_dir: str, left: Layout, right: Layout,
                   separator: str = ",", time_format: str = "epoch_seconds", window: str = "1 day",
                   on_malformed: str = "fail", out_separator: str = "|") -> DataFrame:
    """Join each left line with every right line of the same key and window, as ``(status, line)``.

    A matched line holds the left, then the right fields.  A left line without a partner, or
    with an empty key, is ``left_only`` and padded with ``-1``.  The lines go to ``out_dir/lines``,
    a folder for each status.  A malformed line ends the job, or with ``on_malformed="drop"`` goes
    to ``out_dir/rejected`` with its reason.  Repeated lines each count.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed is 'fail' or 'drop', not {on_malformed!r}")
    sides = {name: parse_log(read_lines(spark, folder), layout, separator, time_format, window)
             for name, folder, layout in (("left", left_dir, left), ("right", right_dir, right))}
    if on_malformed == "drop":
        for name, parsed in sides.items():
            parsed.where("status <> 'valid'").select("value", F.col("status").alias("reason")).write.parquet(
                f"{out_dir}/rejected/{name}")
    lefts, rights = (_valid(parsed, on_malformed) for parsed in sides.values())
    joined = lefts.where("key <> ''").select("key", "window", "fields").join(
        rights.where("key <> ''").select("key", "window", F.col("fields").alias("partner")), ["key", "window"], "left")
    keyless = lefts.where("key = ''").select("fields", F.lit(None).cast("array<string>").alias("partner"))  # often many: not shuffled
    rows = joined.select("fields", "partner").unionByName(keyless)
    padded = F.coalesce("partner", F.array_repeat(F.lit(PAD), right.fields))
    status = F.when(F.col("partner").isNull(), "left_only").otherwise("matched")
    write_lines(rows.select(status.alias("status"), F.array_join(F.concat("fields", padded), out_separator).alias("line")),
                f"{out_dir}/lines", partition_by=["status"])
    return spark.read.schema("value string, status string").option("lineSep", "\n").text(f"{out_dir}/lines").select(
        "status", F.col("value").alias("line"))
