"""Replay stored tables as file streams in arrival order.

A historical table is cut into slices of its arrival-time column (slice bounds from
approximate quantiles, so slices are of similar size) and each slice is appended to a
landing folder as its own files, one per task of the scan.  A file stream reading that folder with as many
files per micro-batch then sees the rows in arrival order, about a slice at a time.

Spark keeps a stream's last windows open when input stops.  ``append_end_marker`` adds a
final row flagged ``end_of_input`` whose time lies far in the future; it advances the
watermark past every open window, and jobs filter it out after the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_OF_INPUT = "end_of_input"
# Event time given to the end-of-input marker: later than any real log time.
END_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def end_time() -> Column:
    return F.lit(END_TIME).cast("timestamp")


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[int]:
    """Inner slice bounds (epoch microseconds) splitting ``df`` into ``slices`` parts."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    q = df.select(F.unix_micros(order_col).cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted({int(x) for x in q})


def slice_filter(order_col: str, bounds: list[int], i: int) -> Column:
    time = F.col(order_col)  # compared as it is stored, so that the scan can skip row groups
    cond = F.lit(True)
    if i > 0:
        cond = cond & (time >= F.timestamp_micros(F.lit(bounds[i - 1])))
    if i < len(bounds):
        cond = cond & (time < F.timestamp_micros(F.lit(bounds[i])))
    return cond


def stream_schema(df: DataFrame) -> T.StructType:
    """The landing schema: the table's columns plus the ``end_of_input`` flag."""
    return T.StructType(list(df.schema.fields) + [T.StructField(END_OF_INPUT, T.BooleanType(), False)])


def append_slice(df: DataFrame, folder: str) -> None:
    """Append rows to a landing folder, one Parquet file per task of the scan."""
    df.withColumn(END_OF_INPUT, F.lit(False)).write.mode("append").parquet(folder)


def append_end_marker(spark: SparkSession, df: DataFrame, time_cols: list[str], folder: str) -> None:
    """Append the end-of-input marker row: NULL everywhere except ``time_cols``
    (set to ``END_TIME``) and the flag."""
    schema = stream_schema(df)
    values = {f.name: None for f in schema.fields}
    for c in time_cols:
        values[c] = END_TIME
    values[END_OF_INPUT] = True
    spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema).coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
