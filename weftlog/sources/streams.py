"""Text folders as streams of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """One row per ``\\n``-terminated line (``value``) of the text files that arrive in ``folder``.

    Only LF ends a line.  ``files_per_batch`` bounds a micro-batch; by default it takes all new files.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
