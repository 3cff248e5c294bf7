"""Table scans and line-oriented text sources and sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``<data_dir>/<name>.parquet``.

    Projection and filters applied later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``\\n``-terminated line of the text files at ``path`` (column ``value``).

    Only LF ends a line, so a CR inside a line is kept as data.
    """
    return spark.read.option("lineSep", "\n").text(path)


def labelled(line: Column, label: str | None) -> Column:
    """Prefix a line with ``<label>> `` when a label is given."""
    return line if label is None else F.concat(F.lit(f"{label}> "), line)


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    label: str | None = None,
    num_files: int | None = None,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write one text line per row of ``column``.

    ``label`` prefixes each line; ``num_files`` fixes the number of writers (and so of
    files) with a round-robin repartition; ``partition_by`` writes one sub-folder per
    value, e.g. per day or per status.  By default an existing folder is an error;
    ``mode="overwrite"`` is for folders the caller owns, such as per-batch output that a
    replayed micro-batch must replace.
    """
    cols = [labelled(F.col(column), label).alias("value")] + [F.col(c) for c in partition_by or []]
    out = df.select(*cols)
    if num_files is not None:
        out = out.repartition(num_files)
    writer = out.write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
