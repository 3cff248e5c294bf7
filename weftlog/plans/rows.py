"""Generic five-field rows to pipe-delimited lines and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weftlog.operators import records
from weftlog.plans import inputs

PLAIN_COLUMNS = ["f0", "f1", "f2", "f3", "f4"]


def to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plain row as ``f0|f1|f2|f3|f4`` with NULL written as ``null``."""
    return records.to_lines(inputs.raw(spark, data_dir, inputs.PLAIN_ROWS), PLAIN_COLUMNS)


def from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of ``to_lines`` split back into their string fields."""
    return records.from_lines(to_lines(spark, data_dir)).select("line", "fields")


# --------------------------------------------------------------------------- reference SQL

TO_LINES_SQL = """
SELECT concat_ws('|', CAST(f0 AS VARCHAR), coalesce(f1, 'null'), coalesce(f2, 'null'),
                 coalesce(f3, 'null'), coalesce(f4, 'null')) AS line
FROM plain_rows
"""

FROM_LINES_SQL = """
WITH l AS (
  SELECT concat_ws('|', coalesce(CAST(f0 AS VARCHAR), 'null'), coalesce(f1, 'null'), coalesce(f2, 'null'),
                   coalesce(f3, 'null'), coalesce(f4, 'null')) AS line
  FROM plain_rows
)
SELECT line, CASE WHEN regexp_replace(line, '\\|+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, '\\|+$', ''), '|') END AS fields
FROM l
"""
