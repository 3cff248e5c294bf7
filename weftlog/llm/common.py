"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftlog.sources import work_dir

# ASCII white space: space, tab, LF, VT, FF and CR.
SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = "[ \\t-\\r]"
WORD_CLASS = "[^ \\t-\\r]"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from stored rows: they survive a lost executor, do not repeat
    the work, and join on a plain exchange that adaptive execution can split when skewed.
    """
    path = f"{work_dir(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for null.

    Splitting at one plain character is several times faster than at a pattern, so line
    ends become spaces first, and the other white space only where a text has any.
    """
    text = F.coalesce(text, F.lit(""))
    rare = F.contains(text, F.lit("\t")) | F.contains(text, F.lit("\r")) | F.contains(text, F.lit("\x0b")) | F.contains(
        text, F.lit("\x0c"))
    spaced = F.when(rare, F.translate(text, SPACE[1:], " " * 5)).otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))
    return F.array_remove(F.split(spaced, " "), "")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE)) != ""
