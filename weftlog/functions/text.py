"""Delimited-text column expressions.

The log formats are positional and unquoted.  Splitting follows the classic JVM
``String.split`` rule the log producers rely on: every separator splits, inner empty
fields are kept and empty fields at the end are dropped.  Spark's ``split`` keeps
trailing empties, so they are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: what a JVM String.trim removes (Spark's trim keeps tabs).
CONTROL_CHARACTERS = "".join(chr(i) for i in range(0x21))


def _quoted(sep: str) -> str:
    """``sep`` as a regular expression that JVM ``String.split`` takes its fast,
    non-regex path for: a single character, backslash-escaped when special."""
    if len(sep) == 1:
        return "\\" + sep if sep in ".$|()[{^?*+\\" else sep
    return r"\Q" + sep + r"\E"


def split_fields(col: Column | str, sep: str) -> Column:
    """Split at every literal ``sep``; drop empty fields at the end.

    An input made only of separators (or empty) gives an empty array; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    q = _quoted(sep)
    stripped = without_trailing(c, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, q, -1)
    )


def without_trailing(col: Column | str, sep: str) -> Column:
    """The text with every separator run at its very end removed."""
    c = F.col(col) if isinstance(col, str) else col
    if len(sep) == 1:
        return F.rtrim(c, F.lit(sep))
    return F.regexp_replace(c, f"(?:{_quoted(sep)})+\\z", "")


def field_count(col: Column | str, sep: str) -> Column:
    """Number of fields ``split_fields`` would give."""
    t = without_trailing(col, sep)
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, _quoted(sep), -1)))


def nth_field(col: Column | str, sep: str, i: int) -> Column:
    """Raw field ``i`` (0-based) of a delimited text, without splitting it into an
    array.  Only meaningful when the text has more than ``i`` fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(F.substring_index(c, sep, i + 1), sep, -1)


def split_stripped(col: Column | str, sep: str) -> Column:
    """``split_fields`` followed by ``strip_controls`` of every field, in one pass: the
    text's ends are stripped and the split pattern absorbs U+0000..U+0020 around each
    separator (no per-element lambda, so it compiles into whole-stage code).  ``sep``
    must not itself be a character U+0000..U+0020."""
    t = without_trailing(col, sep)
    pattern = f"[\\x00-\\x20]*{_quoted(sep)}[\\x00-\\x20]*"
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(strip_controls(t), pattern, -1)
    )


def strip_controls(col: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(CONTROL_CHARACTERS))


def strip_fields(arr: Column) -> Column:
    """``strip_controls`` applied to every element of a string array."""
    return F.transform(arr, strip_controls)


def join_fields(arr: Column, sep: str = "|", null_text: str = "null") -> Column:
    """Join an array with ``sep``, writing NULL elements as ``null_text``.

    Unlike ``concat_ws`` this never skips a NULL, so field positions are preserved.
    """
    return F.array_join(arr, sep, null_text)
