"""Event-time expressions that give the same answer in any session time zone.

All log times are UTC.  Spark's ``to_date``, ``date_trunc`` and ``date_format`` use the
session zone, so these helpers work on epoch microseconds (or an explicit offset)
instead; windows are aligned to the Unix epoch like ``window()``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_UNITS = {
    "microsecond": 1,
    "millisecond": 1000,
    "second": SECOND_US,
    "minute": MINUTE_US,
    "hour": HOUR_US,
    "day": DAY_US,
    "week": 7 * DAY_US,
}

# The settlement log's wall-clock format, read strictly (no lenient day roll-over).
WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
_WALL_CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


_ALIASES = {"us": "microsecond", "ms": "millisecond", "s": "second", "sec": "second",
            "min": "minute", "h": "hour", "d": "day"}


def duration_micros(size: str | int | float) -> int:
    """``"1 day"``, ``"180 seconds"``, ``"3s"`` or a number of seconds, in microseconds."""
    if isinstance(size, (int, float)):
        return int(size * SECOND_US)
    total = 0
    for num, unit in re.findall(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)", size):
        u = unit.lower()
        u = _ALIASES.get(u, u[:-1] if u.endswith("s") else u)
        if u not in _UNITS:
            raise ValueError(f"unknown time unit in {size!r}")
        total += int(float(num) * _UNITS[u])
    if total <= 0:
        raise ValueError(f"not a positive duration: {size!r}")
    return total


def floor_time(ts: Column | str, size: str | int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` that holds ``ts``."""
    unit = duration_micros(size)
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))


def parse_utc(text: Column | str, strict_shape: bool = True) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` as a UTC time; anything else (or an impossible
    calendar date) is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    ts = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(WALL_CLOCK + "X"))
    return F.when(c.rlike(_WALL_CLOCK_SHAPE), ts) if strict_shape else ts


def format_utc(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    second = F.pmod(F.unix_seconds(c), F.lit(DAY_US // SECOND_US)).cast("int")
    two = lambda n: F.lpad(F.floor(n).cast("string"), 2, "0")
    clock = F.concat(two(second / 3600), F.lit(":"), two(second % 3600 / 60), F.lit(":"), two(second % 60))
    return F.concat(utc_date(c).cast("string"), F.lit(" "), clock)
