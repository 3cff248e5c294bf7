"""Column-expression helpers shared by the operators (all JVM-side, no Python UDFs)."""

from weftlog.functions.text import (
    field_count,
    join_fields,
    nth_field,
    split_fields,
    split_stripped,
    strip_controls,
    strip_fields,
)
from weftlog.functions.time import (
    duration_micros,
    floor_time,
    format_utc,
    parse_utc,
    utc_date,
)

__all__ = [
    "duration_micros",
    "field_count",
    "nth_field",
    "split_stripped",
    "floor_time",
    "format_utc",
    "join_fields",
    "parse_utc",
    "split_fields",
    "strip_controls",
    "strip_fields",
    "utc_date",
]
