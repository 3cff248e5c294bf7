"""Raw log lines to typed records, and typed rows back to delimited lines.

The four game logs arrive as one text line per row.  Each parser here validates a line,
labels a failure with the first reason it fails, and turns a valid line into typed
columns.  Parsing is pure column expressions, so it runs inside whole-stage codegen and
is pushed ahead of every shuffle.

Repeated deliveries carry the same delivery id and identical content; the ``records``
functions keep one row per id (a shuffle on the id), while the ``check`` functions keep
every row so callers can dedupe after projecting only what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftlog.functions.text import (
    field_count,
    join_fields,
    nth_field,
    split_fields,
    split_stripped,
    strip_controls,
)
from weftlog.functions.time import floor_time, format_utc, parse_utc

# Settlement envelope layout: world id, then the 56 body fields (0-based positions).
SETTLEMENT_WIDTH = 57
SETTLEMENT_BODY_WIDTH = 56
SETTLEMENT_ROOM = 2
SETTLEMENT_KEY = 3
SETTLEMENT_TIME = 4
SETTLEMENT_START = 5
WORLD_ID_MARK = "worldid="
WORLD_ID_HEADER_KEY = "__addcol1__worldid"

# Player statistics: nine pipe-separated integers; the player key is the last one.
STATS_WIDTH = 9
STATS_KEY = 8
NULL_MARK = "null"

# Largest epoch second written with four year digits: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799

_INT64_TEXT = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------- settlements


def envelope_header(value: Column | str) -> Column:
    """Text before the first ``|``, or the whole line when it has none."""
    return F.substring_index(_c(value), "|", 1)


def envelope_body(value: Column | str) -> Column:
    """Text between the first and the second ``|`` (or the end); NULL without a ``|``."""
    v = _c(value)
    return F.when(F.instr(v, "|") > 0, F.substring_index(F.substring_index(v, "|", 2), "|", -1))


def envelope_fields(value: Column | str) -> Column:
    """World id from the header, then the body fields split at ``,`` (trailing empties
    dropped) and stripped of U+0000..U+0020 at both ends.  The trailer is ignored."""
    world_id = F.regexp_extract(envelope_header(value), "worldid=([^&]*)", 1)
    return F.concat(F.array(world_id), split_stripped(envelope_body(value), ","))


def well_formed_envelope(value: Column | str) -> Column:
    """The line has a ``|`` and its header contains ``worldid=``."""
    v = _c(value)
    return (F.instr(v, "|") > 0) & envelope_header(v).contains(WORLD_ID_MARK)


def normalize_envelopes(df: DataFrame, value: str = "value") -> DataFrame:
    """Unwrap each settlement envelope into ``fields: array<string>``.

    Keeps every input row (repeats included) except malformed ones: a line with no
    ``|`` or whose header lacks ``worldid=``.  Field count is not checked here.
    """
    return df.where(well_formed_envelope(value)).withColumn("fields", envelope_fields(F.col(value))).drop(value)


def _body_field(value: Column, position: int) -> Column:
    """Normalised settlement field ``position`` (>= 1) read straight from the body."""
    return strip_controls(nth_field(envelope_body(value), ",", position - 1))


def settlement_status(value: Column | str) -> Column:
    """First failing check of a settlement line, or ``valid``.

    Computed with substring operations only, so validating a line never builds its
    field array; the array is built once, after filtering, for valid lines.
    """
    v = _c(value)
    return (
        F.when(F.instr(v, "|") == 0, "no_body")
        .when(~envelope_header(v).contains(WORLD_ID_MARK), "no_world_id")
        .when(field_count(envelope_body(v), ",") != SETTLEMENT_BODY_WIDTH, "field_count")
        .when(_body_field(v, SETTLEMENT_KEY) == "", "empty_key")
        .when(parse_utc(_body_field(v, SETTLEMENT_TIME)).isNull(), "bad_time")
        .otherwise("valid")
    )


def check_settlements(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every raw row with its ``status`` (no dedupe)."""
    return raw.withColumn("status", settlement_status(F.col(value)))


def distinct_deliveries(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per delivery id.  Rows repeating a delivery id are exact copies, so a
    hash ``distinct`` over the raw columns is the dedupe (partial aggregation merges
    copies before the shuffle)."""
    return raw.select(*columns).distinct()


def quarantine_settlements(raw: DataFrame) -> DataFrame:
    """One row per distinct ``log_id``: ``log_id, received_at, status, value``."""
    lines = distinct_deliveries(raw, ["log_id", "received_at", "value"])
    return check_settlements(lines).select("log_id", "received_at", "status", "value")


def settlement_columns(fields: Column) -> list[Column]:
    """Typed columns of a valid settlement's normalised fields."""
    return [
        F.get(fields, 0).alias("world_id"),
        F.get(fields, SETTLEMENT_KEY).alias("player_key"),
        parse_utc(F.get(fields, SETTLEMENT_TIME)).alias("settle_time"),
    ]


def typed_from_valid(valid: DataFrame, value: str = "value") -> DataFrame:
    """Typed settlement columns of rows already known to be valid (keeps the others)."""
    keep = [c for c in valid.columns if c != value]
    with_fields = valid.select(*keep, envelope_fields(F.col(value)).alias("fields"))
    return with_fields.select(*keep, *settlement_columns(F.col("fields")), "fields")


def typed_settlements(raw: DataFrame) -> DataFrame:
    """Valid settlement records, one per distinct ``log_id``:
    ``log_id, received_at, world_id, player_key, settle_time, fields``."""
    lines = distinct_deliveries(raw, ["log_id", "received_at", "value"])
    valid = lines.where(settlement_status(F.col("value")) == "valid")
    return typed_from_valid(valid).select(
        "log_id", "received_at", "world_id", "player_key", "settle_time", "fields"
    )


def settlement_keys(raw: DataFrame) -> DataFrame:
    """Valid settlements without their field array, one per distinct ``log_id``:
    ``log_id, received_at, world_id, player_key, settle_time``.

    The typed columns are read straight from the line before the dedupe, so the
    shuffle carries a few small columns instead of the whole line; equal ids are
    copies, so deduplicating these columns is the same as deduplicating the lines.
    """
    v = F.col("value")
    valid = raw.where(settlement_status(v) == "valid")
    return valid.select(
        "log_id",
        "received_at",
        F.regexp_extract(envelope_header(v), "worldid=([^&]*)", 1).alias("world_id"),
        _body_field(v, SETTLEMENT_KEY).alias("player_key"),
        parse_utc(_body_field(v, SETTLEMENT_TIME)).alias("settle_time"),
    ).distinct()


def settlement_intervals(raw: DataFrame) -> DataFrame:
    """When each valid settlement's match ran: ``player_key, world_id, room_id, start, settle_time``.

    An unreadable start, or one after the settle time, is the settle time.  Equal rows are merged.
    """
    v = F.col("value")
    settled, start = parse_utc(_body_field(v, SETTLEMENT_TIME)), parse_utc(_body_field(v, SETTLEMENT_START))
    return raw.where(settlement_status(v) == "valid").select(
        _body_field(v, SETTLEMENT_KEY).alias("player_key"),
        F.regexp_extract(envelope_header(v), "worldid=([^&]*)", 1).alias("world_id"),
        _body_field(v, SETTLEMENT_ROOM).alias("room_id"),
        F.when(start <= settled, start).otherwise(settled).alias("start"),
        settled.alias("settle_time"),
    ).distinct()


def settlement_lines(typed: DataFrame) -> DataFrame:
    """``log_id, settle_time, line``: the 57 normalised fields joined by ``|``."""
    return typed.select("log_id", "settle_time", join_fields(F.col("fields")).alias("line"))


def header_map(value: Column | str) -> Column:
    """The ``&``-separated ``key=value`` header as a map.

    Empty pieces are skipped, a piece without ``=`` maps to ``''``, keys and values are
    kept verbatim and the last value of a repeated key wins.
    """
    pieces = F.filter(F.split(envelope_header(value), "&", -1), lambda p: p != "")
    entries = F.transform(
        pieces,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.when(F.instr(p, "=") > 0, F.regexp_extract(p, r"(?s)^[^=]*=(.*)", 1))
            .otherwise(F.lit(""))
            .alias("value"),
        ),
    )
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries) + 1), lambda o: o["key"] == e["key"]
        ),
    )
    return F.map_from_entries(last_wins)


def parse_headers(raw: DataFrame) -> DataFrame:
    """``log_id, header: map<string,string>, world_id`` per distinct ``log_id``."""
    lines = distinct_deliveries(raw, ["log_id", "value"])
    out = lines.select("log_id", header_map(F.col("value")).alias("header"))
    return out.withColumn("world_id", F.try_element_at("header", F.lit(WORLD_ID_HEADER_KEY)))


# --------------------------------------------------------------------------- statistics


def first_field(value: Column | str, sep: str = "|") -> Column:
    """Text before the first ``sep`` (the whole value when there is none)."""
    return F.substring_index(_c(value), sep, 1)


def drop_marked(df: DataFrame, value: str = "value", marker: str = NULL_MARK) -> DataFrame:
    """Drop rows whose first ``|`` field is exactly ``marker`` (case-sensitive, untrimmed)."""
    return df.where(first_field(F.col(value)) != marker)


def ingest_second(clock: Column | str) -> Column:
    """An arrival clock truncated to the whole second."""
    return floor_time(clock, 1)


def stamp_ingest_time(df: DataFrame, value: str = "value", clock: str = "received_at") -> DataFrame:
    """Add ``ingest_time`` (``clock`` to the second) and ``line`` = value ``|`` that time."""
    stamped = df.withColumn("ingest_time", ingest_second(F.col(clock)))
    return stamped.withColumn(
        "line", F.concat(F.col(value), F.lit("|"), format_utc(F.col("ingest_time")))
    )


def stats_status(value: Column | str) -> Column:
    v = _c(value)
    return (
        F.when(F.coalesce(field_count(v, "|"), F.lit(0)) != STATS_WIDTH, "field_count")
        .when(nth_field(v, "|", STATS_KEY) == "", "empty_key")
        .otherwise("valid")
    )


def check_stats(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every raw statistics row with its ``status`` (no dedupe)."""
    return raw.withColumn("status", stats_status(F.col(value)))


def stats_from_valid(valid: DataFrame, value: str = "value") -> DataFrame:
    """Typed statistics columns of rows already known to be valid; columns other than
    the id, clock, value and status are carried along."""
    extra = [c for c in valid.columns if c not in ("stat_id", "received_at", value, "status")]
    out = valid.select("stat_id", "received_at", split_fields(F.col(value), "|").alias("fields"), *extra)
    return out.select(
        "stat_id",
        "received_at",
        ingest_second(F.col("received_at")).alias("ingest_time"),
        F.get(F.col("fields"), STATS_KEY).alias("player_key"),
        "fields",
        *extra,
    )


def parse_stats(raw: DataFrame) -> DataFrame:
    """Valid statistics records, one per distinct ``stat_id``:
    ``stat_id, received_at, ingest_time, player_key, fields``."""
    lines = distinct_deliveries(raw, ["stat_id", "received_at", "value"])
    return stats_from_valid(lines.where(stats_status(F.col("value")) == "valid"))


def stats_with_time(stats: DataFrame) -> Column:
    """A statistics record's nine fields plus its ingest time as a tenth field."""
    return F.concat(F.col("fields"), F.array(format_utc(F.col("ingest_time"))))


# --------------------------------------------------------------------------- payments


def _int64(text: Column) -> Column:
    return F.when(text.rlike(_INT64_TEXT), text.try_cast("bigint"))


def _epoch_seconds(text: Column) -> Column:
    n = _int64(text)
    return F.when((n >= 0) & (n <= MAX_EPOCH_SECONDS), n)


def epoch_time(text: Column) -> Column:
    """The time that a text of whole epoch seconds names; null for other texts and beyond the year 9999."""
    return F.timestamp_seconds(_epoch_seconds(text))


def comma_field(value: Column, i: int) -> Column:
    """Comma field ``i`` (0-based) stripped of U+0000..U+0020 at both ends."""
    return strip_controls(nth_field(value, ",", i))


def check_orders(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every raw order row with ``status`` and typed columns (no dedupe); the typed
    columns are meaningful for valid rows only."""
    v = F.col(value)
    order_id = _int64(comma_field(v, 0))
    secs = _epoch_seconds(comma_field(v, 3))
    status = (
        F.when(field_count(v, ",") != 4, "field_count")
        .when(order_id.isNull(), "bad_order_id")
        .when(secs.isNull(), "bad_time")
        .otherwise("valid")
    )
    tx = comma_field(v, 2)
    return raw.select(
        *raw.columns,
        status.alias("status"),
        order_id.alias("order_id"),
        comma_field(v, 1).alias("event_type"),
        F.when(tx != "", tx).alias("tx_id"),
        F.timestamp_seconds(secs).alias("event_time"),
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """Valid order records, one per distinct ``line_id``:
    ``line_id, received_at, order_id, event_type, tx_id, event_time``."""
    lines = distinct_deliveries(raw, ["line_id", "received_at", "value"])
    checked = check_orders(lines).where(F.col("status") == "valid")
    return checked.select("line_id", "received_at", "order_id", "event_type", "tx_id", "event_time")


def check_transactions(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every raw transaction row with ``status`` and typed columns (no dedupe)."""
    v = F.col(value)
    secs = _epoch_seconds(comma_field(v, 2))
    tx = comma_field(v, 0)
    status = (
        F.when(field_count(v, ",") != 3, "field_count")
        .when(tx == "", "empty_tx_id")
        .when(secs.isNull(), "bad_time")
        .otherwise("valid")
    )
    channel = comma_field(v, 1)
    return raw.select(
        *raw.columns,
        status.alias("status"),
        tx.alias("tx_id"),
        F.when(channel != "", channel).alias("channel"),
        F.timestamp_seconds(secs).alias("event_time"),
    )


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Valid transaction records, one per distinct ``line_id``:
    ``line_id, received_at, tx_id, channel, event_time``."""
    lines = distinct_deliveries(raw, ["line_id", "received_at", "value"])
    checked = check_transactions(lines).where(F.col("status") == "valid")
    return checked.select("line_id", "received_at", "tx_id", "channel", "event_time")


# --------------------------------------------------------------------------- generic rows


def to_lines(df: DataFrame, columns: list[str] | None = None, sep: str = "|") -> DataFrame:
    """One ``line`` per row: the columns as text joined by ``sep``, NULL as ``null``.

    Values are neither escaped nor trimmed.
    """
    cols = columns or df.columns
    return df.select(join_fields(F.array(*[F.col(c).cast("string") for c in cols]), sep).alias("line"))


def from_lines(df: DataFrame, line: str = "line", sep: str = "|", columns: list[str] | None = None) -> DataFrame:
    """Split each line at every ``sep`` (trailing empties dropped) into ``fields``;
    with ``columns``, also one string column per position (NULL when missing)."""
    out = df.withColumn("fields", split_fields(F.col(line), sep))
    for i, name in enumerate(columns or []):
        out = out.withColumn(name, F.get(F.col("fields"), i))
    return out
