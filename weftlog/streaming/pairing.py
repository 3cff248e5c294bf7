"""Timeout pairing on streams, with list state and event-time timers.

The stream form of :func:`weftlog.operators.joins.pair_adjacent`.  Rows are grouped by
``(hash bucket of the key, short time bucket)`` with the same halo copies as the batch form,
so a group holds a few minutes of a few keys, however hot one key is.  The number of key
buckets is fixed when a query first starts, whatever its input grows to, so rows always
find their group's state again.

A group appends its rows to a state list, many to an entry because each entry costs a call to
serialise and store it, and sets a timer for the first row
whose time plus the timeout the watermark has yet to pass.  No row that could change a
decision can still arrive then: the timer decides that row and all others that are due, in
the order (time, left before right, seq), and forgets what no later row can pair with.  The
result therefore does not depend on how the input was cut into micro-batches or in which
order rows arrived.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from weftlog.functions.time import duration_micros
from weftlog.operators.joins import with_halo_views

# Python workers receive the state code whole, so they need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = (
    "key string, left_seq long, left_time_us long, left_payload string, "
    "right_seq long, right_time_us long, right_payload string, status string"
)
Decision = Row(*(column.split()[0] for column in OUTPUT_SCHEMA.split(", ")))
# Entries of the state list: up to so many pickled records each.
ENTRY_SCHEMA = "records binary"
ENTRY_RECORDS = 1000
# The state store that timers and list state need.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Record(NamedTuple):
    """A buffered row; ``own`` tells the rows of a time bucket from the halo of its neighbours."""

    key: str
    time_us: int
    side: int
    seq: int
    payload: str | None
    own: bool


def packed(records: list[tuple]) -> list[tuple[bytes]]:
    """The records as entries of the state list."""
    return [(pickle.dumps(records[k:k + ENTRY_RECORDS]),) for k in range(0, len(records), ENTRY_RECORDS)]


def decide(records: list[Record], after_us: int, until_us: int, timeout_us: int, labels: tuple[str, str, str]) -> list[tuple]:
    """Output rows of the own records with ``after_us < time <= until_us``; ``records`` is sorted.

    A record paired with the one before it gives that pair, and one in no pair gives itself.
    """
    matched, *alone = labels
    out = []

    def pair(a: Record, b: Record) -> bool:
        return a.key == b.key and a.side != b.side and b.time_us - a.time_us <= timeout_us

    for i, r in enumerate(records):
        if not r.own or not after_us < r.time_us <= until_us:
            continue
        if i and pair(records[i - 1], r):
            left, right = sorted((records[i - 1], r), key=lambda x: x.side)
            out.append((r.key, left.seq, left.time_us, left.payload, right.seq, right.time_us, right.payload, matched))
        elif i + 1 == len(records) or not pair(r, records[i + 1]):
            me, none = (r.seq, r.time_us, r.payload), (None, None, None)
            out.append((r.key, *(me + none if r.side == 0 else none + me), alone[r.side]))
    return out


class PairingProcessor(StatefulProcessor):
    """Decides the records of one group as the watermark passes their times plus the timeout."""

    def __init__(self, width_us: int, timeout_us: int, labels: tuple[str, str, str]) -> None:
        self.width_us, self.timeout_us, self.labels = width_us, timeout_us, labels

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", ENTRY_SCHEMA)
        self.progress = handle.getValueState("progress", "decided_us long, timer_ms long")

    def _due_ms(self, time_us: int) -> int:
        """When the watermark has passed a time plus the timeout."""
        return (time_us + self.timeout_us) // 1000 + 1

    def _set_timer(self, decided_us: int, timer_ms: int) -> None:
        self.handle.registerTimer(timer_ms)
        self.progress.update((decided_us, timer_ms))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        new = [tuple(r[c] for c in ("_k", "_t", "_side", "_seq", "_payload", "_own")) for r in rows]
        self.rows.appendList(packed(new))
        known = self.progress.get()
        end_us = (key[1] + 1) * self.width_us  # at the latest, the halo of a bucket is forgotten
        first = min([self._due_ms(r[1]) for r in new if r[5]], default=self._due_ms(end_us))
        if known is None or first < known[1]:
            self._set_timer(known[0] if known else -(1 << 62), first)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        known = self.progress.get()
        if known is None or expiredTimerInfo.getExpiryTimeInMs() != known[1]:
            return  # an earlier row had moved the timer forward
        watermark_ms = max(timerValues.getCurrentWatermarkInMs(), known[1])
        until_us = (watermark_ms - 1) * 1000 - self.timeout_us + 999
        stored = (r for (entry,) in self.rows.get() for r in pickle.loads(entry))
        records = sorted(map(Record._make, stored), key=lambda r: r[:4])
        for out in decide(records, known[0], until_us, self.timeout_us, self.labels):
            yield Decision(*out)
        closing_ms = self._due_ms((key[1] + 1) * self.width_us)
        if closing_ms <= watermark_ms:
            self.rows.clear()
            self.progress.clear()
            return
        kept = [r for r in records if r.time_us > until_us - self.timeout_us]
        self.rows.put(packed([tuple(r) for r in kept])) if kept else self.rows.clear()
        self._set_timer(until_us, min((self._due_ms(r.time_us) for r in kept if r.own and r.time_us > until_us), default=closing_ms))


# Part of the state's grouping key: a query must keep the number it was first started with.
KEY_BUCKETS = 8


def pair_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_seq: str,
    right_seq: str,
    left_payload: str,
    right_payload: str,
    timeout: str = "3 seconds",
    bucket: str = "10 minutes",
    labels: tuple[str, str, str] = ("matched", "left_only", "right_only"),
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Streaming adjacent-pair join; both inputs are streams of distinct records whose
    time columns carry a watermark (set at the source, before any dedupe).

    ``*_payload`` are string columns carried into the output.  Output columns:
    key, left_seq, left_time_us, left_payload, right_seq, right_time_us,
    right_payload, status (times in epoch microseconds).  The session's state store
    must be ``STATE_STORE``.
    """
    to = duration_micros(timeout)
    width = max(duration_micros(bucket), to)

    def side(df: DataFrame, t: str, tag: int, seq: str, payload: str) -> DataFrame:
        return df.select(
            F.col(key).cast("string").alias("_k"),
            F.col(t).alias("_time"),
            F.unix_micros(F.col(t)).alias("_t"),
            F.lit(tag).alias("_side"),
            F.col(seq).cast("long").alias("_seq"),
            F.col(payload).cast("string").alias("_payload"),
        )

    rows = side(left, left_time, 0, left_seq, left_payload).unionByName(
        side(right, right_time, 1, right_seq, right_payload)
    )
    spread = with_halo_views(rows.where(F.col("_k").isNotNull()), "_t", width, to)
    spread = spread.withColumn("_h", F.pmod(F.xxhash64("_k"), F.lit(key_buckets)))
    return spread.groupBy("_h", "_v").transformWithState(
        PairingProcessor(width, to, labels), OUTPUT_SCHEMA, outputMode="Append", timeMode="EventTime"
    )
