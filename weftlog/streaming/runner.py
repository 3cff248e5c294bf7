"""Run replayed streaming jobs: stage slices, run to completion, stop, restart.

``Replay`` stages one or more tables in lockstep by arrival time.  ``run`` starts the
query with ``availableNow`` so it processes everything landed so far and stops; the
job calls it once mid-way and once after the end-of-input marker, so every run also
proves that a restart from the checkpoint neither loses nor repeats rows.

A stateful query's partition count is fixed for the life of its checkpoint, so the
query runs in a child session (``newSession``: same cluster, own SQL settings) whose
shuffle partitions are sized from the replayed rows; the caller's session is untouched.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weftlog.sources.workspace import work_dir
from weftlog.streaming import replay


@dataclass
class Source:
    """A stored table to replay: its rows, arrival column and event-time columns."""

    df: DataFrame
    arrival: str
    time_cols: list[str]


@dataclass
class Replay:
    spark: SparkSession
    name: str
    sources: dict[str, Source]
    slices: int = 3
    restart_after: int = 1
    root: str = field(default="")
    metrics: list[dict] = field(default_factory=list)
    rows_per_partition: int = 2_000_000
    _session: SparkSession | None = None

    def __post_init__(self) -> None:
        self.root = self.root or work_dir(self.spark, self.name)

    @property
    def session(self) -> SparkSession:
        """The child session the streaming query runs in (created on first use)."""
        if self._session is None:
            rows = sum(s.df.count() for s in self.sources.values())
            parts = max(self.spark.sparkContext.defaultParallelism, math.ceil(rows / self.rows_per_partition))
            child = self.spark.newSession()
            for k, v in self.spark.conf.getAll.items():
                if k.startswith("spark.sql.") and not k.startswith("spark.sql.catalog"):
                    try:
                        child.conf.set(k, v)
                    except Exception:  # static settings are shared already
                        pass
            child.conf.set("spark.sql.shuffle.partitions", str(parts))
            child.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000000")  # late rows are summed over all
            self._session = child
        return self._session

    def landing(self, source: str) -> str:
        return f"{self.root}/landing/{source}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    def streams(self) -> dict[str, DataFrame]:
        return {
            name: replay.read_landing(self.session, self.landing(name), replay.stream_schema(s.df),
                                      s.df.rdd.getNumPartitions())
            for name, s in self.sources.items()
        }

    def _run_once(self, start: Callable[[dict[str, DataFrame]], DataStreamWriter]) -> None:
        writer = start(self.streams())
        q: StreamingQuery = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        for p in q.recentProgress:
            ops = p.get("stateOperators") or []
            self.metrics.append(
                {
                    "batch_id": p.get("batchId"),
                    "input_rows": p.get("numInputRows"),
                    "dropped_by_watermark": sum(o.get("numRowsDroppedByWatermark", 0) for o in ops),
                    "state_rows": sum(o.get("numRowsTotal", 0) for o in ops),
                }
            )

    def run(self, start: Callable[[dict[str, DataFrame]], DataStreamWriter]) -> None:
        """Land the slices, running the query after ``restart_after`` slices and again
        after the last slice and the end-of-input marker."""
        first = next(iter(self.sources.values()))
        bounds = replay.slice_bounds(first.df, first.arrival, self.slices)
        n = len(bounds) + 1
        for i in range(n):
            for name, s in self.sources.items():
                replay.append_slice(s.df.where(replay.slice_filter(s.arrival, bounds, i)), self.landing(name))
            if i + 1 == self.restart_after and i + 1 < n:
                self._run_once(start)
        for name, s in self.sources.items():
            replay.append_end_marker(self.spark, s.df, s.time_cols, self.landing(name))
        self._run_once(start)

    def metrics_frame(self) -> DataFrame:
        """Per micro-batch: rows read, rows dropped behind the watermark, state rows."""
        rows = [(m["batch_id"], m["input_rows"], m["dropped_by_watermark"], m["state_rows"]) for m in self.metrics]
        return self.spark.createDataFrame(
            rows, "batch_id long, input_rows long, dropped_by_watermark long, state_rows long"
        )
