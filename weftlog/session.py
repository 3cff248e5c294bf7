"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from measured shuffle sizes:
# it splits skewed join partitions and coalesces small ones.  Broadcasts are decided
# only at run time, from the measured size of a materialised side (the static planner
# would broadcast on size estimates, which can undercount long strings and arrays).
# Streaming state lives in RocksDB (spills to local disk instead of the JVM heap) with
# changelog checkpointing, so each micro-batch uploads only its changes.  The jobs
# compute UTC times without relying on the session zone, but UTC keeps displayed
# timestamps unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "weftlog", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (keys with dots may be given
    through ``**{"spark.x": "y"}``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
