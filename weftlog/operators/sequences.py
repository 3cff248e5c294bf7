"""Neighbours of a row in a per-key order, without putting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(
    df: DataFrame, key: str, order: list[str], bucket: Column, carry: list[str]
) -> DataFrame:
    """Add ``_prev`` and ``_next``: the ``carry`` columns (as structs) of the previous
    and next row of the same ``key`` in ``order`` (NULL at either end).

    ``bucket`` must be monotone in ``order`` (e.g. the hour of the first order column).
    Rows are ordered inside ``(key, bucket)``; the first and last row of each bucket
    take their outer neighbour from a small per-bucket table of first and last rows,
    ordered per key.  A hot key is therefore spread over its buckets.
    """
    row = F.struct(*[F.col(c) for c in carry])
    rank = F.struct(*[F.col(c) for c in order])
    t = df.withColumn("_b", bucket)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    t = t.withColumn("_lp", F.lag(row).over(w)).withColumn("_ln", F.lead(row).over(w))
    ends = t.groupBy(key, "_b").agg(F.min_by(row, rank).alias("_first"), F.max_by(row, rank).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    ends = ends.select(key, "_b", F.lag("_last").over(wb).alias("_bp"), F.lead("_first").over(wb).alias("_bn"))
    t = t.join(ends, [key, "_b"])
    return (
        t.withColumn("_prev", F.coalesce("_lp", "_bp"))
        .withColumn("_next", F.coalesce("_ln", "_bn"))
        .drop("_b", "_lp", "_ln", "_bp", "_bn")
    )


def first_at_or_after(
    df: DataFrame, key: list[str], order: list[str], bucket: Column, value: Column, name: str
) -> DataFrame:
    """Add ``name``: the smallest non-NULL ``value`` among the rows of the same ``key``
    at or after each row in ``order`` (an as-of lookup forward in time).

    Computed as a running minimum inside ``(key, bucket)`` partitions, completed for
    each bucket by the minimum of all later buckets of its key from a small per-bucket
    table, so no key is processed whole in one task and no pairs are formed.
    ``bucket`` must be monotone in ``order``.
    """
    t = df.withColumn("_b", bucket).withColumn("_val", value)
    inside = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    t = t.withColumn("_in", F.min("_val").over(inside))
    per = t.groupBy(*key, "_b").agg(F.min("_val").alias("_bm"))
    later = Window.partitionBy(*key).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    per = per.select(*key, "_b", F.min("_bm").over(later).alias("_after"))
    t = t.join(per, [*key, "_b"])
    return t.withColumn(name, F.coalesce("_in", "_after")).drop("_b", "_val", "_in", "_after")
