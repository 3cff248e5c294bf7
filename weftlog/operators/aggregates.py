"""Tokenising, counting, ranking, profiling and sketch-based aggregates.

All counts use Spark's partial (map-side) aggregation, so a hot key is combined on each
task before the shuffle.  Ranking per group is done in salted buckets first, so no group
is ranked whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space that separates words: space, tab, LF, VT, FF and CR.
WORD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns, ``position`` (0-based among
    the kept tokens of the row) and ``word``.  Splits at every single ASCII white-space
    character and drops empty tokens; case and all other characters are kept."""
    tokens = F.filter(F.split(F.col(text), WORD_SEPARATORS, -1), lambda t: t != "")
    return df.select(*keep, F.posexplode(tokens).alias("position", "word"))


def running_count(
    tokens: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    name: str = "running_count",
) -> DataFrame:
    """Running number of rows with the same ``key`` up to each row in ``order``.

    Skew-safe: rows are ranked inside ``(key, bucket)`` partitions, where ``bucket``
    must be monotone in ``order`` (e.g. the hour of the first order column); each bucket
    then adds the total of all earlier buckets of its key, computed from a small table of
    per-bucket counts.  A hot key is thus spread over its buckets.
    """
    t = tokens.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = t.withColumn("_local", F.count(F.lit(1)).over(w))
    totals = t.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, [key, "_bucket"])
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a distributed top-k: each
    partition keeps its own k best, then the k best of those)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    k: int,
    order: list[Column],
    salt_of: Column,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    Rows are first ranked inside ``(group, salt)`` buckets (``salt_of`` spreads one
    group's rows, e.g. a hash of the row key) and only each bucket's k best survive;
    the final ranking per group then sees at most ``salts * k`` rows.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def _misra_gries_partition(capacity: int):
    """Per-partition frequent-items summary with at most ``capacity`` counters.

    Counts are merged batch by batch; whenever more than ``capacity`` words are held,
    the (capacity+1)-th largest count is subtracted from all and non-positive counters
    are dropped.  Each count then underestimates the truth by at most n/(capacity+1)
    for a partition of n tokens, and memory stays bounded by the batch size plus
    ``capacity``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > capacity:
                cut = held.nlargest(capacity + 1).iloc[-1]
                held = held - cut
                held = held[held > 0]
        if len(held):
            yield pd.DataFrame({"word": held.index.astype(object), "est_count": held.values.astype("int64")})

    return run


def heavy_hitters(words: DataFrame, k: int, eps: float, word: str = "word") -> DataFrame:
    """Frequent words with estimated counts in bounded memory.

    Each partition keeps a Misra-Gries summary of ceil(1/eps) counters (a pandas batch
    per Arrow batch); summaries are merged by a Spark aggregation, which is exact for
    mergeable summaries, so every estimate is within ``eps * N`` below the true count.
    The ``k`` largest estimates (ties by word) are returned as ``word, est_count``.
    """
    capacity = max(1, math.ceil(1.0 / eps))
    summaries = words.select(F.col(word).alias("word")).mapInPandas(
        _misra_gries_partition(capacity), "word string, est_count long"
    )
    merged = summaries.groupBy("word").agg(F.sum("est_count").alias("est_count"))
    return merged.orderBy(F.desc("est_count"), F.asc("word")).limit(k)


def quantile_summary(
    df: DataFrame,
    group: list[Column],
    value: str,
    probs: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = 1000,
) -> list[Column]:
    """Aggregate expressions: approximate quantiles of ``value`` (rank error at most
    1/accuracy of the group size, from Spark's mergeable GK sketch)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return [q.getItem(i).alias(n) for i, n in enumerate(names)]
