"""Two-sided joins of keyed, timestamped record sets.

Every join takes a left and a right DataFrame, a key column present on both sides, and
one time column per side.  Results carry ``left`` and ``right`` as structs of the
side's columns (NULL on an absent side) plus a ``status``; callers flatten what they
need.  All joins are declared with DataFrame operations, so Spark plans the exchanges
and AQE can split skewed partitions at run time.

Skew: a single key may hold a large share of all rows.  The windowed joins include the
window in the join key, the pairing and reconciliation joins partition by key *and*
a time bucket (with a small halo of neighbouring rows), so one key never has to fit
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftlog.functions.time import duration_micros, floor_time


def _struct_of(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def _null_struct_like(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    dtype = df.select(_struct_of(df, exclude).alias("s")).schema["s"].dataType
    return F.lit(None).cast(dtype)


def tag_union(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
    payload: tuple[str, str] | None = None,
) -> DataFrame:
    """One side-tagged record set: ``side`` ('left'/'right'), ``id``, ``key``,
    ``event_time`` and optionally one shared ``payload`` column (left, right names)."""

    def side(df: DataFrame, tag: str, t: str, i: str, p: str | None) -> DataFrame:
        cols = [
            F.lit(tag).alias("side"),
            F.col(i).alias("id"),
            F.col(key).alias(key),
            F.col(t).alias("event_time"),
        ]
        if p is not None:
            cols.append(F.col(p).alias("payload"))
        return df.select(*cols)

    lp, rp = payload if payload else (None, None)
    return side(left, "left", left_time, left_id, lp).unionByName(
        side(right, "right", right_time, right_id, rp)
    )


def window_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    size: str = "1 day",
) -> DataFrame:
    """Left outer equi-join inside epoch-aligned tumbling windows.

    Every left and right record with the same key and window give one ``matched`` row;
    a left record without partner gives one ``left_only`` row; right records alone give
    nothing.  Output: ``key, window_start, left, right, status``.  Rows with a NULL key
    or time cannot be placed in a window and are left out.
    """
    lw = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(key), floor_time(left_time, size).alias("window_start"), _struct_of(left).alias("left")
    )
    rw = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key), floor_time(right_time, size).alias("window_start"), _struct_of(right).alias("right")
    )
    joined = lw.join(rw, on=[key, "window_start"], how="left")
    status = F.when(F.col("right").isNull(), "left_only").otherwise("matched")
    return joined.withColumn("status", status)


def window_left_join_first_only(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_seq: str,
    size: str = "1 day",
) -> DataFrame:
    """The windowed left join where, in a group with right records, only the left
    record with the smallest ``(left_time, left_seq)`` is paired (with every right
    record) and the group's other left records give nothing.

    The first record per group comes from a partial aggregate and meets the right records;
    the left records of groups without any come from an anti join, in which a hot group can
    be split at run time.
    """

    def placed(df: DataFrame, time: str, side: str) -> DataFrame:
        rows = df.select(key, floor_time(time, size).alias("window_start"), _struct_of(df).alias(side))
        # The inner join below asks for both keys, the anti join does not: with this filter both read one shuffle.
        return rows.where(F.col(key).isNotNull() & F.col("window_start").isNotNull())

    lw, rw = placed(left, left_time, "left"), placed(right, right_time, "right")
    order = F.struct(F.col("left")[left_time], F.col("left")[left_seq])
    first = lw.groupBy(key, "window_start").agg(F.min_by("left", order).alias("left"))
    matched = first.join(rw, [key, "window_start"]).withColumn("status", F.lit("matched"))
    alone = lw.join(rw.select(key, "window_start"), [key, "window_start"], "left_anti").withColumns(
        {"right": F.lit(None).cast(rw.schema["right"].dataType), "status": F.lit("left_only")}
    )
    return matched.unionByName(alone)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
    size: str = "1 day",
) -> DataFrame:
    """Both sides' ids per ``(key, window)``, each list ordered by (time, id).

    Output: ``key, window_start, left_ids, right_ids``; either list may be empty, never
    both.  Lists are built with partial aggregation; the output holds a group's ids in
    one row, so a row is as large as its group.
    """
    tagged = left.select(
        F.col(key), F.col(left_time).alias("_t"), F.col(left_id).alias("_id"), F.lit(0).alias("_side")
    ).unionByName(
        right.select(
            F.col(key), F.col(right_time).alias("_t"), F.col(right_id).alias("_id"), F.lit(1).alias("_side")
        )
    )
    tagged = tagged.where(F.col(key).isNotNull() & F.col("_t").isNotNull())
    tagged = tagged.withColumn("window_start", floor_time("_t", size))

    def ids(side: int) -> Column:
        items = F.collect_list(F.when(F.col("_side") == side, F.struct("_t", "_id")))
        return F.transform(F.array_sort(items), lambda x: x["_id"])

    return tagged.groupBy(key, "window_start").agg(
        ids(0).alias("left_ids"), ids(1).alias("right_ids")
    )


def with_halo_views(rows: DataFrame, time_us: str, width: int, reach: int) -> DataFrame:
    """Place each row in its time bucket ``_v`` (``_own`` true) and, as a halo copy
    (``_own`` false), in the neighbouring bucket when it lies within ``reach``
    microseconds of the shared edge.  ``width`` must be at least ``reach``."""
    b = F.floor(F.col(time_us) / F.lit(width))
    offset = F.col(time_us) - b * F.lit(width)
    views = F.array(
        F.struct(b.alias("v"), F.lit(True).alias("own")),
        F.when(offset <= F.lit(reach), F.struct((b - 1).alias("v"), F.lit(False).alias("own"))),
        F.when(F.lit(width) - offset <= F.lit(reach), F.struct((b + 1).alias("v"), F.lit(False).alias("own"))),
    )
    spread = rows.withColumn("_view", F.explode(F.filter(views, lambda x: x.isNotNull())))
    return spread.select("*", F.col("_view.v").alias("_v"), F.col("_view.own").alias("_own")).drop("_view")


def pair_adjacent(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_seq: str,
    right_seq: str,
    timeout: str | int = "3 seconds",
    bucket: str | int = "1 hour",
    labels: tuple[str, str, str] = ("matched", "left_only", "right_only"),
) -> DataFrame:
    """Pair neighbouring records of opposite sides within a timeout.

    Per key, all records are ordered by ``(time, left before right, seq)``.  Every two
    neighbours from opposite sides at most ``timeout`` apart (inclusive) give one
    matched row, so a record may pair with the neighbour before and the one after; a
    record in no pair gives one lone row.  This is the "latest row wins" rule of a
    two-input keyed process that stores each arriving row and lets a match clear its
    partner.

    Scale: rows are partitioned by ``(key, time bucket)``; each bucket also sees the
    rows of its neighbours that lie within ``timeout`` of its edges (a halo), so every
    row's true neighbours inside the timeout are visible in its own bucket and each
    output row is decided there, in one shuffle and one sort.  A hot key is thus spread
    over many tasks.  Records with a NULL key or time are left out.

    Output: ``key, left, right, status`` with ``labels`` = (matched, left alone, right
    alone).
    """
    to = duration_micros(timeout)
    width = max(duration_micros(bucket), to)
    matched, left_alone, right_alone = labels

    lnull = _null_struct_like(left)
    rnull = _null_struct_like(right)
    lt = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.unix_micros(F.col(left_time)).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(left_seq).alias("_seq"),
        _struct_of(left).alias("_l"),
        rnull.alias("_r"),
    )
    rt = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.unix_micros(F.col(right_time)).alias("_t"),
        F.lit(1).alias("_side"),
        F.col(right_seq).alias("_seq"),
        lnull.alias("_l"),
        _struct_of(right).alias("_r"),
    )
    rows = lt.unionByName(rt)

    spread = with_halo_views(rows, "_t", width, to)

    w = Window.partitionBy("_k", "_v").orderBy("_t", "_side", "_seq")
    before = F.lag(F.struct("_t", "_side", "_l", "_r")).over(w)
    after = F.lead(F.struct("_t", "_side")).over(w)
    seen = spread.select(
        "*", before.alias("_prev"), after.alias("_next")
    ).where(F.col("_own"))

    prev, nxt = F.col("_prev"), F.col("_next")
    paired_prev = prev.isNotNull() & (prev["_side"] != F.col("_side")) & (F.col("_t") - prev["_t"] <= to)
    paired_next = nxt.isNotNull() & (nxt["_side"] != F.col("_side")) & (nxt["_t"] - F.col("_t") <= to)
    seen = seen.withColumn("_pp", paired_prev).withColumn("_pn", paired_next)

    # A row paired with its predecessor emits that pair; a row in no pair emits itself;
    # a row paired only with its successor emits nothing (the successor emits the pair).
    out = seen.where(F.col("_pp") | ~F.col("_pn")).select(
        F.col("_k").alias(key),
        F.when(F.col("_pp") & (F.col("_side") == 1), prev["_l"]).otherwise(F.col("_l")).alias("left"),
        F.when(F.col("_pp") & (F.col("_side") == 0), prev["_r"]).otherwise(F.col("_r")).alias("right"),
        F.when(F.col("_pp"), matched)
        .when(F.col("_side") == 0, left_alone)
        .otherwise(right_alone)
        .alias("status"),
    )
    return out


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: str | int = "180 seconds",
    labels: tuple[str, str, str] = ("matched", "missing_right", "missing_left"),
) -> DataFrame:
    """Match every left and right record with equal key whose times are at most
    ``tolerance`` apart (inclusive); report records with no such partner.

    Output: ``key, left, right, status``; ``labels`` = (matched, left record without
    partner, right record without partner).  Each record must be one row (dedupe
    repeated deliveries first).  Repeated records may give several matched pairs.

    Scale: a band join.  Each side is bucketed by time into buckets at least as wide
    as the tolerance; a record meets the other side's records in its own and the two
    neighbouring buckets, so candidate pairs stay within about three tolerances and a
    hot key is spread over its time buckets.  Two left outer joins give the pairs with
    the unmatched left records, and the unmatched right records, without any
    aggregation over the pair set.
    """
    tol = duration_micros(tolerance)
    width = max(tol, 1_000_000)
    matched, left_alone, right_alone = labels

    def prep(df: DataFrame, t: str, tag: str) -> DataFrame:
        us = F.unix_micros(F.col(t))
        return df.where(F.col(key).isNotNull() & F.col(t).isNotNull()).select(
            F.col(key).alias("_k"),
            us.alias(f"_t{tag}"),
            F.floor(us / F.lit(width)).alias(f"_b{tag}"),
            _struct_of(df).alias(tag),
        )

    lp = prep(left, left_time, "left")
    rp = prep(right, right_time, "right")

    def halo(df: DataFrame, tag: str) -> DataFrame:
        return df.withColumn(
            f"_b{tag}", F.explode(F.array(F.col(f"_b{tag}") - 1, F.col(f"_b{tag}"), F.col(f"_b{tag}") + 1))
        )

    near = F.abs(F.col("_tleft") - F.col("_tright")) <= F.lit(tol)
    lr = lp.alias("a").join(
        halo(rp, "right").alias("b"),
        (F.col("a._k") == F.col("b._k")) & (F.col("a._bleft") == F.col("b._bright")) & near,
        "left",
    ).select(
        F.col("a._k").alias(key),
        F.col("a.left").alias("left"),
        F.col("b.right").alias("right"),
        F.when(F.col("b.right").isNull(), left_alone).otherwise(matched).alias("status"),
    )
    rl = rp.alias("b").join(
        halo(lp, "left").alias("a"),
        (F.col("a._k") == F.col("b._k")) & (F.col("a._bleft") == F.col("b._bright")) & near,
        "left_anti",
    ).select(
        F.col("b._k").alias(key),
        F.lit(None).cast(lp.schema["left"].dataType).alias("left"),
        F.col("b.right").alias("right"),
        F.lit(right_alone).alias("status"),
    )
    return lr.unionByName(rl)
