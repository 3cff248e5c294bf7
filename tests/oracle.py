"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["match_logs", "player_stats", "order_lines", "tx_lines", "chat_lines", "plain_rows"]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalise(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when both give the same columns and the same multiset of rows."""
    s_cols, s = spark_rows(spark_df)
    d_cols, d = duck_rows(sql, data_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    key = repr
    s_sorted = sorted(s, key=key)
    d_sorted = sorted(d, key=key)
    if s_sorted == d_sorted:
        return None
    from collections import Counter

    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return f"rows differ ({len(s)} spark vs {len(d)} duckdb)\nonly spark: {only_s}\nonly duckdb: {only_d}"
