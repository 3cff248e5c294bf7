"""Word statistics over in-game chat text.

Tokens are the non-empty pieces of a message split at ASCII white space; case, accents
and every other character are kept, and words compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.functions.time import floor_time, utc_date
from weftlog.operators import aggregates
from weftlog.plans import inputs

TOP_K = 100
HEAVY_HITTER_EPS = 0.0005


def _chat(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw(spark, data_dir, inputs.CHAT_LINES)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: msg_id, position, word."""
    return aggregates.tokenize(_chat(spark, data_dir), keep=("msg_id",))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all chat text."""
    return tokenize(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per tumbling UTC day of the send time."""
    t = aggregates.tokenize(_chat(spark, data_dir), keep=("sent_at",))
    return t.groupBy(floor_time("sent_at", "1 day").alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def running_sum(spark: SparkSession, data_dir: str, bucket: str = "5 minutes") -> DataFrame:
    """For each token in chat order (sent_at, msg_id, position), the running number of
    occurrences of its word so far.

    One task ranks a word's tokens of one ``bucket`` of time; make it shorter for busier chats."""
    t = aggregates.tokenize(_chat(spark, data_dir), keep=("msg_id", "sent_at"))
    out = aggregates.running_count(
        t, key="word", order=["sent_at", "msg_id", "position"], bucket=floor_time("sent_at", bucket)
    )
    return out.select("msg_id", "position", "word", "running_count")


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent words, ties broken by word, with rank 1..k."""
    counts = word_count(spark, data_dir)
    best = aggregates.top_k(counts, k, [F.desc("count"), F.asc("word")])
    return best.select("rank", "word", "count")


def approx_top_words(
    spark: SparkSession, data_dir: str, k: int = TOP_K, eps: float = HEAVY_HITTER_EPS
) -> DataFrame:
    """Frequent words with estimated counts, in bounded memory per task."""
    t = tokenize(spark, data_dir)
    return aggregates.heavy_hitters(t, k=k, eps=eps).select("word", "est_count")


def approx_distinct_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact token count and estimated number of distinct words."""
    t = aggregates.tokenize(_chat(spark, data_dir), keep=("sent_at",))
    return t.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", 0.01).alias("words_approx"),
    )


# --------------------------------------------------------------------------- reference SQL

TOKENIZE_SQL = f"WITH {inputs.TOKENS_CTE} SELECT msg_id, position, word FROM tokens"

WORD_COUNT_SQL = f"WITH {inputs.TOKENS_CTE} SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_BY_DAY_SQL = f"""
WITH {inputs.TOKENS_CTE}
SELECT date_trunc('day', sent_at) AS window_start, word, count(*) AS count FROM tokens GROUP BY ALL
"""

RUNNING_SUM_SQL = f"""
WITH {inputs.TOKENS_CTE}
SELECT msg_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY sent_at, msg_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM tokens
"""

TOP_WORDS_SQL = f"""
WITH {inputs.TOKENS_CTE},
c AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
"""
