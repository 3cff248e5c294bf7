"""Removal of passages that repeat across documents, at line granularity.

Every line is hashed.  From each line on, the shortest stretch with ``min_words`` words is
a window, and its smallest line hash is its fingerprint, so two copies of a passage that
long always share one.  Windows that agree on fingerprint and content are matched with the
first of them in (document, line) order, the match grows over equal neighbouring lines on
both sides, and the later run is deleted.  Every distinct line survives at its first place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftlog.llm.common import SPACE, has_word, let, materialise, words
from weftlog.sources import read_table

MIN_WORDS = 30


def _lines(text: str) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), has_word)


def line_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that starts ``min_words`` words or more, with the window from there on."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(_lines("text")).alias("line", "value"))
    lines = lines.select("doc_id", "line", F.xxhash64(F.btrim("value", F.lit(SPACE))).alias("hash"),
                         F.size(words(F.col("value"))).alias("n"))
    document = Window.partitionBy("doc_id")
    earlier = document.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    near = lambda low, high: F.collect_list("hash").over(document.orderBy("start").rangeBetween(low, high))
    windows = lines.withColumns({
        "left": F.sum("n").over(document) - F.col("start"),
        "mark": F.min("hash").over(document.orderBy("start").rangeBetween(0, min_words - 1)),
        "content": near(0, min_words - 1),
        "before": F.reverse(near(-min_words, -1)),
        "after": near(min_words, 2 * min_words - 1),
    })
    return windows.where(F.col("left") >= min_words).select(
        "doc_id", "line", "mark", F.xxhash64("content").alias("content"),
        (F.col("line") + F.size("content") - 1).alias("last"), "before", "after")


def _equal_start(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    stop = lambda same: F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same))
    return let(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), stop).cast("int")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, removed)``: the line numbers of later repeated runs, for documents that have any.

    Lines without a word are not counted.
    """
    windows = materialise(line_windows(docs, min_words), "lines")
    place = F.struct("doc_id", "line", "before", "after")
    firsts = windows.groupBy("mark", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = materialise(firsts.select("mark", "content", "first.*").withColumnsRenamed(
        {"doc_id": "first_doc", "line": "first_line", "before": "first_before", "after": "first_after"}), "lines")
    later = windows.join(firsts.hint("merge"), ["mark", "content"]).where("doc_id <> first_doc or line <> first_line")
    runs = later.select("doc_id", (F.col("line") - _equal_start("before", "first_before")).alias("low"),
                        (F.col("last") + _equal_start("after", "first_after")).alias("high"))
    gone = runs.distinct().select("doc_id", F.explode(F.sequence("low", "high")).alias("line"))
    return gone.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text and any others) without later repeated runs, plus ``n_removed``.

    A document that loses lines also loses its lines without words; one that loses all keeps
    an empty text.  Other texts, null ones too, stay as they are.  Ids should be unique: rows
    that share one are read as one document.
    """
    columns = [F.col(c) for c in docs.columns]
    removed = materialise(repeated_lines(docs, min_words).withColumnRenamed("removed", "_removed"), "lines")
    joined = docs.join(removed.hint("merge"), "doc_id", "left").withColumn("_lines", F.when(F.col("_removed").isNotNull(), _lines("text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    joined = joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text))
    return joined.select(*columns, F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder without passages that an earlier one has."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
