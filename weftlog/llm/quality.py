"""Quality filtering: surface rules and a log-likelihood ratio against trusted text.

Words and three-word windows are hashed into a fixed number of buckets.  Two multinomials
over the buckets, one of all trusted text and one of the whole corpus, give every bucket
a weight, the log of their ratio.  A document scores the sum of its weights per word;
below ``threshold`` it is dropped.  Fluent text with some abusive words scores like clean
text overall, so the words that trusted text all but lacks are also summed on their own.  A
likelihood ratio test on the number of documents with a word tells them from chance.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.llm.common import has_word, let, words
from weftlog.sources import read_table

GRAM_BUCKETS = 1 << 14
WORD_BUCKETS = 1 << 16
SMOOTHING = 10.0
WORD_SMOOTHING = 0.5
# Twice the log-likelihood ratio that one word in 10,000 exceeds by chance.
LEAST_EVIDENCE = 15.1
THRESHOLD = -0.1
SHUNNED_WEIGHT = -2.0
SHUNNED_THRESHOLD = -0.04
PUNCTUATION = ".,;:!?()\"'"
MIN_WORDS = 50


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()


def _gram_bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(GRAM_BUCKETS)).cast("int")


def _word_bucket(word: Column) -> Column:
    """Fine bucket of a word in lower case without punctuation around it, numbered after the windows' buckets."""
    fine = F.pmod(F.xxhash64(F.btrim(F.lower(word), F.lit(PUNCTUATION))), F.lit(WORD_BUCKETS))
    return (fine + GRAM_BUCKETS).cast("int")


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice, from the windows' hashes.

    Most texts have no repeat and skip this.  A fast sort of hashes, whose lowest part is replaced
    by the position, finds all windows that may have an equal one; only those are then compared in full.
    """
    n = F.size(windows)
    half = lambda h: F.shiftright(h, 1)
    marked = F.sort_array(F.transform(windows, lambda h, i: half(h) - F.pmod(half(h), n) + i))
    group = lambda x: x - F.pmod(x, n)

    def twins(values: Column, same: Callable[[Column, Column], Column]) -> Column:
        """The values that equal a neighbour in the sorted array ``values``."""
        near = lambda x, other: F.coalesce(same(x, other), F.lit(False))
        return F.filter(values, lambda x, i: near(x, F.get(values, i + 1)) | near(x, F.get(values, F.nullif(i, F.lit(0)) - 1)))

    likely = let(marked, lambda s: F.transform(twins(s, lambda x, y: group(x) == group(y)), lambda x: F.pmod(x, n).cast("int")))
    placed = F.sort_array(F.transform(likely, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("at"))))
    starts = let(placed, lambda s: F.sort_array(F.transform(twins(s, lambda x, y: x["h"] == y["h"]), lambda x: x["at"])))
    first = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    step = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
    covered = F.aggregate(starts, first, step, lambda a: a["n"])
    return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0)).otherwise(covered).cast("long")


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with the hashes of their words (``_h``) and of their three-word windows (``_t``)."""
    starts = F.slice("_h", F.lit(1), F.greatest(F.size("_h") - 2, F.lit(0)))
    return docs.withColumn("_w", words(F.col("text"))).withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w))).withColumn(
        "_t", F.transform(starts, lambda h, i: F.xxhash64(h, F.get("_h", i + 1), F.get("_h", i + 2))))


def quality_features(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of their texts and the hash buckets of words and three-word windows.

    Null and empty texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    return _hashed(docs).withColumn("_lines", F.filter(F.split(text, "\n"), has_word)).withColumns({
        "n_words": F.size("_w").cast("long"),
        "word_chars": F.length(F.array_join("_w", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_t")),
        "window_buckets": F.transform("_t", _gram_bucket),
        "word_buckets": F.transform("_w", _word_bucket),
    }).drop("_w", "_lines", "_h", "_t")


def _log_ratios(counts: Counter, buckets: int, smoothing: float) -> list[float]:
    corpus, target = (sum(counts[b, kind] for b in range(buckets)) for kind in ("corpus", "target"))
    expected = [counts[b, "corpus"] * target / max(1, corpus) for b in range(buckets)]
    return [round(log((counts[b, "target"] + smoothing) / (expected[b] + smoothing)), 4) for b in range(buckets)]


def _shunned_weights(counts: Counter) -> list[float]:
    """The log ratio of the words that trusted text lacks beyond chance, 0 for all others."""
    corpus, target = (sum(counts[b, kind] for b in range(WORD_BUCKETS)) for kind in ("corpus", "target"))
    part = lambda seen, expected: seen * log(seen / expected) if seen else 0.0

    def weight(n: int, k: int) -> float:
        expected = n * target / max(1, corpus)
        ratio = log((k + WORD_SMOOTHING) / (expected + WORD_SMOOTHING))
        if ratio >= SHUNNED_WEIGHT or 2 * (part(k, expected) + part(n - k, n - expected)) < LEAST_EVIDENCE:
            return 0.0
        return round(ratio, 4)

    return [weight(counts[b, "corpus"], counts[b, "target"]) for b in range(WORD_BUCKETS)]


def ratio_weights(docs: DataFrame, trusted: DataFrame) -> tuple[list[float], list[float]]:
    """Per bucket, the log of trusted over corpus frequency, coarse and fine.

    Counts cover every document of ``docs`` (doc_id, text); those whose ids ``trusted`` has are
    the target.  The first list has the weights of the n-grams' buckets, shared by words and
    windows.  Smoothing adds some occurrences at the corpus rate, so that rare n-grams, whose
    ratio is chance, weigh nothing.  The second list has the weights of the words' fine buckets,
    from the number of documents with a word, and is zero for all but the words that trusted text
    lacks.  Without trusted text all weights are zero.  The lists' lengths do not depend on the corpus.

    Texts meet the trusted ids before they are cut into words, so only plain text is shuffled,
    and one pass counts both the corpus and the target.
    """
    marks = trusted.withColumn("trusted", F.lit(1)).hint("shuffle_hash")  # the same plan at every size
    flagged = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    fine = _hashed(flagged).select("trusted", "_t", F.transform("_w", _word_bucket).alias("_b"))
    present = F.transform(F.array_distinct("_b"), lambda b: b + WORD_BUCKETS)  # numbered after the words
    grams = fine.select(F.explode(F.concat(F.transform("_t", _gram_bucket), "_b", present)).alias("bucket"), "trusted")
    of_grams, of_words = Counter(), Counter()
    for bucket, corpus, target in grams.groupBy("bucket").agg(F.count("*"), F.count("trusted")).collect():
        word = bucket - GRAM_BUCKETS - WORD_BUCKETS
        counts, at = (of_words, word) if word >= 0 else (of_grams, bucket % GRAM_BUCKETS)
        counts[at, "corpus"] += corpus
        counts[at, "target"] += target
    return _log_ratios(of_grams, GRAM_BUCKETS, SMOOTHING), _shunned_weights(of_words)


def _sum_of(weights: list[float], buckets: str) -> Column:
    """The sum of the weights at the positions that the array column ``buckets`` lists."""
    table = F.from_json(F.lit(str(weights)), "array<double>")
    return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(table, b))


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with their counts (see ``quality_features``), ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated
    three-word windows.  ``score``: the sum of the n-grams' weights per word, 0 without words.
    ``shunned``: the same sum over only those words that less than a seventh as many trusted
    documents have as expected, beyond chance; below ``SHUNNED_THRESHOLD`` a document is dropped as well.
    """
    of_grams, of_words = ratio_weights(docs, trusted)
    by_bucket = of_grams * (1 + WORD_BUCKETS // GRAM_BUCKETS)  # words share the windows' weights
    lacking = [0.0] * GRAM_BUCKETS + of_words
    total = _sum_of(by_bucket, "window_buckets") + _sum_of(by_bucket, "word_buckets")
    shunned = _sum_of(lacking, "word_buckets")
    n_words = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = quality_features(docs).withColumns(
        {"base_failed": failed, "score": total / n_words, "shunned": shunned / n_words})
    good = (F.col("score") >= threshold) & (F.col("shunned") >= SHUNNED_THRESHOLD)
    return scored.withColumn("kept", ~F.col("base_failed") & good).drop("word_buckets", "window_buckets")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict for every document of the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, trusted_ids(read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score", "shunned")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns, whatever their names."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    scored = score_quality(rows, trusted_ids(labels))
    # Not a filter, which the optimiser would push below the scores and so compute them twice.
    return scored.select(F.inline(F.filter(F.array("_row"), lambda _: F.col("kept"))))
