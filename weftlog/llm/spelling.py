"""Grouping of spelling variants by frequency-vector tries.

A word's frequency vector counts its letters by groups.  One inserted, deleted or replaced
character changes the vector by at most one surplus and one deficit letter.  A trie holds
the vectors, one group's count per level; a depth-first search spends that budget on the way
down, and the words at the leaves it reaches are compared character by character.

Lengths and the counts of the trie's top levels deal the vocabulary into blocks, so that
Spark compares only blocks that fit the budget.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftlog.llm.common import materialise

# Letters with a group of their own, most frequent first; other characters share the last groups.
LETTERS = "enatiorshlucdgbfmzwqyvp"
SHARED = 6
GROUPS = len(LETTERS) + SHARED
MIN_LENGTH = 7
MIN_COUNT = 2
# How many times as frequent as a word its standard form must be.
DOMINANCE = 10
# Characters of the words of one block, and of the word pairs compared at once.
BLOCK_CHARS = 2_000_000
CHARS_AT_ONCE = 1 << 22


def _group(code: int) -> int:
    return LETTERS.find(chr(code)) if chr(code) in LETTERS else len(LETTERS) + code % SHARED


LATIN_GROUPS = np.array([_group(code) for code in range(256)])


def word_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The runs of Latin letters of ``text`` with at least ``min_length`` of them, A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the distinct values of ``word`` and how many rows each has, without short and rare ones."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The frequency vectors of words given as rows of code points, padded with zeros."""
    groups = np.where(codes < 256, LATIN_GROUPS[codes % 256], len(LETTERS) + codes % SHARED)
    at = np.arange(len(codes))[:, None] * GROUPS + groups
    return np.bincount(at[codes > 0], minlength=len(codes) * GROUPS).reshape(-1, GROUPS)


def within_budget(trie: dict, vector: list[int]) -> list[int]:
    """The leaves of ``trie`` with at most one letter more and one less than ``vector``."""
    found, stack = [], [(trie, 0, 1, 1)]
    while stack:
        node, level, surplus, deficit = stack.pop()
        if level == GROUPS:
            found.append(node)
            continue
        n, level = vector[level], level + 1
        if n in node:
            stack.append((node[n], level, surplus, deficit))
        if surplus and n + 1 in node:
            stack.append((node[n + 1], level, 0, deficit))
        if deficit and n - 1 in node:
            stack.append((node[n - 1], level, surplus, 0))
    return found


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b``, words as zero-padded code points, differ by one edit; equal ones do not."""
    same = a == b
    first = np.argmin(same, 1)

    def inserted(long: np.ndarray, short: np.ndarray) -> np.ndarray:
        off = long[:, 1:] != short[:, :-1]
        last = off.shape[1] - 1 - np.argmax(off[:, ::-1], 1)
        return ~off.any(1) | (last < first)

    return ~same.all(1) & ((same.shape[1] - same.sum(1) == 1) | inserted(a, b) | inserted(b, a))


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all words of ``left`` and of ``right`` that are one edit apart."""
    width = max(map(len, left + right)) + 1
    codes = [np.array(x, f"U{width}").view(np.uint32).reshape(-1, width) for x in (left, right)]
    small = np.uint8 if max(c.max() for c in codes) < 256 else np.uint32
    members, starts, vectors = [], [], []
    for c in codes:
        counts = letter_counts(c)
        which, found = pd.factorize(np.array(list(map(bytes, counts.astype(np.uint32))), object))
        members.append(np.argsort(which, kind="stable"))
        starts.append(np.concatenate([[0], np.cumsum(np.bincount(which))]))
        vectors.append(counts[members[-1][starts[-1][:-1]]].tolist())
    at_once = max(1, CHARS_AT_ONCE // width)
    trie: dict = {}
    for leaf, vector in enumerate(vectors[1]):
        node = trie
        for n in vector[:-1]:
            node = node.setdefault(n, {})
        node[vector[-1]] = leaf
    codes = [c.astype(small) for c in codes]
    out, waiting, total = [(np.zeros(0, np.int64),) * 2], [], 0

    def verify() -> None:
        x, y = np.array(waiting, np.int64).reshape(-1, 2).T
        n, m = starts[0][x + 1] - starts[0][x], starts[1][y + 1] - starts[1][y]
        k = np.arange((n * m).sum()) - np.repeat(np.cumsum(n * m) - n * m, n * m)
        i = members[0][np.repeat(starts[0][x], n * m) + k // np.repeat(m, n * m)]
        j = members[1][np.repeat(starts[1][y], n * m) + k % np.repeat(m, n * m)]
        for at in range(0, len(i), at_once):
            p, q = i[at : at + at_once], j[at : at + at_once]
            hit = one_edit_apart(codes[0][p], codes[1][q])
            out.append((p[hit], q[hit]))

    sizes = np.diff(starts[0]).tolist(), np.diff(starts[1]).tolist()
    for leaf, vector in enumerate(vectors[0]):
        for other in within_budget(trie, vector):
            waiting.append((leaf, other))
            total += sizes[0][leaf] * sizes[1][other]
        if total > at_once:
            verify()
            waiting, total = [], 0
    verify()
    i, j = (np.concatenate(x) for x in zip(*out))
    return i, j


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    """Per word of two blocks how many near words it has in the other one, and the most frequent of them."""
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # an index ranks its word
    first = np.flatnonzero(group["block"] == group["low"].iloc[0])
    second = np.flatnonzero(group["block"] == group["high"].iloc[0])
    word = group["word"].tolist()
    i, j = near_pairs([word[k] for k in first], [word[k] for k in second])
    links = pd.DataFrame({"of": first[i], "near": second[j]})
    if group["low"].iloc[0] != group["high"].iloc[0]:
        links = pd.concat([links, links.rename(columns={"of": "near", "near": "of"})])
    best = links.groupby("of")["near"].agg(["size", "min"])
    return pd.DataFrame({"word": group["word"].take(best.index).to_numpy(), "n_near": best["size"].to_numpy(),
                         "near": group["word"].take(best["min"]).to_numpy(), "near_n": group["n"].to_numpy()[best["min"]]})


def _blocks(words: DataFrame, levels: int) -> DataFrame:
    """``words`` with ``top``, their length and counts of the first ``levels`` letters, and their ``block`` of bounded size."""
    size = F.length("word")
    counts = [size - F.length(F.replace("word", F.lit(c), F.lit(""))) for c in LETTERS[:levels]]
    placed = words.withColumn("top", F.array(size, *counts))
    parts = placed.groupBy("top").agg(F.ceil(F.sum(size) / BLOCK_CHARS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    return placed.join(parts, "top").withColumn("block", F.concat_ws(":", F.array_join("top", ","), part)).drop("parts")


def _steps(levels: int) -> list[list[int]]:
    """How a near word's length and first letter counts may differ."""
    return [[surplus - deficit, *step] for step in product((-1, 0, 1), repeat=levels)
            for surplus, deficit in {(s, d) for s in (0, 1) for d in (0, 1)}
            if step.count(1) <= surplus and step.count(-1) <= deficit]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for the words of ``words`` (word, n) that have near ones.

    Near words differ by exactly one inserted, deleted or replaced character.  ``near`` is the
    most frequent of them, the first in character order among equals, and ``near_n`` its count.
    """
    chars = words.agg(F.sum(F.length("word"))).first()[0] or 0
    levels = 1
    while 2.5**levels * 4 < chars / BLOCK_CHARS:  # lengths split words about in 4, each letter in 2.5
        levels += 1
    placed = materialise(_blocks(words, levels), "spelling")
    blocks = placed.select("top", "block").distinct()
    moves = F.array_distinct(F.array(*(F.array(*map(F.lit, step)) for step in _steps(levels))))
    moved = F.transform(moves, lambda step: F.zip_with("top", step, lambda a, b: a + b))
    pairs = blocks.select(F.col("block").alias("low"), F.explode(moved).alias("top")).join(
        blocks.withColumnRenamed("block", "high"), "top").where("low <= high")
    members = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    compared = placed.select("word", "n", "block").join(materialise(members, "spelling-blocks"), "block")
    found = compared.groupBy("low", "high").applyInPandas(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words of ``forms`` (word, form), following forms to the last.

    Each round doubles how many forms a root skips.  Counts rise tenfold with every form, so
    there are few rounds.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                            "spelling-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n; see ``vocabulary``) with its standard form.

    ``form``: its most frequent near word, if ``DOMINANCE`` times as frequent, else null, and
    ``form_n`` that word's count.  ``root``: where following forms ends, the word itself without
    a form.  ``n_near``: its number of near words.
    """
    words = materialise(words.select("word", "n"), "spelling-words")
    near = F.when(F.col("near_n") >= DOMINANCE * F.col("n"), F.col("near"))
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), near.alias("form"),
        F.when(near.isNotNull(), F.col("near_n")).alias("form_n"))
    found = materialise(found, "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
