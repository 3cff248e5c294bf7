"""Finds passages of test items in a corpus through a positional inverted index.

The corpus is indexed in segments, one per batch of documents: for every word of the test
items a posting list of its positions.  A window of consecutive item words is looked up
from its rarest word on: the lists, shifted by each word's place in the window, are
intersected until none or only true occurrences are left.  Segments are independent, so
nothing is shuffled.  Items are searched in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.llm.common import materialise
from weftlog.sources import read_table

WINDOW = 10
SLOP = 2
BLOCK_CHARS = 8_000_000
# Lower-case letters, digits and every character beyond ASCII, as UTF-8.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_HITS = "row long, doc_id long, n_words long, hits array<int>, items array<string>, near array<string>"


def item_words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


class _Terms(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


class Phrases:
    """The windows of a block of items, ready to be looked up in segments."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.size = size
        self.terms = _Terms()
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in item_words(text)]
            for k in range(max(1, len(ids) - size + 1) if ids else 0):
                found = owners.setdefault(tuple(ids[k : k + size]), set())
                if item is not None:
                    found.add(item)
        self.windows = [np.array(w) for w in owners]
        self.owners = list(owners.values())
        self.padded = np.array([(list(w) + [w[0]] * size)[:size] for w in owners], int).reshape(-1, size)

    def search(self, texts: list[str | None], slop: int) -> Iterator[tuple[int, list[int], set[str], set[str]]]:
        """Per text: its words, the positions inside exact matches, items matched exactly and nearly."""
        found = [item_words(t) for t in texts]
        # Texts lie so far apart that no window, moved by slop, reaches from one into the next.
        starts = np.cumsum([0] + [len(w) + self.size + slop for w in found])
        ids = np.full(starts[-1], -1)
        for words, start in zip(found, starts.tolist()):
            ids[start : start + len(words)] = np.fromiter(map(self.terms.__getitem__, words), int, len(words))
        order = np.argsort(ids, kind="stable")
        bounds = np.searchsorted(ids[order], np.arange(len(self.terms) + 1))
        counts = np.diff(bounds)
        covered = np.zeros(len(ids) + 1, np.int64)
        exact: dict[int, set[str]] = {}
        near: dict[int, set[str]] = {}
        for k in np.flatnonzero((counts[self.padded] > 0).all(1)) if len(self.padded) else []:
            window = self.windows[k]
            rarest = np.argsort(counts[window], kind="stable").tolist()
            at = order[bounds[window[rarest[0]]] : bounds[window[rarest[0]] + 1]] - rarest[0]
            off = np.zeros(len(at), int)
            for place in rarest[1:]:
                postings = order[bounds[window[place]] : bounds[window[place] + 1]]
                right = np.searchsorted(postings, at + place)
                gap = np.minimum(np.abs(postings[np.minimum(right, len(postings) - 1)] - at - place),
                                 np.abs(postings[np.maximum(right - 1, 0)] - at - place))
                at, off = at[gap <= slop], np.maximum(off, gap)[gap <= slop]
                if not len(at):
                    break
            whole = at[off == 0]
            np.add.at(covered, whole, 1)
            np.add.at(covered, whole + len(window), -1)
            for place, result in ((whole, exact), (at + rarest[0], near)):
                for doc in np.unique(np.searchsorted(starts, place, "right") - 1).tolist():
                    result.setdefault(doc, set()).update(self.owners[k])
        hit = np.cumsum(covered) > 0
        for doc, words in enumerate(found):
            positions = np.flatnonzero(hit[starts[doc] : starts[doc + 1]]).tolist() if doc in exact else []
            yield len(words), positions, exact.get(doc, set()), near.get(doc, set())


def match_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where the texts of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns per document ``n_words``, ``hits`` (positions of words inside an exact match of
    ``window`` consecutive item words, or of a whole shorter item), ``items`` (ids matched
    exactly) and ``near`` (ids with a window whose words all lie within ``slop`` of their
    place).  Null texts have no words; items without words or id match nothing or name nothing.
    Every row of ``docs`` has its own result, also if ids repeat or are null.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(size / block_chars) or 1
    docs = docs.select("doc_id", "text")
    if blocks > 1:  # number the rows, to bring together what each block finds in a row
        docs = materialise(docs.withColumn("row", F.monotonically_increasing_id()), "items")
    else:
        docs = docs.withColumn("row", F.lit(0).cast("long"))

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases([(r["item"], r["text"]) for r in rows], window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 2000):
                    part = batch.slice(start, 2000)
                    found = list(phrases.value.search(part["text"].to_pylist(), slop))
                    columns = [part["row"], part["doc_id"].cast(pa.int64()), pa.array([f[0] for f in found], pa.int64()),
                               pa.array([f[1] for f in found], pa.list_(pa.int32()))]
                    columns += [pa.array([sorted(f[k]) for f in found], pa.list_(pa.string())) for k in (2, 3)]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "hits", "items", "near"])

        return docs.mapInArrow(run, _HITS)

    result = search(0)
    if blocks == 1:
        return result.drop("row")
    for block in range(1, blocks):
        result = result.union(search(block))
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return result.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), union("hits"), union("items"), union("near")).drop("row")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the folder, how much of it repeats ``benchmark`` items, and which."""
    found = match_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain a passage of an item."""
    hit = match_items(docs, items).where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
