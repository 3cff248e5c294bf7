"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up a text's word shingles in 64 bits, and near copies differ in few of
them.  Fingerprints within ``radius`` bits agree on all but ``radius`` of their eight
bytes, so for each choice of ignored bytes those that agree on the rest form a shard.
With two bytes ignored, no shard can hold more than 65,536 fingerprints.  Each shard gets
a BK-tree, whose children are keyed by their Hamming distance to the parent; a search
follows only edges within the radius.  Every link lies in some shard, so none is lost,
and a shard reports only its local groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from weftlog.llm.common import materialise
from weftlog.llm.graph import connected_components
from weftlog.sources import read_table

SHINGLE = 3
RADIUS = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, as a signed integer; zero without words."""
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(g, HASH_SEED) for g in grams], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row."""
    compute = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle), na_action=None).astype("int64"),
                           LongType())
    return docs.select("doc_id", compute("text").alias("fingerprint"))


def tree_groups(points: list[int], radius: int = RADIUS) -> list[int]:
    """For every point the index of its group's first point, linking points within ``radius`` bits."""
    parent = list(range(len(points)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in points]
    for i in range(1, len(points)):
        stack = [0]
        while stack:
            node = stack.pop()
            distance = (points[i] ^ points[node]).bit_count()
            if distance <= radius:
                a, b = sorted((root(i), root(node)))
                parent[b] = a
            edges = children[node]
            stack += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        node = 0
        while True:
            distance = (points[i] ^ points[node]).bit_count()
            if distance not in children[node]:
                children[node][distance] = i
                break
            node = children[node][distance]
    return [root(i) for i in range(len(points))]


def _shard_links(radius: int):
    """Links inside each shard; the rows of a shard arrive together, in batches that may split it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            bounds = np.concatenate([[0], new, [len(rows)]])
            shared = np.flatnonzero(np.diff(bounds) > 1)
            a, b = [], []
            for start, end in zip(bounds[shared].tolist(), bounds[shared + 1].tolist()):
                ids = rows[start:end, 3].tolist()
                groups = tree_groups(rows[start:end, 2].view(np.uint64).tolist(), radius)
                for i, g in enumerate(groups):
                    if g != i:
                        a.append(ids[i])
                        b.append(ids[g])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = rows[cut:]
            if cut:
                yield links(rows[:cut])
        if len(rest):
            yield links(rest)

    return run


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius`` bits (at most
    3); ``component_id`` is the smallest id reachable over links, the document's own
    included.  Texts without words, null ones too, have fingerprint zero and are linked like
    any other.  Rows without an id take no part in links and get the id of their fingerprint's
    group, if it has one.
    """
    marks = materialise(fingerprints(docs, shingle), "simhash")
    points = materialise(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "simhash")
    keep = np.array([[0 if b in dropped else 255 for b in range(8)] for dropped in combinations(range(8), radius)], np.uint8)
    masks = keep.view("<i8").ravel().tolist()
    shards = points.select(F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks)))
                           .alias("mask", "shared"), "fingerprint", "id").withColumn("mask", F.col("mask").cast("long"))
    dealt = shards.repartition("mask", "shared").sortWithinPartitions("mask", "shared", "id")
    groups = connected_components(dealt.mapInArrow(_shard_links(radius), "a long, b long"))
    classes = points.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marks.join(materialise(classes, "simhash"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document of the folder."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the lowest id of every near-duplicate group."""
    copies = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
