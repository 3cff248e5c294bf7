"""Packs documents into training sequences of a fixed number of tokens, in their order.

The documents of a partition form one run of tokens.  Dynamic programming chooses where to
cut it: a sequence costs its padding, plus a penalty if it ends inside a document, less at
the end of a sentence than elsewhere.  The cheapest start for each end lies in a sliding
range of the run, so a monotone queue finds it in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from weftlog.llm.tokens import WordEncoder, word_encoder
from weftlog.sources import read_table

SEQUENCE = 2048
END_ID = 1
SENTENCE_PENALTY = 4
WORD_PENALTY = 24
GRID = 16
BLOCK = 1 << 20
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "sequence_length long")


def choose_cuts(places: list[int], penalties: list[int], size: int = SEQUENCE) -> list[int]:
    """The cheapest ends of sequences over a run of tokens.

    ``places`` are the positions where a cut may be, rising from 0 to the run's length by at
    most ``size``; ``penalties`` what a cut there costs.  A sequence may have at most ``size``
    tokens and costs ``size`` less its tokens.
    """
    cost, before = [0] * len(places), [0] * len(places)
    queue = deque([0])  # starts by rising cost + place, the part of a sequence's cost that its start decides
    for j in range(1, len(places)):
        while places[queue[0]] < places[j] - size:
            queue.popleft()
        best = before[j] = queue[0]
        cost[j] = cost[best] + size - (places[j] - places[best]) + penalties[j]
        while queue and cost[queue[-1]] + places[queue[-1]] >= cost[j] + places[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> tuple[list[int], list[int]]:
    penalty = np.full(len(ids) + 1, -1)
    penalty[::GRID] = WORD_PENALTY
    penalty[np.flatnonzero(np.isin(ids, stops)) + 1] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    return places.tolist(), penalty[places].tolist()


def _powers(low: int, high: int) -> list[int]:
    """Ends of stretches from ``low`` to ``high`` whose lengths are falling powers of two."""
    ends = []
    while low < high:
        low += 1 << (high - low).bit_length() - 1
        ends.append(low)
    return ends


class _Packer:
    """Packs one partition, a block of tokens at a time; the last open sequence waits for more."""

    def __init__(self, encoder: WordEncoder, size: int, first_id: int):
        self.encoder, self.size, self.sequence = encoder, size, first_id
        self.stops = np.array([i for mark in ".!?" for i in encoder.ids(mark)])
        self.ids, self.waiting = np.zeros(0, "<u4"), []  # waiting: id, tokens and tokens already packed

    def add(self, doc_ids: list, texts: list[str]) -> None:
        end = np.array([END_ID], "<u4").tobytes()
        found = [ids + end for ids in self.encoder.encode(texts)]
        self.waiting += [(doc, len(ids) // 4, 0) for doc, ids in zip(doc_ids, found)]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the finished sequences; of all if this is the last call."""
        if not len(self.ids):
            return []
        ends = np.cumsum([total - done for _, total, done in self.waiting])
        cuts = choose_cuts(*_cut_places(self.ids, ends, self.stops), self.size)
        tail = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1] + (_powers(tail, cuts[-1]) if last else [])
        pieces, low, k = [], 0, 0
        for cut in cuts:
            offset = 0
            while low < cut:
                doc, total, done = self.waiting[k]
                length = min(total - done, cut - low)
                pieces.append((doc, done, length, crc32(self.ids[low : low + length].tobytes()), total,
                               self.sequence, offset, 0))
                low, offset = low + length, offset + length
                self.waiting[k] = (doc, total, done + length)
                k += done + length == total
            pieces[-1] = (*pieces[-1][:-1], offset)
            self.sequence += 1
        self.ids, self.waiting = self.ids[low:], self.waiting[k:]
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, text) in a sequence.

    A document's tokens are those of its text, none for null, and an end token.  A row gives
    the piece's ``start`` and ``length`` in the document, the CRC-32 of its ids, and its
    ``sequence_id`` and ``offset`` there; ``sequence_length`` stands in a sequence's last piece,
    else 0.  Documents keep the order they are stored in.  Sequences are padded to ``size``,
    except a partition's last ones, whose lengths are powers of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packer = _Packer(word_encoder(definition.value), size, TaskContext.get().partitionId() << 36)
        schema = pa.schema([(c.split()[0], pa.int64()) for c in _PIECES.split(", ")])

        def packed(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pack(last))) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packer.add(part["doc_id"].to_pylist(), [t or "" for t in part["text"].to_pylist()])
                if len(packer.ids) >= BLOCK:
                    yield packed(False)
        yield packed(True)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder packed with the vocabulary in the folder TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
