"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, two bytes deep, counts what followed.  A byte is
coded in the longest context that has seen it; each longer one costs an escape.  The counts
are frozen after training, so the exact code length of a byte after any two others is a
table entry, and a text's code length a sum of entries.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.sources import read_table

TRAINING_ROWS = 20_000
ALPHABET = 96
_CHUNK = 1 << 21
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _contexts(data: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each byte, the number of its three-symbol string; a text begins after two spaces."""
    size, space = int(classes.max()) + 1, classes[32]
    code = classes[data].astype(np.int32)
    one = np.concatenate([[space], code[:-1]])
    one[starts[starts < len(code)]] = space
    two = np.concatenate([[space], one[:-1]])
    two[starts[starts < len(code)]] = space
    return (two * size + one) * size + code


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Nats to code c after a, b, from counts[a, b, c], with escapes to shorter contexts."""
    shorter = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        shorter = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter)
    return -np.log(shorter)


class LanguageModel:
    """Frozen code lengths of every language."""

    def __init__(self, languages: list[str], classes: np.ndarray, lengths: np.ndarray):
        self.languages, self.classes, self.lengths = languages, classes, lengths

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score of each text; ``und`` and 0 for null and for texts without a letter."""
        totals = np.zeros((len(texts), len(self.languages)))
        raw = [(t or "").encode() for t in texts.to_pylist()]
        ends = np.cumsum([len(r) for r in raw])
        starts, data = ends - [len(r) for r in raw], np.frombuffer(b"".join(raw), np.uint8)
        for low in range(0, len(data), _CHUNK):
            before = min(low, 2)
            strings = _contexts(data[low - before : low + _CHUNK], np.maximum(starts[starts >= low - before] - low + before, 0),
                                self.classes)[before:]
            rows = np.searchsorted(ends, np.arange(low, low + len(strings)), "right")
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            for k, table in enumerate(self.lengths):
                totals[rows[first], k] += np.add.reduceat(table[strings], first, dtype=np.float64)
        best = totals.argmin(1) if self.languages else np.zeros(len(texts), int)
        share = 1 / np.exp(np.maximum(totals.min(1, keepdims=True) - totals, -700)).sum(1) if self.languages else best
        known = [bool(self.languages) and any(map(str.isalpha, r.decode())) for r in raw]
        return ([self.languages[b] if ok else "und" for b, ok in zip(best, known)],
                [float(s) if ok else 0.0 for s, ok in zip(share, known)])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, alphabet: int = ALPHABET) -> LanguageModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang).

    Fits on about ``rows`` rows, chosen by a hash of their id, with an equal part for each language;
    languages with fewer rows are learned from all they have.  Rows without text or language are
    left out.  The most frequent bytes are symbols of their own, the rest share one.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    bars = [F.lit(x) for lang, n in sizes.items() for x in (lang, min(1 << 30, (rows << 30) // (len(sizes) * n)))]
    bar = F.element_at(F.create_map(*bars), F.col("lang")) if sizes else F.lit(0)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < bar)

    def count(width: int, classes: np.ndarray) -> dict[str, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[str, np.ndarray] = {}
            for batch in batches:
                for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                    data = np.frombuffer(text.encode(), np.uint8)
                    strings = _contexts(data, np.zeros(1, int), classes) if width > 1 else data
                    if lang not in found:
                        found[lang] = np.zeros((int(classes.max()) + 1) ** width, np.int64)
                    np.add.at(found[lang], strings, 1)
            for lang, counts in found.items():
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                                                  pa.array(counts[seen], pa.int64())], ["lang", "string", "n"])

        rows = chosen.select("lang", "text").mapInArrow(run, "lang string, string long, n long")
        table = rows.groupBy("lang", "string").agg(F.sum("n").alias("n")).toArrow()  # at most languages x symbols cubed
        counts = {lang: np.zeros((int(classes.max()) + 1) ** width) for lang in languages}
        lang = np.array(table["lang"].to_pylist(), object)
        for name in languages:
            counts[name][table["string"].to_numpy()[lang == name]] = table["n"].to_numpy()[lang == name]
        return counts

    singles = np.bincount(_FOLD, sum(count(1, np.arange(256)).values(), np.zeros(256)), 256)
    singles[32] += 1
    frequent = np.argsort(-singles, kind="stable")[: alphabet - 1]
    classes = np.full(256, alphabet - 1, np.int32)
    classes[frequent] = np.arange(len(frequent))
    classes = classes[_FOLD]
    classes[0 if classes.max() == alphabet - 1 else 255] = alphabet - 1
    counts = count(3, classes)
    tables = [_code_lengths(counts[lang].reshape(alphabet, alphabet, alphabet)).ravel() for lang in languages]
    return LanguageModel(languages, classes, np.array(tables, np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                languages, scores = shared.value.predict(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(languages, pa.string()),
                                                  pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document of the folder; a third of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
