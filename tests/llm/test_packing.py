"""Packing: every token once, in order, with cuts as cheap as an exhaustive search finds."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.packing import choose_cuts, pack_documents
from weftlog.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cheapest(places: list[int], penalties: list[int], size: int) -> int:
    cost = [0]
    for j in range(1, len(places)):
        cost.append(min(cost[i] + size - places[j] + places[i] for i in range(j) if places[j] - places[i] <= size) + penalties[j])
    return cost[-1]


def test_cuts_are_the_cheapest():
    rng = random.Random(10)
    for _ in range(200):
        places = [0]
        while len(places) < 40:
            places.append(places[-1] + rng.randrange(1, 12))
        penalties = [rng.choice([0, 2, 9]) for _ in places]
        cuts = choose_cuts(places, penalties, 16)
        of = dict(zip(places, penalties))
        assert all(b - a <= 16 for a, b in zip([0, *cuts], cuts))
        assert sum(16 - b + a + of[b] for a, b in zip([0, *cuts], cuts)) == cheapest(places, penalties, 16)


def test_ids_are_those_of_whole_texts(vocabulary):
    rng = random.Random(12)
    pieces = ["İ", "i", "\u0307", "\u0301", "e", "É", ".", "'s", "'", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", " ", " ",
              "\n", "\t", "\u00a0", "\u2028", "Σ", "ς", "²", "_", "7", "漢", "😀", "ǅ", "ﬁ", "=", "\u0338", "\x1f", "\x00", "word", "WORD", "ª", "µ", "ÿ", "ß", "¼", "·", "Å"]
    texts = ["İ.", "", *("".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(20_000))]
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, ids, w in zip(texts, WordEncoder(definition).encode(texts), whole) if np.frombuffer(ids, "<u4").tolist() != w.ids]
    assert wrong == []


def test_pieces_restore_the_documents(spark, vocabulary):
    rng = random.Random(11)
    texts = ODD_TEXTS + ["a|b || c", "it's café, café! İx <|endoftext|>"] + [
        ". ".join(sentence(rng, rng.randrange(1, 30)) for _ in range(rng.choice([1, 20, 400]))) for _ in range(40)]
    pieces = pack_documents(documents(spark, texts).repartition(2), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    lengths = []
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        lengths.append(int(ends[-1]))
    padding = sum(2048 - n for n in lengths if n & (n - 1))
    assert max(lengths) <= 2048 and padding < 0.02 * sum(lengths)


def test_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, ["a"]).limit(0), vocabulary).count() == 0
