"""Spelling variants: near words, forms and roots against a comparison of all pairs.  The words are made up."""

from __future__ import annotations

import random

from tests.llm.helpers import documents
from weftlog.llm import spelling
from weftlog.llm.spelling import near_pairs, spelling_variants, vocabulary, word_runs


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    deleted = {a + b[1:] for a, b in cuts if b}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (deleted | replaced | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(words: dict[str, int]) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(words))))
    near = {w: [x for x in edits(w, letters) if x in words] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b is not None and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return {w: (len(near[w]), form[w], words[form[w]] if form[w] else None, root(w)) for w in words}


def some_words(rng: random.Random, n: int) -> dict[str, int]:
    words = {"".join(rng.choices("enaßü漢w", k=rng.randrange(7, 10))): 10 ** rng.randrange(4) + rng.randrange(2) for _ in range(n)}
    for word in list(words):
        changed = rng.choice(sorted(edits(word, "enaß😀")))
        words.setdefault(changed, max(1, words[word] // 10))
        words.setdefault(rng.choice(sorted(edits(changed, "enk"))), 1)
    return words | {"a" * 3000: 5, "a" * 3001: 50, "b" + "a" * 3000: 500}


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    words = some_words(random.Random(1), 300)
    expected = plain_variants(words)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for block in (2_000_000, 900):  # whole, and with blocks cut up
        monkeypatch.setattr(spelling, "BLOCK_CHARS", block)
        found = {r.word: (r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}
        assert found == expected
    assert len({r for _, f, _, r in expected.values() if f and f != r}) > 5  # chains of forms occur


def test_pairs_within_one_list():
    words = ["abcdefg", "abcdefgh", "bbcdefg", "xyzxyzx"]
    i, j = near_pairs(words, words)
    assert sorted(zip(i.tolist(), j.tolist())) == [(0, 1), (0, 2), (1, 0), (2, 0)]


def test_words_of_texts(spark):
    docs = documents(spark, [None, "", "Straßen-STRASSEN, ÉTAGÈRE étagère x", "strassen Strassen x1strassenx"])
    words = docs.selectExpr("text").select(spelling.F.explode(word_runs(spelling.F.col("text"))).alias("word"))
    assert sorted(r.word for r in words.collect()) == sorted(
        ["straßen", "strassen", "ÉtagÈre", "étagère", "strassen", "strassen", "strassenx"])
    assert [(r.word, r.n) for r in vocabulary(words).collect()] == [("strassen", 3)]
    assert spelling_variants(vocabulary(words.limit(0))).count() == 0
