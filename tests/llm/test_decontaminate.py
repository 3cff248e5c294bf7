"""Benchmark matches against a search at every position."""

from __future__ import annotations

import random
import re

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.decontaminate import drop_contaminated, match_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_matches(text: str | None, items: dict[str, str]) -> tuple[set[int], set[str]]:
    words, hits, found = plain_words(text), set(), set()
    for item, passage in items.items():
        wanted = plain_words(passage)
        for k in range(max(1, len(wanted) - 9) if wanted else 0):
            window = wanted[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hits |= set(range(at, at + len(window)))
                    found.add(item)
    return hits, found


def test_against_a_plain_search(spark):
    rng = random.Random(9)
    items = {str(k): sentence(rng, n, 12) for k, n in enumerate([0, 1, 4, 10, 11, 30, 30, 30])} | {"8": "É, ß! x"}
    texts = list(ODD_TEXTS)
    for _ in range(60):
        part = rng.choice(list(items.values())).split()
        low = rng.randrange(len(part) + 1)
        texts.append(f"{sentence(rng, 20, 12)}, {' '.join(part[low : low + 18]).upper()}. {sentence(rng, 9, 12)}")
    bench = spark.createDataFrame([*items.items(), (None, None), ("8", items["8"])], "item_id string, text string")
    for size in (8_000_000, 60):  # all items at once, and in several blocks
        found = match_items(documents(spark, texts), bench, block_chars=size).orderBy("doc_id").collect()
        for row, text in zip(found, texts, strict=True):
            hits, names = plain_matches(text, items)
            assert (row.n_words, set(row.hits), set(row["items"])) == (len(plain_words(text)), hits, names)
            assert names <= set(row.near)


def test_near_matches_and_dropping(spark):
    words = [f"t{k}" for k in range(14)]
    moved = " ".join([*words[:5], "extra", *words[5:]])
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = documents(spark, [" ".join(words), moved, "t1 t2", None])
    near = match_items(docs, bench).orderBy("doc_id").collect()
    assert [r.near for r in near] == [["1"], ["1"], [], []]
    assert [r["items"] for r in near] == [["1"], [], [], []]
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {1, 2, 3}
    assert match_items(docs.limit(0), bench.limit(0)).count() == 0


def test_neighbouring_rows_do_not_meet(spark):
    """Parts of an item in rows side by side, the item's words repeated so that some are near twice."""
    items = spark.createDataFrame([("1", "alpha beta gamma"), ("2", "a b a b z")], "item_id string, text string")
    rows = [(1, "alpha beta"), (2, "gamma"), (3, "a b"), (4, "z"), (5, "alpha beta gamma"), (5, "alpha, beta gamma"), (None, "x alpha beta gamma")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for size in (1000, 5):
        found = match_items(docs, items, block_chars=size).collect()
        assert sorted((r.doc_id or 0, *r.near) for r in found) == [(0, "1"), (1,), (2,), (3,), (4,), (5, "1"), (5, "1")]
