"""Repeated passages: every deleted line has an earlier equal, and long enough repeats go."""

from __future__ import annotations

import random

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.line_dedup import drop_repeated_lines


def lines_of(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]


def repeats(texts: list[str | None], min_words: int) -> set[tuple[int, int]]:
    """Lines inside the shortest stretch of ``min_words`` words from any line that occurred earlier."""
    seen, gone = set(), set()
    for doc, text in enumerate(texts):
        lines = lines_of(text)
        for start in range(len(lines)):
            end, n = start, 0
            while end < len(lines) and n < min_words:
                n += len(lines[end].split())
                end += 1
            if n >= min_words:
                window = tuple(line.strip() for line in lines[start:end])
                if window in seen:
                    gone |= {(doc, k) for k in range(start, end)}
                seen.add(window)
    return gone


def test_against_a_plain_search(spark):
    rng = random.Random(4)
    pool = [sentence(rng, rng.choice([1, 3, 8, 25, 60])) for _ in range(40)]
    texts = ODD_TEXTS + ["\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for _ in range(80)] + ["\n".join(pool[:9])] * 5
    found = drop_repeated_lines(documents(spark, texts), min_words=20).orderBy("doc_id").collect()
    must, earlier = repeats(texts, 20), set()
    for row, text in zip(found, texts, strict=True):
        lines = lines_of(text)
        kept = lines_of(row.text)
        assert len(lines) - len(kept) == row.n_removed
        assert len(kept) <= len(lines) - sum(doc == row.doc_id for doc, _ in must)
        assert {line.strip() for line in lines} <= earlier | {line.strip() for line in kept}
        if not row.n_removed:
            assert row.text == text
        earlier |= {line.strip() for line in lines}


def test_match_grows_over_short_neighbours(spark):
    long, other = sentence(random.Random(5), 40), sentence(random.Random(6), 40)
    docs = documents(spark, [f"a b\n{long}\nc d\nx", f"{other}\na b\n{long}\nc d\ny"])
    assert drop_repeated_lines(docs).where("doc_id = 1").first().text == f"{other}\ny"


def test_clashing_columns_and_no_rows(spark):
    docs = documents(spark, ["a"]).selectExpr("*", "1 as line", "2 as hash", "3 as removed")
    assert drop_repeated_lines(docs).columns == [*docs.columns, "n_removed"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
