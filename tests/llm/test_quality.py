"""Quality rules: counts against a plain count, and the verdict on made-up junk."""

from __future__ import annotations

import random
import re

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.quality import keep_good, quality_features, score_quality, trusted_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [sentence(rng, n, v) for n in (3, 40, 300) for v in (2, 5, 50)] + ["a b c " * 30, "# * $a|b <x>\n" * 3]
    found = quality_features(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text), text


def test_junk_goes_and_clean_text_stays(spark):
    rng = random.Random(2)
    clean = [sentence(rng, 200) for _ in range(60)]
    junk = [" ".join(f"{w}$$$" for w in sentence(rng, 200).split()) for _ in range(30)]
    docs = documents(spark, [*clean, *junk, "too short", None])
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_fluent_text_with_abusive_words_goes(spark):
    """Made-up insults, few to a text, that trusted text never has."""
    rng = random.Random(4)
    clean = [sentence(rng, 200) for _ in range(200)]
    abusive = [sentence(rng, 190) + " You vilewort, vilewort! Grubling." * 2 for _ in range(60)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    kept = keep_good(documents(spark, clean + abusive), labels)
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_few_labels_tell_abusive_words_from_rare_ones(spark):
    """Made-up insults in a few texts, and a harmless name that only one text has, many times."""
    rng = random.Random(5)
    clean = [sentence(rng, 200) for _ in range(200)] + [sentence(rng, 180) + " Marabel" * 2 + " w1 Marabel w2" * 5]
    abusive = [sentence(rng, 90) + " vilewort grubling" for _ in range(16)]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    kept = keep_good(documents(spark, clean + abusive), labels)
    assert {r.doc_id for r in kept.collect()} == set(range(201))


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, [sentence(random.Random(3), 100)])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(docs, trusted_ids(none)).first().kept
    assert keep_good(docs.limit(0), none).count() == 0


def test_columns_named_like_results_stay_the_callers(spark):
    docs = documents(spark, [sentence(random.Random(6), 100)]).selectExpr("*", "'mine' n_words", "'mine' kept", "7 word_buckets")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert keep_good(docs, none).collect() == docs.collect()
