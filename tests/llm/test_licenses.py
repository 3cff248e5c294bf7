"""Licence notices among made-up text."""

from __future__ import annotations

import random
import textwrap

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.licenses import FEATURES, TEMPLATES, find_licenses, train


def test_notices_are_found_and_nothing_else(spark):
    rng = random.Random(12)
    texts = [*ODD_TEXTS, *("\n".join(sentence(rng, 30, 900) for _ in range(6)) for _ in range(60))]
    wanted = {}
    for family, notices in TEMPLATES.items():
        wanted[len(texts)] = family
        texts.append(f"{sentence(rng, 20)}\n{notices[0]}\n{sentence(rng, 20)}")
    varied = len(texts)
    texts.append("This file is licensed under the Apache License, Version 2.0, see below.")
    found = find_licenses(documents(spark, texts)).collect()
    assert {r.doc_id: r.family for r in found if r.doc_id != varied} == wanted
    assert all(r.line == 1 and r.confirmed for r in found if r.doc_id != varied)
    assert [r.family for r in found if r.doc_id == varied] == ["apache"]


def test_wrapped_and_unknown_notices(spark):
    rng = random.Random(13)
    prose = [sentence(rng, 30, 900) for _ in range(60)]
    headers = {family: textwrap.fill(TEMPLATES[family][-1] + ", including what else the licence says about it", 75)
               for family in ("mit", "bsd", "gpl")}
    single = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
              "Released under the Frobnicate License.": "unknown", "Licensed under the Frobnicate License, Version 2.0.": "unknown",
              "Released under the Frobnicate\nPublic License.": "unknown"}
    notices = [*headers.values(), *single]
    texts = [*prose, *(f"{prose[0]}\n{n}\n{prose[1]}" for n in notices), "Released under the MIT License.\nLicensed under CC BY 4.0."]
    found = sorted((r.doc_id, r.line, r.family, r.confirmed) for r in find_licenses(documents(spark, texts)).collect())
    families = [*headers, *single.values()]
    wanted = [(60 + k, 1, family, family != "unknown") for k, family in enumerate(families)]
    assert found == [*wanted, (68, 0, "mit", True), (68, 1, "cc-by", True)]


def test_notices_in_comments(spark):
    rng = random.Random(14)
    prose = [sentence(rng, 30, 900) for _ in range(60)]
    texts, wanted = list(prose), []
    for family in ("mit", "bsd", "gpl"):
        lines = textwrap.wrap(TEMPLATES[family][-1] + ".", 70)
        for first, mark, last in (("/*", " * ", " */"), ("#", "# ", "#"), ("//", "// ", "//"), ("<!--", "", "-->")):
            wanted.append((len(texts), 3, family, True))
            texts.append("\n".join([first, f"{mark}Copyright Some Body", mark.rstrip(), *(mark + line for line in lines), last, "x = 1"]))
    wanted.append((len(texts), 0, "apache", True))
    texts.append("/* Licensed under the Apache License, Version 2.0. */\r\nint x;")
    found = find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.family, r.confirmed) for r in found) == wanted


def test_every_paragraph_counts_as_background(spark):
    """A single other paragraph among thousands changes the weights of its words."""
    usual = spark.range(6_000).selectExpr("id AS doc_id", "0L AS line", "'the usual words' AS paragraph")
    for k in (7, 4_999):
        odd = usual.selectExpr("doc_id", "line", f"if(doc_id = {k}, 'quite rare', paragraph) AS paragraph")
        changed = sum(a != b for a, b in zip(train(usual)[:FEATURES], train(odd)[:FEATURES]))
        assert changed >= 3  # two words and their pair


def test_no_rows(spark):
    assert find_licenses(documents(spark, ["a"]).limit(0)).count() == 0
