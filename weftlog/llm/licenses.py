"""Finds licence notices in texts with a trained paragraph classifier.

A naive Bayes classifier over hashed words and word pairs tells licence families apart from
each other and from other text, which it learns from every paragraph.  A paragraph counts if its
family's probability exceeds what background paragraphs reach.  Paragraphs that grant a licence
in so many words always count: they belong to the family they name, or to ``unknown``.  A
comparison with the family's templates confirms a find.  Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.llm.common import has_word, let, words
from weftlog.sources import read_table

FEATURES = 1 << 12
LEAST_PROBABILITY = 0.5
MOST_PROBABILITY = 0.9  # beyond it a paragraph counts, whatever the background reaches
LEAST_SIMILARITY = 0.6
UNKNOWN = "unknown"
# A notice is looked for in so many lines at most, and its licence's name in so many characters.
NOTICE_LINES = 8
NOTICE_CHARS = 300
PUNCTUATION = ".,;:()\"'"

# Notices by which texts usually name their licence, by family.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "bsd": [
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "gfdl": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
             "License"],
    "ofl": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "odbl": ["This database is made available under the Open Database License."],
} | {
    f"cc-{short.lower()}": [
        f"This work is licensed under a Creative Commons {long} 4.0 International License.",
        f"Licensed under CC {short} 4.0.",
    ]
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
# What names a family in the lower-case text of a notice; the first that matches counts.
_CC = r"(?:\bcc[ -]by|creative commons attribution|/licenses/by)"
_NC, _SA, _ND = r"[ -]*(?:nc\b|non-?commercial)", r"[ -]*(?:sa\b|share-?alike)", r"[ -]*(?:nd\b|no-?deriv)"
NAMES = {
    "agpl": r"affero|\bagpl", "lgpl": r"(?:lesser|library) general public|\blgpl", "gfdl": r"free documentation licen|\bgfdl",
    "gpl": r"gnu general public|\bgpl|\bgnu licen", "apache": r"\bapache\b", "mpl": r"mozilla public|\bmpl\b",
    "epl": r"eclipse public|\bepl\b", "boost": r"boost software|\bbsl-1", "ofl": r"open font licen|\bofl\b",
    "odbl": r"open database licen|\bodbl\b", "cc-by-nc-sa": _CC + _NC + _SA, "cc-by-nc-nd": _CC + _NC + _ND,
    "cc-by-nc": _CC + _NC, "cc-by-sa": _CC + _SA, "cc-by-nd": _CC + _ND, "cc-by": _CC,
    "cc0": r"\bcc0\b|waived all copyright", "unlicense": r"unencumbered software|\bunlicense\b",
    "isc": r"\bisc\b|permission to use, copy, modify,? and(?:/or)? distribute this software",
    "bsd": r"\bbsd\b|redistribution and use in source and binary forms",
    "mit": r"\bmit\b|permission is hereby granted, free of charge, to any person obtaining a copy of this software",
}
# Words of which every notice's first line has one, and the phrases that make text a notice.
_CUES = ("licen", "permission", "redistribut", "waived all", "public domain", "subject to the terms", "released under",
         "distributed under", "available under", "published under")
_GRANT = (r"\blicen[sc]ed under\b|\b(?:released|distributed|available|published|provided|redistribute it|terms of)\b"
          r"(?: [^ ]+){0,8} [^ ]*licen[sc]e\b|\b(?:released|distributed|available|published) under (?:the )?cc[ -]?(?:by|0)"
          r"|\bpermission (?:is (?:hereby )?granted|to use, copy)|\bredistribution and use in source|spdx-license-identifier:"
          r"|\bunencumbered software|\bwaived all copyright|\b(?:released in|dedicated )to the public domain")
# Marks of comments at the beginning and end of lines, in source files and configurations.
_COMMENT = r"(?dm)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)(?=[ \t\r\n]|\z)[ \t]*|(?<![ \t])[ \t]*(?:\*/|-->)[ \t\r]*$"
# Text that shares words with notices but grants nothing.
NOT_NOTICES = ["All rights reserved.", "A driving license is required for this work.", "The public was free to use the library.",
               "See the terms of the version released under this name.", "The software was released in general to the public."]


def _terms(text: Column) -> Column:
    """Lower-case words without punctuation around them."""
    return F.transform(words(F.lower(text)), lambda w: F.btrim(w, F.lit(PUNCTUATION)))


def _grams(text: Column) -> Column:
    """Hash buckets of the words and word pairs of a text, each once."""
    pair = lambda h: F.zip_with(F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0))), F.slice(h, F.lit(2), F.size(h)),
                                lambda a, b: F.xxhash64(a, b))
    bucket = lambda g: F.pmod(g, F.lit(FEATURES)).cast("int")
    return let(F.transform(_terms(text), lambda w: F.xxhash64(w)), lambda h: F.array_distinct(F.transform(F.concat(h, pair(h)), bucket)))


def _record(**fields: Column) -> Column:
    """A struct that keeps its fields' names inside lambda functions."""
    return F.named_struct(*(part for name, value in fields.items() for part in (F.lit(name), value)))


def _has_cue(text: Column) -> Column:
    return let(F.lower(text), lambda low: reduce(or_, (F.contains(low, F.lit(cue)) for cue in _CUES)))


def _notice(text: Column) -> Column:
    """The lower-case text from where it grants a licence, or an empty one if it grants none."""
    found = F.regexp_extract(F.array_join(words(F.lower(text)), " "), f"(?:{_GRANT}).{{0,{NOTICE_CHARS}}}", 0)
    return F.when(_has_cue(text), found).otherwise("")


def _named(notice: Column) -> Column:
    """The family that a notice names, or ``unknown``."""
    return F.coalesce(*(F.when(notice.rlike(name), F.lit(family)) for family, name in NAMES.items()), F.lit(UNKNOWN))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    return lines.where(has_word(F.col("paragraph")))


def _wrapped(text: Column) -> Column:
    """Notices that go over several lines: ``line``, the line after the last, and the joined ``paragraph``.

    From each line with a cue on, as many lines are joined, up to a blank one, as make the text
    most like a notice.  A line belongs to one notice at most.
    """
    every = [n for notices in TEMPLATES.values() for n in notices]

    def longest(lines: Column, at: Column) -> Column:
        following = F.slice(lines, at + 1, F.lit(NOTICE_LINES))
        widths = F.filter(F.sequence(F.lit(1), F.size(following)), lambda n: F.forall(F.slice(following, F.lit(1), n), has_word))
        rated = lambda n: let(F.array_join(F.slice(following, F.lit(1), n), " "), lambda p: _record(
            grants=_notice(p) != "", similarity=let(_terms(p), lambda t: _overlap(every, t)), shorter=-n, paragraph=p))
        return let(F.array_max(F.transform(widths, rated)), lambda best: _record(
            line=at, end=at - best["shorter"], paragraph=best["paragraph"]))

    def found(lines: Column) -> Column:
        starts = F.filter(F.transform(lines, lambda line, at: F.when(_has_cue(line), at)), lambda at: at.isNotNull())
        spans = F.filter(F.transform(starts, lambda at: longest(lines, at)), lambda s: s["end"] > s["line"] + 1)
        apart = lambda kept, s: F.when(F.coalesce(F.try_element_at(kept, F.lit(-1))["end"] > s["line"], F.lit(False)), kept).otherwise(
            F.concat(kept, F.array(s)))
        return let(spans, lambda s: F.aggregate(s, F.slice(s, F.lit(1), F.lit(0)), apart))

    return F.when(_has_cue(text), let(F.split(text, "\n"), found))


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, paragraph)`` of every line with a word; null texts have none.

    The lines of a wrapped notice are one paragraph, at its first line.  Texts that may hold a
    notice are read without comment marks, so that headers of source files read like others.
    """
    text = F.col("text")
    docs = docs.select("doc_id", F.when(_has_cue(text), F.regexp_replace(text, _COMMENT, "")).otherwise(text).alias("text"))

    def merged(notices: Column) -> Column:
        around = lambda at: F.get(F.filter(notices, lambda s: (s["line"] <= at) & (at < s["end"])), F.lit(0))
        paragraph = lambda line, at: let(around(at), lambda notice: _record(
            line=at, paragraph=F.when(notice.isNull(), line).when(notice["line"] == at, notice["paragraph"])))
        return F.transform(F.split("text", "\n"), paragraph)

    return docs.select("doc_id", F.inline(let(_wrapped(F.col("text")), merged))).where(has_word(F.col("paragraph")))


def _overlap(notices: list[str], terms: Column) -> Column:
    """Highest share of a notice's words that ``terms`` has, over both word sets."""
    sets = [sorted({w.strip(PUNCTUATION) for w in n.lower().split()}) for n in notices]
    both = lambda t: F.size(F.array_intersect(t, terms)) / F.size(F.array_union(t, terms))
    return F.array_max(F.transform(F.array(*(F.split(F.lit(" ".join(t)), " ") for t in sets)), both))


def similarity(family: Column) -> Column:
    """How near ``terms`` comes to the nearest template of a family, 0 to 1; 0 for ``unknown``."""
    near = (F.when(family == name, _overlap(notices, F.col("terms"))) for name, notices in TEMPLATES.items())
    return F.coalesce(*near, F.lit(0.0))


def train(paragraphs: DataFrame) -> list[list[float]]:
    """The classifier's weights: one list per bucket and, at the end, one of intercepts.

    Each has one number per family, relative to other text.  What other text is like is counted
    over every paragraph that grants no licence.  A family's own words come from its templates;
    as these are few, its other words are taken to be as frequent as elsewhere.
    """
    spark = paragraphs.sparkSession
    notices = spark.createDataFrame([(k, n) for k, ns in enumerate(TEMPLATES.values()) for n in ns], "family int, paragraph string")
    others = paragraphs.select("paragraph").where(_notice(F.col("paragraph")) == "").union(
        spark.createDataFrame([(n,) for n in NOT_NOTICES], "paragraph string"))
    counted = others.select(F.explode(F.concat(_grams(F.col("paragraph")), F.array(F.lit(FEATURES)))).alias("bucket")).groupBy("bucket").count()
    seen = np.zeros(FEATURES + 1)  # the last one counts the paragraphs
    for bucket, count in counted.collect():
        seen[bucket] = count
    usual = (seen[:-1] + 1) / (seen[:-1] + 1).sum()
    own, examples = np.zeros((FEATURES, len(TEMPLATES))), np.zeros(len(TEMPLATES))
    for family, grams in notices.select("family", _grams(F.col("paragraph"))).collect():
        own[grams, family] += 1
        examples[family] += 1
    size = own.sum(axis=0)
    weights = np.log((own / size + usual[:, None]) / 2) - np.log(usual)[:, None]
    return np.vstack([weights, np.log(examples / seen[-1])]).round(4).tolist()


def classify(paragraphs: DataFrame, weights: list[list[float]]) -> DataFrame:
    """The ``paragraphs`` that are likelier of one family than not, with ``family`` and ``probability``.

    Those that grant a licence are all there, with ``granted`` set, the family that they name and
    its probability; for ``unknown`` that is the probability of none of the families.

    A family can only reach one half if its weights add up to more than zero.  So can then the
    sum of each bucket's highest weight, one number per bucket, which rules out most text
    before the families are scored one by one.
    """
    *grams, intercepts = weights
    highest = F.from_json(F.lit(str([max(w) for w in grams])), "array<double>")
    single = F.from_json(F.lit(str(grams)), "array<array<double>>")
    bound = F.aggregate(_grams(F.col("paragraph")), F.lit(max(intercepts)), lambda total, g: total + F.get(highest, g))

    add = lambda totals, g: F.zip_with(totals, F.get(single, g), lambda a, b: a + b)
    start = F.array(*(F.lit(float(i)) for i in intercepts))
    odds = F.concat(F.transform(F.aggregate(_grams(F.col("paragraph")), start, add), F.exp), F.array(F.lit(1.0)))
    families = F.array(*map(F.lit, [*TEMPLATES, UNKNOWN]))

    def judged(odds: Column) -> Column:
        family = F.when(F.col("notice") != "", _named(F.col("notice"))).otherwise(
            F.get(families, F.array_position(odds, F.array_max(odds)).cast("int") - 1))
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return let(family, lambda f: _record(
            granted=F.col("notice") != "", family=f, probability=F.get(odds, F.array_position(families, f).cast("int") - 1) / total))

    marked = paragraphs.select(*paragraphs.columns, F.explode(F.array(_notice(F.col("paragraph")))).alias("notice"))
    likely = lambda r: r["granted"] | (r["family"] != UNKNOWN) & (r["probability"] > LEAST_PROBABILITY)
    return marked.where((F.col("notice") != "") | (bound > 0)).select(
        *paragraphs.columns, F.inline(F.filter(F.array(let(odds, judged)), likely)))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every paragraph of ``docs`` (doc_id, text) that grants a licence or that the classifier takes for a notice.

    Returns ``doc_id``, ``line``, ``family``, ``probability``, ``similarity`` to the family's
    nearest template, ``confirmed`` and the ``paragraph``.
    """
    likely = classify(split_paragraphs(docs), train(_lines(docs))).withColumn("terms", _terms(F.col("paragraph"))).persist()
    every = [n for notices in TEMPLATES.values() for n in notices]
    background = likely.where(~F.col("granted") & (_overlap(every, F.col("terms")) < LEAST_SIMILARITY / 2))
    reached = background.agg(F.max("probability")).first()[0] or 0.0
    found = likely.where(F.col("granted") | (F.col("probability") > max(LEAST_PROBABILITY, min(reached, MOST_PROBABILITY))))
    found = found.withColumn("similarity", similarity(F.col("family")))
    return found.select("doc_id", "line", "family", "probability", "similarity",
                        (F.col("similarity") >= LEAST_SIMILARITY).alias("confirmed"), "paragraph")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in the folder's ``documents``."""
    return find_licenses(read_table(spark, data_dir, "documents"))
