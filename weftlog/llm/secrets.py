"""Finds credentials in texts: known shapes, and literals assigned to sensitive names.

Besides fixed patterns, assignments in source code and configuration are read as pairs of a
name and a literal.  A name assigned to another passes its literal on, and parts joined by
``+`` count together.  A literal is reported when the names it reaches and its own
randomness make a secret likely.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.sources import read_table

BASE = ("assign", "access", "hex")
THRESHOLD = 0.5
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_VALUE = r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;#+(){}\[\]]+))"""
_PAIR = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_][\w.-]*)["']?[ \t]*(?:=>|:=|[=:])[ \t]*""" + _VALUE)
_MORE = re.compile(r"[ \t]*\+[ \t]*" + _VALUE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STAND_IN = re.compile(r"example|changeme|placeholder|your[_-]|xxxx", re.I)
# A literal of nothing but variables to fill in: ${NAME}, $NAME, <name>, {{name}}, {name}, %NAME%, %(name)s.  Names have digits
# only at the end of a part, unlike random strings.
_VARIABLE_NAME = r"_*[A-Za-z]+\d*(?:[ _.:-][A-Za-z]+\d*)*"
_VARIABLES = re.compile(r"(?:(?:\$\{N\}|\$N|<N(?:>|\Z)|\$?\{\{ ?N ?\}\}|\{N\}|%N%|%\(N\)s)[:/.@_-]*)+".replace("N", _VARIABLE_NAME))
# How strongly a word in a name points to a secret.
_SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
              "credentials": 0.9, "private": 0.7, "key": 0.7, "auth": 0.7, "signature": 0.6, "salt": 0.6}


def _name_weight(name: str) -> float:
    return max((_SENSITIVE.get(p.lower(), 0.0) for p in _NAME_PART.findall(name)), default=0.0)


def _randomness(literal: str) -> float:
    """0 to 1: the literal's information, 1 from 40 bits on; 0 for placeholders and plain words."""
    if len(literal) < 8 or " " in literal or literal.isalpha() and literal.islower():
        return 0.0
    if _STAND_IN.search(literal) or _VARIABLES.fullmatch(literal):
        return 0.0
    return min(1.0, -sum(n * log2(n / len(literal)) for n in Counter(literal).values()) / 40)


def assigned_secrets(text: str, threshold: float = THRESHOLD) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name."""
    if "=" not in text and ":" not in text:
        return []
    # The distinct pieces of each name's value by place: a repeated piece adds nothing, so doubling values stay small.
    constants: dict[str, dict[tuple[int, int], str]] = {}
    found = set()
    for pair in _PAIR.finditer(text):
        pieces: dict[tuple[int, int], str] = {}
        part, quoted = pair, 2
        while part:
            group = next(g for g in range(quoted, quoted + 3) if part[g] is not None)
            known = constants.get(part[group]) if group == quoted + 2 else None
            if known and not pieces and part[group] == pair[1]:
                pieces = known  # a name extends its own value in place
            else:
                pieces |= known or {part.span(group): part[group]}
            part, quoted = _MORE.match(text, part.end()), 1
        constants[pair[1]] = pieces
        weight = _name_weight(pair[1])
        if weight and weight * _randomness("".join(pieces.values())) >= threshold:
            found.update(pieces)
    return sorted(found)


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every find, by start, then kind; offsets count characters."""
    text = text or ""
    low = text.lower()
    found = []
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(start, 3, end) for start, end in assigned_secrets(text)]
    return [((*BASE, "literal")[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, found)`` for every row of ``docs`` (doc_id, text); null texts hold nothing.

    ``found`` lists kind, start and end: ``assign``, ``access`` and ``hex`` are fixed
    patterns, ``literal`` comes from assignments.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), f)) for f in scan(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document of the folder."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = text(F.filter("found", lambda f: f["kind"] != "literal"))
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in BASE), F.sha2(base, 256).alias("base_sha256"),
                        text("found").alias("spans"))
