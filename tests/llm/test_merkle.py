"""Merkle manifest: every proof against a tree built level by level in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from weftlog.llm.merkle import build_manifest, expand_proofs, folded_root, leaf_digest, missing_nodes, prove

H = lambda s: sha256(s.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for every leaf its siblings from left to right and from below to above."""
    level, paths, proofs = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        runs = [level[k : k + 8] for k in range(0, len(level), 8)]
        for i, p in enumerate(paths):
            proofs[i] += "".join(runs[p // 8][: p % 8] + runs[p // 8][p % 8 + 1 :])
        level, paths = [H("".join(r)) for r in runs], [p // 8 for p in paths]
    return level[0], proofs


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "": 9, "a": 600, "é": 65, "z": 8, **{f"m{k}": 2 for k in range(12)}}
    rows = [(k, lang, f"text {k}") for k, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("leaf", leaf_digest("id", "text"))
    manifest = build_manifest(docs.withColumn("position", F.lit("mine")), "lang", "id", carried=["text"])
    found = prove(manifest).withColumn("folded", folded_root(F.col("leaf"), F.col("left"), F.col("right"))).collect()
    assert len(found) == len(rows)

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    of = {lang: sorted((k, H(f"{len(str(k))}:{k}{len(t)}:{t}")) for k, own, t in rows if own == lang) for lang in langs}
    trees = {lang: plain_tree([d for _, d in of[lang]]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    assert manifest.root == root
    for r in found:
        place = [k for k, _ in of[r.part]].index(r.key)
        siblings = "".join(a + b for a, b in zip(r.left, r.right))
        assert (r.leaf, r.subroot, r.folded) == (of[r.part][place][1], trees[r.part][0], root)
        assert siblings == trees[r.part][1][place] + above[langs.index(r.part)]
        assert r.text == f"text {r.key}"

    some = prove(manifest, manifest.leaves.where("key % 50 = 3")).collect()  # most siblings must be fetched
    whole = {r.key: (r.left, r.right) for r in found}
    assert some and all((r.left, r.right) == whole[r.key] for r in some)


def test_only_underivable_nodes_are_fetched():
    assert not list(missing_nodes(range(1000), 1000))
    assert sorted(missing_nodes(range(64), 600)) == [(2, k) for k in range(1, 8)] + [(3, 1)]
    assert sorted(missing_nodes([0, 1], 10)) == [(0, k) for k in range(2, 8)] + [(1, 1)]
    assert expand_proofs({0: "a"}, {}, 1) == {0: []}


def test_repeated_rows_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "")], "id long, text string").withColumn(
        "leaf", leaf_digest("id", "text"))
    manifest = build_manifest(docs, "text", "id")
    found = prove(manifest).withColumn("folded", folded_root(F.col("leaf"), F.col("left"), F.col("right"))).collect()
    assert len(found) == 4 and {r.folded for r in found} == {manifest.root}
    assert next(r for r in found if r.key is None).leaf == H("--")
    none = build_manifest(docs.limit(0), "text", "id")
    assert none.root is None and prove(none).count() == 0
