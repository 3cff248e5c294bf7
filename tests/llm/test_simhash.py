"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from tests.llm.helpers import ODD_TEXTS, documents, sentence
from weftlog.llm.simhash import fingerprint, keep_one, near_duplicates, tree_groups


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points: list[int], radius: int) -> list[int]:
    groups = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= radius and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return groups


def test_documents_against_all_pairs(spark):
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = sentence(rng, 300, 5000).split()
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    points = [plain_fingerprint(t) for t in texts]
    found = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in found] == points
    assert [r.component_id for r in found] == plain_groups(points, 2)
    kept = {r.doc_id for r in keep_one(documents(spark, texts)).collect()}
    assert kept == set(plain_groups(points, 2))


def test_tree_finds_chains(spark):
    rng = random.Random(8)
    points = [rng.getrandbits(64)]
    for _ in range(300):
        points.append(rng.choice(points) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    found, plain = tree_groups(points), plain_groups(points, 2)
    assert len(set(found)) == len(set(plain)) == len(set(zip(found, plain)))


def test_empty_texts_and_no_rows(spark):
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
