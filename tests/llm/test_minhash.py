"""MinHash groups against comparing all pairs of full shingle sets."""

from __future__ import annotations

import random

import numpy as np

from sluice.llm import minhash

SCHEMA = "doc_id long, text string, content string, a int, signature int"


def groups(rows, size, percent):
    sets = []
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append((i, frozenset(zip(*(words[k:] for k in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])))
    label = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((i, len(s), label[i]) for i, s in sets)


def rows():
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (4, 20, 60, 150, 400)]
    texts = [None, "", " \n ", "one", "ONE", "two words", "a b c", "x" * 50_000, *base, *base]
    # A large group whose members are more or less edited, so that many are similar to some others only.
    for _ in range(150):
        own = base[3].split()
        for k in rng.sample(range(len(own)), rng.randint(0, 9)):
            own[k] = rng.choice(words)
        texts.append(" ".join(own))
    return [(i * 3 % 1000, t, "c", i, 0) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA)
    for size, percent in ((3, 85), (5, 80)):
        assert sorted(map(tuple, minhash.near_duplicates(docs, size, percent).collect())) == groups(data, size, percent)


def test_repeated_and_missing_ids_and_no_rows(spark):
    data = [(1, "a b c d", "", 0, 0), (1, "a b c d", "", 0, 0), (1, "other words stand here", "", 0, 0), (2, "other words stand here", "", 0, 0), (None, "a b c d", "", 0, 0)]
    found = minhash.near_duplicates(spark.createDataFrame(data, SCHEMA), 3, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1)] * 3 + [(2, 1)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    for n in (12, 100, 3000):
        shares = []
        for _ in range(50):
            common, one, two = (rng.integers(0, 2**63, k, np.uint64) * np.uint64(2) for k in (n, n // 12, n // 12))
            a, b = minhash.signatures([np.unique(np.append(common, x)) for x in (one, two)])
            shares.append((a == b).mean())
        assert abs(np.mean(shares) - n / (n + n // 12 * 2)) < 0.03
