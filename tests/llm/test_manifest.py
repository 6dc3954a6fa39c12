"""Merkle proofs against a tree that is hashed level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest

SCHEMA = "doc_id long, lang string, text string, leaf_no int, proof int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """Root, and for every leaf the other digests of its runs from the bottom up."""
    proofs, at = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = range(k // 8 * 8, min(k // 8 * 8 + 8, len(nodes)))
            proofs[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, at = [digest(*nodes[j:j + 8]) for j in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], proofs


def expected(rows):
    def part(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    ordered = sorted(((("" if r[1] is None else "=" + r[1]).encode(), -1 if r[0] is None else r[0], digest(*map(part, r[:3]))) for r in rows))
    langs = [(k, tree([x[2] for x in g]), [x for x in ordered if x[0] == k]) for k, g in groupby(ordered, key=lambda x: x[0])]
    root, upper = tree([t[0] for _, t, _ in langs])
    return sorted((x[2], t[0], root, digest(p + up)) for (_, t, own), up in zip(langs, upper, strict=True) for x, p in zip(own, t[1], strict=True))


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs(spark, monkeypatch, levels):
    # Blocks of 8 leaves make several rounds of the exchange, with ragged ends.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, "en", f"text {i}", i, 0) for i in range(0, 1800, 2)] + [(i, "de", "É" * i, i, 0) for i in range(1, 163, 2)]
    rows += [(i, f"l{i}", None, 1, 0) for i in range(9)] + [(5, None, "", 1, 0), (None, "en", "no id", 1, 0), (3, "fr", "x" * 50_000, None, 0)]
    rows += [(7, "de", "twice", 1, 0)] * 2
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    found = manifest.with_proofs(leaves.drop("text", "proof"), "lang", "doc_id")
    found = found.withColumn("whole", F.sha2(F.array_join("proof.others", ""), 256)).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.whole) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_no_rows_and_one_row(spark):
    none = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("a"))
    assert manifest.with_proofs(none.drop("proof"), "lang", "doc_id").collect() == []
    one = spark.createDataFrame([(1, None, None, 1, 1)], SCHEMA).withColumn("leaf", manifest.row_digest("text")).drop("proof")
    row = manifest.with_proofs(one, "lang", "doc_id").first()
    assert row.root == row.subroot == row.leaf == digest("-") and row.proof == []
