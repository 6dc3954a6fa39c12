"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

import pytest

from sluice.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


CHAIN = [(i, i + 1) for i in range(1200)]
TWO_STARS = [(0, i) for i in range(1, 300)] + [(i, 9000 - i) for i in range(1, 200)]
rng = random.Random(7)
SPARSE = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]


@pytest.mark.parametrize("edges", [CHAIN, TWO_STARS, SPARSE, [(5, 5), (None, 3), (2, 1), (1, 2)], []],
                         ids=["chain", "stars", "sparse", "odd", "empty"])
def test_components(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, got.collect())) == expected(edges)


def test_edges_are_found_once(spark, tmp_path):
    runs = str(tmp_path / "runs")

    def found(batches):
        for batch in batches:
            with open(runs, "a") as log:
                log.write("x")
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "a long, b long").coalesce(1).mapInArrow(found, "a long, b long")
    assert dict(map(tuple, connected_components(edges).collect())) == {1: 1, 2: 1, 3: 1, 4: 4}
    with open(runs) as log:
        assert log.read() == "x"
