"""Connected components against a union-find on random graphs, long chains included."""

from __future__ import annotations

import random

import pytest

from reelstore.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("seed", [1])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    chain = list(range(1000, 1030))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))                      # a path in random order
    edges += [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)]  # scattered links
    edges += [(n, n) for n in range(2000, 2010)]              # isolated nodes
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == union_find(edges)


def test_a_long_chain_settles(spark):
    """A path of 3,000 nodes in random order: the rounds grow with the logarithm of its length."""
    chain = list(range(3000))
    random.Random(5).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
