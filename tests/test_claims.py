"""First come, first served on two keys: the set-based rounds equal the sequential greedy."""

from __future__ import annotations

import random

import pytest

from reelstore.operators.claims import first_claims


def sequential(requests):
    taken = {0: set(), 1: set()}
    accepted = set()
    for seq, rental, copy in sorted(requests):
        if rental in taken[0] or (copy is not None and copy in taken[1]):
            continue
        accepted.add(seq)
        taken[0].add(rental)
        if copy is not None:
            taken[1].add(copy)
    return accepted


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rounds_equal_sequential_greedy(spark, seed):
    rng = random.Random(seed)
    # Dense, made-up conflicts: few rentals and copies, so chains of claims run through both keys.
    requests = [(seq, rng.randint(0, 25), None if rng.random() < 0.1 else rng.randint(0, 12))
                for seq in rng.sample(range(1, 10_000), 300)]
    df = spark.createDataFrame(requests, "seq long, rental_id long, copy_id long")
    got = {r.seq for r in first_claims(df, ["rental_id", "copy_id"]).collect()}
    assert got == sequential(requests)
