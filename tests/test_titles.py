"""Titles that meet in their customers' baskets."""

from __future__ import annotations

from itertools import permutations

from reelstore.plans.titles import met_titles


def test_baskets_bring_every_two_titles_together_where_they_are_counted(spark):
    baskets = [[0, 1, 32767, 32768, 65535, 65536, 200_000, 2_147_483_647], [1, 65536], [7]]
    met = met_titles(spark.createDataFrame([(b,) for b in baskets], "basket array<int>"), 3)
    assert sorted(map(tuple, met.collect())) == sorted(p for b in baskets for p in permutations(b, 2))
    counted = met.groupBy("id", "other").count()
    # Only the baskets move, never the far more numerous pairs.
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
