"""Approximate jobs stay within their stated error; samples are repeatable and of the right size."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from oracle import duckdb_rows
from reelstore.plans import approx, reports


def test_distinct_renters_within_two_percent(spark, medium):
    _, exact = duckdb_rows(medium, "SELECT date_trunc('month', date_issued)::DATE, count(DISTINCT customer_id) "
                                   "FROM rentals GROUP BY 1")
    exact = dict(exact)
    got = {r.month: r.renters_estimate for r in approx.approx_distinct_renters_by_month(spark, medium).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_holding_quantiles_within_one_percent_rank(spark, odd):
    _, rows = duckdb_rows(odd, """
        SELECT date_trunc('month', p.date_returned)::DATE,
               list(date_diff('day', CAST(r.date_issued AS DATE), CAST(p.date_returned AS DATE)))
        FROM (SELECT DISTINCT * FROM payments WHERE lower(status) = 'returned') p
        JOIN (SELECT DISTINCT * FROM rentals) r USING (rental_id) GROUP BY 1""")
    got = {r.month: r for r in approx.approx_holding_quantiles(spark, odd).collect()}
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        values = sorted(values)
        n = len(values)
        assert got[month].returns == n
        for q, v in ((0.5, got[month].p50_days), (0.9, got[month].p90_days)):
            ranks = [i for i, d in enumerate(values) if d == v]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_top_titles_are_the_heaviest(spark, medium):
    got = approx.approx_top_titles(spark, medium).collect()
    assert len(got) == 20
    exact = (reports.title_popularity(spark, medium).groupBy("name", "year").agg(F.sum("rentals").alias("n"))
             .orderBy(F.desc("n"), "name", "year").limit(20).collect())
    assert [(r.name, r.year, r.rentals_estimate) for r in got] == [tuple(r) for r in exact]


def test_sample_is_repeatable_and_sized(spark, medium):
    a = sorted(map(tuple, approx.sample_payments_for_review(spark, medium, seed=11).collect()))
    b = sorted(map(tuple, approx.sample_payments_for_review(spark, medium, seed=11).collect()))
    c = sorted(map(tuple, approx.sample_payments_for_review(spark, medium, seed=12).collect()))
    assert a == b and a != c
    _, n = duckdb_rows(medium, "SELECT count(*) FROM (SELECT DISTINCT * FROM payments)")
    n = n[0][0]
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
