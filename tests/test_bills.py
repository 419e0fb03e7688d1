"""Bills and reports on small hand-built stores, including the edge cases of the pricing rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import write_store
from reelstore.plans import catalog, reports

D = Decimal
T = dt.datetime


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    # Names, phones and titles below are made up for the test.
    root = str(tmp_path_factory.mktemp("store"))
    return write_store(
        spark, root,
        renters=[(1, "Walk In", "100000000001"), (2, "Ana Núñez", "100000000002"), (3, "ana nunez", "100000000003"),
                 (4, None, "100000000004")],
        coupons=[(1, 2, 30), (2, 3, 10)],
        movies=[(10, "Café Noir", 1999, "in stock"), (11, "CAFE NOIR", 1999, "rented"), (12, "Ultima", 2001, "lost"),
                (13, "Crimson", 0, "in stock")],
        rental_rates=[(100, 10, T(2022, 1, 1, 8), D("1.99")), (101, 11, T(2022, 1, 1, 8), D("2.99")),
                      (102, 12, T(2022, 1, 1, 8), D("3.49")), (103, 10, T(2022, 1, 4, 8), D("4.99")),
                      (104, 13, T(2023, 1, 1, 8), D("2.49")), (105, 10, T(2023, 1, 1, 8), D("1.99")),
                      (106, 10, T(2023, 1, 1, 9), D("1.99"))],
        rentals=[(1, 100, 2, 7, T(2022, 1, 1, 10)),   # five days at 1.99, 30% off
                 (2, 101, 3, 7, T(2022, 1, 2, 23, 59)),  # same-day return
                 (3, 101, 3, 7, T(2022, 1, 10, 10)),  # returned two days before issue
                 (4, 102, 2, 7, T(2022, 1, 1, 10)),   # lost after 30 days with a coupon
                 (5, 100, 1, 7, T(2022, 1, 1, 10)),   # three days at the first rate, though it changed
                 (6, 999, 1, 7, T(2022, 1, 1, 10)),   # unknown rate
                 (6, 999, 1, 7, T(2022, 1, 1, 10))],  # an exact repeat
        payments=[(1, 1, 7, T(2022, 1, 6, 9), "returned"), (2, None, 7, T(2022, 1, 2, 23, 59, 59), "returned"),
                  (3, None, 7, T(2022, 1, 8, 9), "Returned"), (4, 1, 7, T(2022, 1, 31, 9), "LOST"),
                  (5, None, 7, T(2022, 1, 4, 9), "returned"), (6, None, 7, T(2022, 1, 3, 9), "returned"),
                  (6, None, 7, T(2022, 1, 3, 9), "returned")],
    )


def test_bill_edge_cases(spark, store):
    bills = {r.rental_id: r.amount for r in reports.price_payments(spark, store).collect()}
    assert bills == {1: D("6.97"), 2: D("0.00"), 3: D("-5.98"), 4: D("13.96"), 5: D("5.97"), 6: None}


def test_top_customers_order_and_nulls(spark, store):
    rows = [(r.customer_id, r.total_amount) for r in reports.top_customers(spark, store).collect()]
    assert rows == [(2, D("20.93")), (1, D("5.97")), (3, D("-5.98")), (4, None)]


def test_revenue_between_includes_last_second_and_is_null_when_empty(spark, store):
    assert reports.revenue_between(spark, store, "2022-01-02", "2022-01-02").first().revenue == D("0.00")
    assert reports.revenue_between(spark, store, "2030-01-01", "2030-01-31").first().revenue is None


def test_weekly_revenue_starts_on_sunday(spark, store):
    weeks = {r.week_start: r.revenue for r in reports.weekly_revenue(spark, store).collect()}
    assert all(w.weekday() == 6 for w in weeks)
    assert weeks[dt.date(2022, 1, 2)] == D("-5.98") + D("0.00") + D("6.97") + D("5.97")


def test_catalog_lists_a_copy_once_per_rate_and_search_ignores_case_and_accents(spark, store):
    rows = catalog.daily_catalog(spark, store, "2023-01-01").collect()
    assert sorted(r.rental_rate_id for r in rows) == [104, 105, 106]
    assert spark.sql(f"SELECT count(*) FROM {catalog.CATALOG_VIEW}").first()[0] == 3
    for text in ("cafe", "CAFÉ", "Café"):
        assert sorted(r.rental_rate_id for r in catalog.search_titles(spark, store, text, "2023-01-01").collect()) \
            == [105, 106]
    assert catalog.search_titles_prefix(spark, store, "noir", "2023-01-01").count() == 0
    assert catalog.search_titles(spark, store, "", "2023-01-01").count() == 3


def test_outstanding_groups_namesakes_ignoring_case_and_accents(spark, store):
    rows = reports.outstanding_rentals(spark, store).collect()
    assert [(r.customer, r.rental_count, r.movies) for r in rows] == [("ana nunez", 2, "CAFE NOIR,CAFE NOIR")]


def test_stock_levels_merge_spellings(spark, store):
    rows = {(r.name, r.year): (r.in_stock, r.rented, r.lost) for r in reports.stock_levels(spark, store).collect()}
    assert rows[("CAFE NOIR", 1999)] == (1, 1, 0)
