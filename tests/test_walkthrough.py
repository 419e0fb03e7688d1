"""A store day in order: register, check out, return and lose, correct a payment, report.

People, phones, titles, prices and events are made up for the test.  Expected
figures follow from the pricing rules: a return costs days x rate x
(100 - percent) / 100, a loss four days' rate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import write_store
from reelstore.plans import checks, customers, feeds, reports, workflows

T = dt.datetime
D = Decimal
FILMS = {71: ("Amber Coast", "4.20"), 72: ("Brass Lantern", "2.40"), 73: ("Night Ferry", "1.95"), 74: ("Tin Orchard", "3.10")}
MONDAY = T(2024, 3, 4)


def store_tables(**extra):
    return dict(
        renters=[(11, "Odile Brandt", "490001112223"), (12, "Tomas Rey", "340001112224"), (13, "Ines Falk", "460001112225")],
        renter_emails=[(11, "odile@example.org"), (12, "rey@example.org")],
        coupons=[(21, 12, 25)],
        movies=[(m, title, 2001, "in stock") for m, (title, _) in FILMS.items()],
        rental_rates=[(m * 10, m, MONDAY + dt.timedelta(hours=7), D(charge)) for m, (_, charge) in FILMS.items()],
        staff=[(31, "Lead", "manager", "word-a"), (32, "Desk", "employee", "word-b")],
        timesheets=[(i, 31 + i % 2, dt.date(2024, 3, 4 + i // 2), "1") for i in range(12)]) | extra


# rental, copy, customer, time issued
CHECKOUTS = [(101, 71, 12, T(2024, 3, 4, 9, 30)), (102, 72, 11, T(2024, 3, 4, 10)), (103, 73, 12, T(2024, 3, 4, 17, 45))]
# rental, copy, kind, coupon, time returned: three days with a coupon, and a loss
RETURNS = [(101, 71, "returned", 21, T(2024, 3, 7, 18)), (102, 72, "lost", None, T(2024, 3, 6, 12))]


@pytest.fixture
def scanned(spark, tmp_path):
    """The store with the day's scans waiting in the till feed."""
    scans = [(i, at, at, "checkout", copy, rental, copy * 10, customer, 31, None)
             for i, (rental, copy, customer, at) in enumerate(CHECKOUTS, 1)]
    scans += [(i, at, at, kind, copy, rental, None, None, 32, coupon)
              for i, (rental, copy, kind, coupon, at) in enumerate(RETURNS, 4)]
    return write_store(spark, str(tmp_path / "scanned"), **store_tables(till_events=scans))


@pytest.fixture
def corrected(spark, tmp_path):
    """The store after the scans, with the payment of rental 101 deleted again."""
    rentals = [(rental, copy * 10, customer, 31, at) for rental, copy, customer, at in CHECKOUTS]
    status = {72: "lost", 73: "rented"}
    movies = [(m, title, 2001, status.get(m, "in stock")) for m, (title, _) in FILMS.items()]
    deleted = (101, 21, 32, T(2024, 3, 7, 18), "returned")
    changes = [(1, T(2024, 3, 8, 8), 31, "Payment", "delete", None, None, deleted, None)]
    return write_store(spark, str(tmp_path / "corrected"), **store_tables(
        rentals=rentals, payments=[(102, None, 32, T(2024, 3, 6, 12), "lost")], movies=movies, row_changes=changes))


def test_register_a_new_renter(spark, tmp_path):
    forms = [(1, T(2024, 3, 4, 8), "Mara Quist", "470001112229", ["mara@example.org", "quist@example.org"])]
    root = write_store(spark, str(tmp_path / "store"), **store_tables(signups=forms))
    row = customers.register_customers(spark, root, out=str(tmp_path / "next")).first()
    assert (row.accepted, row.customer_id, row.emails_added) == (True, 14, 2)
    assert [r.name for r in spark.read.parquet(str(tmp_path / "next" / "renters")).filter("customer_id = 14").collect()] == ["Mara Quist"]


def test_till_scans_are_lent_and_billed(spark, scanned):
    assert all(r.accepted for r in workflows.checkout_rentals(spark, scanned).collect())
    rented = {r.movie_id for r in workflows.mark_rented(spark, scanned).collect() if r.status == "rented"}
    assert rented == {71, 72, 73}
    bills = {r.rental_id: (r.status, r.amount) for r in workflows.bill_till_returns(spark, scanned).collect()}
    assert bills == {101: ("returned", D("9.45")), 102: ("lost", D("9.60"))}
    last = {r.movie_id: r.status_after for r in sorted(workflows.replay_copy_status(spark, scanned).collect(), key=lambda r: r.seq)}
    assert last == {71: "in stock", 72: "lost", 73: "rented"}


def test_returns_keep_the_statuses_of_earlier_checkouts(spark, scanned, tmp_path):
    out = str(tmp_path / "next")
    workflows.checkout_rentals(spark, scanned, out=out)
    workflows.process_returns(spark, scanned, out=out)
    status = {r.movie_id: r.status for r in spark.read.parquet(f"{out}/movies").collect()}
    assert status == {71: "rented", 72: "rented", 73: "rented", 74: "in stock"}  # the store knows none of the returned rentals


def test_no_job_writes_over_the_store_it_reads(spark, scanned):
    for job in (workflows.insert_rentals_all_or_nothing, customers.delete_customers_cascade, feeds.audit_changes):
        with pytest.raises(ValueError, match="output folder"):
            job(spark, scanned, out=scanned)


def test_reports_after_the_correction(spark, corrected):
    audit = [tuple(r)[1:] for r in feeds.audit_changes(spark, corrected).collect()]
    assert audit == [("Payment", "delete", T(2024, 3, 8, 8), T(2024, 3, 7, 18), 32, 12, 71)]
    lent = [(r.customer, r.rental_count, r.movies) for r in reports.outstanding_rentals(spark, corrected).collect()]
    assert lent == [("Tomas Rey", 1, "Night Ferry")]
    unpaid = [(r.customer_id, r.rental_count, r.movies) for r in reports.open_rentals(spark, corrected).collect()]
    assert unpaid == [(12, 2, "Amber Coast,Night Ferry")]
    assert reports.revenue_between(spark, corrected, "2024-03-04", "2024-03-10").first().revenue == D("9.60")
    top = [(r.name, r.total_amount) for r in reports.top_customers(spark, corrected).collect()]
    assert top == [("Odile Brandt", D("9.60")), ("Tomas Rey", None), ("Ines Falk", None)]
    assert checks.integrity_report(spark, corrected).count() == 0
