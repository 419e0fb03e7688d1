"""Laws the jobs obey on the odd tables, whatever the data holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import normalise
from reelstore.plans import catalog, checks, customers, reports, workflows
from reelstore.sources.store import Store


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_customer_totals_sum_to_their_revenue(spark, odd):
    total = reports.top_customers(spark, odd).agg(F.sum("total_amount")).first()[0]
    store = Store(spark, odd)
    known = store.renters.select("customer_id")
    bills = (reports.price_payments(spark, odd)
             .join(store.rentals_once.select("rental_id", "customer_id"), "rental_id")
             .join(known, "customer_id", "left_semi"))
    assert total == bills.agg(F.sum("amount")).first()[0]


def test_every_lendable_copy_is_listed_or_missing_a_rate(spark, odd):
    listed = {r.movie_id for r in catalog.daily_catalog(spark, odd).collect()}
    missing = {r.movie_id for r in catalog.missing_daily_rates(spark, odd).collect()}
    lendable = {r.movie_id for r in Store(spark, odd).movies
                .filter(F.lower("status").isin("in stock", "rented")).collect()}
    assert not listed & missing and listed | missing == lendable


def test_day_revenue_equals_range_of_one_day(spark, odd):
    for r in reports.daily_revenue(spark, odd).orderBy("day").limit(5).collect():
        assert reports.revenue_between(spark, odd, r.day, r.day).first().revenue == r.revenue


def test_week_revenue_equals_its_sunday_to_saturday_range(spark, odd):
    import datetime as dt
    for r in reports.weekly_revenue(spark, odd).orderBy("week_start").limit(3).collect():
        saturday = r.week_start + dt.timedelta(days=6)
        assert reports.revenue_between(spark, odd, r.week_start, saturday).first().revenue == r.revenue


def test_integrity_report_counts_every_violation_row(spark, odd):
    total = checks.integrity_report(spark, odd).agg(F.sum("violations")).first()[0]
    parts = [checks.check_primary_keys, checks.check_unique, checks.check_ranges, checks.check_enums,
             checks.check_domains, checks.check_foreign_keys]
    assert total == sum(p(spark, odd).count() for p in parts)


def test_availability_lends_each_copy_at_most_once(spark, odd):
    lent = workflows.check_availability(spark, odd).filter("available AND movie_id IS NOT NULL")
    copies = Store(spark, odd).movies.select("movie_id")
    known = lent.join(copies, "movie_id", "left_semi")
    assert known.groupBy("movie_id").count().filter("count > 1").count() == 0


def test_cohort_first_month_is_the_whole_cohort(spark, odd):
    same = reports.customer_cohorts(spark, odd).filter(F.col("cohort_month") == F.col("active_month"))
    assert same.filter(F.col("customers") != F.col("cohort_size")).count() == 0


def test_identity_groups_are_consistent(spark, odd):
    groups = customers.renter_identity_groups(spark, odd)
    assert groups.filter(F.col("group_id") > F.col("customer_id")).count() == 0
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.min("group_size").alias("a"),
                                           F.max("group_size").alias("b"))
    assert sizes.filter((F.col("n") != F.col("a")) | (F.col("a") != F.col("b"))).count() == 0


def test_results_do_not_depend_on_partition_count(spark, odd):
    jobs = [reports.top_customers, reports.outstanding_rentals, workflows.checkout_rentals,
            workflows.apply_till_feed, customers.register_customers]
    before = [rows(job(spark, odd)) for job in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [rows(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
