"""The store's reports: revenue, customers, titles, staff and stock.

Every report is ``report(spark, root, **params) -> DataFrame`` over the store
folder ``root``.  The common pattern is *aggregate facts first, then join
dimensions*: rentals and payments are grouped on their keys with Spark's
partial (map-side) aggregation, so a hot key -- the walk-in account takes a
tenth of all rentals -- is combined inside each map task before the shuffle,
and only one row per key meets the renters, movies or staff tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.functions.dates import day_diff, month_start, week_start_sunday
from reelstore.functions.text import folded, lower_label
from reelstore.operators.billing import discount_given, payment_bills, rentals_with_rate
from reelstore.operators.billing import price_payments as price
from reelstore.operators.titles import title_of_copy
from reelstore.schema import TOTAL
from reelstore.sources.store import Store, in_small_tasks, join_lookup


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value):
    """A TIMESTAMP_NTZ literal, built from its text so no time zone is involved."""
    return F.lit(_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def listed_titles(rows: DataFrame, group: list[str], title: str, label: str | None = None) -> DataFrame:
    """Per group: the count of rows and their titles sorted in code-point order, joined with ',' (repeats kept).

    Titles are first counted per (group, title) with map-side partial
    aggregation, so a group holding millions of rentals ships one row per
    distinct title, not one per rental; the list is then spelled out from
    the sorted (title, count) pairs.  Rows without a title count but are not
    listed; a group with no titled row lists NULL.  With ``label``, the group
    also gets ``label`` = the smallest value of that column among its rows.
    """
    extra = [F.min(label).alias("_label")] if label else []
    counted = rows.groupBy(*group, F.col(title).alias("_title")).agg(F.count(F.lit(1)).alias("_n"), *extra)
    pairs = F.array_sort(F.collect_list(F.when(F.col("_title").isNotNull(), F.struct("_title", "_n"))))
    spelled = F.flatten(F.transform(F.col("_pairs"),
                                    lambda p: F.array_repeat(p.getField("_title"), p.getField("_n").cast("int"))))
    labels = [F.min("_label").alias(label)] if label else []
    return (counted.groupBy(*group)
            .agg(F.sum("_n").alias("rental_count"), pairs.alias("_pairs"), *labels)
            .withColumn("movies", F.when(F.size("_pairs") > 0, F.array_join(spelled, ",")))
            .drop("_pairs"))


def paid_rental_ids(store: Store) -> DataFrame:
    """Rental ids that have at least one payments row."""
    return store.payments.select("rental_id").distinct()


# --- money ---------------------------------------------------------------


def price_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payment with its bill."""
    bills = payment_bills(Store(spark, root))
    return bills.select("rental_id", "coupon_id", "employee_id", "date_returned", "status", "amount")


def revenue_between(spark: SparkSession, root: str, start="2022-12-25", end="2022-12-31") -> DataFrame:
    """Total of the bills of payments returned from ``start`` to ``end`` (whole days, both included)."""
    store = Store(spark, root)
    lo, hi = _ts(_date(start)), _ts(_date(end) + dt.timedelta(days=1))
    payments = store.payments.filter((F.col("date_returned") >= ts_lit(lo)) & (F.col("date_returned") < ts_lit(hi)))
    bills = price(payments.repartition("rental_id").dropDuplicates(), store.rentals_of(payments), store.rental_rates,
                  store.coupons)
    return bills.agg(F.sum("amount").cast(TOTAL).alias("revenue"))


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per Sunday-to-Saturday week of return."""
    bills = payment_bills(Store(spark, root))
    return (bills.groupBy(week_start_sunday("date_returned").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("revenue")))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments, losses and revenue per calendar day of return."""
    bills = payment_bills(Store(spark, root))
    return (bills.groupBy(F.to_date("date_returned").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(lower_label("status") == "lost").alias("lost"),
                 F.sum("amount").cast(TOTAL).alias("revenue")))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spend of every renter, highest first (NULL spend last, then by id)."""
    store = Store(spark, root)
    spend = (payment_bills(store, keep=["customer_id"])
             .groupBy("customer_id").agg(F.sum("amount").cast(TOTAL).alias("total_amount")))
    return (store.renters.select("customer_id", "name")
            .join(spend, "customer_id", "left")
            .orderBy(F.desc_nulls_last("total_amount"), F.asc("customer_id")))


def invoices(spark: SparkSession, root: str) -> DataFrame:
    """One invoice per customer and calendar day of returns."""
    bills = payment_bills(Store(spark, root), keep=["customer_id"]).filter("rental_known")
    return (bills.groupBy("customer_id", F.to_date("date_returned").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(lower_label("status") == "lost").alias("lost_items"),
                 F.sum("amount").cast(TOTAL).alias("total")))


def coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Uses and discount given per coupon."""
    store = Store(spark, root)
    bills = payment_bills(store).filter(F.col("coupon_id").isNotNull())
    used = (bills.groupBy("coupon_id")
            .agg(F.count(F.lit(1)).alias("uses"), F.sum(discount_given(bills)).alias("discount")))
    return (store.coupons.select("coupon_id", "customer_id", "percent")
            .join(used, "coupon_id", "left")
            .select("coupon_id", "customer_id", "percent",
                    F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
                    F.coalesce("discount", F.lit(0)).cast(TOTAL).alias("discount")))


def loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Losses, distinct copies lost and loss fees per month of return."""
    store = Store(spark, root)
    losses = store.payments.filter(lower_label("status") == "lost")
    bills = price(losses.repartition("rental_id").dropDuplicates(), store.rentals_of(losses),
                  store.rental_rates, store.coupons, keep=["movie_id"])
    return (bills.groupBy(month_start("date_returned").alias("month"))
            .agg(F.count(F.lit(1)).alias("losses"), F.countDistinct("movie_id").alias("copies"),
                 F.sum("amount").cast(TOTAL).alias("fees")))


# --- customers -----------------------------------------------------------


@in_small_tasks
def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per renter: rentals, open rentals, losses, spend, first/last rental, emails."""
    store = Store(spark, root)
    paid = paid_rental_ids(store).withColumn("paid", F.lit(True))
    rentals = (store.rentals_once.join(paid, "rental_id", "left")
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.count_if(F.col("paid").isNull()).alias("open_rentals"),
                    F.min("date_issued").alias("first_issued"), F.max("date_issued").alias("last_issued")))
    money = (payment_bills(store, keep=["customer_id"]).filter("rental_known")
             .groupBy("customer_id")
             .agg(F.count_if(lower_label("status") == "lost").alias("lost"),
                  F.sum("amount").cast(TOTAL).alias("total_amount")))
    emails = (store.renter_emails.groupBy("customer_id")
              .agg(F.countDistinct(F.lower(F.trim("email"))).alias("emails")))
    zero = F.lit(0).cast("bigint")
    return (store.renters.select("customer_id", "name")
            .join(rentals, "customer_id", "left").join(money, "customer_id", "left")
            .join(emails, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce("rentals", zero).alias("rentals"),
                    F.coalesce("open_rentals", zero).alias("open_rentals"),
                    F.coalesce("lost", zero).alias("lost"),
                    "total_amount", "first_issued", "last_issued",
                    F.coalesce("emails", zero).alias("emails")))


def outstanding_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Per customer name, rentals whose copy is currently rented (paid or not), with the titles."""
    store = Store(spark, root)
    rented = store.movies.filter(lower_label("status") == "rented").select("movie_id", F.col("name").alias("movie"))
    rows = (store.rentals_once.select("rental_id", "rental_rate_id", "customer_id")
            .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
            .join(rented, "movie_id")
            .join(store.renters.select("customer_id", "name"), "customer_id"))
    keyed = rows.withColumn("customer_key", folded("name")).withColumnRenamed("name", "customer")
    return listed_titles(keyed, ["customer_key"], "movie", label="customer").select("customer", "rental_count",
                                                                                      "movies")


def open_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id, the rentals with no payment yet, with the titles."""
    store = Store(spark, root)
    # The anti-join commutes with removing repeats, so only unpaid rows are de-duplicated.
    open_ = store.rentals.join(paid_rental_ids(store), "rental_id", "left_anti").dropDuplicates(["rental_id"])
    with_title = (rentals_with_rate(open_.select("rental_id", "rental_rate_id", "customer_id"), store.rental_rates)
                  .join(store.movies.select("movie_id", F.col("name").alias("movie")), "movie_id", "left"))
    grouped = listed_titles(with_title, ["customer_id"], "movie")
    return (grouped.join(store.renters.select("customer_id", "name"), "customer_id", "left")
            .select("customer_id", "name", "rental_count", "movies"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-rental month active in each later month.

    Only a minimum per customer and distinct (customer, month) pairs are taken,
    which repeated rows cannot change, so the rentals are read as stored,
    without a de-duplicating shuffle of the largest table.
    """
    rentals = Store(spark, root).rentals.select("customer_id", "date_issued")
    cohort = rentals.groupBy("customer_id").agg(month_start(F.min("date_issued")).alias("cohort_month"))
    active = rentals.select("customer_id", month_start("date_issued").alias("active_month")).distinct()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohort, "customer_id")
            .groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "active_month", "customers", "cohort_size"))


def overdue_rentals(spark: SparkSession, root: str, as_of="2023-01-01 00:00:00", days: int = 7) -> DataFrame:
    """Unpaid rentals issued at least ``days`` days before ``as_of``."""
    store = Store(spark, root)
    moment = ts_lit(as_of)
    cutoff = ts_lit(_ts(as_of) - dt.timedelta(days=days))
    # Filter and anti-join first: they commute with removing repeats (rows equal in rental_id are copies).
    open_ = (store.rentals.filter(F.col("date_issued") <= cutoff)
             .join(paid_rental_ids(store), "rental_id", "left_anti").dropDuplicates(["rental_id"]))
    return (rentals_with_rate(open_.select("rental_id", "rental_rate_id", "customer_id", "date_issued"),
                              store.rental_rates)
            .select("rental_id", "customer_id", "movie_id",
                    F.floor(F.timestamp_diff("SECOND", F.col("date_issued"), moment) / 86400).cast("int")
                    .alias("days_out")))


def unused_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Coupons never presented, neither in payments nor at the till."""
    store = Store(spark, root)
    seen = (store.payments.select("coupon_id").union(store.till_events.select("coupon_id"))
            .filter(F.col("coupon_id").isNotNull()).distinct())
    holders = store.renters.select("customer_id", F.lit(True).alias("holder_known"))
    return (store.coupons.join(seen, "coupon_id", "left_anti")
            .join(holders, "customer_id", "left")
            .select("coupon_id", "customer_id", "percent",
                    F.coalesce("holder_known", F.lit(False)).alias("holder_known")))


# --- titles and copies ---------------------------------------------------


def stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each title in stock, rented and lost."""
    movies = Store(spark, root).movies
    status = lower_label("status")
    return (movies.groupBy(folded("name").alias("title_key"), "year")
            .agg(F.min("name").alias("name"),
                 F.count_if(status == "in stock").alias("in_stock"),
                 F.count_if(status == "rented").alias("rented"),
                 F.count_if(status == "lost").alias("lost"))
            .select("name", "year", "in_stock", "rented", "lost"))


def title_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and distinct renters per title and month, ranked within the month."""
    store = Store(spark, root)
    rows = (store.rentals_once.select("rental_rate_id", "customer_id", "date_issued")
            .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
            .join(title_of_copy(store.movies), "movie_id"))
    counts = (rows.groupBy(F.col("title").alias("name"), "year", month_start("date_issued").alias("month"))
              .agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("renters")))
    # A month has few distinct counts, however many titles it has; only those are ordered.
    by_month = Window.partitionBy("ranked_month").orderBy(F.desc("count"))
    ranks = (counts.select(F.col("month").alias("ranked_month"), F.col("rentals").alias("count")).distinct()
             .withColumn("rank", F.dense_rank().over(by_month)))
    same = F.col("month").eqNullSafe(F.col("ranked_month")) & (F.col("rentals") == F.col("count"))
    return counts.join(ranks, same).drop("ranked_month", "count")


def revenue_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Returns and revenue per title and calendar year of return."""
    store = Store(spark, root)
    bills = payment_bills(store, keep=["movie_id"]).join(title_of_copy(store.movies), "movie_id")
    return (bills.groupBy(F.col("title").alias("name"), "year", F.year("date_returned").alias("return_year"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("revenue")))


def copy_utilization(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Share of a calendar year each copy spent rented out, and rentals touching that year."""
    store = Store(spark, root)
    lo, hi = ts_lit(dt.datetime(year, 1, 1)), ts_lit(dt.datetime(year + 1, 1, 1))
    year_seconds = (dt.datetime(year + 1, 1, 1) - dt.datetime(year, 1, 1)).total_seconds()
    first_return = store.payments.groupBy("rental_id").agg(F.min("date_returned").alias("back"))
    periods = (store.rentals_once.select("rental_id", "rental_rate_id", "date_issued")
               .filter(F.col("date_issued") < hi)
               .join(first_return, "rental_id", "left")
               .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id"))
    start = F.greatest(F.col("date_issued"), lo)
    end = F.least(F.coalesce(F.col("back"), hi), hi)
    # Exact overlap in microseconds, on the zone-less wall clock (no daylight-saving shifts).
    overlap = F.timestamp_diff("MICROSECOND", start, end)
    per_copy = (periods.withColumn("overlap", overlap).filter(F.col("overlap") > 0)
                .groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("rentals_2022"), F.sum("overlap").alias("micros")))
    return (store.movies.select("movie_id").join(per_copy, "movie_id", "left")
            .select("movie_id", F.coalesce("rentals_2022", F.lit(0)).cast("bigint").alias("rentals_2022"),
                    (F.coalesce("micros", F.lit(0)) / F.lit(year_seconds * 1e6)).cast("double").alias("utilization")))


def status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Copies whose stored status disagrees with what their history implies.

    The latest rental per copy is a maximum, which repeated rows cannot change,
    so rentals are read as stored (no de-duplicating shuffle).
    """
    store = Store(spark, root)
    latest = (store.rentals.select("rental_id", "rental_rate_id", "date_issued")
              .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
              .groupBy("movie_id")
              .agg(F.max(F.struct("date_issued", "rental_id")).getField("rental_id").alias("last_rental_id")))
    pay = (store.payments.groupBy("rental_id")
           .agg(F.max((lower_label("status") == "lost").cast("int")).alias("any_lost")))
    implied = (latest.join(pay, latest.last_rental_id == pay.rental_id, "left")
               .select("movie_id", "last_rental_id",
                       F.when(F.col("rental_id").isNull(), "rented")
                       .when(F.col("any_lost") == 1, "lost").otherwise("in stock").alias("implied_status")))
    return (store.movies.select("movie_id", F.col("status").alias("stored_status"))
            .join(implied, "movie_id", "left")
            .withColumn("implied_status", F.coalesce("implied_status", F.lit("in stock")))
            .filter(F.lower("stored_status") != F.col("implied_status"))
            .select("movie_id", "stored_status", "implied_status", "last_rental_id"))


# --- staff ---------------------------------------------------------------


def employee_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and month: rentals issued, returns taken, fees and days rostered."""
    store = Store(spark, root)
    issued = store.rentals_once.select(
        "employee_id", month_start("date_issued").alias("month"), F.lit(1).alias("i"), F.lit(0).alias("t"),
        F.lit(None).cast("decimal(10,2)").alias("amount"))
    taken = payment_bills(store).select(
        "employee_id", month_start("date_returned").alias("month"), F.lit(0).alias("i"), F.lit(1).alias("t"),
        "amount")
    activity = (issued.unionByName(taken).groupBy("employee_id", "month")
                .agg(F.sum("i").cast("bigint").alias("issued"), F.sum("t").cast("bigint").alias("taken_back"),
                     F.sum("amount").cast(TOTAL).alias("fees")))
    roster = (store.timesheets.select("employee_id", "work_date").distinct()
              .groupBy("employee_id", month_start("work_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("days_rostered")))
    return (activity.join(roster, ["employee_id", "month"], "left")
            .select("employee_id", "month", "issued", "taken_back", "fees",
                    F.coalesce("days_rostered", F.lit(0)).cast("bigint").alias("days_rostered")))


def shift_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Employees and managers rostered per day and shift."""
    store = Store(spark, root)
    roles = store.staff.select("employee_id", (lower_label("role") == "manager").alias("is_manager"))
    rostered = store.timesheets.select("work_date", "shift", "employee_id").distinct()
    return (rostered.join(roles, "employee_id", "left")
            .groupBy("work_date", "shift")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count_if(F.coalesce("is_manager", F.lit(False))).alias("managers")))


def off_roster_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rentals issued and returns taken by employees not rostered that day."""
    store = Store(spark, root)
    roster = store.timesheets.select("employee_id", F.col("work_date").alias("day")).distinct()
    rentals = store.rentals_once.select(F.lit("rentals").alias("table_name"), "rental_id", "employee_id",
                                        F.to_date("date_issued").alias("day"))
    payments = store.payments_once.select(F.lit("payments").alias("table_name"), "rental_id", "employee_id",
                                          F.to_date("date_returned").alias("day"))
    return rentals.unionByName(payments).join(roster, ["employee_id", "day"], "left_anti").select(
        "table_name", "rental_id", "employee_id", "day")


@in_small_tasks
def rental_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Billed days of returned rentals per month of issue."""
    store = Store(spark, root)
    returns = store.payments.filter(lower_label("status") == "returned").repartition("rental_id").dropDuplicates()
    rows = (returns.join(store.rentals_once.select("rental_id", "date_issued"), "rental_id")
            .withColumn("d", day_diff("date_returned", "date_issued")))
    return (rows.groupBy(month_start("date_issued").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"), F.avg("d").cast("double").alias("mean_days"),
                 F.max("d").cast("int").alias("max_days"),
                 F.count_if(F.col("d") == 0).alias("same_day"), F.count_if(F.col("d") < 0).alias("negative")))


def employee_cash_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and day: bills of returns taken back against the money the tills recorded, to find shortfalls.

    Takings count for the day their session was opened.  Money recorded while
    nobody was logged on has employee NULL.
    """
    store = Store(spark, root)
    nothing = F.lit(None).cast("decimal(10,2)")
    billed = payment_bills(store).select("employee_id", F.to_date("date_returned").alias("day"), F.lit(1).alias("bill"),
                                         F.col("amount").alias("billed"), nothing.alias("recorded"))
    recorded = store.till_takings.dropDuplicates().select(
        "employee_id", F.to_date("opened_at").alias("day"), F.lit(0).alias("bill"), nothing.alias("billed"),
        F.col("amount").alias("recorded"))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name)

    return (billed.unionByName(recorded).groupBy("employee_id", "day")
            .agg(F.sum("bill").alias("bills"), total("billed"), total("recorded"))
            .withColumn("shortfall", (F.col("billed") - F.col("recorded")).cast(TOTAL)))


# --- added reports -----------------------------------------------------------


def copy_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Days a copy waits in stock between a return and its next checkout, per title and month of return.

    A copy's rentals are ordered by ``(date_issued, rental_id)``; a returned
    rental (earliest ``returned`` payment) is followed by the copy's next
    rental.  The window runs over one copy's rentals, which time bounds.
    """
    store = Store(spark, root)
    back = (store.payments.filter(lower_label("status") == "returned").groupBy("rental_id")
            .agg(F.min("date_returned").alias("back")))
    rentals = (store.rentals_once.select("rental_id", "rental_rate_id", "date_issued")
               .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
               .join(back, "rental_id", "left"))
    order = Window.partitionBy("movie_id").orderBy("date_issued", "rental_id")
    waits = (rentals.withColumn("next_issued", F.lead("date_issued").over(order))
             .filter(F.col("back").isNotNull() & F.col("next_issued").isNotNull())
             .withColumn("wait", day_diff("next_issued", "back"))
             .join(title_of_copy(store.movies), "movie_id"))
    return (waits.groupBy(F.col("title").alias("name"), "year", month_start("back").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"), F.avg("wait").cast("double").alias("mean_wait_days"),
                 F.max("wait").cast("int").alias("max_wait_days")))


def renter_lifetime_value(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Spend in the first ``days`` days after a renter's first rental, per cohort month of that rental."""
    store = Store(spark, root)
    first = store.rentals_once.groupBy("customer_id").agg(F.min("date_issued").alias("first_issued"))
    early = (join_lookup(payment_bills(store, keep=["customer_id"]).filter("rental_known"), first, "customer_id", "inner")
             .filter(F.col("date_issued") < F.col("first_issued") + F.make_dt_interval(F.lit(days)))
             .groupBy("customer_id").agg(F.sum("amount").alias("spend")))
    per_customer = first.join(early, "customer_id", "left")
    return (per_customer.groupBy(month_start("first_issued").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("spend").cast(TOTAL).alias("spend"),
                 (F.sum(F.coalesce("spend", F.lit(0))) / F.count(F.lit(1))).cast("double").alias("mean_spend")))
