"""The store's workflows: checkouts, returns, the till feed, registrations and key changes.

Each job returns its verdicts as a DataFrame.  Given an ``out`` folder it also
performs its writes there (``out/<table>`` Parquet datasets): new rows are
appended, changed tables are rewritten whole, refused input goes to
``out/quarantine/<job>`` with its reason.  Verdicts are materialised to the
shared checkpoint folder before any write, so every write sees the same
decisions and a rerun reproduces them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.functions.dates import day_diff
from reelstore.functions.money import bill
from reelstore.functions.text import kind_label, lower_label
from reelstore.operators.claims import earliest_before, first_claims
from reelstore.operators.replay import bill_returns, copy_status, replay_till_feed
from reelstore.plans.reports import _date, ts_lit
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store, append_new, in_small_tasks, join_lookup, matching, path_exists


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The name of the first check that holds (NULL conditions do not hold), else NULL."""
    expr = None
    for name, cond in reversed(checks):
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


def _append(df: DataFrame, out: str, table: str, keys: list[str]) -> None:
    """Append new rows to ``out/<table>``; rows whose keys are already there are not added again."""
    append_new(df, f"{out}/{table}", keys)


def _copies(store: Store, out: str) -> DataFrame:
    """Copies as an earlier job left them in ``out``, else as the store has them."""
    if path_exists(store.spark, f"{out}/movies"):
        return cut_lineage(store.spark.read.parquet(f"{out}/movies"))  # read in full before it is replaced
    return store.movies


def _replace(df: DataFrame, out: str, table: str) -> None:
    """Replace this job's own output table ``out/<table>`` (the job's input folder is never a target)."""
    df.write.mode("overwrite").parquet(f"{out}/{table}")


# --- checkouts -------------------------------------------------------------


def checkout_requests(store: Store) -> DataFrame:
    """Checkout scans once per ``seq`` with the copy reached through their rate."""
    requests = store.till_once.filter(kind_label("kind") == "checkout")
    rates = matching(store.rental_rates.select("rental_rate_id", "movie_id"), requests, "rental_rate_id")
    copies = store.movies.select(F.col("movie_id").alias("copy_id"), F.col("status").alias("copy_status"))
    return (requests
            .drop("movie_id")
            .join(rates, "rental_rate_id", "left")
            .join(copies, F.col("movie_id") == F.col("copy_id"), "left"))


def check_availability(spark: SparkSession, root: str) -> DataFrame:
    """Whether each checkout's copy may be lent: first come first served per copy, stored status blocks."""
    store = Store(spark, root)
    req = checkout_requests(store)
    blocked = F.coalesce(lower_label("copy_status").isin("rented", "lost"), F.lit(False))
    first = (req.filter(F.col("copy_id").isNotNull()).groupBy("copy_id")
             .agg(F.min("seq").alias("first_seq")))
    return (req.join(first, "copy_id", "left")
            .select("seq", "movie_id",
                    (F.col("copy_id").isNull() | (~blocked & (F.col("seq") == F.col("first_seq"))))
                    .alias("available")))


def mark_rented(spark: SparkSession, root: str) -> DataFrame:
    """Copies set to rented by the available checkout requests; all others unchanged."""
    store = Store(spark, root)
    taken = (check_availability(spark, root).filter(F.col("available") & F.col("movie_id").isNotNull())
             .select("movie_id").distinct().withColumn("taken", F.lit(True)))
    return (store.movies.select("movie_id", "status").join(taken, "movie_id", "left")
            .select("movie_id", F.when(F.col("taken"), F.lit("rented")).otherwise(F.col("status")).alias("status")))


def mark_returned(spark: SparkSession, root: str) -> DataFrame:
    """Copies set to in stock or lost by their last return scan; all others unchanged."""
    store = Store(spark, root)
    returns = (store.till_once.withColumn("kind", kind_label("kind")).filter(F.col("kind").isin("returned", "lost"))
               .select("seq", "rental_id", "kind"))
    rentals = matching(store.rentals, returns, "rental_id").select("rental_id", "rental_rate_id").distinct()
    rates = store.rental_rates.select("rental_rate_id", F.col("movie_id").alias("copy_id"))
    last = (returns.join(rentals, "rental_id").join(rates, "rental_rate_id")
            .groupBy("copy_id").agg(F.max(F.struct("seq", "kind")).getField("kind").alias("last_kind")))
    return (store.movies.select("movie_id", "status")
            .join(last, F.col("movie_id") == F.col("copy_id"), "left")
            .select("movie_id", F.when(F.col("last_kind") == "returned", F.lit("in stock"))
                    .when(F.col("last_kind") == "lost", F.lit("lost")).otherwise(F.col("status")).alias("status")))


def judge_checkouts(store: Store, requests: DataFrame) -> DataFrame:
    """Verdicts for checkout requests: validation first, then first come first served per rental and copy."""
    renters = flag(store.renters, "customer_id", "known_customer")
    staff = flag(store.staff, "employee_id", "known_employee")
    stored = flag(matching(store.rentals, requests, "rental_id"), "rental_id", "stored_rental")
    req = (join_lookup(requests, renters, "customer_id").join(staff, "employee_id", "left")
           .join(stored, "rental_id", "left")
           .withColumn("unavailable", F.coalesce(lower_label("copy_status").isin("rented", "lost"), F.lit(False)))
           .withColumn("static_reason", first_reason(
               ("no_time", F.col("scanned_at").isNull()),
               ("unknown_customer", F.col("known_customer").isNull()),
               ("unknown_employee", F.col("known_employee").isNull()),
               ("duplicate_rental", F.col("stored_rental").isNotNull()))))
    req = cut_lineage(req)
    candidates = req.filter(F.col("static_reason").isNull() & ~F.col("unavailable"))
    accepted = first_claims(candidates.select("seq", "rental_id", "copy_id"), ["rental_id", "copy_id"])
    claims = candidates.join(accepted.withColumn("accepted", F.lit(True)), "seq").select("seq", "rental_id", "copy_id")
    judged = earliest_before(claims, req, "rental_id", name="rental_taken")
    judged = earliest_before(claims, judged, "copy_id", name="copy_taken")
    reason = F.coalesce(F.col("static_reason"), first_reason(
        ("duplicate_rental", F.col("rental_taken")),
        ("unavailable", F.col("unavailable")),
        ("same_copy", F.col("copy_taken"))))
    return judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _write_checkouts(store: Store, verdicts: DataFrame, out: str, job: str) -> None:
    ok = verdicts.filter("accepted")
    _append(ok.select("rental_id", "rental_rate_id", "customer_id", "employee_id",
                      F.col("scanned_at").alias("date_issued")), out, "rentals", ["rental_id"])
    rented = ok.filter(F.col("copy_id").isNotNull()).select(F.col("copy_id").alias("movie_id")).distinct() \
        .withColumn("now_rented", F.lit(True))
    movies = (_copies(store, out).join(rented, "movie_id", "left")
              .withColumn("status", F.when(F.col("now_rented"), F.lit("rented")).otherwise(F.col("status")))
              .drop("now_rented"))
    _replace(movies, out, "movies")
    _replace(verdicts.filter(~F.col("accepted")).drop("accepted"), out, f"quarantine/{job}")


def checkout_rentals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record the feed's checkout scans as rentals, refusing invalid or unavailable requests."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    verdicts = cut_lineage(judge_checkouts(store, checkout_requests(store)))
    _write_checkouts(store, verdicts, out, "checkout_rentals")
    return verdicts.select("seq", "rental_id", "movie_id", "accepted", "reason")


def insert_rentals_all_or_nothing(spark: SparkSession, root: str, day="2023-01-02",
                                  out: str | None = None) -> DataFrame:
    """One day's checkouts as a single batch: any refusal aborts the whole day."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    d = _date(day)
    batch = checkout_requests(store).filter(
        (F.col("scanned_at") >= ts_lit(d)) & (F.col("scanned_at") < ts_lit(d + dt.timedelta(days=1))))
    verdicts = cut_lineage(judge_checkouts(store, batch))
    summary = (verdicts.agg(F.count(F.lit(1)).alias("requests"),
                            F.min(F.when(~F.col("accepted"), F.struct("seq", "reason"))).alias("first"))
               .select(F.lit(d).alias("day"), "requests", F.col("first").isNull().alias("committed"),
                       F.col("first.seq").alias("first_refused_seq"), F.col("first.reason").alias("reason")))
    if summary.first()["committed"]:
        _write_checkouts(store, verdicts, out, "insert_rentals_all_or_nothing")
    return summary


# --- returns ---------------------------------------------------------------


@in_small_tasks
def process_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bill the feed's return and loss scans against stored rentals; refuse unknown or paid rentals."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    scans = store.till_once.withColumn("status", kind_label("kind")).filter(F.col("status").isin("returned", "lost"))
    rentals = (matching(store.rentals, scans, "rental_id").dropDuplicates(["rental_id"])
               .select("rental_id", "rental_rate_id", "date_issued", F.lit(True).alias("known")))
    coupons = store.coupons.select("coupon_id", "percent", F.lit(True).alias("coupon_known"))
    paid = flag(matching(store.payments, scans, "rental_id"), "rental_id", "stored_paid")
    rets = (scans
            .drop("rental_rate_id", "customer_id")
            .join(rentals, "rental_id", "left").join(coupons, "coupon_id", "left").join(paid, "rental_id", "left")
            .withColumn("static_reason", first_reason(
                ("no_time", F.col("scanned_at").isNull()),
                ("unknown_rental", F.col("known").isNull()),
                ("unknown_coupon", F.col("coupon_id").isNotNull() & F.col("coupon_known").isNull()),
                ("already_paid", F.col("stored_paid").isNotNull()))))
    rets = cut_lineage(rets)
    first = (rets.filter(F.col("static_reason").isNull()).groupBy("rental_id")
             .agg(F.min("seq").alias("first_seq")))
    rates = store.rental_rates.select("rental_rate_id", "daily_charge")
    judged = (rets.join(first, "rental_id", "left").join(rates, "rental_rate_id", "left")
              .withColumn("reason", F.coalesce("static_reason", F.when(F.col("seq") != F.col("first_seq"),
                                                                       F.lit("already_paid"))))
              .withColumn("accepted", F.col("reason").isNull())
              .withColumn("amount", F.when(F.col("accepted"), bill("status", day_diff("scanned_at", "date_issued"),
                                                                    "daily_charge", "percent"))))
    judged = cut_lineage(judged)
    ok = judged.filter("accepted")
    _append(ok.select("rental_id", "coupon_id", "employee_id", F.col("scanned_at").alias("date_returned"),
                      "status", "amount"), out, "payments", ["rental_id"])
    copy_of = store.rental_rates.select("rental_rate_id", F.col("movie_id").alias("copy_id"))
    last = (ok.select("seq", "status", "rental_rate_id").join(copy_of, "rental_rate_id")
            .groupBy(F.col("copy_id").alias("movie_id"))
            .agg(F.max(F.struct("seq", "status")).getField("status").alias("last")))
    movies = (_copies(store, out).join(last, "movie_id", "left")
              .withColumn("status", F.when(F.col("last") == "returned", F.lit("in stock"))
                          .when(F.col("last") == "lost", F.lit("lost")).otherwise(F.col("status")))
              .drop("last"))
    _replace(movies, out, "movies")
    _replace(judged.filter(~F.col("accepted")).select("seq", "rental_id", "status", "reason"), out,
             "quarantine/process_returns")
    return judged.select("seq", "rental_id", "status", "accepted", "reason", "amount")


# --- the whole till feed -----------------------------------------------------


def replay_copy_status(spark: SparkSession, root: str) -> DataFrame:
    """Each till scan replayed in arrival order: accepted or not, and the copy's status after it."""
    return replay_till_feed(Store(spark, root)).select("seq", "movie_id", "accepted", "status_after")


def till_outcome(store: Store, verdicts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What accepted scans add and change: new rentals, new payments with their amount, and copies' last status."""
    scans = store.till_once.select("seq", "scanned_at", "rental_rate_id", "customer_id", "employee_id")
    rentals = (verdicts.filter("accepted AND kind = 'checkout'").select("seq", "rental_id").join(scans, "seq")
               .select("rental_id", "rental_rate_id", "customer_id", "employee_id", F.col("scanned_at").alias("date_issued")))
    payments = (bill_returns(verdicts, store).join(scans.select("seq", "employee_id"), "seq")
                .select("rental_id", "coupon_id", "employee_id", F.col("scanned_at").alias("date_returned"), "status", "amount"))
    return rentals, payments, copy_status(verdicts).select("movie_id", F.col("status").alias("last"))


def with_status(movies: DataFrame, last: DataFrame) -> DataFrame:
    """``movies`` with the ``last`` status of the copies that have one."""
    return (movies.join(last, "movie_id", "left").withColumn("status", F.coalesce("last", "status")).drop("last")
            .select(movies.columns))


def apply_till_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole till feed, one verdict per scan.

    Accepted checkouts and priced returns are appended to ``out/rentals`` and
    ``out/payments``, each once however often the job runs; ``out/movies`` holds every
    copy's status.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    verdicts = cut_lineage(replay_till_feed(store))
    rentals, payments, last = till_outcome(store, verdicts)
    _append(rentals, out, "rentals", ["rental_id"])
    _append(payments, out, "payments", ["rental_id"])
    _replace(with_status(_copies(store, out), last), out, "movies")
    _replace(verdicts.filter("NOT accepted").select("seq", "movie_id", "rental_id", "kind", "reason"), out, "quarantine/apply_till_feed")
    return verdicts.select("seq", "kind", "accepted", "reason")


def bill_till_returns(spark: SparkSession, root: str) -> DataFrame:
    """Priced returns of the till feed (the batch form of the streaming billing job)."""
    store = Store(spark, root)
    return bill_returns(cut_lineage(replay_till_feed(store)), store).select("seq", "rental_id", "status", "amount")


def daily_till_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Accepted returns, losses and revenue per calendar day of the till's return scans."""
    store = Store(spark, root)
    bills = bill_returns(cut_lineage(replay_till_feed(store)), store)
    return (bills.groupBy(F.to_date("scanned_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("returns"), F.count_if(F.col("status") == "lost").alias("lost"),
                 F.sum("amount").cast("decimal(20,2)").alias("revenue")))


def hourly_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkout scans and distinct copies per hour of scan time (the batch form of the streaming job)."""
    scans = Store(spark, root).till_once.filter((kind_label("kind") == "checkout") & F.col("scanned_at").isNotNull())
    return (scans.groupBy(F.date_trunc("hour", "scanned_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("checkouts"), F.countDistinct("movie_id").alias("distinct_copies")))


def late_feed_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per day of return scans: revenue known by that day's end against the final revenue after late scans.

    A return counts as on time when its scan reached the store (``received_at``)
    before midnight after the scan day; the rest arrived late, from tills that
    were offline.  Both totals come from the replayed, priced returns.
    """
    store = Store(spark, root)
    bills = (bill_returns(cut_lineage(replay_till_feed(store)), store)
             .join(store.till_once.select("seq", "received_at"), "seq")
             .withColumn("day", F.to_date("scanned_at"))
             .withColumn("late", F.col("received_at") >= F.date_add("day", 1).cast("timestamp_ntz")))
    return (bills.groupBy("day")
            .agg(F.count(F.lit(1)).alias("returns"), F.count_if("late").alias("late_returns"),
                 F.sum(F.when(~F.col("late"), F.col("amount"))).cast("decimal(20,2)").alias("revenue_on_time"),
                 F.sum("amount").cast("decimal(20,2)").alias("revenue_final")))
