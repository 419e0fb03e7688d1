"""Jobs about physical copies: taking lost ones out of the store, and when a title had none left on the shelf."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.functions.text import folded, lower_label
from reelstore.operators.billing import price_payments
from reelstore.plans.reports import _date, ts_lit
from reelstore.schema import TOTAL
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store, matching


def retire_lost_copies(spark: SparkSession, root: str, out: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Delete lost copies with their rates, rentals and payments, unless one of their rentals was never settled.

    ``out`` gets the four tables without the removed rows, the removed rows under
    ``archive`` (payments with their amount) and an ``audit`` row per removed rental,
    dated ``now`` (default: the current time).  Only rows that lead to a lost copy are
    looked up; the tables themselves are filtered, not shuffled, while few copies go.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    lost = store.movies.filter(lower_label("status") == "lost").select("movie_id").distinct()
    rates = cut_lineage(matching(store.rental_rates, lost, "movie_id").distinct())
    rentals = matching(store.rentals, rates, "rental_rate_id").distinct().join(
        rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
    rentals = cut_lineage(rentals.select(*store.rentals.columns, "movie_id"))
    payments = price_payments(matching(store.payments, rentals, "rental_id").distinct(), rentals, store.rental_rates, store.coupons,
                              ["movie_id"])
    payments = cut_lineage(payments.select(*store.payments.columns, "amount", "movie_id"))

    # A rental without a payment blocks its copy, and with it everything else the copy has.
    open_copies = rentals.join(payments.select("rental_id"), "rental_id", "left_anti").select("movie_id").distinct()
    result = lost.join(open_copies.withColumn("blocked", F.lit(True)), "movie_id", "left")
    for name, rows in (("rates", rates), ("rentals", rentals), ("payments", payments)):
        result = result.join(rows.groupBy("movie_id").agg(F.count("*").alias(name)), "movie_id", "left")
    result = result.join(payments.groupBy("movie_id").agg(F.sum("amount").alias("billed")), "movie_id", "left")
    deleted = F.col("blocked").isNull()

    def removed(name: str) -> Column:
        return F.when(deleted, F.coalesce(name, F.lit(0))).otherwise(F.lit(0))

    result = cut_lineage(result.select(
        "movie_id", deleted.alias("deleted"), F.when(~deleted, F.lit("open_rental")).alias("reason"),
        *(removed(name).alias(name) for name in ("rates", "rentals", "payments")), removed("billed").cast(TOTAL).alias("billed")))

    gone = result.filter("deleted").select("movie_id")
    old_rates, old_rentals, old_payments = (cut_lineage(rows.join(gone, "movie_id", "left_semi")) for rows in (rates, rentals, payments))
    for name, key, old in (("movies", "movie_id", gone), ("rental_rates", "movie_id", gone),
                           ("rentals", "rental_rate_id", old_rates), ("payments", "rental_id", old_rentals)):
        table = store.table(name)
        table.join(old.select(key).distinct(), key, "left_anti").select(table.columns).write.mode("overwrite").parquet(f"{out}/{name}")
    archive = {"movies": matching(store.movies, gone, "movie_id"), "rental_rates": old_rates,
               "rentals": old_rentals, "payments": old_payments}
    for name, rows in archive.items():
        rows.select(*store.table(name).columns, *(["amount"] if name == "payments" else [])).write.mode("overwrite").parquet(f"{out}/archive/{name}")
    at = F.localtimestamp() if now is None else F.lit(now).cast("timestamp_ntz")
    old_rentals.select(F.lit("Rental").alias("table_name"), F.lit("delete").alias("action_type"), at.alias("action_date"),
                       F.col("date_issued").alias("date_of_operation"), "employee_id", "customer_id", "movie_id") \
        .write.mode("overwrite").parquet(f"{out}/audit")
    return result


def absences(store: Store, start: Column, end: Column) -> DataFrame:
    """``movie_id, gone, back``: when each copy was away between ``start`` and ``end``.

    A copy's latest rental decides: the copy is away until that rental is returned or
    the next one begins; a loss brings nothing back.
    """
    back = (store.payments.filter(F.coalesce(lower_label("status") != "lost", F.lit(True)))
            .groupBy("rental_id").agg(F.min("date_returned").alias("returned")))
    rentals = (store.rentals_once.filter(F.col("date_issued") < end).select("rental_id", "rental_rate_id", "date_issued")
               .join(back, "rental_id", "left").join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id"))
    following = F.lead("date_issued").over(Window.partitionBy("movie_id").orderBy("date_issued", "rental_id"))
    return (rentals.withColumn("next", following)
            .select("movie_id", F.greatest("date_issued", start).alias("gone"), F.least("returned", "next", end).alias("back"))
            .filter("gone < back"))


def title_stockouts(spark: SparkSession, root: str, start="2022-01-01", end="2023-01-01") -> DataFrame:
    """How often and how long no copy of a title was on the shelf between two dates (the second excluded).

    The number of copies away changes when one leaves or comes back.  It is summed up
    within each day of a title and carried from day to day, so a popular title spreads
    over as many tasks as it has days.
    """
    store, start, end = Store(spark, root), ts_lit(_date(start)), ts_lit(_date(end))
    titled = store.movies.select("movie_id", "name", folded("name").alias("title_key"), F.coalesce("year", F.lit(-1)).alias("year_key"), "year")
    titles = titled.groupBy("title_key", "year_key").agg(
        F.min("name").alias("name"), F.first("year").alias("year"), F.count("*").alias("copies"),
        F.countDistinct("movie_id").alias("shelf"), F.min("movie_id").alias("title"))
    title_of = titled.join(titles.select("title_key", "year_key", "title"), ["title_key", "year_key"]).select("movie_id", "title").distinct()
    away = absences(store, start, end).join(title_of, "movie_id")
    changes = (away.select("title", F.inline(F.array(F.struct(F.col("gone").alias("at"), F.lit(1).alias("change")),
                                                     F.struct(F.col("back").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("title", "at").agg(F.sum("change").alias("change"))
               .filter((F.col("change") != 0) & (F.col("at") < end)).withColumn("day", F.to_date("at")))
    changes = cut_lineage(changes)
    by_day = Window.partitionBy("title").orderBy("day")
    days = (changes.groupBy("title", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
            .select("title", "day", F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                    F.lead("first").over(by_day).alias("next_day")))
    within = Window.partitionBy("title", "day").orderBy("at")
    # Every remaining moment changes the number, so each one at which all copies are away begins a period of its own.
    periods = (changes.select("title", "day", "at", F.sum("change").over(within).alias("change"), F.lead("at").over(within).alias("next"))
               .join(days, ["title", "day"])
               .select("title", (F.col("before") + F.col("change")).alias("away"), "at", F.coalesce("next", "next_day", end).alias("until"))
               .join(titles.select("title", "shelf"), "title").filter("away = shelf"))
    micros = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until"))
    out_of_stock = periods.groupBy("title").agg(F.count("*").alias("stockouts"), F.sum(micros).alias("micros"))
    return titles.join(out_of_stock, "title", "left").select(
        "name", "year", "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        (F.coalesce("micros", F.lit(0)) / 86_400_000_000).alias("days_out"))
