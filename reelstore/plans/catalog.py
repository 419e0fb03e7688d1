"""The cashiers' catalog and the daily rate sheet.

The catalog of a day pairs every rate posted that day with its copy, if the
copy is in stock or rented.  The day's filter is written as a half-open range
on ``rate_date`` so it reaches the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.functions.text import folded, lower_label
from reelstore.operators.sequence import number_rows
from reelstore.plans.reports import _date, ts_lit
from reelstore.session import output_folder
from reelstore.sources.store import Store, append_new

CATALOG_VIEW = "catalog"


def rates_on(rates: DataFrame, day: dt.date) -> DataFrame:
    """Rates whose ``rate_date`` falls on ``day`` (NULL dates never do)."""
    lo, hi = ts_lit(day), ts_lit(day + dt.timedelta(days=1))
    return rates.filter((F.col("rate_date") >= lo) & (F.col("rate_date") < hi))


def catalog(store: Store, as_of) -> DataFrame:
    day = _date(as_of)
    lendable = store.movies.filter(lower_label("status").isin("in stock", "rented"))
    return (rates_on(store.rental_rates, day).select("rental_rate_id", "movie_id", "daily_charge")
            .join(lendable, "movie_id")
            .select("movie_id", "name", "year", "status", "daily_charge", "rental_rate_id"))


def daily_catalog(spark: SparkSession, root: str, as_of="2023-01-01") -> DataFrame:
    """Copies in stock or rented with the rate posted for them on ``as_of``; also the view ``catalog``."""
    df = catalog(Store(spark, root), as_of)
    df.createOrReplaceTempView(CATALOG_VIEW)
    return df


def available_movies(spark: SparkSession, root: str, as_of="2023-01-01") -> DataFrame:
    """Catalog rows whose copy is in stock."""
    return catalog(Store(spark, root), as_of).filter(lower_label("status") == "in stock")


def search_titles(spark: SparkSession, root: str, text: str = "cafe", as_of="2023-01-01") -> DataFrame:
    """Catalog rows whose title contains ``text``, ignoring case and accents."""
    return catalog(Store(spark, root), as_of).filter(F.contains(folded("name"), folded(F.lit(text))))


def search_titles_prefix(spark: SparkSession, root: str, text: str = "ultima", as_of="2023-01-01") -> DataFrame:
    """Catalog rows whose title starts with ``text``, ignoring case and accents."""
    return catalog(Store(spark, root), as_of).filter(F.startswith(folded("name"), folded(F.lit(text))))


def missing_daily_rates(spark: SparkSession, root: str, as_of="2023-01-01") -> DataFrame:
    """Copies in stock or rented with no rate posted on ``as_of`` (so hidden from the catalog)."""
    store = Store(spark, root)
    posted = rates_on(store.rental_rates, _date(as_of)).select("movie_id")
    return (store.movies.filter(lower_label("status").isin("in stock", "rented"))
            .join(posted, "movie_id", "left_anti").select("movie_id", "name", "status"))


def post_daily_rates(spark: SparkSession, root: str, as_of="2023-01-02", out: str | None = None) -> DataFrame:
    """The morning rate sheet: every copy not lost, at its latest charge, with new consecutive ids.

    With ``out`` the new rates are appended to the ``rental_rates`` table there.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    day = _date(as_of)
    rates = store.rental_rates
    posted = rates_on(rates, day).select("movie_id")
    latest = (rates.filter(F.col("rate_date") < ts_lit(day))
              .groupBy("movie_id")
              .agg(F.max(F.struct("rate_date", "rental_rate_id", "daily_charge")).getField("daily_charge")
                   .alias("daily_charge")))
    eligible = (store.movies.filter(lower_label("status") != "lost").select("movie_id")
                .join(posted, "movie_id", "left_anti")
                .join(latest.filter(F.col("daily_charge") > 0), "movie_id"))
    top = rates.agg(F.max("rental_rate_id")).first()[0] or 0
    numbered = number_rows(eligible, ["movie_id"], top, "rental_rate_id")
    sheet = numbered.select("rental_rate_id", "movie_id",
                            ts_lit(dt.datetime.combine(day, dt.time(8))).alias("rate_date"), "daily_charge")
    append_new(sheet, f"{out}/rental_rates", ["movie_id", "rate_date"])
    return sheet


def rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a copy's daily charge, with the old and new price, in posting order."""
    rates = Store(spark, root).rental_rates.filter(F.col("rate_date").isNotNull())
    order = Window.partitionBy("movie_id").orderBy("rate_date", "rental_rate_id")
    return (rates.withColumn("old_charge", F.lag("daily_charge").over(order))
            .filter(F.col("old_charge").isNotNull() & (F.col("old_charge") != F.col("daily_charge")))
            .select("movie_id", "rental_rate_id", "rate_date", "old_charge",
                    F.col("daily_charge").alias("new_charge")))
