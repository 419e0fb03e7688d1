"""Pricing payments: the store's before-insert rule on payments as a join.

A payment reaches its rate only through its rental: ``payment.rental_id ->
rental.rental_rate_id -> rate.daily_charge``.  One rate prices the whole
rental, whatever that rate's date.  Unknown rentals or rates give a NULL
amount, so every lookup is a left join.

Plan shape at scale: payments and rentals are both fact-sized and meet first, on
``rental_id``, by which their de-duplication has already partitioned them.  Only
the priced rows move on to the rates (copies x days, so no broadcast is forced)
and to the coupons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstore.functions.dates import day_diff
from reelstore.functions.money import bill, undiscounted_bill


def rentals_with_rate(rentals: DataFrame, rates: DataFrame) -> DataFrame:
    """Each rental with its copy and daily charge (NULL when the rate is unknown)."""
    r = rates.select("rental_rate_id", F.col("movie_id"), "daily_charge")
    return rentals.join(r, "rental_rate_id", "left")


def price_payments(payments: DataFrame, rentals: DataFrame, rates: DataFrame, coupons: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``amount`` (decimal(10,2)) to each payment row.

    ``payments`` and ``rentals`` should already be distinct.  ``keep`` names
    extra rental-side columns to carry (e.g. ``customer_id``, ``movie_id``,
    ``date_issued``); ``rental_known`` tells whether the rental exists.
    """
    keep = keep or []
    carry = [c for c in keep if c in rentals.columns and c not in (*payments.columns, "date_issued")]
    rental_side = rentals.select("rental_id", "rental_rate_id", "date_issued", *carry, F.lit(True).alias("rental_known"))
    charged = payments.join(rental_side, "rental_id", "left")
    extra = [c for c in keep if c not in charged.columns and c in rates.columns]
    charged = charged.join(rates.select("rental_rate_id", "daily_charge", *extra), "rental_rate_id", "left")
    # Most payments have no coupon.  Keyed by their rental they spread over all tasks instead of meeting in one.
    used = F.coalesce(F.col("coupon_id").cast("string"), F.concat(F.lit("none for "), F.col("rental_id").cast("string")))
    percents = coupons.select(F.col("coupon_id").cast("string").alias("_coupon"), "percent")
    return (charged.withColumn("_coupon", used).join(percents, "_coupon", "left").drop("_coupon", "rental_rate_id")
            .withColumn("days", day_diff("date_returned", "date_issued"))
            .withColumn("amount", bill("status", "days", "daily_charge", "percent"))
            .withColumn("rental_known", F.coalesce("rental_known", F.lit(False))))


def payment_bills(store, keep: list[str] | None = None) -> DataFrame:
    """Distinct payments of a ``Store`` with their bill and selected rental columns."""
    return price_payments(store.payments_once, store.rentals_once, store.rental_rates, store.coupons, keep)


def discount_given(priced: DataFrame):
    """Undiscounted minus charged amount of priced rows (0 for losses)."""
    return undiscounted_bill("status", "days", "daily_charge") - F.col("amount")
