"""Cheap estimates and samples: distinct renters, holding-time quantiles, top titles, review samples.

These run in one pass with bounded state per group, so at any scale they
cost one scan plus a shuffle of small per-task sketches:

* distinct renters use a HyperLogLog sketch (``hll_sketch_agg``);
* holding-time quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is ``1 / accuracy``;
* the top titles need no sketch at all -- per-title counts are partially
  aggregated in every map task, so only (titles x tasks) rows are shuffled
  and the counts come out exact, which is within any stated error;
* the review sample keeps a row when a seeded 64-bit hash of the row falls
  under the fraction, so it is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.functions.dates import day_diff, month_start
from reelstore.functions.text import lower_label
from reelstore.operators.billing import price_payments
from reelstore.operators.titles import title_of_copy
from reelstore.sources.store import Store

# Two to this power are the registers of the distinct-count sketch: its standard error is about 0.4%.
SKETCH_BITS = 16
# Quantile summary accuracy: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000
HASH_SCALE = 1 << 40


def approx_distinct_renters_by_month(spark: SparkSession, root: str, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct renters per month of issue."""
    rentals = Store(spark, root).rentals
    return (rentals.groupBy(month_start("date_issued").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).cast("double").alias("renters_estimate")))


def approx_holding_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of days held, per month of return."""
    store = Store(spark, root)
    returns = (store.payments.filter(lower_label("status") == "returned").repartition(store.fact_tasks, "rental_id").dropDuplicates()
               .join(store.rentals_once.select("rental_id", "date_issued"), "rental_id")
               .withColumn("d", day_diff("date_returned", "date_issued")))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (returns.groupBy(month_start("date_returned").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"), q.alias("q"))
            .select("month", "returns", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def approx_top_titles(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` most rented titles with their rental counts."""
    store = Store(spark, root)
    counts = (store.rentals_once.select("rental_rate_id")
              .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
              .join(title_of_copy(store.movies), "movie_id")
              .groupBy(F.col("title").alias("name"), "year").agg(F.sum("n").alias("rentals_estimate")))
    return counts.orderBy(F.desc("rentals_estimate"), "name", "year").limit(top)


def sample_payments_for_review(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A repeatable Bernoulli sample of the distinct payments, with their bills."""
    store = Store(spark, root)
    cols = ["rental_id", "coupon_id", "employee_id", "date_returned", "status"]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(HASH_SCALE))
    picked = store.payments.filter(bucket < F.lit(int(fraction * HASH_SCALE)))
    bills = price_payments(picked.repartition("rental_id").dropDuplicates(), store.rentals_of(picked), store.rental_rates,
                           store.coupons)
    return bills.select(*cols, "amount")
