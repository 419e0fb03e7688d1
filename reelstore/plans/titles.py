"""Jobs that compare titles: which share their customers, and how each responds to its daily charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.functions.text import lower_label
from reelstore.operators.billing import payment_bills
from reelstore.operators.sequence import number_rows
from reelstore.operators.titles import title_of_copy
from reelstore.plans.reports import _date
from reelstore.schema import TOTAL
from reelstore.session import cut_lineage
from reelstore.sources.store import Store, in_small_tasks

# Meetings of two titles that one task counts, which bounds its memory.
MET_PER_TASK = 1_000_000

def titles_rented_together(spark: SparkSession, root: str, matches: int = 10) -> DataFrame:
    """For each title the ``matches`` others whose customers overlap most with its own.

    Titles meet at their common customers.  The customer with the most titles (the
    walk-in account has nearly all) would bring every title together with every
    other, so it takes no part in that: a match needs two common customers, hence
    one besides it, and it is added to the pairs that the others found.

    Each title gets the whole basket of each of its customers and counts and ranks
    its matches where they arrive, so that no table of pairs is ever moved or stored.
    """
    store = Store(spark, root)
    copies = title_of_copy(store.movies)
    # Numbered in the order in which equally similar matches are ranked.
    titles = cut_lineage(number_rows(copies.select("title", "year").distinct(), ["title", "year"], -1, "id").withColumn("id", F.col("id").cast("int")))
    rates = store.rental_rates.select("rental_rate_id", "movie_id").join(copies.join(titles, ["title", "year"]).select("movie_id", "id"), "movie_id")
    baskets = cut_lineage(store.rentals.select("rental_rate_id", "customer_id").filter("customer_id IS NOT NULL")
                          .join(rates.select("rental_rate_id", "id"), "rental_rate_id").select("customer_id", "id").distinct()
                          .groupBy("customer_id").agg(F.sort_array(F.collect_list("id")).alias("basket")))
    busiest = baskets.select("customer_id", F.size("basket").alias("titles")).orderBy(F.desc("titles"), "customer_id").first()
    is_busiest = F.col("customer_id") == F.lit(busiest and busiest["customer_id"]).cast("long")
    sizes = cut_lineage(baskets.select(is_busiest.cast("int").alias("busiest"), F.explode("basket").alias("id"))
                        .groupBy("id").agg(F.count(F.lit(1)).alias("customers"), F.max("busiest").alias("busiest")))

    others = baskets.filter(~is_busiest & (F.size("basket") > 1))
    met = others.agg(F.sum(F.size("basket").cast("long") * F.size("basket"))).first()[0] or 0
    one, two = sizes.withColumnsRenamed({"customers": "own_customers", "busiest": "own_busiest"}), sizes.withColumnRenamed("id", "other")
    shared = F.col("common") + F.col("own_busiest") * F.col("busiest")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    ranked = (met_titles(others, met // MET_PER_TASK + spark.sparkContext.defaultParallelism)
              .groupBy("id", "other").agg(F.count(F.lit(1)).alias("common"))
              .join(F.broadcast(two), "other").join(F.broadcast(one), "id").withColumn("shared", shared).filter("shared > 1")
              .select("id", "other", "shared", (F.col("shared") / (F.col("own_customers") + F.col("customers") - F.col("shared"))).alias("similarity"))
              .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= matches))
    named = titles.select(F.col("id").alias("other"), F.col("title").alias("other_name"), F.col("year").alias("other_year"))
    return (ranked.join(titles.withColumnRenamed("title", "name"), "id").join(named, "other")
            .select("name", "year", "other_name", "other_year", "shared", "similarity", "rank"))


def met_titles(baskets: DataFrame, tasks: int) -> DataFrame:
    """``id, other``: a row for each two different titles in a basket, seen from either, dealt out to ``tasks`` by ``id``.

    Baskets travel whole, as the upper and lower halves of their sorted ids: the upper
    ones hardly change within a basket, so they compress to next to nothing.
    """
    halves = baskets.select("basket", F.transform("basket", lambda x: F.shiftright(x, 16).cast("smallint")).alias("upper"),
                            F.transform("basket", lambda x: (x.bitwiseAND(65535) - 32768).cast("smallint")).alias("lower"))
    dealt = halves.select(F.explode("basket").alias("id"), "upper", "lower").repartition(tasks, "id")
    return (dealt.select("id", "upper", F.posexplode("lower").alias("at", "low"))
            .select("id", (F.shiftleft(F.get("upper", F.col("at")).cast("int"), 16) + F.col("low") + 32768).alias("other")).filter("id <> other"))


@in_small_tasks
def charge_response(spark: SparkSession, root: str, start="2022-01-01", end="2023-01-01") -> DataFrame:
    """Per title and daily charge: the days copies stood at it between two dates (the second excluded), their rentals and revenue.

    A copy keeps a charge until its next rate, and has none before its first or after
    it was lost.  Rates and rentals of a copy are put in order once, which gives each
    rate its last day and each rental the charge of its day.
    """
    store, start, end = Store(spark, root), F.lit(_date(start)), F.lit(_date(end))
    lost = F.when(lower_label("status") == "lost", F.to_date("date_returned"))
    paid = payment_bills(store).groupBy("rental_id").agg(F.sum("amount").alias("revenue"), F.min(lost).alias("lost"))
    rentals = (store.rentals_once.select("rental_id", "rental_rate_id", F.to_date("date_issued").alias("day")).join(paid, "rental_id", "left")
               .join(store.rental_rates.select("rental_rate_id", "movie_id"), "rental_rate_id")
               .select("movie_id", "day", F.lit(1).alias("rentals"), "revenue", "lost", F.lit(None).cast("struct<charge:decimal(8,2)>").alias("rate")))
    rates = (store.rental_rates.filter(F.col("rate_date").isNotNull()).groupBy("movie_id", F.to_date("rate_date").alias("day"))
             .agg(F.max_by("daily_charge", F.struct("rate_date", "rental_rate_id")).alias("charge"))
             .select("movie_id", "day", F.lit(0).alias("rentals"), F.lit(None).cast("decimal(10,2)").alias("revenue"),
                     F.lit(None).cast("date").alias("lost"), F.struct("charge").alias("rate")))
    copy = Window.partitionBy("movie_id").orderBy("day", "rentals")
    following = copy.rowsBetween(1, Window.unboundedFollowing)
    everything = copy.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = (rates.unionByName(rentals)
             .withColumn("now", F.last("rate", ignorenulls=True).over(copy.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next", F.first(F.when(F.col("rentals") == 0, F.col("day")), ignorenulls=True).over(following))
             .withColumn("until", F.least(end, F.date_add(F.min("lost").over(everything), 1)))
             .filter("now IS NOT NULL"))
    days = F.greatest(F.date_diff(F.least("next", "until"), F.greatest("day", start)), F.lit(0))
    counted = (F.col("day") >= start) & (F.col("day") < F.col("until")) & (F.col("rentals") == 1)
    by_copy = known.groupBy("movie_id", F.col("now.charge").alias("daily_charge")).agg(
        F.sum(F.when(F.col("rentals") == 0, days).otherwise(0)).cast("long").alias("copy_days"),
        F.count_if(counted).alias("rentals"), F.sum(F.when(counted, F.col("revenue"))).alias("revenue"))
    return (by_copy.filter("copy_days > 0").join(title_of_copy(store.movies), "movie_id")
            .groupBy(F.col("title").alias("name"), "year", "daily_charge")
            .agg(F.sum("copy_days").alias("copy_days"), F.sum("rentals").alias("rentals"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue")))
