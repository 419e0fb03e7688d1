"""Till scans as they arrive: copy status, priced returns, revenue per day, checkouts per hour.

Whether a scan is accepted depends on its copy and on its rental, and a rental may
be scanned on several copies.  So every micro-batch runs the batch replay
(:func:`reelstore.operators.replay.replay_scans`), with the facts its scans need
looked up in the store and among the scans accepted before (see
:mod:`reelstore.streaming.batches`).  Only the keys of the micro-batch are looked up;
the tables are neither kept in memory nor shuffled.

Late scans count in their own hour and day, however late they come.  The scans
accepted so far are what the next one is judged by, so the folder grows with them
until the store is rolled forward and the stream starts anew beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelstore.functions.text import kind_label
from reelstore.operators.replay import bill_returns, copy_status, rental_events, replay_scans, stored_facts, with_events
from reelstore.schema import TOTAL
from reelstore.session import cut_lineage
from reelstore.sources.store import Store, matching
from reelstore.streaming.batches import earlier_batches, start_batches, write_batch


def judge_scans(scans: DataFrame, earlier: DataFrame | None, store: Store) -> DataFrame:
    """Verdicts of new scans after the ``earlier`` verdicts."""
    facts = stored_facts(scans, store)
    if earlier is not None:
        accepted = earlier.filter("accepted")
        facts = with_events(facts, rental_events(matching(accepted, scans, "rental_id")))
        left = copy_status(matching(accepted, scans, "movie_id"))
        facts = facts.join(left, "movie_id", "left").withColumn("status0", F.coalesce("status", "status0"))
    return replay_scans(facts)


def start_inventory(scans: DataFrame, store: Store, sink: str, checkpoint: str) -> DataStreamWriter:
    """Writer judging a stream of till scans; the verdicts go to ``sink``, refused scans with their reason."""
    def judge(new: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        write_batch(judge_scans(new, earlier, store), sink, batch_id)

    return start_batches(scans, sink, checkpoint, judge, store.fact_tasks)


def inventory_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current status and accepted events per copy."""
    return (spark.read.parquet(sink).groupBy("movie_id")
            .agg(F.max(F.struct("seq", "status_after")).getField("status_after").alias("status"),
                 F.count_if("accepted").alias("accepted_events")))


def refused_scans(spark: SparkSession, sink: str) -> DataFrame:
    """Scans the stream refused, with the reason."""
    return spark.read.parquet(sink).filter("NOT accepted").select("seq", "movie_id", "rental_id", "kind", "reason")


def start_billing(scans: DataFrame, store: Store, sink: str, checkpoint: str) -> DataStreamWriter:
    """Writer judging till scans and pricing the accepted returns.

    ``sink/scans`` gets the verdicts with the bill, in one write, and ``sink/daily`` the running totals per day.
    """
    def price(new: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        verdicts = judge_scans(new, earlier, store)
        bills = cut_lineage(bill_returns(verdicts, store, new).select("seq", "status", "scanned_at", "amount"))
        write_batch(verdicts.join(bills, "seq", "left"), f"{sink}/scans", batch_id)
        totals = daily_totals(bills)
        before = earlier_batches(new.sparkSession, f"{sink}/daily", batch_id)
        if before is not None:
            totals = totals.unionByName(before.filter(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        write_batch(totals.groupBy("day").agg(F.sum("returns").alias("returns"), F.sum("lost").alias("lost"),
                                              F.sum("revenue").cast(TOTAL).alias("revenue")), f"{sink}/daily", batch_id)

    return start_batches(scans, f"{sink}/scans", checkpoint, price, store.fact_tasks)


def daily_totals(bills: DataFrame) -> DataFrame:
    """Accepted returns, losses and revenue per calendar day of the return scans."""
    return bills.groupBy(F.to_date("scanned_at").alias("day")).agg(
        F.count("*").alias("returns"), F.count_if(F.col("status") == "lost").alias("lost"),
        F.sum("amount").cast(TOTAL).alias("revenue"))


def billed_returns(spark: SparkSession, sink: str) -> DataFrame:
    """Every accepted return so far with its amount."""
    return spark.read.parquet(f"{sink}/scans").filter("status IS NOT NULL").select("seq", "rental_id", "status", "amount")


def daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The totals that the last micro-batch left."""
    totals = spark.read.parquet(f"{sink}/daily")
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.filter(F.col("batch_id") == last).select("day", "returns", "lost", "revenue")


def start_hourly_checkouts(scans: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Writer counting checkouts per copy and hour of scan time; ``sink`` gets each micro-batch's counts."""
    def count(new: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        checkouts = new.filter((kind_label("kind") == "checkout") & F.col("scanned_at").isNotNull())
        hour = F.date_trunc("hour", "scanned_at").cast("timestamp_ntz").alias("window_start")
        write_batch(checkouts.groupBy(hour, "movie_id").agg(F.count("*").alias("checkouts"), F.max("seq").alias("seq")),
                    sink, batch_id)

    return start_batches(scans, sink, checkpoint, count)


def hourly_checkouts(spark: SparkSession, sink: str) -> DataFrame:
    """Checkouts and distinct copies per hour so far."""
    return spark.read.parquet(sink).groupBy("window_start").agg(
        F.sum("checkouts").alias("checkouts"), F.countDistinct("movie_id").alias("distinct_copies"))
