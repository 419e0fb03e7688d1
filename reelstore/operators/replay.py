"""Replaying till scans: checkouts and returns applied in arrival order.

The store's triggers decide each scan against the state left by earlier scans:
a checkout needs its copy not rented or lost and a new rental id; a return
needs a known, unpaid rental.  Verdicts therefore chain through two keys -- the
copy (status) and the rental (opened, paid) -- and no window or join can
express them.

Plan:

1. Spark dedupes the scans (rows equal in ``seq`` are copies), normalises the
   kind and attaches the stored facts each scan needs with left joins: the
   copy's status, whether the rental is in ``rentals`` and whether it has a
   ``payments`` row.
2. The scans are range-partitioned on ``(movie_id, seq)`` into chunks of about
   ``CHUNK_SCANS``, and every chunk is replayed in ``seq`` order by one task
   (``TillRules``: a few dictionary updates per scan).  A copy scanned very often
   spans several chunks instead of filling one.
3. A copy at a chunk's edge and a rental scanned on copies of several chunks
   pass facts between chunks: the copy's status where the chunk starts, and when
   the rental was first opened and paid elsewhere.  Chunks whose facts changed
   are replayed again until none changes.  Then every scan was decided from what
   earlier scans left: were one wrong, the earliest such scan would have had only
   right facts.  Most feeds have few such keys and settle after a round or two.

The stream of scans (``streaming.till``) runs the same replay on each micro-batch.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstore.functions.dates import day_diff
from reelstore.functions.money import bill
from reelstore.functions.text import kind_label
from reelstore.session import cut_lineage, ship_with_tasks
from reelstore.sources.store import matching

ship_with_tasks(__name__)

KINDS = ("checkout", "returned", "lost")
BLOCKING = ("rented", "lost")
AFTER = {"checkout": "rented", "returned": "in stock", "lost": "lost"}
CHUNK_SCANS = 100_000

SCAN_COLUMNS = ["seq", "movie_id", "rental_id", "kind", "scanned_at", "rental_rate_id", "status0", "in_rentals",
                "in_payments", "opened_rate", "opened_at"]
# ``feed_rate_id`` and ``feed_issued_at``: the rate and time with which an earlier scan, or this one, opened the rental.
VERDICT_SCHEMA = ("seq long, movie_id long, rental_id long, kind string, accepted boolean, reason string, "
                  "status_after string, feed_rate_id long, feed_issued_at timestamp_ntz")
VERDICT_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us"),
                 "int": pa.int32()}


class TillRules:
    """State of some copies and rentals, and the rule that decides one scan."""

    def __init__(self):
        self.status: dict[int, str | None] = {}
        self.opened: dict[int, tuple] = {}
        self.paid: set[int] = set()

    def decide(self, seq, movie_id, rental_id, kind, scanned_at, rate_id, status0, in_rentals, in_payments,
               opened_rate, opened_at) -> tuple:
        status = self.status.setdefault(movie_id, status0)
        reason = None
        if kind not in KINDS:
            reason = "bad_kind"
        elif scanned_at is None:
            reason = "no_time"
        elif kind == "checkout":
            if status in BLOCKING:
                reason = "unavailable"
            elif in_rentals or rental_id in self.opened:
                reason = "duplicate_rental"
        elif not (in_rentals or rental_id in self.opened):
            reason = "unknown_rental"
        elif in_payments or rental_id in self.paid:
            reason = "already_paid"
        if reason:
            return seq, movie_id, rental_id, kind, False, reason, status, None, None
        self.status[movie_id] = AFTER[kind]
        if kind == "checkout":
            self.opened[rental_id] = (rate_id, scanned_at)
        else:
            self.paid.add(rental_id)
        return (seq, movie_id, rental_id, kind, True, None, AFTER[kind],
                *self.opened.get(rental_id, (opened_rate, opened_at)))


def _replay_chunks(batches):
    """Scans sorted by chunk and ``seq``, streamed batch by batch; each chunk starts with fresh state."""
    fields = [column.split() for column in f"{VERDICT_SCHEMA}, chunk int".split(", ")]
    schema = pa.schema([(name, VERDICT_TYPES[kind]) for name, kind in fields])
    rules, current = None, None
    for batch in batches:
        verdicts = []
        for chunk, *scan in zip(*(batch[name].to_pylist() for name in ["chunk", *SCAN_COLUMNS]), strict=True):
            if chunk != current:
                rules, current = TillRules(), chunk
            verdicts.append((*rules.decide(*scan), chunk))
        columns = zip(*verdicts, strict=True) if verdicts else [()] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def stored_facts(scans: DataFrame, store) -> DataFrame:
    """``scans`` (once per ``seq``) with the kind normalised and what the store knows of their copies and rentals."""
    copies = store.movies.select("movie_id", F.lower("status").alias("status0"))
    in_rentals = (matching(store.rentals.select("rental_id"), scans, "rental_id").distinct()
                  .withColumn("in_rentals", F.lit(True)))
    in_payments = (matching(store.payments.select("rental_id"), scans, "rental_id").distinct()
                   .withColumn("in_payments", F.lit(True)))
    return (scans.withColumn("kind", kind_label("kind"))
            .join(copies, "movie_id", "left").join(in_rentals, "rental_id", "left").join(in_payments, "rental_id", "left")
            .withColumns({"in_rentals": F.coalesce("in_rentals", F.lit(False)),
                          "in_payments": F.coalesce("in_payments", F.lit(False)),
                          "opened_rate": F.lit(None).cast("long"), "opened_at": F.lit(None).cast("timestamp_ntz")}))


def with_events(scans: DataFrame, rentals: DataFrame) -> DataFrame:
    """``scans`` knowing when their rental was ``opened`` (``seq, rate, at``) and ``paid`` (``seq``) by accepted scans."""
    opened, paid = F.col("opened.seq") < F.col("seq"), F.col("paid") < F.col("seq")
    return scans.join(rentals, "rental_id", "left").withColumns({
        "in_rentals": F.col("in_rentals") | F.coalesce(opened, F.lit(False)),
        "in_payments": F.col("in_payments") | F.coalesce(paid, F.lit(False)),
        "opened_rate": F.coalesce("opened_rate", F.when(opened, F.col("opened.rate"))),
        "opened_at": F.coalesce("opened_at", F.when(opened, F.col("opened.at")))}).drop("opened", "paid")


def rental_events(verdicts: DataFrame) -> DataFrame:
    """Per rental of accepted scans, the first checkout and the first return."""
    checkout = F.col("kind") == "checkout"
    opening = F.struct("seq", F.col("feed_rate_id").alias("rate"), F.col("feed_issued_at").alias("at"))
    return verdicts.filter("accepted").groupBy("rental_id").agg(
        F.min(F.when(checkout, opening)).alias("opened"), F.min(F.when(~checkout, F.col("seq"))).alias("paid"))


def copy_status(verdicts: DataFrame, *keys: str) -> DataFrame:
    """Status that the last accepted scan of each copy left, as ``status``; NULL if none was accepted."""
    last = F.max(F.when(F.col("accepted"), F.struct("seq", "status_after")))
    return verdicts.groupBy("movie_id", *keys).agg(last.getField("status_after").alias("status"))


def replay_scans(scans: DataFrame, chunk_scans: int = CHUNK_SCANS) -> DataFrame:
    """One verdict per scan: accepted, reason, and the copy's status after it.

    ``scans`` holds each ``seq`` once, with the columns that ``stored_facts`` adds.
    """
    scans = cut_lineage(scans.select(*SCAN_COLUMNS))
    chunked = cut_lineage(scans.repartitionByRange(scans.count() // chunk_scans + 1, "movie_id", "seq")
                          .withColumn("chunk", F.spark_partition_id()))

    def replayed(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.select("chunk", *SCAN_COLUMNS).repartition("chunk").sortWithinPartitions("chunk", "seq")
                           .mapInArrow(_replay_chunks, VERDICT_SCHEMA + ", chunk int"))

    def across_chunks(key: str) -> DataFrame:
        found = chunked.groupBy(key).agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        return cut_lineage(found.filter("low < high").select(key))

    rentals, copies = across_chunks("rental_id"), across_chunks("movie_id")
    verdicts = replayed(chunked)
    if rentals.isEmpty() and copies.isEmpty():
        return verdicts.drop("chunk")
    places = chunked.join(rentals, "rental_id", "left_semi").select("rental_id", "chunk").distinct()
    before = Window.partitionBy("movie_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    known = None
    while True:
        events = cut_lineage(rental_events(verdicts.join(rentals, "rental_id", "left_semi")))
        # One row per copy and chunk, so the window is over few rows even for a copy scanned very often.
        starts = cut_lineage(copy_status(verdicts.join(copies, "movie_id", "left_semi"), "chunk")
                             .select("movie_id", "chunk", F.last("status", ignorenulls=True).over(before).alias("start"))
                             .filter("start IS NOT NULL"))
        known = known or (events.limit(0), starts.limit(0))
        moved = [new.exceptAll(old).unionByName(old.exceptAll(new)) for new, old in zip((events, starts), known, strict=True)]
        changed = cut_lineage(moved[0].join(places, "rental_id").select("chunk").union(moved[1].select("chunk")).distinct())
        if changed.isEmpty():
            return verdicts.drop("chunk")
        known = (events, starts)
        again = (with_events(chunked.join(changed, "chunk", "left_semi"), events).join(starts, ["movie_id", "chunk"], "left")
                 .withColumn("status0", F.coalesce("start", "status0")))
        verdicts = cut_lineage(verdicts.join(changed, "chunk", "left_anti").unionByName(replayed(again)))


def replay_till_feed(store, chunk_scans: int = CHUNK_SCANS) -> DataFrame:
    """Verdicts of the store's whole till feed."""
    return replay_scans(stored_facts(store.till_once, store), chunk_scans)


def bill_returns(verdicts: DataFrame, store, scans: DataFrame | None = None) -> DataFrame:
    """Accepted returns and losses of a replay, priced from the rental's rate and issue time.

    ``scans`` are those the verdicts are about (default: the store's till feed).
    """
    scans = (scans or store.till_once).select("seq", "scanned_at", "coupon_id")
    rentals = (matching(store.rentals, verdicts, "rental_id").dropDuplicates(["rental_id"])
               .select("rental_id", F.col("rental_rate_id").alias("stored_rate_id"),
                       F.col("date_issued").alias("stored_issued_at")))
    rates = store.rental_rates.select(F.col("rental_rate_id").alias("rate_id"), "daily_charge")
    coupons = store.coupons.select("coupon_id", "percent")
    returns = (verdicts.filter(F.col("accepted") & F.col("kind").isin("returned", "lost"))
               .join(scans, "seq")
               .join(rentals, "rental_id", "left")
               .withColumn("rate_id", F.coalesce("stored_rate_id", "feed_rate_id"))
               .withColumn("issued_at", F.coalesce("stored_issued_at", "feed_issued_at"))
               .join(rates, "rate_id", "left")
               .join(coupons, "coupon_id", "left"))
    return returns.select("seq", "rental_id", F.col("kind").alias("status"), "scanned_at", "coupon_id",
                          F.col("issued_at"), "rate_id",
                          bill("kind", day_diff("scanned_at", "issued_at"), "daily_charge", "percent")
                          .alias("amount"))
