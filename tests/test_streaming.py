"""Streaming jobs equal their batch counterparts for any micro-batch split and across a restart."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import write_store
from oracle import normalise
from reelstore.plans import customers, feeds, workflows
from reelstore.sources.store import Store, read_table
from reelstore.streaming import batches
from reelstore.streaming import changes as stream_changes
from reelstore.streaming import signups as stream_signups
from reelstore.streaming import till as stream_till


def land(spark, root, name, folder, pieces, start=0, stop=None):
    """Write pieces ``start..stop`` of a feed (split into ``pieces`` seq ranges) to ``folder``, one write each."""
    feed = read_table(spark, root, name)
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // pieces + 1
    for k in range(start, stop if stop is not None else pieces):
        feed.filter((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def caught_up(spark, root, name, base, pieces, start):
    """Land a feed in pieces and restart the stream after each; the pieces overlap, as resent rows do."""
    for k in range(pieces):
        land(spark, root, name, f"{base}/landing", pieces, k, k + 1)
        if k == 1:
            read_table(spark, root, name).orderBy("seq").limit(5).write.mode("append").parquet(f"{base}/landing")
        batches.run_until_caught_up(start(batches.feed_stream(spark, f"{base}/landing", name), f"{base}/sink", f"{base}/checkpoint"))
    return f"{base}/sink"


@pytest.mark.parametrize("pieces", [1, 4])
def test_inventory_billing_revenue_equal_batch_after_restarts(spark, odd, tmp_path, pieces):
    store = Store(spark, odd)
    sink = caught_up(spark, odd, "till_events", f"{tmp_path}/bills", pieces,
                     lambda scans, *paths: stream_till.start_billing(scans, store, *paths))
    final = (workflows.replay_copy_status(spark, odd).groupBy("movie_id")
             .agg(F.max(F.struct("seq", "status_after")).getField("status_after").alias("status"),
                  F.count_if("accepted").alias("accepted_events")))
    assert rows(stream_till.inventory_status(spark, f"{sink}/scans")) == rows(final)
    assert rows(stream_till.billed_returns(spark, sink)) == rows(workflows.bill_till_returns(spark, odd))
    assert rows(stream_till.daily_revenue(spark, sink)) == rows(workflows.daily_till_revenue(spark, odd))
    refused = stream_till.refused_scans(spark, f"{sink}/scans")
    assert refused.count() and refused.filter("reason IS NULL").isEmpty()


def test_rentals_scanned_on_several_copies_equal_batch(spark, tmp_path):
    """Made-up scans of rentals that are checked out and returned on other copies, across micro-batches."""
    rng, at = random.Random(2), dt.datetime(2023, 1, 5)
    events = [(seq, at, at, rng.choice(["checkout", "returned", "lost"]), rng.randrange(1, 7), rng.randrange(60), 1, 1, 1, None)
              for seq in range(1, 241)]
    root = write_store(spark, f"{tmp_path}/store", till_events=events, rentals=[(5, 1, 1, 1, at)],
                       movies=[(i, "Title", 2000, "in stock") for i in range(1, 7)])
    store = Store(spark, root)
    sink = caught_up(spark, root, "till_events", str(tmp_path), 3,
                     lambda scans, *paths: stream_till.start_inventory(scans, store, *paths))
    stream = spark.read.parquet(sink).select("seq", "movie_id", "accepted", "status_after")
    assert rows(stream) == rows(workflows.replay_copy_status(spark, root))


def test_hourly_checkouts_equal_batch(spark, odd, tmp_path):
    sink = caught_up(spark, odd, "till_events", str(tmp_path), 3, stream_till.start_hourly_checkouts)
    assert rows(stream_till.hourly_checkouts(spark, sink)) == rows(workflows.hourly_checkouts(spark, odd))


def test_audit_stream_equals_batch_after_restart(spark, odd, tmp_path):
    store = Store(spark, odd)
    sink = caught_up(spark, odd, "row_changes", str(tmp_path), 2,
                     lambda changes, *paths: stream_changes.start_audit(changes, store, *paths))
    assert rows(stream_changes.audit_table(spark, sink)) == rows(feeds.audit_changes(spark, odd))


def test_registration_stream_equals_batch_after_restart(spark, odd, tmp_path):
    base, store = str(tmp_path), Store(spark, odd)
    for start, stop in ((0, 1), (1, 3)):
        land(spark, odd, "signups", f"{base}/landing", 3, start, stop)
        forms = batches.feed_stream(spark, f"{base}/landing", "signups", files_per_batch=1)
        batches.run_until_caught_up(stream_signups.start_registration(forms, store, f"{base}/o", f"{base}/ck"))
    assert rows(stream_signups.registrations(spark, f"{base}/o")) == rows(customers.register_customers(spark, odd))
