"""Order-dependent jobs against plain sequential walks of the same feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import brute
from reelstore.plans import customers, feeds, workflows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_till_replay_matches_sequential_walk(spark, request, which):
    root = request.getfixturevalue(which)
    expected = brute.replay(root)
    verdicts = {r.seq: (r.kind, r.accepted, r.reason) for r in workflows.apply_till_feed(spark, root).collect()}
    status = {r.seq: (r.movie_id, r.status_after) for r in workflows.replay_copy_status(spark, root).collect()}
    assert verdicts == {s: v[:3] for s, v in expected.items()}
    assert status == {s: (v[3], v[4]) for s, v in expected.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_checkouts_match_sequential_walk(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.seq: (r.rental_id, r.movie_id, r.accepted, r.reason)
           for r in workflows.checkout_rentals(spark, root).collect()}
    assert got == brute.checkouts(root)


def test_all_or_nothing_day(spark, odd):
    day = dt.date(2023, 1, 2)
    expected = brute.checkouts(odd, day)
    row = workflows.insert_rentals_all_or_nothing(spark, odd, day).first()
    refused = sorted(s for s, v in expected.items() if not v[2])
    assert row.requests == len(expected)
    assert row.committed == (not refused)
    assert row.first_refused_seq == (refused[0] if refused else None)
    assert row.reason == (expected[refused[0]][3] if refused else None)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_change_merge_and_audit(spark, request, which):
    root = request.getfixturevalue(which)
    verdicts, audit = brute.change_merge(root)
    got = {r.seq: (r.table_name, r.action, r.applied, r.reason) for r in feeds.apply_row_changes(spark, root).collect()}
    assert got == verdicts
    rows = {r.seq: tuple(r)[1:] for r in feeds.audit_changes(spark, root).collect()}
    assert rows == audit


@pytest.mark.parametrize("which", ["small", "odd"])
def test_identity_groups(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.customer_id: (r.group_id, r.group_size) for r in customers.renter_identity_groups(spark, root).collect()}
    assert got == brute.identity_groups(root)


def test_replay_law_returned_between_checkouts(spark, odd):
    """Between two accepted checkouts of one copy lies an accepted return of that copy."""
    copy_of = {r.seq: r.movie_id for r in workflows.replay_copy_status(spark, odd).collect()}
    last = {}
    for r in sorted(workflows.apply_till_feed(spark, odd).collect(), key=lambda v: v.seq):
        if not r.accepted:
            continue
        copy = copy_of[r.seq]
        if r.kind == "checkout":
            assert last.get(copy) in (None, "returned"), (copy, r.seq)
        last[copy] = r.kind


@pytest.mark.parametrize("chunk", [7, 500])
def test_replay_does_not_depend_on_the_chunks(spark, odd, chunk):
    """Small chunks cut copies and rentals apart; the verdicts must equal the sequential walk."""
    from reelstore.operators.replay import replay_till_feed
    from reelstore.sources.store import Store

    expected = brute.replay(odd)
    got = {r.seq: (r.kind, r.accepted, r.reason, r.movie_id, r.status_after)
           for r in replay_till_feed(Store(spark, odd), chunk).collect()}
    assert got == expected


def test_replay_of_rentals_scanned_on_many_copies(spark, tmp_path):
    """Made-up scans that move rentals between a few copies at random, against the same rules applied one by one."""
    import random

    from builders import write_store
    from reelstore.operators.replay import TillRules, replay_till_feed
    from reelstore.sources.store import Store

    rng, at = random.Random(4), dt.datetime(2023, 1, 5)
    kinds = ["checkout", "returned", "lost", "damaged"]
    events = [(seq, at + dt.timedelta(minutes=seq) if rng.random() < 0.95 else None, at, rng.choices(kinds, [5, 4, 0.3, 0.2])[0],
               rng.choice([1, 1, 1, *range(2, 9), 99]), rng.randrange(400), seq + 7, 1, 1, None) for seq in range(900)]
    movies = [(i, "Title", 2000, rng.choice(["in stock", "Rented", "lost"])) for i in range(1, 9)]
    root = write_store(spark, str(tmp_path), till_events=events, movies=movies, rentals=[(5, 1, 1, 1, at)], payments=[(5, None, 1, at, "returned")])
    rules, status = TillRules(), {i: s.lower() for i, _, _, s in movies}
    expected = {e[0]: rules.decide(e[0], e[4], e[5], e[3], e[1], e[6], status.get(e[4]), e[5] == 5, e[5] == 5, None, None) for e in events}
    assert {r.seq: tuple(r) for r in replay_till_feed(Store(spark, root), 60).collect()} == expected
    assert {v[5] for v in expected.values()} >= {None, "unavailable", "duplicate_rental", "unknown_rental", "already_paid"}


@pytest.mark.parametrize("chunk", [15, 100])
def test_change_merge_does_not_depend_on_the_chunks(spark, odd, chunk):
    from oracle import normalise
    from reelstore.operators.changes import merge_changes, table_changes
    from reelstore.sources.store import Store

    store = Store(spark, odd)
    plain = merge_changes(table_changes(store.row_changes), store.rentals, store.payments)
    chunked = merge_changes(table_changes(store.row_changes), store.rentals, store.payments, chunk)
    assert normalise([tuple(r) for r in chunked.collect()]) == normalise([tuple(r) for r in plain.collect()])
    verdicts, _ = brute.change_merge(odd)
    got = {r.seq: ("Rental" if r.tbl == "rental" else "Payment", r.action, r.applied, r.reason)
           for r in chunked.filter("out = 'verdict'").collect()}
    assert got == verdicts


def test_changes_onto_taken_and_missing_keys(spark, tmp_path):
    """Made-up changes that move rentals onto other ids or leave out their key, in batch and as a stream."""
    import random

    from builders import write_store
    from reelstore.sources.store import Store
    from reelstore.streaming import batches, changes

    rng, at = random.Random(8), dt.datetime(2023, 1, 5)
    rows = []
    for seq in range(1, 301):
        rental = [None if rng.random() < 0.1 else (rng.choice([None, *range(1, 12)]), rng.randrange(1, 6), rng.randrange(1, 9), 1, at)
                  for _ in range(2)]
        payment = [None if image is None else (image[0], None, 2, at, "returned") for image in rental]
        is_rental, action = rng.random() < 0.6, rng.choice(["insert", "update", "update", "delete"])
        images = [action != "insert" and rental[0] or None, action != "delete" and rental[1] or None]
        pays = [action != "insert" and payment[0] or None, action != "delete" and payment[1] or None]
        none = [None, None]
        rows.append((seq, at, 1, "Rental" if is_rental else "Payment", action, *(images if is_rental else none), *(none if is_rental else pays)))
    root = write_store(spark, f"{tmp_path}/store", row_changes=rows, rentals=[(i, i % 5 + 1, i, 1, at) for i in range(1, 8)],
                       payments=[(i, None, 1, at, "returned") for i in (2, 3)],
                       rental_rates=[(i, 100 + i, at, Decimal(1)) for i in range(1, 5)])
    verdicts, audit = brute.change_merge(root)
    assert {v[3] for v in verdicts.values()} == {None, "no_key", "no_such_row", "key_exists"}
    assert {r.seq: tuple(r)[1:] for r in feeds.apply_row_changes(spark, root).collect()} == verdicts
    assert {r.seq: tuple(r)[1:] for r in feeds.audit_changes(spark, root).collect()} == audit
    store, landing = Store(spark, root), f"{tmp_path}/landing"
    for low, high in ((0, 40), (40, 180), (180, 301)):
        store.row_changes.filter(f"seq > {low} AND seq <= {high}").write.mode("append").parquet(landing)
        feed = batches.feed_stream(spark, landing, "row_changes")
        batches.run_until_caught_up(changes.start_audit(feed, store, f"{tmp_path}/sink", f"{tmp_path}/checkpoint"))
    assert {r.seq: tuple(r)[1:] for r in changes.audit_table(spark, f"{tmp_path}/sink").collect()} == audit


def test_late_feed_impact_counts_late_scans(spark, odd):
    """Final revenue equals the day's till revenue; late counts follow the sequential walk."""
    import pandas as pd

    impact = {r.day: r for r in workflows.late_feed_impact(spark, odd).collect()}
    daily = {r.day: r for r in workflows.daily_till_revenue(spark, odd).collect()}
    assert set(impact) == set(daily)
    for day, r in impact.items():
        assert r.returns == daily[day].returns and r.revenue_final == daily[day].revenue
    till = brute.load(odd, "till_events").drop_duplicates().set_index("seq")
    accepted = [s for s, v in brute.replay(odd).items() if v[1] and v[0] in ("returned", "lost")]
    late = {}
    for s in accepted:
        day = pd.Timestamp(till.loc[s, "scanned_at"]).date()
        is_late = pd.Timestamp(till.loc[s, "received_at"]) >= pd.Timestamp(day) + pd.Timedelta(days=1)
        late[day] = late.get(day, 0) + int(is_late)
    assert {d: r.late_returns for d, r in impact.items()} == late
