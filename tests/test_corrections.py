"""Jobs that delete, merge and correct: what they write, and the laws their results keep."""

from __future__ import annotations

import shutil
from collections import Counter

import pandas as pd

import brute
from reelstore.plans import copies, customers, feeds, reports


def next_store(spark, root, out, written, others):
    """Tables a job wrote, with the others of the store it read, as one store folder."""
    folder = f"{out}-store"
    for name in written:
        spark.read.parquet(f"{out}/{name}").write.parquet(f"{folder}/{name}")
    for name in others:
        shutil.copy(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def rows_of(spark, *paths):
    return Counter(tuple(r) for path in paths for r in spark.read.parquet(path).drop("amount").collect())


def test_store_and_archive_hold_every_row(spark, odd, tmp_path):
    out = str(tmp_path)
    result = copies.retire_lost_copies(spark, odd, out).collect()
    assert {r.deleted for r in result} == {True, False}
    for name in ("movies", "rental_rates", "rentals", "payments"):
        kept, archived = rows_of(spark, f"{out}/{name}"), rows_of(spark, f"{out}/archive/{name}")
        assert set(kept) | set(archived) == set(rows_of(spark, f"{odd}/{name}.parquet"))
        assert not set(kept) & set(archived)
    gone = {r.movie_id for r in result if r.deleted}
    assert not gone & {r.movie_id for r in spark.read.parquet(f"{out}/rental_rates").collect()}
    assert spark.read.parquet(f"{out}/audit").count() == sum(r.rentals for r in result)


def test_corrections_equal_the_bills_before_and_after(spark, odd, tmp_path):
    out = str(tmp_path / "merged")
    feeds.apply_row_changes(spark, odd, out)
    folder = next_store(spark, odd, out, ["rentals", "payments"], ["rental_rates", "coupons"])

    def bills(root):
        frame = reports.price_payments(spark, root).toPandas()
        return frame.groupby("rental_id").amount.agg(lambda a: sum(v for v in a if not pd.isna(v))).to_dict()

    before, after = bills(odd), bills(folder)
    expected = {k: (before.get(k, 0), after.get(k, 0)) for k in {*before, *after} if before.get(k, 0) != after.get(k, 0)}
    found = {r.rental_id: r for r in feeds.bill_corrections(spark, odd).collect()}
    assert expected and {k: (r.billed, r.due) for k, r in found.items()} == expected
    assert sum(r.correction for r in found.values()) == sum(after.values()) - sum(before.values())


def test_merged_renters_keep_everything_and_stay_single(spark, odd, tmp_path):
    out = str(tmp_path / "merged")
    result = {r.customer_id: r for r in customers.merge_duplicate_renters(spark, odd, out).collect()}
    groups = brute.identity_groups(odd)
    survivor = {c: g for c, (g, _) in groups.items()}
    assert {c: r.merged for c, r in result.items()} == {g: n - 1 for g, n in groups.values() if n > 1}
    for name in ("rentals", "coupons"):
        rows = brute.load(odd, name).drop_duplicates()
        rows["customer_id"] = rows.customer_id.map(lambda c: survivor.get(c, c))
        counts = rows.drop_duplicates().customer_id.value_counts()
        assert {c: getattr(r, name) for c, r in result.items()} == {c: counts.get(c, 0) for c in result}
    emails = brute.load(odd, "renter_emails").dropna()
    held = {(survivor.get(c, c), e.strip().lower()) for c, e in zip(emails.customer_id, emails.email, strict=True)}
    assert {c: r.emails for c, r in result.items()} == {c: sum(1 for s, _ in held if s == c) for c in result}
    assert customers.merge_duplicate_renters(spark, out).isEmpty()
