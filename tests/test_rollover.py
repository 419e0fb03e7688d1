"""The next store: its tables, its counts, and what readers see when a job stops half-way."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from reelstore.plans import feeds
from reelstore.plans.customers import register_customers
from reelstore.plans.rollover import roll_store_forward
from reelstore.schema import STORE_TABLES
from reelstore.sources.versions import current_version, publish_version


@pytest.fixture(scope="module")
def rolled(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("next"))
    return {row.table_name: row for row in roll_store_forward(spark, odd, out).collect()}, current_version(spark, out)


def test_every_table_is_written_and_the_counts_add_up(spark, odd, rolled):
    counts, path = rolled
    assert set(counts) == {*STORE_TABLES, "audit"}
    for name in STORE_TABLES:
        row, old = counts[name], brute.load(odd, name)
        assert row.rows_before == len(old.drop_duplicates())
        assert row.rows_before - row.removed + row.added == row.rows_after
        assert row.rows_after == spark.read.parquet(f"{path}/{name}").select(list(old.columns)).distinct().count()
    assert counts["audit"].added == counts["audit"].rows_after == spark.read.parquet(f"{path}/audit").count()


def test_stages_follow_each_other(spark, odd, rolled, tmp_path):
    """The change feed must meet the rentals and payments that the till feed left."""
    counts, path = rolled
    verdicts, till = brute.replay(odd), brute.load(odd, "till_events").drop_duplicates()
    till["day"] = till.scanned_at
    kinds = till.seq.map(lambda seq: verdicts[seq][0] if verdicts[seq][1] else None)
    rentals = till[kinds == "checkout"].rename(columns={"day": "date_issued"})
    payments = till[kinds.isin(["returned", "lost"])]
    for name, added in (("rentals", rentals), ("payments", payments)):
        old = brute.load(odd, name)
        pd.concat([old, added.reindex(columns=old.columns)]).to_parquet(f"{tmp_path}/{name}.parquet")
    for name in ("row_changes", "rental_rates"):
        source = f"{odd}/{name}.parquet"
        shutil.copy(source, f"{tmp_path}/{name}.parquet")
    left: dict = {}
    changes, audit = brute.change_merge(str(tmp_path), left)
    assert {r.rental_id for r in spark.read.parquet(f"{path}/rentals").collect()} == set(left)
    assert counts["audit"].rows_after == len(audit)
    refused = {r.seq: r.reason for r in spark.read.parquet(f"{path}/refused_changes").collect()}
    assert refused == {seq: v[3] for seq, v in changes.items() if not v[2]}
    assert counts["renters"].added == register_customers(spark, odd).filter("accepted").count()


def test_payments_added_by_the_till_have_their_amount(spark, odd, rolled):
    from reelstore.plans.workflows import bill_till_returns

    bills = {r.rental_id: r.amount for r in bill_till_returns(spark, odd).collect()}
    stored = spark.read.parquet(f"{rolled[1]}/payments").filter("amount IS NOT NULL").collect()
    assert len(stored) > len(bills) / 2
    assert all(row.amount == bills[row.rental_id] for row in stored if row.rental_id in bills)


def test_a_stop_between_tables_leaves_the_old_version(spark, tmp_path):
    folder, rows = str(tmp_path), spark.range(3)
    assert current_version(spark, folder) is None
    first = publish_version(spark, folder, {"a": rows, "b": rows})
    broken = rows.select(F.raise_error(F.lit("stopped for the test")).alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        publish_version(spark, folder, {"a": rows.limit(1), "b": broken})
    assert current_version(spark, folder) == first
    assert spark.read.parquet(f"{first}/a").count() == 3
    second = publish_version(spark, folder, {"a": rows, "b": rows})
    assert current_version(spark, folder) == second != first


def test_audit_report_counts_a_feed_once(spark, odd, tmp_path):
    _, audit = brute.change_merge(odd)
    frame = pd.DataFrame(audit.values(), columns=["table_name", "action_type", "at", "day", "employee_id", "customer_id", "movie_id"])
    expected = {(None if pd.isna(k[0]) else int(k[0]), *k[1:]): (len(g), g.customer_id.nunique(), g.movie_id.nunique(), g["at"].min(), g["at"].max())
                for k, g in frame.groupby(["employee_id", "table_name", "action_type"], dropna=False)}
    for _ in range(2):  # loading the feed again changes nothing
        found = feeds.audit_by_employee(spark, odd, str(tmp_path)).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
