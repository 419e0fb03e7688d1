"""Jobs that write tables: appended rows, rewritten tables, quarantines and layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstore.plans import checks, customers, layout, workflows
from reelstore.sources.store import Store


def test_checkout_writes_accepted_rentals_and_statuses(spark, odd, tmp_path):
    out = str(tmp_path)
    verdicts = workflows.checkout_rentals(spark, odd, out=out)
    accepted = verdicts.filter("accepted")
    assert spark.read.parquet(f"{out}/rentals").count() == accepted.count()
    rented = {r.movie_id for r in accepted.filter(F.col("movie_id").isNotNull()).collect()}
    movies = {r.movie_id: r.status for r in spark.read.parquet(f"{out}/movies").collect()}
    assert all(movies[m] == "rented" for m in rented if m in movies)
    assert spark.read.parquet(f"{out}/quarantine/checkout_rentals").count() == verdicts.filter("NOT accepted").count()


def test_process_returns_appends_priced_payments(spark, odd, tmp_path):
    out = str(tmp_path)
    verdicts = workflows.process_returns(spark, odd, out=out)
    written = spark.read.parquet(f"{out}/payments")
    assert written.count() == verdicts.filter("accepted").count()
    assert written.filter(F.col("amount").isNull()).count() == verdicts.filter("accepted AND amount IS NULL").count()


def test_ingest_splits_every_row_and_rerun_replaces(spark, odd, tmp_path):
    out = str(tmp_path)
    first = {r.table_name: r for r in checks.ingest_store_tables(spark, odd, out=out).collect()}
    again = {r.table_name: r for r in checks.ingest_store_tables(spark, odd, out=out).collect()}
    assert first == again
    for name, r in first.items():
        assert r.rows_kept + r.rows_quarantined == r.rows_read
        assert spark.read.parquet(f"{out}/{name}").count() == r.rows_kept
    quarantined = spark.read.parquet(f"{out}/quarantine/*")
    assert quarantined.count() == sum(r.rows_quarantined for r in first.values())
    assert quarantined.filter(F.size("rules") == 0).count() == 0


def test_purge_leaves_no_orphans(spark, odd, tmp_path):
    out = str(tmp_path)
    result = customers.delete_customers_cascade(spark, odd, out=out)
    gone = result.filter("deleted").select("customer_id")
    for table in ("renter_emails", "coupons", "renters"):
        assert spark.read.parquet(f"{out}/{table}").join(gone, "customer_id", "left_semi").count() == 0


def test_rekey_laws(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {r.table_name: r for r in layout.rekey_employees(spark, odd, out=out).collect()}
    assert counts["payments"].rows_changed == 0
    assert counts["staff"].rows_changed == counts["staff"].rows
    store = Store(spark, odd)
    assert spark.read.parquet(f"{out}/payments").exceptAll(store.payments).count() == 0
    assert spark.read.parquet(f"{out}/rentals").count() == store.rentals.count()


def test_clustered_layout_keeps_rows_and_prunes_months(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {r.table_name: r.rows_written for r in layout.write_clustered_tables(spark, odd, out=out).collect()}
    store = Store(spark, odd)
    for name in ("renters", "movies", "rentals", "payments"):
        written = layout.read_clustered(spark, out, name)
        assert counts[name] == store.table(name).count()
        assert written.exceptAll(store.table(name)).count() == 0 and store.table(name).exceptAll(written).count() == 0
    month = layout.rentals_issued_between(spark, out, "2022-03-01", "2022-04-01")
    text = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issue_month" in text
    expected = store.rentals.filter((F.col("date_issued") >= F.lit("2022-03-01").cast("timestamp_ntz"))
                                    & (F.col("date_issued") < F.lit("2022-04-01").cast("timestamp_ntz")))
    assert month.exceptAll(expected).count() == 0 and expected.exceptAll(month).count() == 0


def test_all_or_nothing_writes_only_when_committed(spark, odd, tmp_path):
    out = str(tmp_path)
    row = workflows.insert_rentals_all_or_nothing(spark, odd, "2023-01-02", out=out).first()
    import os
    assert os.path.exists(f"{out}/rentals") == row.committed


def test_audit_rerun_adds_nothing(spark, odd, tmp_path):
    from reelstore.plans import feeds
    out = str(tmp_path)
    n = feeds.audit_changes(spark, odd, out=out).count()
    feeds.audit_changes(spark, odd, out=out).count()
    assert spark.read.parquet(f"{out}/audit").count() == n


def test_rerun_appends_nothing_twice(spark, odd, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        verdicts = workflows.checkout_rentals(spark, odd, out=out)
        returns = workflows.process_returns(spark, odd, out=out)
        registered = customers.register_customers(spark, odd, out=out)
    assert spark.read.parquet(f"{out}/rentals").count() == verdicts.filter("accepted").count()
    assert spark.read.parquet(f"{out}/payments").count() == returns.filter("accepted").count()
    assert spark.read.parquet(f"{out}/renters").count() == registered.filter("accepted").count()
