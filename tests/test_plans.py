"""Physical plans stay distributed: no cartesian products, no row-at-a-time Python, filters pushed down."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from reelstore.plans import catalog, checks, feeds, reports, rollover, titles, workflows
from reelstore.sources import store as store_tables
from reelstore.sources.store import Store, join_lookup
from reelstore.streaming import till
from reelstore.streaming.batches import feed_stream, run_until_caught_up


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.top_customers, reports.customer_summary, reports.outstanding_rentals,
                                 reports.title_popularity, checks.integrity_report, reports.copy_utilization])
def test_no_cartesian_or_python(spark, small, job):
    text = plan(getattr(job, "__wrapped__", job)(spark, small))  # before its result is materialised
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_revenue_range_reaches_the_scan(spark, small):
    text = plan(reports.revenue_between(spark, small))
    assert "PushedFilters: [IsNotNull(date_returned), GreaterThanOrEqual(date_returned" in text


def test_catalog_day_reaches_the_scan(spark, small):
    text = plan(catalog.daily_catalog(spark, small, "2023-01-01"))
    assert "GreaterThanOrEqual(rate_date" in text and "LessThan(rate_date" in text


def test_projection_is_pruned(spark, small):
    text = plan(reports.stock_levels(spark, small))
    assert "ReadSchema: struct<name:string,year:int,status:string>" in text


@contextmanager
def settings(spark, **values):
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_bills_shuffle_each_fact_once_by_rental(spark, small):
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        text = plan(reports.price_payments(spark, small))
    assert text.count("Exchange hashpartitioning(rental_id") == 2
    assert text.count("Exchange hashpartitioning") == 6


def test_rentals_of_the_walk_in_account_are_dealt_out(spark, medium):
    """A lookup of values grouped by customer meets the rentals in a join whose largest partition is split."""
    rentals = Store(spark, medium).rentals.repartition(20)
    first = rentals.groupBy("customer_id").agg(F.min("date_issued").alias("first"))
    sizes = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.shuffle.partitions": "40"}
    with settings(spark, **sizes):
        plain = rentals.join(first, "customer_id", "left")
        joined = join_lookup(rentals, first, "customer_id").select(plain.columns)
        assert sorted(joined.collect()) == sorted(plain.collect())
        assert "SortMergeJoin(skew=true)" in plan(joined) and "skew=true" not in plan(plain)


@pytest.mark.parametrize("job", [feeds.audit_by_employee, feeds.apply_row_changes, workflows.process_returns, reports.customer_summary,
                                 titles.charge_response, reports.rental_duration_stats])
def test_tasks_of_a_job_follow_the_tables(spark, small, monkeypatch, job):
    monkeypatch.setattr(store_tables, "ROWS_PER_TASK", Store(spark, small).rentals.count() // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, **{"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert job(spark, small).rdd.getNumPartitions() >= 20 > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_tasks_of_the_next_store_follow_the_tables(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(store_tables, "ROWS_PER_TASK", Store(spark, small).rentals.count() // 20)
    publish = rollover.publish_version
    monkeypatch.setattr(rollover, "publish_version", lambda session, *args: seen.append(
        int(session.conf.get("spark.sql.shuffle.partitions"))) or publish(session, *args))
    rollover.roll_store_forward(spark, small)
    assert seen[0] >= 20


@pytest.mark.parametrize("start", [till.start_inventory, till.start_billing])
def test_tasks_of_a_stream_follow_the_tables(spark, small, monkeypatch, tmp_path, start):
    seen, judge = [], till.judge_scans
    monkeypatch.setattr(store_tables, "ROWS_PER_TASK", Store(spark, small).rentals.count() // 20)
    monkeypatch.setattr(till, "judge_scans", lambda scans, *args: seen.append(
        int(scans.sparkSession.conf.get("spark.sql.shuffle.partitions"))) or judge(scans, *args))
    Store(spark, small).till_events.write.parquet(f"{tmp_path}/landing")
    scans = feed_stream(spark, f"{tmp_path}/landing", "till_events")
    run_until_caught_up(start(scans, Store(spark, small), f"{tmp_path}/sink", f"{tmp_path}/checkpoint"))
    assert seen and min(seen) >= 20
