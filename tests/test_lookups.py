"""How rentals and payments are looked up and dealt out, which bounds the memory of a task."""

from __future__ import annotations

from reelstore.sources import store as sources
from reelstore.sources.store import Store, matching


def test_a_feeds_rentals_are_found_without_sorting_all(spark):
    rentals = spark.createDataFrame([(1, 5), (2, 6), (2, 6), (None, 7), (3, 8)], "rental_id long, customer_id long")
    scans = spark.createDataFrame([(2,), (2,), (None,), (9,)], "rental_id long")
    found = matching(rentals, scans, "rental_id")
    assert sorted(map(tuple, found.collect())) == [(2, 6), (2, 6)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "Sort " not in plan


def test_longer_tables_are_dealt_to_more_tasks(spark, small, monkeypatch):
    rows = Store(spark, small).rentals.count()
    monkeypatch.setattr(sources, "ROWS_PER_TASK", rows // 50)
    store = Store(spark, small)
    assert store.fact_tasks > 50
    assert store.rentals_once.rdd.getNumPartitions() == store.payments_once.rdd.getNumPartitions() == store.fact_tasks
