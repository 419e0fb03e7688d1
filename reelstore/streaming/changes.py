"""The store database's change feed as it arrives: the audit trail.

Audit rows of payment changes name the customer and copy of the payment's rental
*as it stood then*, after every earlier rental change in the feed.  A rental's
change may move it to another id, and is refused if that id is taken.  So every
micro-batch runs the ordered merge of the batch job
(:func:`reelstore.operators.changes.merge_changes`) against the rentals it names as
earlier micro-batches left them (see :mod:`reelstore.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelstore.operators.changes import RENTAL_FIELDS, merge_changes, table_changes
from reelstore.plans.feeds import audit_rows
from reelstore.session import cut_lineage
from reelstore.sources.store import Store, matching
from reelstore.streaming.batches import earlier_batches, start_batches, write_batch

AUDIT_COLUMNS = ["seq", "table_name", "action_type", "action_date", "date_of_operation", "employee_id", "customer_id", "movie_id"]


def current_rentals(store: Store, changes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The rentals that ``changes`` name, as the rentals left by ``earlier`` micro-batches replace those of the store."""
    named = changes.select(F.explode(F.array("old_key", "new_key")).alias("rental_id"))
    rentals = matching(store.rentals, named, "rental_id").select("rental_id", *RENTAL_FIELDS)
    if earlier is None:
        return rentals
    left = (matching(earlier.withColumnRenamed("key", "rental_id"), named, "rental_id").groupBy("rental_id")
            .agg(F.max(F.struct("batch_id", "present", *RENTAL_FIELDS)).alias("left")).select("rental_id", "left.*"))
    return (rentals.join(left, "rental_id", "left_anti")
            .unionByName(left.filter("present").select("rental_id", *RENTAL_FIELDS)))


def start_audit(changes: DataFrame, store: Store, sink: str, checkpoint: str) -> DataStreamWriter:
    """Writer logging a change-feed stream: ``sink/audit`` gets the audit rows, ``sink/rentals`` the changed rentals."""
    def log(new: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        ours = table_changes(new)
        rentals = current_rentals(store, ours, earlier_batches(new.sparkSession, f"{sink}/rentals", batch_id))
        merged = cut_lineage(merge_changes(ours, rentals, store.payments))
        write_batch(merged.filter("out = 'rental'").select("key", "present", *RENTAL_FIELDS), f"{sink}/rentals", batch_id)
        write_batch(audit_rows(store, merged, new), f"{sink}/audit", batch_id)

    return start_batches(changes, f"{sink}/audit", checkpoint, log, store.fact_tasks)


def audit_table(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/audit").select(*AUDIT_COLUMNS)
