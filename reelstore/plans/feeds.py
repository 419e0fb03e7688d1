"""Jobs over the raw feeds: landing the till feed, late scans, the audit trail and the change merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.operators.billing import price_payments
from reelstore.operators.changes import PAYMENT_FIELDS, RENTAL_FIELDS, merge_changes, table_changes
from reelstore.schema import TOTAL
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store, append_new, in_small_tasks, matching


def table_label():
    """The declared table name of a normalised change: Rental or Payment."""
    return F.when(F.col("tbl") == "rental", F.lit("Rental")).otherwise(F.lit("Payment"))


def dedupe_till_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per arrival day: rows read, distinct scans and resent repeats.  ``out`` gets the feed once."""
    out = output_folder(spark, root, out)
    till = Store(spark, root).till_events
    till.dropDuplicates().write.mode("overwrite").parquet(f"{out}/till_events")
    read = till.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    distinct = (till.dropDuplicates().groupBy(F.to_date("received_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("distinct_events")))
    return (read.join(distinct, "day")
            .select("day", "rows", "distinct_events", (F.col("rows") - F.col("distinct_events")).alias("repeats")))


def late_till_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scans that reached the store more than an hour after they were made."""
    till = Store(spark, root).till_events.dropDuplicates()
    late = till.filter(F.col("received_at") > F.col("scanned_at") + F.expr("INTERVAL 1 HOUR"))
    return late.select("seq", "kind", "movie_id",
                       F.timestamp_diff("SECOND", F.col("scanned_at"), F.col("received_at")).alias("delay_seconds"))


def merged_feed(store: Store) -> DataFrame:
    """The ordered merge of the change feed, materialised once."""
    return cut_lineage(merge_changes(table_changes(store.row_changes), store.rentals, store.payments))


def audit_rows(store: Store, merged: DataFrame | None = None, row_changes: DataFrame | None = None) -> DataFrame:
    """Audit rows for every update and delete of a rental or payment, as the store's triggers log them.

    ``merged`` is the ordered merge of ``row_changes`` (default: the store's feed).
    """
    merged = merged or merged_feed(store)
    changes = table_changes(row_changes or store.row_changes).filter(F.col("action").isin("update", "delete"))
    as_of = merged.filter(F.col("out") == "verdict").select(
        "seq", F.col("rental_rate_id").alias("asof_rate"), F.col("customer_id").alias("asof_customer"))
    rates = store.rental_rates.select(F.col("rental_rate_id").alias("rate_key"), F.col("movie_id"))
    is_r = F.col("tbl") == "rental"
    upd = F.col("action") == "update"
    rimg = F.when(upd, F.col("new_rental")).otherwise(F.col("old_rental"))
    pimg = F.when(upd, F.col("new_payment")).otherwise(F.col("old_payment"))
    rows = (changes.join(as_of, "seq", "left")
            .withColumn("rate_key", F.when(is_r, rimg.getField("rental_rate_id")).otherwise(F.col("asof_rate")))
            .join(rates, "rate_key", "left"))
    return rows.select(
        "seq", table_label().alias("table_name"), F.col("action").alias("action_type"),
        F.col("changed_at").alias("action_date"),
        F.when(is_r, rimg.getField("date_issued")).otherwise(pimg.getField("date_returned")).alias("date_of_operation"),
        F.when(is_r, rimg.getField("employee_id")).otherwise(pimg.getField("employee_id")).alias("employee_id"),
        F.when(is_r, rimg.getField("customer_id")).otherwise(F.col("asof_customer")).alias("customer_id"),
        "movie_id")


@in_small_tasks
def audit_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit rows of the change feed.  With ``out``, rows not yet in ``out/audit`` (by ``seq``) are appended."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    rows = audit_rows(store)
    append_new(rows, f"{out}/audit", ["seq"])
    return rows


@in_small_tasks
def audit_by_employee(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Changed and deleted rentals and payments per employee, read back from the stored audit table.

    The feed's audit rows are first appended to ``out/audit``, so the report covers
    every feed loaded there, each change once.  The employee is the one on the changed
    row, not the account that changed it.
    """
    out = output_folder(spark, root, out)
    append_new(audit_rows(Store(spark, root)), f"{out}/audit", ["seq"])
    return spark.read.parquet(f"{out}/audit").groupBy("employee_id", "table_name", "action_type").agg(
        F.count("*").alias("changes"), F.countDistinct("customer_id").alias("customers"), F.countDistinct("movie_id").alias("movies"),
        F.min("action_date").alias("first_change"), F.max("action_date").alias("last_change"))


def merged_tables(store: Store, merged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The merge's outcome: all rentals, the payments no change touched, and those it left in place of the others."""
    finals = merged.withColumnRenamed("key", "rental_id")
    touched_rentals, touched_payments = finals.filter("out = 'rental'"), finals.filter("out = 'payment'")
    rentals = (store.rentals_once.join(touched_rentals.select("rental_id"), "rental_id", "left_anti")
               .unionByName(touched_rentals.filter("present").select("rental_id", *RENTAL_FIELDS)))
    untouched = store.payments_once.join(touched_payments.select("rental_id"), "rental_id", "left_anti")
    return rentals, untouched, touched_payments.filter("present").select("rental_id", *PAYMENT_FIELDS)


@in_small_tasks
def apply_row_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into rentals and payments in order; one verdict per change.

    ``out`` gets the merged ``rentals`` and ``payments`` tables.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    merged = merged_feed(store)
    rentals, untouched, changed = merged_tables(store, merged)
    rentals.write.mode("overwrite").parquet(f"{out}/rentals")
    untouched.unionByName(changed).write.mode("overwrite").parquet(f"{out}/payments")
    return change_verdicts(merged)


@in_small_tasks
def bill_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rentals whose bill edits of rentals and payments changed, and by how much.

    Amounts are set once and never follow later edits.  Only the rentals that the
    change feed touched are priced again, before and after it.
    """
    whole = Store(spark, root)
    merged = merged_feed(whole)
    touched = merged.filter("out IN ('rental', 'payment')").select(F.col("key").alias("rental_id")).distinct()
    store = whole.changed(rentals=matching(whole.rentals, touched, "rental_id"), payments=matching(whole.payments, touched, "rental_id"))
    rentals, untouched, changed = merged_tables(store, merged)

    def bills(payments: DataFrame, of: DataFrame, name: str) -> DataFrame:
        priced = price_payments(payments, of, store.rental_rates, store.coupons)
        return priced.groupBy("rental_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias(name))

    both = bills(store.payments_once, store.rentals_once, "billed").join(
        bills(untouched.unionByName(changed), rentals, "due"), "rental_id", "full").na.fill(0, ["billed", "due"])
    return both.select("rental_id", "billed", "due", (F.col("due") - F.col("billed")).cast(TOTAL).alias("correction")).filter("correction <> 0")


def change_verdicts(merged: DataFrame) -> DataFrame:
    return merged.filter("out = 'verdict'").select("seq", table_label().alias("table_name"), "action", "applied", "reason")
