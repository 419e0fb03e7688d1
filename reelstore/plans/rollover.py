"""Carrying the store forward over a month of feeds into one complete next store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.operators.billing import price_payments
from reelstore.operators.replay import replay_till_feed
from reelstore.plans.customers import register_forms
from reelstore.plans.feeds import audit_rows, change_verdicts, merged_feed, merged_tables
from reelstore.plans.workflows import till_outcome, with_status
from reelstore.schema import AMOUNT, STORE_TABLES
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store, in_small_tasks, matching
from reelstore.sources.versions import publish_version

AUDIT_COLUMNS = ["table_name", "action_type", "action_date", "date_of_operation", "employee_id", "customer_id", "movie_id"]


def after_signups(store: Store) -> tuple[Store, DataFrame]:
    """The store with the accepted sign-ups as renters, and the refused forms."""
    top = store.renters.agg(F.max("customer_id")).first()[0] or 0
    verdicts, emails = register_forms(store.signups, store.renters, top)
    verdicts = cut_lineage(verdicts)
    renters = store.renters.unionByName(verdicts.filter("accepted").select("customer_id", "name", "phone_number"))
    refused = verdicts.filter("NOT accepted").select("seq", "submitted_at", "name", "phone_number", "emails", "reason")
    return store.changed(renters=renters, renter_emails=store.renter_emails.unionByName(
        cut_lineage(emails.select("customer_id", "email")))), refused


def after_scans(store: Store) -> tuple[Store, DataFrame]:
    """The store with the till's rentals, payments and copy statuses, and the refused scans.

    Payments get a column ``amount``, which is NULL for those stored before.
    """
    verdicts = cut_lineage(replay_till_feed(store))
    rentals, payments, last = till_outcome(store, verdicts)
    stored = store.payments.withColumn("amount", F.lit(None).cast(AMOUNT))
    return store.changed(rentals=store.rentals.unionByName(cut_lineage(rentals)),
                         payments=stored.unionByName(cut_lineage(payments)), movies=with_status(store.movies, cut_lineage(last))), \
        verdicts.filter("NOT accepted").select("seq", "movie_id", "rental_id", "kind", "reason")


def after_changes(store: Store) -> tuple[Store, DataFrame, DataFrame]:
    """The store with the edits of rentals and payments, their audit rows, and the refused changes.

    An edited payment keeps its amount, as nothing ever prices it again; an added one is priced.
    """
    merged = merged_feed(store)
    rentals, untouched, changed = merged_tables(store, merged)
    before = matching(store.payments, changed, "rental_id").groupBy("rental_id").agg(
        F.max("amount").alias("kept"), F.lit(True).alias("held"))
    priced = price_payments(changed, matching(store.rentals, changed, "rental_id").dropDuplicates(["rental_id"]),
                            store.rental_rates, store.coupons)
    changed = (priced.join(before, "rental_id", "left")
               .withColumn("amount", F.when(F.col("held"), F.col("kept")).otherwise(F.col("amount"))).select(untouched.columns))
    audit = audit_rows(store, merged).select(AUDIT_COLUMNS)
    return store.changed(rentals=rentals, payments=untouched.unionByName(changed)), audit, change_verdicts(merged).filter("NOT applied")


def compared(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of a table before and after, and how many went and came."""
    columns = old.columns
    rows = (old.select(*columns, F.lit(True).alias("in_old"), F.lit(False).alias("in_new"))
            .unionByName(new.select(*columns, F.lit(False).alias("in_old"), F.lit(True).alias("in_new")))
            .groupBy(columns).agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")))
    return rows.agg(F.count_if("in_old").alias("rows_before"), F.count_if(F.expr("in_old AND NOT in_new")).alias("removed"),
                    F.count_if(F.expr("in_new AND NOT in_old")).alias("added"), F.count_if("in_new").alias("rows_after")) \
        .select(F.lit(name).alias("table_name"), "*")


def unchanged(name: str, table: DataFrame) -> DataFrame:
    none = F.lit(0).cast("long")
    return table.distinct().agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows").alias("rows_before"), none.alias("removed"), none.alias("added"),
        F.col("rows").alias("rows_after"))


@in_small_tasks
def roll_store_forward(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply sign-ups, till scans and row changes in turn and publish the store they leave.

    The next store is a version under ``out`` (:mod:`reelstore.sources.versions`) with
    every table, the audit table and what was refused (``refused_signups``,
    ``refused_scans``, ``refused_changes``).  Returns each table's distinct rows
    before and after, counted in the tables as written.
    """
    out = output_folder(spark, root, out)
    start = Store(spark, root)
    store, forms = after_signups(start)
    store, scans = after_scans(store)
    store, audit, changes = after_changes(store)
    tables = {name: store.table(name) for name in STORE_TABLES}
    path = publish_version(spark, out, tables | {
        "audit": audit, "refused_signups": forms, "refused_scans": scans, "refused_changes": changes})
    counts = [compared(name, start.table(name), spark.read.parquet(f"{path}/{name}")) if name in store.tables
              else unchanged(name, start.table(name)) for name in STORE_TABLES]
    written = spark.read.parquet(f"{path}/audit")
    none = F.lit(0).cast("long")
    counts.append(written.agg(F.count("*").alias("rows_after")).select(
        F.lit("audit").alias("table_name"), none.alias("rows_before"), none.alias("removed"), F.col("rows_after").alias("added"), "rows_after"))
    return reduce(DataFrame.unionByName, counts)
