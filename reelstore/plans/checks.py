"""Integrity, compliance and ingestion jobs over the store tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.functions.text import lower_label
from reelstore.operators import integrity
from reelstore.operators.integrity import union_all
from reelstore.schema import CASHIER_WRITABLE_TABLES, CHANGE_ACTIONS, STORE_SCHEMAS, STORE_TABLES
from reelstore.session import output_folder
from reelstore.sources.store import Store


def store_tables(store: Store) -> dict[str, DataFrame]:
    return {t: store.table(t) for t in STORE_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row (exact repeats included)."""
    return integrity.check_primary_keys(store_tables(Store(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Renters sharing a phone number and employees sharing a password."""
    return integrity.check_unique(store_tables(Store(spark, root)))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Coupon percents outside 1..99 and daily charges that are not positive."""
    return integrity.check_ranges(store_tables(Store(spark, root)))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels outside their declared sets."""
    return integrity.check_enums(store_tables(Store(spark, root)))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Texts longer than their declared width and years outside the year type."""
    return integrity.check_domains(store_tables(Store(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose declared reference has no parent row."""
    return integrity.check_foreign_keys(store_tables(Store(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in required columns of the store tables and of feed rows bound for them."""
    store = Store(spark, root)
    return integrity.check_not_null(store_tables(store),
                                    {"signups": store.signups, "till_events": store.till_events})


def integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Violations per table and rule over every declared check; ``out`` receives the violation rows."""
    out = output_folder(spark, root, out)
    rows = integrity.violation_rows(store_tables(Store(spark, root)))
    rows.write.mode("overwrite").parquet(f"{out}/violations")
    rows = spark.read.parquet(f"{out}/violations")
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def model_violations(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of rules the design states but the tables do not enforce."""
    store = Store(spark, root)
    rates = store.rental_rates
    dated = rates.filter(F.col("rate_date").isNotNull()).withColumn("day", F.to_date("rate_date"))
    crowded = dated.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")

    def rows(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.col(key).cast("string").alias("row_key"))

    staff_ids = store.staff.select("employee_id").distinct()
    return union_all([
        rows(dated.join(crowded, ["movie_id", "day"], "left_semi"), "rental_rates", "two_rates_one_day",
             "rental_rate_id"),
        rows(store.renters.join(store.renter_emails.select("customer_id"), "customer_id", "left_anti"),
             "renters", "no_email", "customer_id"),
        rows(store.movies.join(rates.select("movie_id"), "movie_id", "left_anti"), "movies", "no_rate", "movie_id"),
        rows(store.renters.filter(~F.coalesce(F.col("phone_number").rlike(r"^[0-9]{12}\z"), F.lit(False))),
             "renters", "phone_not_12_digits", "customer_id"),
        rows(store.payments_once.join(staff_ids, "employee_id", "left_anti"), "payments", "unknown_employee",
             "rental_id"),
        rows(store.rentals_once.join(rates.select("rental_rate_id"), "rental_rate_id", "left_anti"), "rentals",
             "unknown_rate", "rental_id"),
    ])


def coupon_violations(spark: SparkSession, root: str) -> DataFrame:
    """Coupons used twice, used on another renter's rental, or unknown to the coupon table."""
    store = Store(spark, root)
    used = store.payments_once.filter(F.col("coupon_id").isNotNull())
    first = used.groupBy("coupon_id").agg(F.min(F.struct("date_returned", "rental_id")).alias("first_use"))
    holders = store.coupons.select("coupon_id", F.col("customer_id").alias("holder"))
    renters_of = store.rentals_once.select("rental_id", F.col("customer_id").alias("renter"))
    flagged = (used.join(first, "coupon_id").join(holders, "coupon_id", "left").join(renters_of, "rental_id", "left")
               .withColumn("rules", F.array_compact(F.array(
                   F.when(F.col("holder").isNull(), F.lit("unknown_coupon")),
                   F.when(F.struct("date_returned", "rental_id") > F.col("first_use"), F.lit("reused")),
                   F.when(F.col("holder") != F.col("renter"), F.lit("not_holder"))))))
    return flagged.select("coupon_id", "rental_id", "date_returned", F.explode("rules").alias("rule"))


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """Each change in the feed checked against the grants of the acting account's role."""
    store = Store(spark, root)
    roles = store.staff.select(F.col("employee_id").alias("changed_by"), "role")
    role = lower_label("role")
    allowed = (F.when(role == "manager", F.lit(True))
               .when(role == "employee",
                     lower_label("table_name").isin(*CASHIER_WRITABLE_TABLES)
                     & lower_label("action").isin(*CHANGE_ACTIONS))
               .otherwise(F.lit(False)))
    return (store.row_changes.select("seq", "changed_by", "table_name", "action")
            .join(roles, "changed_by", "left")
            .select("seq", "changed_by", "role", "table_name", "action",
                    F.coalesce(allowed, F.lit(False)).alias("allowed")))


def ingest_store_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the nine raw tables typed, keep rows meeting the column rules, quarantine the rest.

    With ``out``, each kept table is written to ``out/<table>`` with its declared
    types and its quarantined rows to ``out/quarantine/<table>`` with every rule
    they break; a rerun replaces both.  Tables are handled one at a time, each
    read once (held in memory and disk only while its three outputs are made).
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    counts = []
    for table in STORE_TABLES:
        checked = store.table(table).withColumn("_broken", integrity.broken_rules(table))
        summary = checked.agg(F.count(F.lit(1)).alias("rows_read"),
                              F.count_if(F.size("_broken") == 0).alias("rows_kept"))
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        declared = STORE_SCHEMAS[table]
        (checked.filter(F.size("_broken") == 0)
         .select([F.col(f.name).cast(f.dataType) for f in declared.fields])
         .write.mode("overwrite").parquet(f"{out}/{table}"))
        (checked.filter(F.size("_broken") > 0)
         .select(F.lit(table).alias("table_name"),
                 F.to_json(F.struct(*[c for c in checked.columns if c != "_broken"])).alias("row"),
                 F.col("_broken").alias("rules"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/{table}"))
        read, kept = summary.first()
        checked.unpersist()
        counts.append(spark.createDataFrame([(table, read, kept, read - kept)],
                                            "table_name string, rows_read bigint, rows_kept bigint, "
                                            "rows_quarantined bigint"))
    return union_all(counts)
