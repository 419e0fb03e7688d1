"""Loading rows as people type them: numbers for phones and labels, columns left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.operators.integrity import union_all
from reelstore.operators.tables import apply_defaults
from reelstore.schema import LABELS, ROW_KEYS, STORE_SCHEMAS, TEXT_LIMITS
from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store

PHONE_DIGITS = next(limit for table, col, limit, _ in TEXT_LIMITS if (table, col) == ("renters", "phone_number"))
SHIFTS = next(labels for table, col, labels, _ in LABELS if (table, col) == ("timesheets", "shift"))


def numbers_only(rows: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is a whole number, written without leading zeros."""
    return rows.filter(F.col(col).rlike(r"^[0-9]+\z")).withColumn(col, F.regexp_replace(col, "^0+(?=[0-9])", ""))


def load_phones(renters: DataFrame) -> DataFrame:
    """Renters with ``reason``: a phone number may not be too long, nor belong to an accepted renter with a smaller id."""
    fits = F.length("phone_number") <= PHONE_DIGITS
    owners = renters.filter(fits).groupBy("phone_number").agg(F.min("customer_id").alias("owner"))
    return (renters.join(owners, "phone_number", "left")
            .withColumn("reason", F.when(~fits, "too_long").when(F.col("customer_id") > F.col("owner"), "taken")).drop("owner"))


def load_shifts(timesheets: DataFrame) -> DataFrame:
    """Timesheets with the shift's number replaced by its label, and ``reason`` where there is none."""
    label: Column = F.lit(None).cast("string")
    for number, name in enumerate(SHIFTS, 1):
        label = F.when(F.col("shift") == str(number), name).otherwise(label)
    return (timesheets.withColumn("label", label).withColumn("reason", F.when(F.col("label").isNull(), "no_label"))
            .withColumn("shift", F.coalesce("label", "shift")).drop("label"))


def load_raw_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw renters, movies and timesheets into an empty store; one verdict per row.

    Phones and shifts are given as whole numbers (other rows are left out) and
    movies without their status, which gets its default.  Accepted rows go to
    ``out/<table>``, refused ones to ``out/quarantine/<table>`` with their reason.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    movies = apply_defaults(store.movies.dropDuplicates().drop("status"), "movies")
    loaded = {
        "renters": (load_phones(numbers_only(store.renters.dropDuplicates(), "phone_number")), "phone_number"),
        "movies": (movies.withColumn("reason", F.lit(None).cast("string")), "status"),
        "timesheets": (load_shifts(numbers_only(store.timesheets.dropDuplicates(), "shift")), "shift"),
    }
    verdicts = []
    for table, (rows, column) in loaded.items():
        rows = cut_lineage(rows)
        accepted = F.col("reason").isNull()
        rows.filter(accepted).select(*STORE_SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(f"{out}/{table}")
        rows.filter(~accepted).write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        verdicts.append(rows.select(F.lit(table).alias("table_name"), F.col(ROW_KEYS[table][0]).alias("row_id"),
                                    accepted.alias("accepted"), "reason", F.when(accepted, F.col(column)).alias("value")))
    return union_all(verdicts)
