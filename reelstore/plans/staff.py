"""Removing staff accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.session import cut_lineage, output_folder
from reelstore.sources.store import Store


def delete_unused_staff(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete staff accounts that never issued a rental, with their timesheets; shows what blocks the others.

    Payments do not declare a reference to staff: they block nothing and stay.
    Writes ``out/staff`` and ``out/timesheets``.
    """
    out = output_folder(spark, root, out)
    store = Store(spark, root)

    def rows_of(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("employee_id").agg(F.count(F.lit(1)).alias(name))

    result = store.staff.select("employee_id")
    for df, name in ((store.rentals_once, "rentals"), (store.timesheets.dropDuplicates(), "timesheets"),
                     (store.payments_once, "payments_left")):
        result = result.join(rows_of(df, name), "employee_id", "left").fillna(0, [name])
    deleted = F.col("rentals") == 0
    result = cut_lineage(result.select(
        "employee_id", deleted.alias("deleted"), "rentals",
        F.when(deleted, F.col("timesheets")).otherwise(0).alias("timesheets_removed"), "payments_left"))
    gone = result.filter("deleted").select("employee_id")
    for name in ("staff", "timesheets"):
        store.table(name).join(gone, "employee_id", "left_anti").write.mode("overwrite").parquet(f"{out}/{name}")
    return result
