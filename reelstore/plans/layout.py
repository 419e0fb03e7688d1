"""Table layout jobs: empty typed tables, re-keying staff, and lookup-friendly rewrites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.operators.tables import update_cascade
from reelstore.schema import STORE_SCHEMAS
from reelstore.session import output_folder, scratch_path
from reelstore.sources.store import Store

# Folder partition columns the clustered layout adds; readers drop them.
LAYOUT_COLUMNS = {"rentals": "issue_month", "payments": "return_month"}


def create_store_tables(spark: SparkSession, out: str) -> DataFrame:
    """Write a fresh, empty set of the ten typed store tables to ``out``; returns their declared columns."""
    rows = []
    for table, schema in STORE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out}/{table}")
        rows += [(table, f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def rekey_employees(spark: SparkSession, root: str, shift: int = 1000, out: str | None = None) -> DataFrame:
    """Add ``shift`` to every employee id, carried into rentals and timesheets (declared references), not payments."""
    out = output_folder(spark, root, out)
    store = Store(spark, root)
    mapping = store.staff.select(F.col("employee_id").alias("old"), (F.col("employee_id") + shift).alias("new"))
    moved = update_cascade({"staff": store.staff, "timesheets": store.timesheets, "rentals": store.rentals},
                           "staff", mapping)
    tables = {name: df for name, (df, _) in moved.items()}
    tables["payments"] = store.payments.withColumn("_changed", F.lit(False))
    for name, df in tables.items():
        original = STORE_SCHEMAS[name].fieldNames()
        df.select(*original).write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_if("_changed").alias("rows_changed"))
              .select(F.lit(name).alias("table_name"), "rows", "rows_changed") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def write_clustered_tables(spark: SparkSession, root: str, out: str | None = None,
                           files_per_table: int | None = None) -> DataFrame:
    """Rewrite renters, movies, rentals and payments for lookups by phone, title, issue and return date.

    * renters and movies are range-partitioned on phone / title and sorted in
      each file, so Parquet min/max statistics let a point lookup skip files;
    * rentals and payments go to one folder per month of issue / return
      (``issue_month`` / ``return_month``), sorted by the date inside, so a
      month reads one folder and a date range prunes folders and row groups.
      Rows are range-partitioned on the date first, so a busy month is spread
      over several writer tasks instead of one.

    Rows are written exactly as read (no dedup).  Without ``out`` the tables go
    to a new folder under the session's shared checkpoint folder.
    """
    store = Store(spark, root)
    out = out or scratch_path(spark, "clustered-store")
    # Without a number, adaptive execution sizes the writing tasks by the data.
    n = [files_per_table] if files_per_table else []
    plans = {
        "renters": store.renters.repartitionByRange(*n, "phone_number").sortWithinPartitions("phone_number"),
        "movies": store.movies.repartitionByRange(*n, "name").sortWithinPartitions("name"),
        "rentals": (store.rentals.withColumn("issue_month", F.date_format("date_issued", "yyyy-MM"))
                    .repartitionByRange(*n, "date_issued").sortWithinPartitions("date_issued")),
        "payments": (store.payments.withColumn("return_month", F.date_format("date_returned", "yyyy-MM"))
                     .repartitionByRange(*n, "date_returned").sortWithinPartitions("date_returned")),
    }
    counts = []
    for name, df in plans.items():
        writer = df.write.mode("overwrite")
        if name in LAYOUT_COLUMNS:
            writer = writer.partitionBy(LAYOUT_COLUMNS[name])
        writer.parquet(f"{out}/{name}")
        written = read_clustered(spark, out, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def read_clustered(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_clustered_tables` with its original columns."""
    df = spark.read.parquet(f"{out}/{name}")
    if name in LAYOUT_COLUMNS:
        df = df.drop(LAYOUT_COLUMNS[name])
    return df.select(*STORE_SCHEMAS[name].fieldNames())


def rentals_issued_between(spark: SparkSession, out: str, start, end) -> DataFrame:
    """Rentals of a clustered store issued in ``[start, end)``: prunes month folders, then row groups."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    months = F.col("issue_month").between(F.date_format(lo, "yyyy-MM"), F.date_format(hi, "yyyy-MM"))
    df = spark.read.parquet(f"{out}/rentals")
    return (df.filter(months & (F.col("date_issued") >= lo) & (F.col("date_issued") < hi))
            .select(*STORE_SCHEMAS["rentals"].fieldNames()))
