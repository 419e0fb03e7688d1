"""Changing store tables without an in-place table format.

Parquet tables cannot be updated in place, so every change is a function from
the current DataFrame to the new one plus a change set ``(action, old, new)``
that the audit and streaming jobs consume.  Validation happens before any
write, so an invalid batch never leaves a half-applied table behind.

* :func:`coerce_types`  -- cast raw columns to the declared types, reporting failures
* :func:`apply_defaults` -- fill *omitted* columns with the declared defaults
* :func:`insert_rows`   -- append rows after every declared rule; all or nothing, or quarantine
* :func:`update_rows`   -- set columns where a predicate holds, keeping old and new images
* :func:`delete_rows`   -- remove rows where a predicate holds (a NULL predicate keeps the row)
* :func:`delete_restrict` -- parent keys that children still reference, which refuse a delete

New ids come from :func:`reelstore.operators.sequence.number_rows`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstore.operators import integrity
from reelstore.schema import FOREIGN_KEYS, ROW_KEYS, STORE_SCHEMAS, UNIQUE_COLUMNS
from reelstore.sources.store import join_lookup

# Declared column defaults: a label, or the clock for timestamps.
DEFAULT_LABELS = {("movies", "status"): "in stock"}
DEFAULT_NOW = {("rental_rates", "rate_date"), ("rentals", "date_issued"), ("payments", "date_returned"),
               ("audit", "action_date")}


class RejectedRows(ValueError):
    """Raised when an all-or-nothing insert meets an invalid row; nothing has been written."""


def coerce_types(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast ``rows`` to the declared types of ``table``.

    Returns the typed rows and the failures ``(column, value)`` where a non-NULL
    input did not convert (such a value becomes NULL in the typed rows).
    """
    schema = STORE_SCHEMAS[table]
    present = [f for f in schema.fields if f.name in rows.columns]
    typed = rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                          else F.col(f.name).cast("string").alias(f.name) for f in present])
    failures = [rows.filter(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
                .select(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value"))
                for f in present if f.dataType != T.StringType()]
    empty = rows.sparkSession.createDataFrame([], "column string, value string")
    return typed, reduce(lambda a, b: a.unionByName(b), failures, empty)


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the declared default for every column of ``table`` that ``rows`` omit.

    An explicit NULL in a supplied column is kept, as the store does; ``now``
    is the clock for timestamp defaults (the current time when not given).
    """
    clock = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz") if now else F.localtimestamp()
    out = rows
    for field in STORE_SCHEMAS[table].fields:
        if field.name in rows.columns:
            continue
        if (table, field.name) in DEFAULT_LABELS:
            value = F.lit(DEFAULT_LABELS[(table, field.name)])
        elif (table, field.name) in DEFAULT_NOW:
            value = clock
        else:
            value = F.lit(None)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*STORE_SCHEMAS[table].fieldNames())


def insert_rows(existing: DataFrame, rows: DataFrame, table: str, parents: dict[str, DataFrame] | None = None,
                on_error: str = "raise") -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``existing`` after the declared column, key and reference rules.

    A row is refused when it breaks a column rule, repeats a key or a unique
    value (a phone, a password) of the table or of another new row, or names a missing parent (``parents`` maps parent
    table names to their DataFrames; references to tables not given are not
    checked).  ``on_error="raise"`` refuses the whole batch on the first bad
    row, like a multi-row insert; ``"quarantine"`` keeps the good rows and
    returns the others with their reasons.  Returns ``(new_table, rejected)``.
    """
    checked = rows.withColumn("_reasons", integrity.broken_rules(table))
    unique = [("key", ROW_KEYS[table])] + [(col, [col]) for owner, col, _ in UNIQUE_COLUMNS if owner == table]
    for name, cols in unique:
        taken = existing.select(*cols).distinct().withColumn("_taken", F.lit(True))
        repeated = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                    .select(*cols, F.lit(True).alias("_repeated")))
        checked = (checked.join(taken, cols, "left").join(repeated, cols, "left")
                   .withColumn("_reasons", F.array_compact(F.concat(F.col("_reasons"), F.array(
                       F.when(F.col("_taken"), F.lit(f"{name}_exists")),
                       F.when(F.col("_repeated"), F.lit(f"{name}_repeated"))))))
                   .drop("_taken", "_repeated"))
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child != table or not parents or parent not in parents:
            continue
        known = parents[parent].select(F.col(parent_col).alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
        checked = (join_lookup(checked, known, col)
                   .withColumn("_reasons", F.array_compact(F.concat(F.col("_reasons"), F.array(
                       F.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(), F.lit(f"fk_{col}"))))))
                   .drop(f"_has_{col}"))
    columns = STORE_SCHEMAS[table].fieldNames()
    rejected = checked.filter(F.size("_reasons") > 0).select(*columns, F.col("_reasons").alias("reasons"))
    if on_error == "raise":
        bad = rejected.first()
        if bad is not None:
            raise RejectedRows(f"{table}: row {bad.asDict()} refused ({', '.join(bad['reasons'])})")
    good = checked.filter(F.size("_reasons") == 0).select(*columns)
    return existing.select(*columns).unionByName(good), rejected


def update_rows(df: DataFrame, where: Column, values: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Set ``values`` on the rows where ``where`` holds; returns the table and ``(action, old, new)`` changes."""
    hit = F.coalesce(where, F.lit(False))
    marked = df.withColumn("_hit", hit)
    new_cols = [F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                for c in df.columns]
    table = marked.select(*new_cols)
    changes = marked.filter("_hit").select(
        F.lit("update").alias("action"), F.struct(*df.columns).alias("old"),
        F.struct(*[values[c].alias(c) if c in values else F.col(c) for c in df.columns]).alias("new"))
    return table, changes


def delete_rows(df: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """Remove the rows where ``where`` is true; a NULL predicate keeps the row."""
    hit = F.coalesce(where, F.lit(False))
    changes = df.filter(hit).select(F.lit("delete").alias("action"), F.struct(*df.columns).alias("old"),
                                    F.lit(None).alias("new"))
    return df.filter(~hit), changes


def delete_restrict(parent: str, keys: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Parent keys in ``keys`` that a child still references under a refusing reference.

    Coupons, timesheets and payments cascade with their parent; every other
    declared reference refuses the parent's delete.  Returns
    ``(table_name, rule, row_key)`` rows naming the blocked parent keys.
    """
    cascading = {("coupons", "customer_id"), ("timesheets", "employee_id"), ("payments", "rental_id")}
    refs = [children[child].select(F.col(col).alias("_key"), F.lit(f"restrict_{child}").alias("rule"))
            for child, col, par, _ in FOREIGN_KEYS
            if par == parent and child in children and (child, col) not in cascading]
    parent_col = ROW_KEYS[parent][0]
    empty = keys.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    if not refs:
        return empty
    referenced = reduce(lambda a, b: a.unionByName(b), refs)
    wanted = keys.select(F.col(parent_col).alias("_key")).distinct()
    return (referenced.join(wanted, "_key", "left_semi").distinct()
            .select(F.lit(parent).alias("table_name"), "rule", F.col("_key").cast("string").alias("row_key")))


def update_cascade(tables: dict[str, DataFrame], parent: str, mapping: DataFrame) -> dict[str, tuple[DataFrame, Column]]:
    """Carry changed keys of ``parent`` into every child that declares a reference to it.

    ``mapping`` holds ``old`` and ``new`` key values.  Returns, for the parent
    and each declared child present in ``tables``, the rewritten table and a
    column telling whether a row changed.  Undeclared references (such as
    ``payments.employee_id``) are left alone, as the declared keys require.
    """
    parent_col = ROW_KEYS[parent][0]
    moves = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new")).distinct()
    targets = [(parent, parent_col)] + [(child, col) for child, col, par, _ in FOREIGN_KEYS
                                         if par == parent and child in tables]
    out = {}
    for table, col in targets:
        df = tables[table]
        moved = (df.join(moves, df[col] == moves["_old"], "left")
                 .withColumn("_changed", F.col("_new").isNotNull())
                 .withColumn(col, F.coalesce(F.col("_new"), F.col(col)))
                 .drop("_old", "_new"))
        out[table] = (moved, F.col("_changed"))
    return out
