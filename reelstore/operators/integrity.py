"""Integrity rules of the store as data-quality jobs.

Parquet tables cannot enforce keys, CHECK constraints or references, so each
declared rule becomes a DataFrame that lists the rows breaking it, in the
common shape ``(table_name, rule, row_key)`` plus a rule-specific value.

Every rule is an aggregate or an anti/semi join on the rule's key:
duplicate keys and shared values are found with ``groupBy().count()`` (map-side
combined, so a value held by a third of all rows costs one partial count per
task, not one task), orphans with a ``left_anti`` join against the distinct
parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstore.functions.text import lower_label
from reelstore.schema import (FOREIGN_KEYS, LABELS, NULLABLE, ROW_KEYS, STORE_SCHEMAS, TEXT_LIMITS, UNIQUE_COLUMNS,
                              YEAR_MAX, YEAR_MIN)


def row_key(table: str) -> Column:
    """A row's identity in reports: its key columns in decimal, joined with '|'."""
    cols = [F.col(c).cast("string") for c in ROW_KEYS[table]]
    return cols[0] if len(cols) == 1 else F.concat_ws("|", *cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns(table: str) -> list[str]:
    return [f.name for f in STORE_SCHEMAS[table].fields if (table, f.name) not in NULLABLE]


def once(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """The distinct rows of a table (rentals: one per ``rental_id``, which are copies)."""
    df = tables[table]
    if table == "rentals":
        return df.dropDuplicates(["rental_id"])
    return df.dropDuplicates()


# --- per-row rules (no shuffle: evaluated inside the scan's codegen stage) --


def text_length_rules(table: str) -> list[tuple[str, Column]]:
    return [(rule, F.length(F.col(col)) > limit) for t, col, limit, rule in TEXT_LIMITS if t == table]


def label_rules(table: str) -> list[tuple[str, str, Column]]:
    return [(rule, col, ~lower_label(col).isin(*labels)) for t, col, labels, rule in LABELS if t == table]


def year_rule() -> Column:
    y = F.col("year")
    return ~((y == 0) | y.between(YEAR_MIN, YEAR_MAX))


def range_rules(table: str) -> list[tuple[str, Column]]:
    if table == "coupons":
        p = F.col("percent")
        return [("percent_range", ~((p > 0) & (p < 100)))]
    if table == "rental_rates":
        return [("charge_positive", ~(F.col("daily_charge") > 0))]
    return []


def column_rules(table: str) -> list[tuple[str, Column]]:
    """Every per-row rule of a table as ``(reason, broken)``; NULL ``broken`` means the rule passes."""
    rules = [(f"not_null_{c}", F.col(c).isNull()) for c in required_columns(table)]
    rules += text_length_rules(table)
    rules += [(rule, broken) for rule, _, broken in label_rules(table)]
    rules += range_rules(table)
    if table == "movies":
        rules.append(("year_range", year_rule()))
    return rules


def broken_rules(table: str) -> Column:
    """Array of the names of the per-row rules a row breaks (empty when it breaks none)."""
    rules = column_rules(table)
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


# --- the checks ------------------------------------------------------------


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in ROW_KEYS.items():
        df = tables[table]
        if table == "renter_emails":
            key = F.concat_ws("|", F.col("customer_id").cast("string"), F.lower("email"))
        else:
            key = row_key(table)
        frames.append(df.groupBy(key.alias("row_key")).agg(F.count(F.lit(1)).alias("rows"))
                      .filter(F.col("rows") > 1)
                      .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), "row_key",
                              "rows"))
    return union_all(frames)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, col, rule in UNIQUE_COLUMNS:
        key = ROW_KEYS[table][0]
        df = tables[table].filter(F.col(col).isNotNull())
        shared = (df.groupBy(col).agg(F.countDistinct(key).alias("holders"))
                  .filter(F.col("holders") > 1).select(col))
        frames.append(df.join(shared, col, "left_semi")
                      .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              F.col(key).cast("string").alias("row_key")).distinct())
    return union_all(frames)


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in ("coupons", "rental_rates"):
        for rule, broken in range_rules(table):
            frames.append(tables[table].filter(broken)
                          .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                  row_key(table).alias("row_key")))
    return union_all(frames)


def check_enums(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, col, labels, rule in LABELS:
        frames.append(once(tables, table).filter(~lower_label(col).isin(*labels))
                      .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              row_key(table).alias("row_key"), F.col(col).alias("value")))
    return union_all(frames)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, col, limit, rule in TEXT_LIMITS:
        frames.append(tables[table].filter(F.length(col) > limit)
                      .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                              row_key(table).alias("row_key")))
    frames.append(tables["movies"].filter(year_rule())
                  .select(F.lit("movies").alias("table_name"), F.lit("year_range").alias("rule"),
                          row_key("movies").alias("row_key")))
    return union_all(frames).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that name a missing parent.  Each distinct key is looked up once, however many rows hold it."""
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_col).alias(col))
        missing = tables[child].select(col).filter(F.col(col).isNotNull()).distinct().join(keys, col, "left_anti")
        broken = tables[child].join(missing, col, "left_semi")
        frames.append(once({child: broken}, child)
                      .select(F.lit(child).alias("table_name"), F.lit(f"fk_{col}").alias("rule"),
                              row_key(child).alias("row_key"), F.col(col).cast("bigint").alias("missing")))
    return union_all(frames)


def check_not_null(tables: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> DataFrame:
    frames = []

    def nulls(df: DataFrame, table: str, counted: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in counted])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"),
                                               F.col(name).cast("bigint").alias("null_rows"))
                                      for name, _ in counted]))
        return (agg.select(stacked.alias("c"))
                .select(F.lit(table).alias("table_name"), "c.column_name", "c.null_rows")
                .filter(F.col("null_rows") > 0))

    for table in ROW_KEYS:
        frames.append(nulls(tables[table], table, [(c, F.col(c).isNull()) for c in required_columns(table)]))
    frames.append(nulls(feeds["signups"], "signups", [("phone_number", F.col("phone_number").isNull())]))
    checkout = lower_label(F.trim("kind")) == "checkout"
    frames.append(nulls(feeds["till_events"], "till_events",
                        [("scanned_at", F.col("scanned_at").isNull()),
                         ("rental_rate_id", checkout & F.col("rental_rate_id").isNull()),
                         ("customer_id", checkout & F.col("customer_id").isNull())]))
    return union_all(frames)


def violation_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key, uniqueness, range, label, length and reference violation as ``(table_name, rule, row_key)``."""
    parts = [check_primary_keys(tables), check_unique(tables), check_ranges(tables), check_enums(tables),
             check_domains(tables), check_foreign_keys(tables)]
    return union_all([p.select("table_name", "rule", "row_key") for p in parts])
