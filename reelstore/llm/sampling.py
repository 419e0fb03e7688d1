"""Bounded training samples and the split that keeps held-out documents out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column | str) -> Column:
    """Whether a document is kept out of training: one in four, by the CRC-32 of its id as text."""
    id_column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def class_sample(rows: DataFrame, label: str, per_class: int, key: str) -> DataFrame:
    """About ``per_class`` rows of each ``label`` (all rows of rarer ones), chosen by a hash of ``key``.

    The choice is repeatable.  The classes, which a model has to tell apart and are
    few, are counted first; then each row is kept or not where it is read, so nothing
    but the counts is shuffled.  Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(value) for name, n in counts.items() for value in (name, per_class / n)))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_003)) / 1_000_003.0
    return rows.filter(chance < share[F.col(label)])
