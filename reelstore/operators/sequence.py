"""Consecutive ids in a given order, without a single-partition window.

New renters, rates and rentals are numbered after the highest existing id, in
input order.  A global ``row_number()`` would pull every row into one task and
``monotonically_increasing_id`` leaves gaps.  Instead the rows are
range-partitioned on the order, materialised to the shared checkpoint folder
(so the count and the numbering read the same rows, and a lost executor does
not reshuffle them), counted per partition -- one small number per partition
reaches the driver -- and numbered within each partition plus the partition's
offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstore.session import cut_lineage


def number_rows(df: DataFrame, order: list[str], start: int | F.Column, name: str = "row_no") -> DataFrame:
    """Add ``name`` = ``start + 1, start + 2, ...`` following ``order`` (which must be a total order)."""
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    within = Window.partitionBy("_part").orderBy(*order)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (ranged.join(F.broadcast(offset_df), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_part", "_offset"))
