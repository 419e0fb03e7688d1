"""Column expressions and readers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.session import scratch_path
from reelstore.sources.store import table_path

# Java regular expression of the white space that separates words.
SPACE = r"\x20\x09-\x0D"
BLOCK = 512


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def staged(df: DataFrame, label: str, batch_bytes: int = 1 << 26) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so later steps do not recompute it.

    Python functions in its plan get at most about ``batch_bytes`` of data at a time.
    """
    spark, limit = df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    path, before = scratch_path(spark, label), spark.conf.get(limit)
    spark.conf.set(limit, str(batch_bytes))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(limit, before)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def total(values: Column) -> Column:
    """Sum of an array of numbers, 0 when empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_sum(values: Column) -> Column:
    """Sums of the first 1, 2, ... elements of an array.

    Appending to an array copies it, so the sums are built in blocks of ``BLOCK``
    elements and the blocks are then shifted by the sums before them.
    """
    def sums(part: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(part, start, lambda a, x: F.array_append(
            a, x + F.when(F.size(a) > 0, F.element_at(a, -1)).otherwise(F.lit(0).cast("long"))))

    def shifted(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return bind(before, lambda s: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b, lambda x: x + F.when(i > 0, F.get(s, i - 1)).otherwise(F.lit(0).cast("long"))))))

    def blocks(v: Column) -> Column:
        count = F.floor((F.size(v) + BLOCK - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda b: sums(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))

    return bind(values, lambda v: F.when(F.size(v) > 0, bind(blocks(v), shifted))
                .otherwise(F.array().cast("array<bigint>")))


def merged_spans(spans: Column, first: str, end: str) -> Column:
    """Array of spans ``first`` to ``end`` (exclusive), sorted, with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last[first].alias(first), F.greatest(last[end], span[end]).alias(end))
        return F.when((F.size(done) > 0) & (span[first] <= last[end]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.array_append(done, span))

    return F.aggregate(F.sort_array(spans), F.filter(spans, lambda s: F.lit(False)), add)
