"""Mixing sources to target weights by temperature.

A source's share of all words is raised to an exponent between 0 and 1 and the
results are normalised: 1 keeps the shares, lower exponents favour small sources.
The exponent is found by bisection, as the lowest that repeats no source more
than ``max_repeats`` times, or the one whose weights have a wanted entropy.

The mix is as large as it must be for the least favoured source to appear once
in full, so no document is left out.  Each source is dealt into ``BLOCKS`` blocks
by hash; every pass over a source takes its blocks in a new random order, and the
last pass ends when the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.llm.expressions import SPACE, corpus_table, staged

MAX_REPEATS = 2.0
BLOCKS = 4096
# Each pass over the sources evaluates every exponent the next HALVINGS halvings could ask for.
HALVINGS = 5
PASSES = 4


def word_count(text: Column) -> Column:
    """Words of a text: places where white space, or the start, meets another character."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{SPACE}]++")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent for ``sources`` (one row per source with its ``words``).

    The weights' entropy falls and the largest number of repeats falls as the
    exponent rises, so either target is bracketed by halving.  Only the figures
    of the tried exponents come back to the driver, however many sources there are.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / 2**HALVINGS for i in range(2**HALVINGS + 1)]
        figures = []
        for i, exponent in enumerate(tried):
            power = F.pow(F.col("share"), F.lit(exponent))
            # Entropy of weights p^a / Z is ln Z - a * sum(p^a ln p) / Z.
            figures += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("share")).alias(f"l{i}")]
        row = sources.agg(F.min("share").alias("least"), F.max("share").alias("most"), *figures).first()
        if row["least"] is None:
            return 1.0

        def too_flat(i: int) -> bool:
            exponent, z, logs = tried[i], row[f"z{i}"], row[f"l{i}"]
            if entropy is not None:
                return math.log(z) - exponent * logs / z > entropy
            return (row["most"] / row["least"]) ** (1 - exponent) > max_repeats

        below, above = 0, len(tried) - 1
        if not too_flat(below):
            return tried[below]
        while above - below > 1:
            middle = (below + above) // 2
            below, above = (middle, above) if too_flat(middle) else (below, middle)
        low, high = tried[below], tried[above]
    return high


def mix_sources(docs: DataFrame, source_column: str = "source", text_column: str = "text",
                max_repeats: float = MAX_REPEATS, entropy: float | None = None, seed: int = 7) -> DataFrame:
    """``doc`` (all columns of ``docs``), ``words, weight, pass, block_order`` for each time a row is used.

    ``weight`` is the source's share of the mix in words.  Reading by ``pass`` and
    ``block_order`` gives a random order.  Every row is used at least once and at
    most ``ceil(max_repeats)`` times (with an ``entropy`` target, as often as that
    needs).  A NULL source is a source; rows without words follow their block.
    Copies of a row share its block.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns if c != text_column], F.col(text_column))
    dealt = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("words"), F.pmod(row_hash, F.lit(BLOCKS)).alias("block"))
    blocks = staged(dealt.groupBy("source", "block").agg(F.sum("words").alias("words")), "source-blocks")
    sources = blocks.groupBy("source").agg(F.sum("words").alias("words")).filter("words > 0")
    all_words = sources.agg(F.sum("words")).first()[0] or 1
    sources = staged(sources.withColumn("share", F.col("words") / all_words), "source-shares")
    exponent = find_exponent(sources, max_repeats, entropy)
    largest = sources.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    most, z = (largest[0] or 1.0), (largest[1] or 1.0)
    # Times each source is used, so that the largest is used once; its words follow from the weight.
    plan = sources.select(F.col("source").alias("of_source"), (F.pow("share", F.lit(exponent)) / z).alias("weight"),
                          F.pow(F.col("share") / most, F.lit(exponent - 1)).alias("times"),
                          F.col("words").alias("source_words"))
    same = F.col("source").eqNullSafe(F.col("of_source"))
    passes = (blocks.join(plan, same, "left").select("source", "block", "words", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                                                     F.coalesce("times", F.lit(1.0)).alias("times"), "source_words")
              .withColumn("pass", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil(F.col("times") - 1e-9), F.lit(1))))))
    # At most BLOCKS rows per source and pass are put in order.
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    budget = (F.col("times") - F.col("pass") + 1) * F.col("source_words")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    used = (passes.withColumn("block_order", F.row_number().over(order)).withColumn("before", before)
            .filter((F.col("pass") == 1) | (F.col("before") + F.col("words") / 2 <= budget))
            .groupBy("source", "block").agg(F.first("weight").alias("weight"), F.collect_list(
                F.struct("pass", "block_order")).alias("uses")))
    used = used.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "weight", "uses")
    return (dealt.join(used, same & (F.col("block") == F.col("of_block")))
            .select("doc", "words", "weight", F.explode("uses").alias("use"))
            .select("doc", "words", "weight", "use.pass", "use.block_order"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed over its sources: one row for each time a document is used."""
    mixed = mix_sources(corpus_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "doc.source", "words", "weight", "pass", "block_order")
