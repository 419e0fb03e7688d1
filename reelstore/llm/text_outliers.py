"""Quality rules from text statistics: fixed base rules, then robust multivariate outliers.

Within each language and source the statistics of ordinary texts form one
cloud.  Its centre and covariance are estimated by minimum covariance
determinant: the estimate uses the ``COVERAGE`` share of texts nearest to it and
is refined by concentration steps, so junk cannot widen the cloud that is meant
to expose it.  Texts far outside by Mahalanobis distance are rejected.
All of it is Spark SQL: one pass over the texts, then grouped aggregates of a
few numbers per text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import SPACE, bind, corpus_table, staged, total

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Statistics of a text, transformed, each with the least standard deviation it is
# given: most texts have no symbols or repeated lines at all.
FEATURES = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.10),
    "symbols": ("ln(1 + n_symbols / greatest(n_words, 1))", 0.05),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.12),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.08),
    "capitals": ("ln(1 + n_capitals / greatest(n_words, 1))", 0.12),
}
COVERAGE = 0.75
# Covariance of the nearest 75 % of a five-dimensional normal cloud is too small by this factor.
CONSISTENCY = 1.43
STEPS = 3
# Squared distance beyond which a text is rejected; a five-dimensional normal cloud exceeds it once in 10^8.
CUTOFF = 45.0


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return total(gaps.cast("array<bigint>"))

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        twice = bind(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(
            (F.get(o, i + 1)["hash"] == x["hash"]), F.lit(False)) | ((i > 0) & (F.get(o, i - 1)["hash"] == x["hash"]))))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(bind(places, covered))

    return F.when(F.size(words) >= 3, bind(windows(words), repeated)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, as one struct column ``doc``, with the counts the rules use.

    A NULL or empty text has zeros.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{SPACE}]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, r"\P{Lu}++", "")).cast("long").alias("n_capitals"),
            bind(lines, lambda v: F.struct(F.size(v).cast("long").alias("lines"), (F.size(v) - F.size(
                F.array_distinct(v))).cast("long").alias("repeats"))).alias("line_counts"),
            repeated_words(words).alias("n_repeat_words"))

    words = F.filter(F.split(text, rf"[{SPACE}]++"), lambda w: w != "")
    return (docs.select(rest.alias("doc"), bind(words, counts).alias("counts"))
            .select("doc", "counts.n_words", "counts.word_chars", "counts.n_symbols",
                    F.col("counts.line_counts.repeats").alias("n_dup_lines"), "counts.n_repeat_words",
                    F.col("counts.line_counts.lines").alias("n_lines"), "counts.n_capitals"))


def whitened(estimates: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``white_i_j``: the inverse of the Cholesky factor of each row's covariance ``cov_*_*``.

    One column per step, so each is computed once from the columns before it.
    """
    def col(kind: str, i: int, j: int) -> Column:
        return F.col(f"{kind}_{i}_{j}")

    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"cov_{b}_{a}") - sum((col("chol", i, k) * col("chol", j, k) for k in range(j)), F.lit(0.0))
            entry = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / col("chol", j, j)
            estimates = estimates.withColumn(f"chol_{i}_{j}", entry)
    for i in range(len(names)):
        for j in range(i + 1):
            known = sum((col("chol", i, k) * col("white", k, j) for k in range(j, i)), F.lit(0.0))
            estimates = estimates.withColumn(f"white_{i}_{j}", (F.lit(float(i == j)) - known) / col("chol", i, i))
    return estimates.drop(*[c for c in estimates.columns if c.startswith(("cov_", "chol_"))])


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the columns ``names`` from ``mean_*``."""
    parts = [sum((F.col(f"white_{i}_{j}") * (F.col(b) - F.col(f"mean_{b}")) for j, b in enumerate(names[: i + 1])),
                 F.lit(0.0)) for i in range(len(names))]
    return reduce(lambda x, y: x + y, [F.pow(part, F.lit(2)) for part in parts])


def outlier_distance(rows: DataFrame, features: dict[str, float], groups: list[str]) -> DataFrame:
    """``rows`` with ``distance``: squared robust Mahalanobis distance from the centre of its group.

    ``features`` maps numeric columns to the least standard deviation assumed.
    NULL group values form groups of their own.  A group's few numbers are
    joined back by its keys, so hot groups cost no more than others.
    """
    names = list(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]

    def beside(estimates: DataFrame) -> DataFrame:
        renamed = estimates.select(*[F.col(g).alias(f"of_{g}") for g in groups],
                                   *[c for c in estimates.columns if c not in groups])
        same = reduce(lambda x, y: x & y, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups])
        return rows.join(renamed, same, "left").drop(*[f"of_{g}" for g in groups])

    def nearest(measured: DataFrame, label: str) -> DataFrame:
        """Centre and covariance of the nearest share of each group."""
        limits = measured.groupBy(*groups).agg(F.percentile_approx("distance", COVERAGE, 1000).alias("limit"))
        renamed = limits.select(*[F.col(g).alias(f"in_{g}") for g in groups], "limit")
        same = reduce(lambda x, y: x & y, [F.col(g).eqNullSafe(F.col(f"in_{g}")) for g in groups])
        near = measured.join(renamed, same).filter("distance <= limit")
        moments = [F.avg(a).alias(f"mean_{a}") for a in names]
        moments += [(F.covar_pop(a, b) * CONSISTENCY + (features[a] ** 2 if a == b else 0.0)).alias(f"cov_{a}_{b}")
                    for a, b in pairs]
        return staged(whitened(staged(near.groupBy(*groups).agg(*moments), label), names), label)

    medians = rows.groupBy(*groups).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in names])
    start = medians.select(*groups, *[f"mean_{a}" for a in names],
                           *[F.lit(features[a] ** 2 if a == b else 0.0).alias(f"cov_{a}_{b}") for a, b in pairs])
    columns = rows.columns
    measured = beside(staged(whitened(start, names), "medians")).select(*columns, distance(names).alias("distance"))
    for step in range(STEPS):
        measured = beside(nearest(measured, f"nearest-{step}")).select(*columns, distance(names).alias("distance"))
    return measured


def judge_texts(docs: DataFrame, text_column: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc`` (all columns but the text), the counts, ``base_failed``, ``distance`` and ``kept`` per row.

    ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` % of
    them in repeated three-word windows.  Other texts are rejected when their
    robust distance exceeds ``CUTOFF``.  Texts that fail the base rules take no
    part in the estimates.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = text_statistics(docs, text_column).withColumn("base_failed", base)
    counted = counted.select("*", *[F.expr(f"cast({how} as double)").alias(name) for name, (how, _) in FEATURES.items()],
                             *[F.col(f"doc.`{g}`").alias(f"group_{i}") for i, g in enumerate(groups)])
    counted = staged(counted, "text-statistics")
    keys = [f"group_{i}" for i in range(len(groups))]
    judged = outlier_distance(counted.filter(~F.col("base_failed")), {n: low for n, (_, low) in FEATURES.items()}, keys)
    failed = counted.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (judged.unionByName(failed).drop(*keys, *FEATURES)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics and whether the rules keep it."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return judge_texts(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept", "distance")
