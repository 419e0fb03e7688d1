"""A text quality classifier from learned subword vectors.

Every word, pair of neighbouring words and run of three or four bytes of a text
is hashed to one of ``BUCKETS`` learned vectors.  A document is the average of its
vectors, with each of the four kinds weighing the same; a softmax layer turns it
into class probabilities.  Vectors and layer are trained together by stochastic
gradient descent in numpy, on a bounded sample.  Scoring needs only each bucket's
contribution to the difference of the two outputs, one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table
from reelstore.llm.hashing import BLOCK_BYTES, WHITE_SPACE, words_of
from reelstore.llm.sampling import class_sample, held_out
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

BITS = 16  # per kind of feature
KINDS = 4
BUCKETS = KINDS << BITS
# Most labelled documents of each class that are used for training.
TRAINING_ROWS_PER_CLASS = 2000
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.2
VECTOR_STEP = 20.0
OFFSET_STEP = 0.1


def features(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Per kind, the buckets of all features of a text, in blocks of bounded size."""
    data = (text or "").encode("utf-8", "replace")
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES]
        hashes = words_of(part, WHITE_SPACE, lower=False)[0]
        yield 0, (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        if len(hashes) > 1:
            # The difference of neighbours sends every word that repeats itself to one bucket.
            pairs = (hashes[1:] - hashes[:-1]) >> np.uint64(64 - BITS)
            yield 1, pairs.astype(np.int64) + (1 << BITS)
        chars = np.frombuffer(part, np.uint8).astype(np.uint32)
        if len(chars) > 2:
            grams = chars[:-2] | chars[1:-1] << np.uint32(8) | chars[2:] << np.uint32(16)
            yield 2, (grams * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64) + (2 << BITS)
            if len(chars) > 3:
                grams = grams[:-1] | chars[3:] << np.uint32(24)
                yield 3, (grams * np.uint32(2246822519) >> np.uint32(32 - BITS)).astype(np.int64) + (3 << BITS)


def weighted_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their weights in its average; the weights of each kind sum to ``1 / KINDS``."""
    found: list[list[np.ndarray]] = [[] for _ in range(KINDS)]
    for kind, buckets in features(text):
        found[kind].append(buckets)
    all_buckets, all_shares = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
    for parts in filter(None, found):
        buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
        all_buckets.append(buckets)
        all_shares.append((counts / (KINDS * counts.sum())).astype(np.float32))
    return np.concatenate(all_buckets), np.concatenate(all_shares)


class QualityModel(NamedTuple):
    """``bucket_scores`` and ``offset`` give the log odds of the good class."""

    bucket_scores: np.ndarray
    offset: float


def good_chance(bucket_scores: np.ndarray, offset: float, text: str | None) -> float:
    """Probability of the good class for one text."""
    sums, counts = np.zeros(KINDS), np.zeros(KINDS)
    for kind, buckets in features(text):
        sums[kind] += float(bucket_scores[buckets].sum())
        counts[kind] += len(buckets)
    odds = offset + float((sums / np.maximum(counts, 1)).sum()) / KINDS
    return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, class_weights: np.ndarray,
          seed: int = 11) -> QualityModel:
    """Fit vectors and softmax layer on ``weighted_features`` of the sample.

    ``class_weights`` restores the classes' shares where the sample changed them.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, offset = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(documents)):
            buckets, shares = documents[i]
            used = vectors[buckets]
            average = shares @ used
            outputs = average @ layer + offset
            outputs = np.exp(outputs - outputs.max())
            error = outputs / outputs.sum()
            error[labels[i]] -= 1
            error *= class_weights[labels[i]]
            # Each bucket holds a tiny share of a document, so its step is scaled up.
            vectors[buckets] = used - rate * VECTOR_STEP * np.outer(shares, layer @ error)
            layer -= rate * np.outer(average, error)
            offset -= rate * OFFSET_STEP * error
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(offset[1] - offset[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> QualityModel:
    """Train on about ``rows_per_class`` labelled documents (label 0 or 1) per class, or all of a rarer one.

    ``labels`` names the documents by ``id_column``.  The sample is drawn from it, and only
    the texts drawn are read.  NULL and other labels are ignored.  Without labels of both
    classes every text scores the share of the good class (0.5 without any label).
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).distinct()
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        share = {(): 0.5, (0,): 0.01, (1,): 0.99}[tuple(totals)]
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [weighted_features(text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "buckets": [b.astype(np.uint32).tobytes() for b, _ in found],
                                "shares": [s.tobytes() for _, s in found]})

    # The sample's size is bounded by rows_per_class.
    sample = F.broadcast(class_sample(known, "label", rows_per_class, "id"))
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    found = texts.join(sample.withColumn("id", F.col("id").cast("string")), "id").mapInPandas(
        extract, "id string, label int, buckets binary, shares binary").collect()
    if not found:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rows = sorted(found)  # training depends on the order, which must not depend on the partitions
    labels = np.array([r.label for r in rows])
    documents = [(np.frombuffer(r.buckets, np.uint32).astype(np.int64), np.frombuffer(r.shares, np.float32))
                 for r in rows]
    taken = np.maximum(np.bincount(labels, minlength=2), 1)
    weights = np.array([totals[0], totals[1]]) / taken
    return train(documents, labels, (weights / weights.mean()).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``doc`` (all columns but the text) and ``score``, the probability of the good class, for every row.

    NULL and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([good_chance(*shared.value, text) for text in texts], dtype="float64")

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    return docs.select(rest.alias("doc"), score(F.col(text_column)).alias("score"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents not held out."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "quality")
    model = fit_quality(docs, labels.filter(~held_out("doc_id")))
    return score_quality(docs, model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
