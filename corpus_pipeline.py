"""From raw documents to token files: language, near-duplicates, benchmark text, source weights, token ids.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
kept, and returns the documents that go on with their columns unchanged; the last
returns each document's place in the token files.  ``run`` writes every stage's
result to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.decontamination import find_benchmark_text
from reelstore.llm.expressions import corpus_table, staged
from reelstore.llm.languages import fit_languages, label_languages
from reelstore.llm.near_duplicates import drop_similar_texts
from reelstore.llm.source_mixing import mix_sources
from reelstore.llm.token_files import read_token_files, write_token_files
from reelstore.session import scratch_path


# Data that a stage's Python functions hold at a time.
BATCH_BYTES = 1 << 21


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language; those without any letters go.

    If no document names its language, none can be told apart and every text with letters stays.
    """
    model = fit_languages(docs)
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(docs, model)
    return labelled.filter("language.lang != 'und'").select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_similar_texts(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no phrase of the benchmark."""
    found = find_benchmark_text(docs, corpus_table(spark, root, "benchmark"))
    return found.filter(F.size("spans") == 0).select("doc.*")


def repeat_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, and documents of small sources again as far as the mix asks."""
    return mix_sources(docs).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written."""
    path = scratch_path(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark text", keep_uncontaminated),
    ("source weights", repeat_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the ``documents`` under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"), BATCH_BYTES)
    return docs
