"""Language identification that labels the spans of mixed-language texts.

A word's script (a range of code points) narrows the languages it may belong to.
Each remaining language scores the word by its runs of three characters.
The best sequence of languages (Viterbi) pays a penalty for every switch, so a
few foreign words do not split a text but a quoted paragraph does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table
from reelstore.llm.sampling import class_sample, held_out
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

# First code point of each script range; the last range is open.
SCRIPTS = {"latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590,
           "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100,
           "ethiopic": 0x1200, "latin additional": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040,
           "han": 0x3400, "hangul": 0xAC00, "other": 0xD7B0}
FIRST_CHARACTERS = np.array(list(SCRIPTS.values()), np.uint32)
BITS = 16
BUCKETS = 1 << BITS
# Most documents of each language that are used for training.
TRAINING_ROWS_PER_LANGUAGE = 1000
# A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 12.0
BLOCK_CHARS = 1 << 20
WORST = -8.0


_tables: dict[str, np.ndarray] = {}


def letter_table() -> np.ndarray:
    """Whether each code point is a letter, up to the last one assigned."""
    if "letters" not in _tables:
        _tables["letters"] = np.array([chr(c).isalpha() for c in range(0x33480)])
    return _tables["letters"]


def words(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``buckets, firsts, lengths, scripts`` of a text's words (runs of letters), in blocks of bounded size.

    ``buckets`` hashes each letter with its two neighbours, where anything but a
    letter reads as a word's edge; word ``i`` owns ``lengths[i]`` of them from ``firsts[i]``.
    """
    text = text or ""
    table = letter_table()
    for at in range(0, len(text), BLOCK_CHARS):
        part = text[at : at + BLOCK_CHARS].lower()
        chars = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letters = table[np.minimum(chars, len(table) - 1)]
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        if not len(edges):
            continue
        code = chars * letters
        runs = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1]) * np.uint32(0x85EBCA77) + code[2:]
        runs = (runs ^ runs >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
        lengths = edges[1::2] - edges[::2]
        yield (runs[letters[1:-1]], np.cumsum(lengths) - lengths, lengths,
               np.searchsorted(FIRST_CHARACTERS, chars[edges[::2]], "right") - 1)


class LanguageModel(NamedTuple):
    """``scores[bucket, language]`` are log probabilities; ``scripts[script, language]`` marks candidates."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def word_scores(scores: np.ndarray, scripts: np.ndarray, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the log probability of each language (best 0, at least ``WORST``) and the word's letters."""
    found, letters = [np.zeros((0, scores.shape[1]), np.float32)], [np.zeros(0, np.int64)]
    for buckets, firsts, lengths, script in words(text):
        sums = np.add.reduceat(scores[buckets], firsts, axis=0)
        allowed = scripts[script]
        if not allowed.all():
            sums[~allowed & allowed.any(axis=1, keepdims=True)] = -np.inf
        found.append(np.maximum(sums - sums.max(axis=1, keepdims=True), WORST))
        letters.append(lengths)
    return np.concatenate(found), np.concatenate(letters)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of each word on the path with the highest score, where each switch costs ``penalty``.

    A switch may happen only where the words' own best language changes, so the
    path is searched over runs of words.
    """
    own_best = scores.argmax(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(own_best[1:] != own_best[:-1]) + 1])
    runs = np.add.reduceat(scores, starts, axis=0, dtype=np.float64)
    leader = int(runs.sum(axis=0).argmax())
    lead = np.cumsum(runs - runs[:, [leader]], axis=0)
    gains = lead - np.minimum(np.minimum.accumulate(lead, axis=0), 0)
    if gains.max() <= penalty:  # no stretch of words gains enough to pay for leaving the leader
        return np.full(len(scores), leader)
    best, came_from = [0.0] * scores.shape[1], []
    for row in runs.tolist():
        top = max(range(len(best)), key=best.__getitem__)
        floor = best[top] - penalty
        came_from.append([top if floor > b else k for k, b in enumerate(best)])
        best = [max(b, floor) + x for b, x in zip(best, row, strict=True)]
    at = max(range(len(best)), key=best.__getitem__)
    path = []
    for back in reversed(came_from):
        path.append(at)
        at = back[at]
    return np.repeat(path[::-1], np.diff(starts, append=len(scores)))


def label_text(names: list[str], scores: np.ndarray, scripts: np.ndarray, text: str | None) -> dict:
    """Main language, its confidence and the language spans (in words) of one text."""
    by_word, letters = word_scores(scores, scripts, text) if names else ([], [])
    if not len(letters):
        return {"lang": "und", "score": 0.0, "spans": []}
    path = best_path(by_word)
    weight = np.bincount(path, letters, len(names))
    main = int(weight.argmax())
    chances = np.exp(by_word)
    sure = float((chances[:, main] / chances.sum(axis=1) * letters)[path == main].sum() / weight[main])
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
    spans = [{"lang": names[path[a]], "first_word": int(a), "end_word": int(b)} for a, b in zip(cuts[:-1], cuts[1:])]
    return {"lang": names[main], "score": sure * float(weight[main] / weight.sum()), "spans": spans}


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most about ``rows_per_language`` documents of each non-NULL language.

    The sample's counts are added up per bucket in Spark; the driver receives
    one row per bucket, script and language.  Without rows the model knows no language.
    """
    known = labelled.filter(F.col(lang_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                seen, by_script = np.zeros(BUCKETS, np.int64), np.zeros(len(FIRST_CHARACTERS), np.int64)
                for text in texts:
                    for buckets, _, lengths, script in words(text):
                        seen += np.bincount(buckets, minlength=BUCKETS)
                        by_script += np.bincount(script, lengths, len(by_script)).astype(np.int64)
                both = np.concatenate([seen, by_script])
                used = np.flatnonzero(both)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": both[used]})

    sample = class_sample(known, "lang", rows_per_language, "id")
    counted = sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    names = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + len(FIRST_CHARACTERS), len(names)))
    counts[table["bucket"], pd.Categorical(table["lang"], names).codes] = table["n"]
    seen, letters = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scripts = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    return LanguageModel(names, np.log(seen / seen.sum(axis=0)).astype(np.float32), scripts)


def label_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``doc`` (all columns of ``docs``) and ``language`` (``lang, score, spans``) for every row.

    Texts that are NULL or have no letter are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = "lang string, score double, spans array<struct<lang:string,first_word:bigint,end_word:bigint>>"

    @F.pandas_udf(schema)
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([label_text(*shared.value, text) for text in texts], columns=["lang", "score", "spans"])

    return docs.select(F.struct("*").alias("doc"), label(F.col(text_column)).alias("language"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "lang", "text")
    model = fit_languages(docs.filter(~held_out("doc_id")))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"),
                           F.col("language.lang").alias("lang_pred"), "language.score", "language.spans")
