"""Passages of whole lines that repeat across documents, found by winnowing line hashes.

1. A window is the shortest run of lines, from or up to some line, that holds
   ``MIN_WORDS`` words.  Each window selects its line with the smallest hash.  A
   passage of at least ``MIN_WORDS`` words that two documents share contains such a
   window, so both select the same line of it.  Neighbouring windows mostly select
   the same line, so few lines are selected.
2. The places of selected lines are joined by their hashes.  Lines selected in one
   place only, which are most, go no further.
3. From the others the match is extended both ways as far as the windows around
   the line are equal to windows around an earlier one.
4. Of equal passages the first stays and the others are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import bind, corpus_table, merged_spans, staged, total
from reelstore.llm.hashing import BASE, INVERSE, WHITE_SPACE, mixed, words_of
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

MIN_WORDS = 50
NEW_LINE = np.arange(256) == 10


def selected_lines(text: str | None, min_words: int) -> dict[str, np.ndarray]:
    """The lines of a text that its windows select, and the windows.

    Per line: ``fingerprint`` (its hash), ``line`` (its number) and ``n_windows``; per
    window, in the order of the lines: ``content`` (a hash), ``first_line, end_line``.
    """
    data = (text or "").encode("utf-8", "replace")
    hashes, starts, _ = words_of(data, NEW_LINE, lower=False)
    count = len(hashes)
    gaps = np.append(True, WHITE_SPACE[np.frombuffer(data, np.uint8)])
    words = np.searchsorted(np.flatnonzero(gaps[:-1] & ~gaps[1:]), np.append(starts, len(data)))  # before each line
    forward = np.searchsorted(words, words[:-1] + min_words)
    first = np.flatnonzero(forward <= count)
    backward = np.searchsorted(words, words[1:] - min_words, "right") - 1
    last = np.flatnonzero(backward >= 0)
    both = np.concatenate([first * (count + 1) + forward[first], backward[last] * (count + 1) + last + 1])
    first, end = np.divmod(np.unique(both), count + 1)
    steps = np.full((2, count + 1), [[BASE], [INVERSE]], np.uint64)
    steps[:, 0] = 1
    steps = np.multiply.accumulate(steps, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * steps[0, :-1])])
    content = mixed((sums[end] - sums[first]) * steps[1, first] + (end - first).astype(np.uint64))
    # Of equal lines in a window the first is selected, which is the same one wherever the window stands.
    sorted_lines = np.argsort(hashes, kind="stable")
    by_hash = np.empty(count + 1, np.int64)
    by_hash[sorted_lines] = np.arange(count)
    by_hash[count] = count
    edges = np.stack([first, end], axis=1).ravel()
    least = np.minimum.reduceat(by_hash, edges)[::2] if len(edges) else by_hash[:0]
    order = np.argsort(least, kind="stable")
    chosen, n_windows = np.unique(least, return_counts=True)
    chosen = sorted_lines[chosen]
    line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)  # counting empty lines too
    return {"fingerprint": hashes[chosen].view(np.int64), "line": line[chosen], "n_windows": n_windows,
            "content": content[order].view(np.int64), "first_line": line[first[order]], "end_line": line[end[order] - 1] + 1}


def find_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``id, text_hash, deleted``: per document with repeated passages, the ranges of lines (from 0) to delete.

    Of equal passages the one in the document with the smallest id, and there the
    first, stays.  Rows that repeat both id and text count as one document.
    NULL and empty texts have no passages.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))

    def select_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [selected_lines(text, min_words) for text in part["text"].to_pylist()]
                columns = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
                rows = pa.array(np.repeat(np.arange(len(part)), [len(f["line"]) for f in found]))
                windows = pa.StructArray.from_arrays(
                    [pa.array(columns[k], pa.int64()) for k in ("content", "first_line", "end_line")],
                    ["content", "first_line", "end_line"])
                offsets = pa.array(np.append(0, np.cumsum(columns["n_windows"])), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"].take(rows), "text_hash": part["text_hash"].take(rows),
                    "fingerprint": pa.array(columns["fingerprint"], pa.int64()), "line": pa.array(columns["line"], pa.int64()),
                    "windows": pa.ListArray.from_arrays(offsets, windows)})

    kind = rows.schema["id"].dataType.simpleString()
    selected = staged(rows.mapInArrow(select_lines, f"id {kind}, text_hash long, fingerprint long, line long, "
                                      "windows array<struct<content:long,first_line:long,end_line:long>>"), "selected-lines")
    place = F.struct("id", "text_hash", "line")
    shared = selected.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    around = selected.join(shared.select("fingerprint"), "fingerprint", "left_semi").select("id", "text_hash", F.inline("windows"))
    around = staged(around, "windows-around-shared-lines")
    place = F.struct("id", "text_hash", "first_line", "end_line")
    firsts = (around.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .filter("first != last").drop("last"))
    same_document = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    repeats = around.join(firsts, "content").filter(~same_document | (F.col("first_line") >= F.col("first.end_line")))
    return (repeats.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first_line", "end_line")).alias("ranges"))
            .select("id", "text_hash", merged_spans(F.col("ranges"), "first_line", "end_line").alias("deleted")))


def without_lines(text: Column, deleted: Column) -> Column:
    """``text`` without the ranges of lines in ``deleted``, which are sorted and apart."""
    def kept(lines: Column) -> Column:
        def before(i: Column) -> Column:
            """Lines between the range before number ``i`` and range ``i``."""
            start = F.coalesce(F.get(deleted, i - 1)["end_line"], F.lit(0)).cast("int")
            end = F.coalesce(F.get(deleted, i)["first_line"], F.size(lines)).cast("int")
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(deleted)), before)), "\n")

    return bind(F.split(text, "\n"), kept)


def delete_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (all columns of ``docs``), ``deleted`` (ranges of lines) and ``kept_text`` for every row.

    A text without repeated passages is returned as it is, NULL included.
    """
    found = find_repeated_passages(docs, id_column, text_column, min_words)
    found = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "deleted")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    text = F.col(f"doc.`{text_column}`")
    return joined.select("doc", "deleted", F.when(F.col("deleted").isNull(), text)
                         .otherwise(without_lines(text, F.col("deleted"))).alias("kept_text"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document or line already has."""
    cleaned = delete_repeated_passages(corpus_table(spark, root, "documents").select("doc_id", "text"))
    count = total(F.transform("deleted", lambda r: r["end_line"] - r["first_line"]))
    return cleaned.select("doc.doc_id", F.coalesce(count, F.lit(0)).alias("n_deleted_lines"), "deleted",
                          F.col("kept_text").alias("text"))
