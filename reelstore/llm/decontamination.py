"""Benchmark decontamination with an FM-index over each shard of training text.

A task takes its documents in shards of bounded size and indexes each shard's
words: a sorted suffix order, its Burrows-Wheeler transform in a wavelet matrix,
and sampled suffix positions.  Every benchmark phrase is then found by backward
search, which costs the same however often it occurs, and its occurrences are
located through the samples and merged into spans to remove.

The index holds the stretches of a shard that consist of benchmark words only,
since no phrase can cross any other word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table, merged_spans, staged, total
from reelstore.llm.hashing import NOT_ALPHANUMERIC, words_of
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

WINDOW_WORDS = 10
# Words of one index; a single longer document has an index of its own.
SHARD_WORDS = 2_000_000
# Benchmark words sent to the tasks at once; a larger benchmark is searched in several passes.
BENCHMARK_BLOCK_WORDS = 2_000_000
SAMPLE_EVERY = 8


class BitRank:
    """A bit array that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """A sequence of small numbers that can be read, and counted per number, at any place."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((shift, BitRank(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self.starts = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _descend(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones_before(places)
            places = np.where(numbers >> shift & 1, zeros + ones, places - ones)
        return places

    def count_before(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``numbers`` occurs before its place."""
        return self._descend(numbers, places) - self.starts[numbers]

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at ``places``, and how often each occurs before its place."""
        numbers = np.zeros(len(places), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits.at(places), bits.ones_before(places)
            numbers |= one.astype(np.int64) << shift
            places = np.where(one, zeros + ones, places - ones)
        return numbers, places - self.starts[numbers]


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix of ``text``; each 0 differs from all others and sorts before other symbols.

    Suffixes are told apart by twice as many symbols each time; only those still
    equal to another are sorted again.  Ranks are the first place of a group of
    equal suffixes.
    """
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
    alone = fresh & np.append(fresh[1:], True)
    open_places, step = order[~alone], 1
    while len(open_places):
        old, later = rank[open_places], rank[open_places + step]  # a 0 ends the text, so none runs over
        order = np.argsort(old * len(text) + later)
        open_places, old, later = open_places[order], old[order], later[order]
        index = np.arange(len(order))
        group = np.append(True, old[1:] != old[:-1])
        fresh = group | np.append(True, later[1:] != later[:-1])
        first = np.maximum.accumulate(np.where(group, index, 0))
        rank[open_places] = old + np.maximum.accumulate(np.where(fresh, index, 0)) - first
        open_places = open_places[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return rank


class PhraseIndex:
    """FM-index of a sequence of word numbers, in which 0 separates stretches and ends the sequence."""

    def __init__(self, text: np.ndarray, largest: int):
        rank = suffix_ranks(text)
        places = np.empty(len(text), np.int64)
        places[rank] = np.arange(len(text))
        before = text[places - 1]
        self.before = WaveletMatrix(before, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        sampled = (places % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.samples = BitRank(sampled), places[sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``phrase, place`` of every occurrence of the rows of ``phrases``, all of one length."""
        active = np.arange(len(phrases))
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            found = low < high
            active, low, high = active[found], low[found], high[found]
            words = phrases[active, column]
            low = self.first[words] + self.before.count_before(words, low)
            high = self.first[words] + self.before.count_before(words, high)
        counts = np.maximum(high - low, 0)
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(active, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of suffixes given by rank: step to earlier suffixes until a sampled one."""
        places, waiting, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled.at(rows)
            places[waiting[known]] = self.samples[self.sampled.ones_before(rows[known])] + steps
            waiting, rows = waiting[~known], rows[~known]
            words, earlier = self.before.read(rows)
            rows, steps = self.first[words] + earlier, steps + 1
        return places


def phrase_block(items: list[tuple[str | None, np.ndarray]], window: int) -> dict:
    """Distinct phrases of some benchmark items by length, as word numbers, and the items of each phrase."""
    vocabulary = np.unique(np.concatenate([words for _, words in items]))
    phrases: dict[tuple[int, ...], set] = {}
    for name, words in items:
        numbers = np.searchsorted(vocabulary, words) + 1
        size = min(window, len(numbers))
        for row in np.lib.stride_tricks.sliding_window_view(numbers, size).tolist():
            phrases.setdefault(tuple(row), set()).add(name)
    by_size: dict[int, tuple[list, list]] = {}
    for phrase, names in phrases.items():
        rows, owners = by_size.setdefault(len(phrase), ([], []))
        rows.append(phrase)
        owners.append(sorted(n for n in names if n is not None))
    return {"vocabulary": vocabulary, "phrases": [(np.array(rows), owners) for rows, owners in by_size.values()]}


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[dict]:
    """The benchmark's phrases in blocks of bounded size, read row by row."""
    items, size = [], 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        words = words_of((text or "").encode(), NOT_ALPHANUMERIC)[0]
        if len(words):
            items.append((name, words))
            size += len(words)
        if size >= BENCHMARK_BLOCK_WORDS:
            yield phrase_block(items, window)
            items, size = [], 0
    if items:
        yield phrase_block(items, window)


def search_shard(texts: list[np.ndarray], vocabulary: np.ndarray, phrases: list[tuple[np.ndarray, list]]) -> list[dict]:
    """``n_words, spans, items`` of each document of a shard, given as word hashes."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    hashes = np.concatenate([part for t in texts for part in (t, np.zeros(1, np.uint64))])
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    numbers = np.where(vocabulary[at] == hashes, at + 1, 0)
    numbers[ends - 1] = 0
    # Stretches of benchmark words long enough for the shortest phrase, each closed by a 0.
    edges = np.flatnonzero(np.diff(numbers != 0, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= min(rows.shape[1] for rows, _ in phrases)
    keep = np.zeros(len(numbers) + 1, np.int8)
    keep[starts[long]] += 1
    keep[stops[long] + 1] -= 1
    kept = np.flatnonzero(np.cumsum(keep[:-1], dtype=np.int8))
    depth, items = np.zeros(len(numbers) + 1, np.int64), [set() for _ in texts]
    if len(kept):
        index = PhraseIndex(numbers[kept], len(vocabulary))
        for rows, owners in phrases:
            phrase, place = index.find(rows)
            place = kept[place]
            np.add.at(depth, place, 1)
            np.add.at(depth, place + rows.shape[1], -1)
            document = np.searchsorted(ends, place, "right")
            for d, p in np.unique(np.stack([document, phrase], axis=1), axis=0).tolist():
                items[d].update(owners[p])
    covered = np.diff(np.cumsum(depth) > 0, prepend=False)
    edges = np.flatnonzero(covered)
    owner = np.searchsorted(ends, edges[::2], "right")
    results = [{"n_words": int(n - 1), "spans": [], "items": sorted(i)} for n, i in zip(sizes, items, strict=True)]
    for d, first, end in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        begin = int(ends[d] - sizes[d])
        results[d]["spans"].append({"first_word": first - begin, "end_word": end - begin})
    return results


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                        item_text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``doc`` (all columns of ``docs``), ``n_words``, ``spans`` and ``items`` for every row.

    A phrase is ``window`` consecutive words of an item, or a shorter item as a
    whole; words are runs of letters, digits and non-ASCII characters, A-Z in
    either case.  ``spans`` are the merged word ranges covered by phrases, and
    ``items`` the sorted ids of the items they come from.  NULL and empty texts
    have no words; items without words or with a NULL id name nothing.
    """
    spark = docs.sparkSession
    schema = "n_words bigint, spans array<struct<first_word:bigint,end_word:bigint>>, items array<string>"

    def searcher(block: dict | None):
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(schema)
        def search(texts: pd.Series) -> pd.DataFrame:
            results, shard, size = [], [], 0
            for text in texts:
                shard.append(words_of((text or "").encode(), NOT_ALPHANUMERIC)[0])
                size += len(shard[-1])
                if size >= SHARD_WORDS:
                    results += search_shard(shard, **shared.value)
                    shard, size = [], 0
            results += search_shard(shard, **shared.value) if shard else []
            return pd.DataFrame(results, columns=["n_words", "spans", "items"])

        return search

    found = None
    nothing = {"vocabulary": np.zeros(1, np.uint64), "phrases": [(np.ones((1, 1), np.int64), [[]])]}
    for block in benchmark_blocks(benchmark, item_column, item_text_column, window):
        if found is None:
            found = docs.select(F.struct("*").alias("doc"), searcher(block)(F.col(text_column)).alias("found"))
            continue
        more = staged(found, "benchmark-hits").withColumn("more", searcher(block)(F.col(f"doc.`{text_column}`")))
        found = more.select("doc", F.struct(
            F.col("found.n_words").alias("n_words"),
            merged_spans(F.concat("found.spans", "more.spans"), "first_word", "end_word").alias("spans"),
            F.array_sort(F.array_union("found.items", "more.items")).alias("items")).alias("found"))
    if found is None:
        found = docs.select(F.struct("*").alias("doc"), searcher(nothing)(F.col(text_column)).alias("found"))
    return found.select("doc", "found.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text found in every document: words covered, and the items it comes from."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, corpus_table(spark, root, "benchmark"))
    hit = total(F.transform("spans", lambda s: s["end_word"] - s["first_word"]))
    return found.select("doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
