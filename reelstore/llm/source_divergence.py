"""How the wording of each source departs from that of the others in its language.

Only terms that several documents of a language use say something about it, and
most distinct terms are used by one or two.  They are found by refining prefixes:
a term cannot be in more documents than any of its prefixes, so prefixes of a few
bytes are counted first, those in too few documents are discarded with every term
they begin, and the rest are extended level by level until only complete terms
remain.  Tasks count documents per prefix within their own part of the texts,
which are read once; a document lies in one part, so these counts add up.

Shares of terms are whole numbers of billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table, staged
from reelstore.llm.hashing import words_of
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Length in bytes of the first prefixes; each level doubles it.
FIRST_PREFIX = 4
# Bytes of text that are counted together in a task.
PART_BYTES = 1 << 24
# Terms are runs of letters and of characters outside ASCII; these bytes end one.
NO_LETTER = ~((np.arange(256) >= 128) | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz")))
PREFIX_COUNTS = "lang string, source string, level int, whole boolean, prefix binary, docs long, count long"


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, codes, counts`` of the distinct combinations of non-negative columns, numbered from 0."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        key = key * (int(column.max(initial=0)) + 1) + column
    codes, values = pd.factorize(key)
    first = np.zeros(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first, codes, np.bincount(codes, minlength=len(values))


def count_prefixes(langs: list[str], sources: list[str], texts: list[str]) -> pd.DataFrame:
    """Documents per prefix and level, and documents and occurrences per source of each complete term."""
    encoded = [text.encode() for text in texts]
    data = b" ".join(encoded)
    hashes, starts, ends = words_of(data, NO_LETTER)
    doc = np.searchsorted(np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])]), starts, "right") - 1
    lang_of, lang_names = pd.factorize(np.array(langs, object))
    source_of, source_names = pd.factorize(np.array(sources, object))
    term = pd.factorize(hashes)[0]
    first, _, _ = distinct(term)
    lengths, text = (ends - starts)[first], data.lower()
    terms = np.empty(len(first), object)
    terms[:] = [text[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    level = np.ceil(np.log2(np.maximum(lengths, FIRST_PREFIX) / FIRST_PREFIX)).astype(np.int64)

    one, codes, occurrences = distinct(term, lang_of[doc], source_of[doc])
    pair, _, _ = distinct(term, doc)  # each term of a document once
    docs = np.bincount(codes[pair], minlength=len(one))
    parts = [pd.DataFrame({"lang": lang_names[lang_of[doc[one]]], "source": source_names[source_of[doc[one]]],
                           "level": level[term[one]], "whole": True, "prefix": terms[term[one]], "docs": docs, "count": occurrences})]
    pair_term, pair_doc = term[pair], doc[pair]
    for at in range(int(level.max(initial=0))):
        longer = level[pair_term] > at
        pair_term, pair_doc = pair_term[longer], pair_doc[longer]
        numbers = np.flatnonzero(level > at)
        prefix_of = np.zeros(len(terms), np.int64)
        prefixes = np.empty(len(numbers), object)
        prefixes[:] = [value[: FIRST_PREFIX << at] for value in terms[numbers]]
        prefix_of[numbers], names = pd.factorize(prefixes)
        seen, _, _ = distinct(prefix_of[pair_term], pair_doc)
        prefix, lang = prefix_of[pair_term[seen]], lang_of[pair_doc[seen]]
        one, _, docs = distinct(prefix, lang)
        parts.append(pd.DataFrame({"lang": lang_names[lang[one]], "source": None, "level": at, "whole": False,
                                   "prefix": names[prefix[one]], "docs": docs, "count": 0}))
    return pd.concat(parts)


def prefix_counts(docs: DataFrame) -> DataFrame:
    """The counts of ``count_prefixes`` for all parts of ``docs`` (``lang, source, text`` without NULL)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // PART_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                columns = (batch[name].slice(a, b - a).to_pylist() for name in ("lang", "source", "text"))
                yield pa.RecordBatch.from_pandas(count_prefixes(*columns), schema, preserve_index=False)

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("level", pa.int32()), ("whole", pa.bool_()),
                        ("prefix", pa.binary()), ("docs", pa.int64()), ("count", pa.int64())])
    return docs.select("lang", "source", "text").mapInArrow(count, PREFIX_COUNTS)


def common_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, prefix`` of the complete terms in at least ``min_documents`` documents of their language."""
    terms, open_prefixes, level = None, None, 0
    while True:
        rows = counts.filter(F.col("level") == level)
        if open_prefixes is not None:
            start = F.substring("prefix", 1, FIRST_PREFIX << (level - 1))
            rows = rows.withColumn("start", start).join(open_prefixes, ["lang", "start"], "left_semi")
        found = staged(rows.groupBy("lang", "prefix", "whole").agg(F.sum("docs").alias("docs"))
                       .filter(F.col("docs") >= min_documents), "common-prefixes")
        whole = found.filter("whole").select("lang", "prefix")
        terms = whole if terms is None else terms.unionByName(whole)
        open_prefixes = found.filter("not whole").select("lang", F.col("prefix").alias("start"))
        if open_prefixes.isEmpty():
            return terms
        level += 1


def share(count: Column, total: Column) -> Column:
    """One more than the billionths that ``count + 1`` is of ``total``, as a whole number of any size."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"),
                           total.cast("decimal(20,0)")) + 1


def departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_sums(rows: DataFrame) -> DataFrame:
    """``lang, i, j, value``: departure of source ``i`` from source ``j``, summed over the terms of a language.

    Each row is a term: ``places`` and ``shares`` of the sources that use it, and
    ``unused``, the share of a term not used, for every source of the language.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                unused = np.array(rows["unused"][0].as_py(), np.int64)
                p = np.tile(unused, (len(rows), 1))
                at = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["places"]).to_numpy())
                p[at, rows["places"].flatten().to_numpy()] = rows["shares"].flatten().to_numpy()
                total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
                for i in range(len(unused)):
                    gap = p[:, i : i + 1] - p
                    total[i] += (gap * gap // p).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * total.size, pa.string()), "i": i.ravel().astype(np.int32),
                                              "j": j.ravel().astype(np.int32), "value": total.ravel()})

    partial = rows.select("lang", "places", "shares", "unused").mapInArrow(add, "lang string, i int, j int, value long")
    return partial.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source in ``docs``.

    Part ``pair`` ranks the other sources of the language by how far the source's
    use of terms departs from theirs, part ``term`` the source's ``top_terms`` terms it
    uses most beyond the language's average.  NULL texts, languages and sources are
    read as empty ones.  A source without any common term is compared all the same;
    a language without any has distances of 0.  No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = staged(prefix_counts(docs), "prefix-counts", PART_BYTES)
    terms = common_terms(counted, min_documents)
    uses = staged(counted.filter("whole").join(terms, ["lang", "prefix"], "left_semi")
                  .groupBy("lang", "prefix", "source").agg(F.sum("count").alias("count")), "term-uses")

    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("size"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
              .na.fill(0, ["total", "size"]))
    langs = staged(groups.groupBy("lang", "size").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total")), "languages")
    places = langs.select("lang", "size", F.posexplode("sources").alias("place", "of")).select(
        "lang", "size", "place", "of.source", F.col("of.total").alias("source_total"))

    shares = uses.join(places, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("source_total") + F.col("size")))
    by_term = staged(shares.groupBy("lang", "prefix").agg(
        F.collect_list(F.struct("source", "place", "share")).alias("uses"), F.sum("count").alias("count")), "term-shares")
    by_term = by_term.join(langs, "lang").withColumn("average", share(F.col("count"), F.col("total") + F.col("size")))

    unused = F.transform("sources", lambda s: share(F.lit(0), s.total + F.col("size")))
    sums = pair_sums(by_term.select("lang", F.col("uses.place").alias("places"), F.col("uses.share").alias("shares"),
                                    unused.alias("unused")))
    others = (langs.select("lang", "sources", F.posexplode("sources.source").alias("i", "source"))
              .select("lang", "i", "source", F.posexplode("sources.source").alias("j", "item")).filter("i != j"))
    pairs = others.join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    own = (by_term.select("lang", "prefix", "average", F.inline("uses")).filter("share > average")
           .select("lang", "source", F.lit("term").alias("part"), F.col("prefix").cast("string").alias("item"),
                   departure(F.col("share"), F.col("average")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Departures of all sources of the corpus from each other."""
    return source_divergence(corpus_table(spark, root, "documents"))
