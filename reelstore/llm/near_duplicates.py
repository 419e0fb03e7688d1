"""Near-duplicate texts from SetSketch registers, confirmed on the full shingle sets.

1. A text is the set of its ``SHINGLE_WORDS``-word shingles.  Each of ``REGISTERS``
   hash functions keeps the least hash over the set, rounded down on an exponential
   scale.  Similar sets agree in most registers.
2. Groups of ``ROWS`` registers are bands.  All texts that agree in a small band are
   compared with each other; the likelihood of all registers estimates the similarity
   of a pair, hopeless pairs are dropped and the rest decided on their sets.
3. The members of a large band are compared with one centre, on their sets.  Texts
   linked with the same centre are in one component and need not be compared.
4. Two members can be similar though one of them is not similar enough to the centre.
   They must then share much of what sets them apart from it, so such texts are looked
   up by their rarest differences and confirmed in the same way.
5. Links are joined to components.  Texts with equal sets are one node throughout.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstore.llm import expressions
from reelstore.llm.expressions import corpus_table
from reelstore.llm.hashing import BASE, WHITE_SPACE, mixed, shingles, words_of
from reelstore.operators.graph import connected_components
from reelstore.session import ship_with_tasks

ship_with_tasks(__name__)

# Texts, sets and their differences are large, and several copies of a batch are in memory at once.
staged = partial(expressions.staged, batch_bytes=1 << 22)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Two sets of similarity 0.8 miss each other in all bands once in 150,000 pairs.
BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
SCALE = 1.02
# Six standard deviations of the estimate below the threshold.
LEAST_ESTIMATE = 0.6
# All pairs are compared in bands of at most this many texts.
SMALL_BAND = 32
MULTIPLIERS = np.random.default_rng(99).integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = np.random.default_rng(98).integers(0, 2**32, REGISTERS, dtype=np.uint32)


def sketch(members: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of hashes."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at : at + 256, None] * MULTIPLIERS + OFFSETS).min(axis=0), out=least)
    return (np.log2((least + 1.0) / 2**32) / -np.log2(SCALE)).astype(np.int16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in registers.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(BASE) + row)
    return keys.view(np.int64)


def text_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; A-Z in either case."""
    return shingles(words_of((text or "").encode("utf-8", "replace"), WHITE_SPACE)[0], size)


def sketch_texts(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``id, text``: ``id, text_hash, node`` (a hash of the set), ``n_shingles, registers, bands``."""
    @F.pandas_udf("node long, n_shingles long, registers array<short>, bands array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            members = text_set(text, size)
            if len(members):
                registers = sketch(members)
                node = int(mixed(np.array([np.bitwise_xor.reduce(members), members.sum()])).sum().view(np.int64))
                rows.append((node, len(members), registers, band_keys(registers)))
            else:
                rows.append((None, 0, None, None))
        return pd.DataFrame(rows, columns=["node", "n_shingles", "registers", "bands"]).astype({"node": "Int64"})

    return docs.select("id", F.xxhash64("text").alias("text_hash"), sketched("text").alias("s")).select("id", "text_hash", "s.*")


def estimated_similarity(n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets of known sizes, given their registers (a row per pair).

    With x and y the sizes' shares, the smaller minimum lies in only one set with
    probability x - yJ or y - xJ, and in both with J; the likelihood's derivative
    is zero where a quadratic in J is.
    """
    x, y = n_a / (n_a + n_b), n_b / (n_a + n_b)
    above, below, equal = (a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)
    p = above * y * y + below * x * x + equal * (x * x + y * y)
    q = x * y
    return (p - np.sqrt(np.maximum(p * p - 4 * q * q * REGISTERS * equal, 0.0))) / (2 * q * REGISTERS)


def likely_pairs(pairs: DataFrame, registers: DataFrame) -> DataFrame:
    """The distinct ``centre, node`` of ``pairs`` that are likely to be similar."""
    @F.pandas_udf("boolean")
    def judge(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        a, b = np.stack(a.to_numpy()), np.stack(b.to_numpy())
        return pd.Series(estimated_similarity(n_a.to_numpy(), n_b.to_numpy(), a, b) >= LEAST_ESTIMATE)

    def side(name: str) -> DataFrame:
        return registers.select(F.col("node").alias(name), F.col("r").alias(f"r_{name}"))

    both = pairs.select("centre", "node").distinct().join(side("node"), "node").join(side("centre"), "centre")
    likely = judge("r_node.n_shingles", "r_centre.n_shingles", "r_node.registers", "r_centre.registers")
    return both.filter(likely).select("centre", "node")


def shared_bands(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``centre, node`` of large bands, each member with the band's centre, and the ``band, node`` of small bands.

    Any two texts that agree in a band share a small band, or are such a pair, or are both in pairs with one centre.
    """
    members = sketches.select(F.explode("bands").alias("band"), "node").distinct()
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = staged(members.join(shared, "band"), "band-members")
    large = members.filter(F.col("size") > SMALL_BAND)
    # The text with the most company is the closest to the original in a family of edited copies.
    company = large.groupBy("node").agg(F.sum("size").alias("company"))
    top = F.max(F.struct("company", "centre")).alias("top")
    centres = large.join(company, "node").withColumnRenamed("node", "centre").groupBy("band").agg(top).select("band", "top.*")
    # Bands of one family get one centre: the one with the most company that the band's own centre meets in any band.
    shared_by = large.join(centres, "band").groupBy(F.col("node").alias("own")).agg(top).select("own", "top.centre")
    centres = centres.select("band", F.col("centre").alias("own")).join(shared_by, "own").select("band", "centre")
    return (large.join(centres, "band").filter("node != centre").select("centre", "node").distinct(),
            members.filter(F.col("size") <= SMALL_BAND).select("band", "node"))


def stars_joined(stars: DataFrame) -> DataFrame:
    """``node, star`` of the texts linked in ``stars``: the linked centre with the most links.  Texts of one star are connected."""
    linked = stars.filter("linked").select("centre", "node")
    sizes = linked.groupBy("centre").agg(F.count(F.lit(1)).alias("texts"))
    own = sizes.select(F.col("centre").alias("node"), "texts", "centre")
    return (linked.join(sizes, "centre").select("node", "texts", "centre").union(own)
            .groupBy("node").agg(F.max(F.struct("texts", "centre")).getField("centre").alias("star")))


def pairs_in_small_bands(members: DataFrame, registers: DataFrame, stars: DataFrame) -> DataFrame:
    """Likely pairs ``centre, node`` of the ``band, node`` of small bands, without texts of the same star."""
    sides = members.join(stars, "node", "left").select("band", "node", F.coalesce("star", "node").alias("star"))
    mixed_bands = sides.groupBy("band").agg(F.min("star").alias("least"), F.max("star").alias("most")).filter("least < most")
    sides = staged(sides.join(mixed_bands, "band", "left_semi"), "small-bands")
    others = sides.select("band", F.col("node").alias("centre"), F.col("star").alias("other_star"))
    pairs = sides.join(others, (sides.band == others.band) & (F.col("node") < F.col("centre")) & (F.col("star") != F.col("other_star")))
    return likely_pairs(pairs, registers)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``centre, node`` with ``linked``, ``n_centre, n_node`` and ``differences`` (shingles in one set only)."""
    @F.pandas_udf("linked boolean, differences array<long>")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
            apart = np.setxor1d(a, b, assume_unique=True)
            union = (len(a) + len(b) + len(apart)) // 2
            rows.append((100 * (union - len(apart)) >= SIMILAR_PERCENT * union, apart))
        return pd.DataFrame(rows, columns=["linked", "differences"])

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("members").alias(f"{name}_members"))

    both = pairs.join(side("node"), "node").join(side("centre"), "centre")
    return (both.select("centre", "node", (F.length("centre_members") / 8).cast("long").alias("n_centre"),
                        (F.length("node_members") / 8).cast("long").alias("n_node"),
                        compare("centre_members", "node_members").alias("c")).select("centre", "node", "n_centre", "n_node", "c.*"))


def beside_centres(pairs: DataFrame, stars: DataFrame) -> DataFrame:
    """Pairs that may be similar although the first is not similar enough to their common centre.

    Let X and Y be the differences of two texts to the centre.  If the texts are similar,
    X and Y share at least ``(|X| + |Y| - (first + second) / 9) / 2`` elements (sizes of
    sets; 1/9 follows from the threshold 0.8).  In order of rarity, as many elements are
    then left in X and in Y from the first one they share.  Two facts rule out most elements
    before any texts are paired: the first text is too far from the centre, so X is larger than
    ``(first + centre) / 9``, and X or Y misses at most a quarter of its text's size of the other.
    Texts of one star are connected already.
    """
    of_centre = stars.select(F.col("node").alias("centre"), F.col("star").alias("centre_star"))
    known = (pairs.join(stars, "node", "left").join(of_centre, "centre", "left")
             .withColumn("star", F.coalesce("star", "node")).withColumn("centre_star", F.coalesce("centre_star", "centre"))
             .withColumn("lone", ~F.col("linked") & (F.col("star") != F.col("centre_star"))))
    near = known.join(known.filter("lone").select("centre").distinct(), "centre", "left_semi")
    elements = near.select("centre", "node", "star", "lone", "n_centre", "n_node", F.size("differences").alias("n"),
                           (9 * F.size("differences") - F.col("n_node")).alias("weight"), F.explode("differences").alias("element"))
    common = elements.groupBy("centre", "element").agg(F.count(F.lit(1)).alias("texts"), F.max("lone").alias("wanted"))
    rarest = Window.partitionBy("centre", "node").orderBy("texts", "element")
    ranked = (elements.join(common, ["centre", "element"]).withColumn("left", F.col("n") + 1 - F.row_number().over(rarest))
              .filter(4 * (F.col("n") - F.col("left")) <= F.col("n_node"))
              .withColumn("other", 18 * F.col("left") > F.col("weight") + F.col("n_centre"))
              .withColumn("lone", F.col("lone") & (18 * F.col("left") > F.col("weight") - F.col("n_centre"))))
    ranked = staged(ranked.filter("texts > 1 AND wanted AND (lone OR other)")
                    .select("centre", "element", "node", "star", "weight", "left", "lone", "other"), "differences")
    a, b = ranked.filter("lone").alias("a"), ranked.filter("other").alias("b")
    similar = F.expr("a.centre = b.centre AND a.element = b.element AND a.star != b.star"
                     " AND 18 * least(a.left, b.left) >= a.weight + b.weight")
    return a.join(b, similar).select(F.greatest("a.node", "b.node").alias("centre"), F.least("a.node", "b.node").alias("node")).distinct()


def sifted(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` (``id, text`` and more) with ``at_hash`` and ``listed``, which is true for all rows at ``places`` and few others.

    Places (``id, text_hash``) are marked in bitmaps, about 4 bytes for each, that every task
    gets.  So texts are told apart where they are read, without being shuffled.
    """
    bitmaps = F.lit(places.count() // 1024 + 1)
    key = F.xxhash64("id", "text_hash")
    marks = (places.select(F.pmod(F.shiftright(key, 15), bitmaps).alias("bitmap"), F.pmod(key, F.lit(1 << 15)).alias("bit"))
             .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("marks")))
    keyed = rows.withColumn("at_hash", F.xxhash64("text")).withColumn("key", F.xxhash64("id", "at_hash"))
    bit = F.pmod("key", F.lit(1 << 15)).cast("int")
    octet = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(octet, bit % 8) == 1, F.lit(False))
    return (keyed.join(F.broadcast(marks), F.pmod(F.shiftright("key", 15), bitmaps) == F.col("bitmap"), "left")
            .withColumn("listed", listed).drop("key", "bitmap", "marks"))


def at_places(rows: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` of :func:`sifted` joined with ``places`` (``id, text_hash`` and more)."""
    named = places.withColumnsRenamed({"id": "place_id", "text_hash": "place_hash"})
    same_row = F.col("id").eqNullSafe(F.col("place_id")) & (F.col("at_hash") == F.col("place_hash"))
    return rows.filter("listed").join(named, same_row, how)


def group_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, text_hash, n_shingles, component, component_id`` per row.

    ``component`` names the group of linked texts, ``component_id`` is the smallest id in it.

    Texts are linked if their shingle sets have a Jaccard similarity of at least
    ``SIMILAR_PERCENT`` %.  A text with fewer words than a shingle is one shingle;
    a text without words (or NULL) is linked with nothing and keeps its own id.
    Repeated rows are kept and share their component.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = staged(sketch_texts(rows, shingle_words), "text-sketches")
    filled = sketches.filter("node IS NOT NULL")
    registers = staged(filled.groupBy("node").agg(F.first(F.struct("n_shingles", "registers")).alias("r")), "registers")
    centred, small_bands = shared_bands(filled)
    centred = staged(centred, "pairs-to-compare")

    @F.pandas_udf("binary")
    def members(texts: pd.Series) -> pd.Series:
        return pd.Series([text_set(text, shingle_words).view(np.int64).tobytes() for text in texts])

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select("node").union(pairs.select("centre")).distinct()
        places = filled.join(wanted, "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("first"))
        places = staged(places.select("node", "first.*"), "texts-to-compare")
        found = at_places(sifted(rows, places), places).select("node", members("text").alias("members"))
        return staged(found.dropDuplicates(["node"]), "shingle-sets")

    compared_stars = staged(compared(centred, sets_of(centred)), "compared-pairs")
    stars = staged(stars_joined(compared_stars), "stars")
    others = staged(pairs_in_small_bands(small_bands, registers, stars).union(beside_centres(compared_stars, stars)).distinct(), "other-pairs")
    links = (compared_stars.filter("linked").select("centre", "node")
             .union(compared(others, sets_of(others)).filter("linked").select("centre", "node")))
    groups = connected_components(links, "centre", "node")

    nodes = filled.groupBy("node").agg(F.min("id").alias("first_id")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(least, "component").select("node", "component", "component_id")
    return (sketches.select("id", "text_hash", "n_shingles", "node").join(named, "node", "left")
            .select("id", "text_hash", "n_shingles", "component",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id.

    Rows that repeat both id and text count as one document.  Texts without words all stay.
    """
    found = staged(group_similar_texts(docs, id_column, text_column, shingle_words).groupBy("component", "id", "text_hash")
                   .agg(F.count(F.lit(1)).alias("copies")), "similar-texts")
    firsts = found.filter("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    first = F.col("component").isNull() | (F.struct("id", "text_hash") == F.col("first"))
    # Most texts stay and occur once; only the others are looked up.
    places = staged(found.join(firsts, "component", "left").select("id", "text_hash", "copies", first.alias("stays"))
                    .filter("NOT stays OR copies > 1"), "repeated-texts")
    rows = sifted(docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), places)
    looked_up = staged(at_places(rows, places, "left").filter("stays IS NULL OR stays")
                       .select("doc", "id", "at_hash", "stays"), "texts-looked-up")
    kept = [rows.filter("NOT listed"), looked_up.filter("stays IS NULL"), looked_up.filter("stays").dropDuplicates(["id", "at_hash"])]
    return reduce(DataFrame.union, [part.select("doc.*") for part in kept])


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    found = group_similar_texts(corpus_table(spark, root, "documents").select("doc_id", "text"), shingle_words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
