"""A hash tree over a corpus, so that anyone can prove that a document is part of it, unchanged.

Every record is a leaf.  The records of a source form one tree and the roots of
all sources another, whose root stands for the whole corpus.  A family of up to
``FAMILY`` neighbouring nodes has one parent, the SHA-256 of their digests.

The proofs of neighbouring leaves share most of their nodes, so they are made a
block of leaves at a time.  A block can derive everything below its own top
node; what it misses is the same for all its leaves, namely the families of the
nodes above it.  These are named by the coordinates of the block's top node and
fetched once per block; the proofs of the leaves are then put together from them
inside the block.  The blocks of a level get theirs from the blocks of the next
in the same way, so no node is fetched by more than one block's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstore.llm.expressions import corpus_table, staged
from reelstore.operators.sequence import number_rows

FAMILY = 16
# Nodes of a block: two levels of families.
BLOCK = FAMILY * FAMILY
HEX = 64
STEPS = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(*values: Column) -> Column:
    """Leaf of a record: each value with its length in bytes before it, ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return digest_of(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def step(family: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` in the joined digests of its family."""
    return F.struct(F.substring(family, F.lit(1), place * HEX).alias("before"),
                    F.substring(family, (place + 1) * HEX + 1, F.length(family)).alias("after"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """Root that a leaf leads to by its proof; it is the corpus' root only if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, s: digest_of(F.concat(s.before, digest, s.after)))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """``tree, place, size, digest, families, upper, members``: one row per block of nodes.

    ``families`` are the joined digests of its lowest families and ``upper`` those of
    their parents.  A tree of one node needs no family, one of up to ``FAMILY`` nodes a single one.
    """
    kept = [name for name in nodes.columns if name not in ("tree", "size", "place")]
    # Dealt out by block, or the blocks of a large tree could stay in the one task that a join by tree put them in.
    dealt = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block")
    blocks = dealt.groupBy("tree", "size", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", *kept))).alias("members"))
    parts = F.sequence(F.lit(0), F.floor((F.size("members") - 1) / FAMILY).cast("int"))
    families = F.transform(parts, lambda i: F.array_join(F.slice(F.col("members.digest"), i * FAMILY + 1, FAMILY), ""))
    blocks = blocks.withColumn("families", families).withColumn(
        "upper", F.array_join(F.transform("families", digest_of), ""))
    digest = (F.when(F.col("size") == 1, F.get("members.digest", 0))
              .when(F.col("size") <= FAMILY, F.col("upper")).otherwise(digest_of(F.col("upper"))))
    return blocks.select("tree", "size", F.col("block").alias("place"), digest.alias("digest"), "families", "upper", "members")


def member_proofs(blocks: DataFrame, proofs: DataFrame) -> DataFrame:
    """Nodes of all blocks with their proofs, given the proof of each block's top node."""
    def steps(j: Column) -> Column:
        part = F.floor(j / FAMILY).cast("int")
        low, high = step(F.get("families", part), j % FAMILY), step(F.col("upper"), part)
        return (F.when(F.col("size") == 1, F.array().cast(STEPS)).when(F.col("size") <= FAMILY, F.array(low))
                .otherwise(F.array(low, high)))

    named = proofs.withColumnRenamed("place", "top").withColumnRenamed("tree", "of")
    members = F.transform("members", lambda m, j: m.withField("proof", F.concat(steps(j), F.col("proof"))))
    carried = [name for name in proofs.columns if name not in ("tree", "place", "digest", "proof")]
    return (blocks.drop("digest").join(named.drop("digest"), (F.col("tree") == F.col("of")) & (F.col("place") == F.col("top")))
            .select("tree", *carried, F.inline(members)))


def tree_proofs(nodes: DataFrame, largest: int, root_proofs) -> DataFrame:
    """``nodes`` (``tree, place, size, digest`` and more) with the ``proof`` of each.

    ``largest`` is the size of the largest tree.  ``root_proofs`` takes the trees' roots
    (``tree, place, digest``) and returns ``tree, place, proof`` and any columns to hand down.
    """
    levels = []
    while not levels or largest > 1:
        levels.append(staged(blocks_of(nodes), "manifest-blocks"))
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
        largest = -(-largest // BLOCK)
    proofs = root_proofs(nodes)
    for blocks in reversed(levels):
        proofs = member_proofs(blocks, proofs)
    return proofs


def corpus_root_proofs(sources: DataFrame) -> DataFrame:
    """Proof of each source's root in the tree of all sources, with ``subroot`` and ``root``."""
    roots = number_rows(sources.select(F.col("tree").alias("source_tree"), "digest"), ["source_tree"], -1, "place")
    count = roots.count()
    nodes = roots.select(F.lit("").alias("tree"), "place", F.lit(count).alias("size"), "digest", "source_tree")
    proofs = tree_proofs(nodes, count, lambda top: top.select("tree", "place", F.col("digest").alias("root"),
                                                              F.array().cast(STEPS).alias("proof")))
    return proofs.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"),
                         F.col("digest").alias("subroot"), "root", "proof")


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source, doc_id, leaf`` and any others) with ``subroot``, ``root`` and ``proof``.

    A proof lists, from the leaf up, the digests ``before`` and ``after`` the node in
    its family.  Leaves of a source are in order of ``doc_id``, NULL first, and of
    ``leaf`` where ids repeat; sources are in order of their bytes, NULL first.  An
    empty table has no root and gives no rows.
    """
    kept = [name for name in leaves.columns if name not in ("source", "doc_id", "leaf")]
    # The sign before a name tells NULL from text and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    rows = staged(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("source", *kept).alias("rest")),
                  "manifest-leaves")
    numbered = number_rows(rows, ["tree", "doc_id", "digest"], 0)
    trees = numbered.groupBy("tree").agg(F.min("row_no").alias("first"), F.count("*").alias("size"))
    nodes = numbered.join(trees, "tree").withColumn("place", F.col("row_no") - F.col("first")).drop("row_no", "first")
    proofs = tree_proofs(nodes, trees.agg(F.max("size")).first()[0] or 0, corpus_root_proofs)
    return proofs.select("rest.source", "doc_id", F.col("digest").alias("leaf"), *(f"rest.{name}" for name in kept),
                         "subroot", "root", "proof")


def verify_copies(docs: DataFrame, copy: str = "received_text") -> DataFrame:
    """Prove every document's place in the corpus and check a copy of its text against it.

    ``docs`` holds the documents as published and, in the column ``copy``, their text
    as it arrived elsewhere.  Returns ``doc_id, leaf, subroot, root``, the hash of the
    proof's digests, the root that the copy leads to, and whether it is the corpus'.
    """
    published = [F.col(name) for name in FIELDS]
    leaves = docs.select("source", "doc_id", record_digest(*published).alias("leaf"),
                         record_digest(*published[:-1], F.col(copy)).alias("copy"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s.before, s.after)), "")
    return inclusion_proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", digest_of(siblings).alias("proof_sha256"),
        folded_root(F.col("copy"), F.col("proof")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``source, doc_id, leaf, subroot, root, proof`` of every document of the corpus."""
    docs = corpus_table(spark, root, "documents")
    return inclusion_proofs(docs.select("source", "doc_id", record_digest(*(F.col(name) for name in FIELDS)).alias("leaf")))
