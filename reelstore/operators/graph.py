"""Connected components of an undirected graph given as an edge DataFrame.

Used to group renter records that share a phone or an email, to find the groups
of till scans that must be replayed together, and to group similar texts.

Edges are rewired towards the smallest node in two alternating steps until every
component is a star around its smallest node.  In the first step each node's
larger neighbours are joined to its smallest neighbour, in the second its smaller
ones are.  Paths shrink by a constant factor each time, so the number of rounds
grows with the logarithm of the longest path.  A round is two grouped minimums
(partial aggregation absorbs hot nodes) joined back to the edges, and is
checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstore.session import cut_lineage


def _rewired(edges: DataFrame) -> DataFrame:
    """One round on edges ``a > b``."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    larger = (both.join(nearest, "a").filter("b > a")
              .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: ``component`` is the smallest node id of the node's component.

    Every node that appears in ``edges`` is returned; add self-edges for isolated nodes.
    """
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    known = cut_lineage(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    stars, before = known.filter("a != b"), None
    while (now := stars.agg(*digest).first()) != before:
        before = now
        stars = cut_lineage(_rewired(stars))
    nodes = known.select(F.col("a").alias("node")).union(known.select("b")).distinct()
    return (nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
