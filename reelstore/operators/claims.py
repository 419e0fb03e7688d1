"""First come, first served: requests that claim keys, decided in arrival order.

A checkout claims its rental id and its copy.  Taken one at a time in ``seq``
order, a request is accepted unless an earlier *accepted* request holds one of
its keys.  Done row by row, that is a sequential loop over the whole feed.

Set-based form (the greedy independent set with fixed priorities): in each
round every live request that is the earliest live request of *all* its keys
is accepted -- nothing earlier can still block it -- and every live request
sharing a key with a newly accepted one is refused.  A round is two grouped
minimums and two anti-joins, all shuffled on the key with map-side partial
aggregation, so a copy or rental holding a third of the feed is combined in
every map task instead of landing in one task.  Each round accepts at least the
earliest live request; with unique rental ids one round settles every copy.
Rounds are checkpointed to the shared folder so the plan stays small and a lost
executor re-reads the last round instead of recomputing all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstore.session import cut_lineage


def first_claims(requests: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The ``order`` values of accepted requests.  NULL keys claim nothing."""
    alive = cut_lineage(requests.select(order, *keys))
    accepted: list[DataFrame] = []
    while alive.take(1):
        marked = alive
        for k in keys:
            earliest = alive.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias(f"_first_{k}"))
            marked = marked.join(earliest, k, "left")
        wins = reduce(lambda a, b: a & b,
                      [F.col(k).isNull() | (F.col(order) == F.col(f"_first_{k}")) for k in keys])
        winners = cut_lineage(marked.filter(wins).select(order, *keys))
        accepted.append(winners.select(order))
        rest = alive.join(winners.select(order), order, "left_anti")
        for k in keys:
            rest = rest.join(winners.select(k).filter(F.col(k).isNotNull()).distinct(), k, "left_anti")
        alive = cut_lineage(rest)
    if not accepted:
        return requests.sparkSession.createDataFrame([], requests.select(order).schema)
    return reduce(lambda a, b: a.unionByName(b), accepted)


def earliest_before(claims: DataFrame, requests: DataFrame, key: str, order: str = "seq",
                    name: str = "blocked") -> DataFrame:
    """Flag requests whose ``key`` was claimed by an accepted request earlier in ``order``."""
    first = (claims.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(order).alias("_claimed_at")))
    return (requests.join(first, key, "left")
            .withColumn(name, F.coalesce(F.col("_claimed_at") < F.col(order), F.lit(False)))
            .drop("_claimed_at"))
