"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import saved

MAX_ROUNDS = 100


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Points neighbours of each node at the smallest id among them.

    ``both_ways`` uses every neighbour and re-points the larger ones; otherwise only the
    smaller neighbours are used, and the node itself is re-pointed too. The smallest id is
    an aggregate that Spark combines before the shuffle, and the join back is one that it
    can split, so a node with very many links does not end in one task.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("_low"))
    least = least.select("high", F.least("high", "_low").alias("_least"))
    met = links.join(least, "high")
    if both_ways:
        out = met.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("_least").alias("low"))
    else:
        out = met.select(F.col("low").alias("high"), F.col("_least").alias("low")).unionByName(
            least.select("high", F.col("_least").alias("low")))
    return out.where("high != low").distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest id that can be reached. Links may repeat and may lead
    either way; links with a NULL end or to the node itself are ignored. Alternating the
    two star steps shortens all paths together, so the number of rounds grows with the
    logarithm of the longest path and not with its length.
    """
    now = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("high != low").distinct())
    seen = _mark(now)
    for _ in range(MAX_ROUNDS):
        if not seen[0]:
            break
        now = saved(_star(_star(now, True), False))
        last, seen = seen, _mark(now)
        if seen == last:
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = now.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
