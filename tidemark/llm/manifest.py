"""A Merkle manifest of a dataset: one hash that vouches for every row, and a proof per row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. At
every level two neighbours are hashed together; a last node without a neighbour is hashed alone.

The nodes are kept as an append log in the order in which they are completed (postorder).
Builders take aligned runs of ``2**BLOCK_LEVELS`` leaves, so each writes its part of the log
without waiting for others, and the top nodes of the runs are the leaves of the next tier. In
postorder the place of a node follows from the sizes of the subtrees before it, so the siblings
of a proof are read at computed positions and nothing is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.rows import numbered, saved
from tidemark.session import new_run_dir

BLOCK_LEVELS = 12  # a builder hashes 4096 leaves
DIGEST = 64        # hexadecimal digits of a node
# Groups up to this number are joined by broadcast.
FEW_GROUPS = 100_000


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def levels_above(leaves: int) -> int:
    """Levels of hashing over this many leaves until one node remains."""
    return max(0, leaves - 1).bit_length()


def position(level: int, node: int, leaves: int) -> int:
    """The place in the log of the ``node``-th node of a level (leaves: level 0) over ``leaves`` leaves.

    Before its last leaf come the completed subtrees of all earlier leaves, and the leaf then
    completes one node on each level up to this one.
    """
    before = min((node + 1) << level, leaves) - 1
    return 2 * before - before.bit_count() + level


def build_log(leaves: Sequence[str], levels: int) -> str:
    """All nodes up to ``levels`` over the leaves, in order of completion."""
    log, waiting = [], [""] * (levels + 1)
    for i, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(1, levels + 1):
            waiting[level] += node
            if i < len(leaves) and i % (1 << level):
                break
            node, waiting[level] = digest(waiting[level]), ""
            log.append(node)
    return "".join(log)


def siblings(log: str, leaf: int, leaves: int, levels: int) -> str:
    """The other node of each pair on the way up from a leaf, one after another."""
    found = []
    for level in range(levels):
        other = (leaf >> level) ^ 1
        if other << level < leaves:
            at = DIGEST * position(level, other, leaves)
            found.append(log[at:at + DIGEST])
    return "".join(found)


def fold(leaf: str, proof: str, places: Sequence[tuple[int, int]]) -> str:
    """The root that a leaf and its proof lead to. ``places`` holds the leaf's place and the
    number of leaves of each tree on the way up."""
    node, at = leaf, 0
    for place, leaves in places:
        for level in range(levels_above(leaves)):
            mine = place >> level
            if (mine ^ 1) << level < leaves:
                other = proof[at:at + DIGEST]
                at += DIGEST
                node = digest(other + node if mine & 1 else node + other)
            else:
                node = digest(node)
    return node


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and its text, NULL as ``-``.
    The lengths keep rows apart whose values run together to the same text."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def write_logs(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Writes the logs of many trees and returns them tier by tier: ``(tree, block, leaves,
    levels, log)``.

    ``leaves`` has ``tree``, ``place`` (from 0), ``size`` (leaves of the tree) and ``node``. A tier
    whose run of leaves is a whole tree ends in that tree's root.
    """
    run = 1 << BLOCK_LEVELS

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size, place = int(rows["size"].iloc[0]), int(rows["place"].iloc[0])
        levels = BLOCK_LEVELS if size > run else levels_above(size)
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": place // run, "size": -(-size // run),
                             "leaves": len(rows), "levels": levels, "log": build_log(list(rows["node"]), levels)})

    tiers = []
    while True:
        path = f"{folder}/tier={len(tiers)}"
        (leaves.select("tree", "place", "size", "node").groupBy("tree", F.floor(F.col("place") / run).alias("block"))
         .applyInPandas(build, "tree bigint, block bigint, size bigint, leaves int, levels int, log string")
         .write.parquet(path))
        tiers.append(leaves.sparkSession.read.parquet(path))
        leaves = tiers[-1].where("size > 1").select("tree", F.col("block").alias("place"), "size",
                                                    F.right("log", F.lit(DIGEST)).alias("node"))
        if leaves.isEmpty():
            return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``(tree, node)``: the root of every tree."""
    tops = [t.where("size = 1").select("tree", F.right("log", F.lit(DIGEST)).alias("node")) for t in tiers]
    out = tops[0]
    for t in tops[1:]:
        out = out.unionByName(t)
    return out


def with_proofs(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the columns of ``above`` (one row per tree: ``tree``, ``proof`` and more),
    the siblings inside the tree standing before that ``proof``.

    Proofs are extended from the top tier down: a run of leaves needs its own part of the log
    and what lies above it, and all of its leaves share the latter.
    """
    run = 1 << BLOCK_LEVELS
    more = [c for c in above.columns if c not in ("tree", "proof")]

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.to_dict("records"):
                n = r["leaves"]
                yield pd.DataFrame({"tree": r["tree"], "block": [r["block"] * run + i for i in range(n)],
                                    "proof": [siblings(r["log"], i, n, r["levels"]) + r["proof"] for i in range(n)]}
                                   | {c: r[c] for c in more})

    shape = T.StructType([T.StructField("tree", T.LongType()), T.StructField("block", T.LongType()),
                          above.schema["proof"], *[above.schema[c] for c in more]])
    known = None
    for tier in reversed(tiers):
        tops = tier.where("size = 1").select("tree", "block").join(above, "tree")
        known = tops if known is None else tops.unionByName(known)
        known = tier.drop("size").join(known, ["tree", "block"])
        if tier is not tiers[0]:
            known = saved(known.mapInPandas(extend, shape))

    def attach(rows: pa.Table, runs: pa.Table) -> pa.Table:
        r = runs.to_pylist()[0]
        first = r["block"] * run
        proofs = [siblings(r["log"], p - first, r["leaves"], r["levels"]) + r["proof"] for p in rows["place"].to_pylist()]
        rows = rows.drop_columns(["block"]).append_column("proof", pa.array(proofs, pa.string()))
        for c in more:
            rows = rows.append_column(c, pa.array([r[c]] * len(rows), runs.schema.field(c).type))
        return rows

    shape = T.StructType([*leaves.schema, above.schema["proof"], *[above.schema[c] for c in more]])
    return (leaves.withColumn("block", F.floor(F.col("place") / run)).groupBy("tree", "block")
            .cogroup(known.groupBy("tree", "block")).applyInArrow(attach, shape))


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root``, ``proof`` and ``places``: the roots of the row's group
    and of the dataset, and what ``fold`` needs to lead from the row's digest to the latter.

    ``leaf`` names the column with the row's digest (see ``row_digest``). Rows are ordered by
    ``order`` inside their group, rows without it first and ties by digest; groups by their
    value, NULL first. Equal rows are leaves of their own. No rows give no rows. Columns named like
    the four new ones are replaced.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof", "places")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                         F.col(leaf).alias("node"))
    placed = numbered(packed, "group", "order", "node", out="at").drop("order")
    groups = placed.groupBy(F.col("group").alias("_group")).agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("size"))
    groups = saved(numbered(groups, "_group", out="tree"))
    n_groups = groups.count()
    side = F.broadcast(groups) if n_groups <= FEW_GROUPS else groups
    leaves = placed.join(side, placed["group"].eqNullSafe(side["_group"])).select(
        "row", "tree", (F.col("at") - F.col("_first")).alias("place"), "size", "node")
    tiers = write_logs(leaves, f"{folder}/groups")

    tops = roots(tiers).select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                               F.lit(n_groups).cast("bigint").alias("size"), "node")
    last = write_logs(tops, f"{folder}/dataset")
    root = roots(last).select("tree", F.lit("").alias("proof"), F.col("node").alias("root"))
    above = saved(with_proofs(tops, last, root).select(
        F.col("place").alias("tree"), "proof", F.col("node").alias("subroot"), "root"))
    place = F.struct(F.col("place").alias("place"), F.col("size").alias("leaves"))
    top = F.struct(F.col("tree").alias("place"), F.lit(n_groups).cast("bigint").alias("leaves"))
    return with_proofs(leaves.drop("node"), tiers, above).select(
        "row.*", "subroot", "root", "proof", F.array(place, top).alias("places"))


def folded(leaf: Column, proof: Column, places: Column) -> Column:
    """``fold`` as a column: the root that each row's digest and proof lead to."""
    @F.pandas_udf("string")
    def run(leaves: pd.Series, proofs: pd.Series, ways: pd.Series) -> pd.Series:
        return pd.Series([fold(a, b, [(p["place"], p["leaves"]) for p in w]) for a, b, w in zip(leaves, proofs, ways)],
                         dtype=object)
    return run(leaf, proof, places)
