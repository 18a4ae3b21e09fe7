"""Mixing sources to target weights, to the word.

Each source gets a target number of words. Whole passes over the source come first; for the
rest of the budget, documents are counted by their exact length and a bounded knapsack picks
how many of each length to take, so that the lengths add up to the budget. Which documents
of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import free_name, numbered, read_corpus, saved, word_list

# A source may be repeated this often at most.
MOST_PASSES = 3
# Words of a budget that are left to the knapsack, besides this many of the longest documents.
SEARCHED, LONGEST = 100_000, 8


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1),
                   most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words to take from each source: the total size shared by weight.

    Sources in code-point order, None last, take the weights in turn. A share above
    ``most`` times the source's size stops there, and the excess is shared by weight among
    the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    targets, left = {}, float(sum(sizes.values()))
    open_sources = list(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit >= most * sizes[s]]
        if not full:
            targets |= {s: weight[s] * unit for s in open_sources}
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
        left = max(left, 0.0)
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``,
    or to the nearest sum, above or below, that the documents left to the search allow.

    Every length first gives its proportional part, which keeps the source's mix of lengths,
    and then the largest that fit are taken until ``SEARCHED`` words and ``LONGEST`` times the
    longest length are missing. A bounded knapsack over the documents left fills that rest. A budget no larger than
    that is left to the knapsack alone, which then finds the best sum there is.
    """
    total = int((lengths * counts).sum())
    taken = np.zeros(len(counts), dtype=np.int64)
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return counts.astype(np.int64)
    longest = int(lengths.max())
    missing, reserve = budget, SEARCHED + LONGEST * longest
    if missing > reserve:
        taken = np.array([int(c) * (budget - reserve) // total for c in counts], dtype=np.int64)
        missing -= int((lengths * taken).sum())
        for i in np.argsort(-lengths, kind="stable"):
            more = min(int(counts[i] - taken[i]), max(0, missing - reserve) // int(lengths[i]))
            taken[i] += more
            missing -= more * int(lengths[i])
    # made_by[s]: the bundle of equal lengths that first reached the sum s
    top = missing + longest
    reached = np.zeros(top + 1, dtype=bool)
    reached[0] = True
    made_by = np.full(top + 1, -1, dtype=np.int64)
    bundles: list[tuple[int, int]] = []
    for i in np.argsort(lengths, kind="stable"):
        free, size = int(counts[i] - taken[i]), 1
        while free and not reached[missing]:
            size = min(size, free)
            weight = size * int(lengths[i])
            if weight > top:
                break
            new = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            made_by[new] = len(bundles)
            reached[new] = True
            bundles.append((int(i), size))
            free, size = free - size, size * 2
        if reached[missing]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - missing).argmin()])
    while at:
        i, size = bundles[made_by[at]]
        taken[i] += size
        at -= size * int(lengths[i])
    return taken


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17, most: int = MOST_PASSES,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, source, size, source_size, target, passes)`` for every document.

    ``size`` is the document's number of words and ``passes`` how often the mix takes it,
    from 0 to ``most``. One row per source goes to the driver: the caller's weights name
    as many. Documents without words take no budget and are taken as often as the source
    is passed in full. A NULL source is a source of its own. Reruns give the same mix.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.size(word_list(F.col(text_col))).cast("bigint").alias("size")))
    lengths = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sizes = {r["source"]: int(r["s"]) for r in
             lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("s")).collect()}
    targets = source_targets(sizes, weights, most)
    budget = {}
    for s, size in sizes.items():
        whole = min(most, int(targets[s] // size)) if size else 1
        budget[s] = (whole, int(round(targets[s])) - whole * size if whole < most else 0)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(key[0]) else key[0]
        rows = rows.sort_values("size", ignore_index=True)
        whole, rest = budget[source]
        more = np.zeros(len(rows), dtype=np.int64)
        some = rows["size"].to_numpy() > 0
        more[some] = fit_budget(rows["size"].to_numpy()[some], rows["n"].to_numpy()[some], rest)
        return pd.DataFrame({"source": source, "size": rows["size"], "whole": whole, "more": more})

    plan = lengths.groupBy("source").applyInPandas(fit, "source string, size bigint, whole int, more bigint")
    lot = F.xxhash64(F.lit(seed), F.col("doc_id"))
    ranked = numbered(sized, F.col("source"), F.col("size"), lot, F.col("doc_id"), out="rank")
    firsts = ranked.groupBy("source", "size").agg(F.min("rank").alias("_first"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    plan = saved(plan.join(firsts, same(plan, firsts)).select(plan["source"], plan["size"], "whole", "more", "_first"))
    totals = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size bigint, target double")
    passes = F.col("whole") + (F.col("rank") - F.col("_first") < F.col("more")).cast("int")
    out = ranked.join(plan, same(ranked, plan)).select(
        "doc_id", ranked["source"], ranked["size"], passes.alias("passes"))
    return out.join(F.broadcast(totals), out["source"].eqNullSafe(totals["source"])).select(
        "doc_id", out["source"], "size", "source_size", "target", "passes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.
    Rows without an id can't be told apart and are dropped; rows that share one are repeated alike."""
    times = free_name(docs, "_times")
    passes = mix(docs, weights, seed).where("passes > 0").groupBy("doc_id").agg(F.max("passes").alias(times))
    return (docs.join(passes, "doc_id").withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(docs.columns))


def source_mix(spark, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, with its source's size and target."""
    mixed = mix(read_corpus(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("passes")).alias("taken"), "source")
