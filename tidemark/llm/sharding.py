"""Dealing documents into shards of near-equal size, equal texts together.

Longest-processing-time scheduling: groups sorted by size, largest first, each go to the
shard with the least load so far, which a heap holds ready. Groups of the same size are
interchangeable, so the schedule is computed for size classes, whose number is bounded, and
every group finds its shard by its rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import free_name, numbered, read_corpus, saved

# Sizes that agree in their leading bits form one class: exact below 2**12, within 0.05% above.
CLASS_BITS = 12


def size_class(size: Column) -> Column:
    """The size with all but its ``CLASS_BITS`` leading bits cleared: under 2**17 classes."""
    drop = F.greatest(F.length(F.bin(size)) - CLASS_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, drop), drop)


def schedule(classes: Iterable[tuple[int, float, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Runs ``(class, first, end, shard)`` of group ranks for ``(class, mean size, groups)``,
    which come largest first.

    This is what taking one group at a time from the heap gives. As long as a shard stays
    the least loaded it takes several groups at once, and when all loads are within one
    group of each other whole rounds are dealt at once.
    """
    heap = [(0.0, s) for s in range(shards)]
    runs = []
    for name, size, left in classes:
        at = 0
        while left:
            if left >= shards and max(heap)[0] - heap[0][0] <= size:
                each = left // shards
                for load, s in sorted(heap):
                    runs.append((name, at, at + each, s))
                    at += each
                heap = [(load + each * size, s) for load, s in heap]
                heapq.heapify(heap)
                left -= each * shards
                continue
            load, s = heapq.heappop(heap)
            take = min(left, int((heap[0][0] - load) // size) + 1) if heap else left
            runs.append((name, at, at + take, s))
            heapq.heappush(heap, (load + take * size, s))
            at, left = at + take, left - take
    return runs


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for NULL) plus one for the line end."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("bigint") + 1


def group_shards(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``(text_key, shard)``: the shard of every different text, NULL counting as empty.

    One row per size class goes to the driver, never a row per group. The group's rank in
    its class comes from its place in the sorted table of groups.
    """
    keyed = docs.select(text_key(F.col(text_col)).alias("text_key"), text_size(F.col(text_col)).alias("size"))
    groups = (keyed.groupBy("text_key").agg(F.sum("size").alias("size"))
              .withColumn("class", size_class(F.col("size"))))
    placed = numbered(groups, F.desc("class"), F.col("text_key"), out="rank")
    classes = (placed.groupBy("class").agg(F.avg("size").alias("mean"), F.count(F.lit(1)).alias("groups"),
                                           F.min("rank").alias("first"))
               .orderBy(F.desc("class")).collect())
    runs = schedule([(c["first"], c["mean"], c["groups"]) for c in classes], shards)
    by_first = {c["first"]: c["class"] for c in classes}
    rows = [(by_first[first], first + at, first + end, s) for first, at, end, s in runs]
    plan = docs.sparkSession.createDataFrame(rows, "class bigint, at bigint, end bigint, shard int")
    return (placed.join(F.broadcast(plan), "class").where("rank >= at and rank < end")
            .select("text_key", "shard"))


def text_key(text: Column) -> Column:
    """128 bits that stand for the text when texts are compared for equality."""
    return F.md5(F.coalesce(text, F.lit("")))


def shard_documents(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards - 1``.

    All rows with the same text get the same shard, and the shards' bytes are as near to
    each other as the largest group allows. NULL texts count as empty ones. An existing
    column ``shard`` is replaced. An empty table stays empty.
    """
    docs = docs.drop("shard")
    key = free_name(docs, "_text_key")
    where = group_shards(docs, shards, text_col).withColumnRenamed("text_key", key)
    return docs.withColumn(key, text_key(F.col(text_col))).join(where, key).drop(key)


def document_shards(spark, data_dir: str, shards: int = 8) -> DataFrame:
    """Each document's shard and its place in it, for writing shards of near-equal bytes."""
    docs = read_corpus(spark, data_dir, "documents")
    slim = saved(docs.select("doc_id", text_key(F.col("text")).alias("_key"), text_size(F.col("text")).alias("size"),
                             F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    where = group_shards(docs, shards)
    placed = numbered(slim.join(where, slim["_key"] == where["text_key"]).drop("_key", "text_key"),
                      "shard", "doc_id")
    starts = placed.groupBy("shard").agg(F.min("position").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("position") - F.col("_start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
