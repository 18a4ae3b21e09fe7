"""SimHash near-duplicates: fingerprints of word shingles, linked with BK-trees.

A fingerprint has 64 bits; texts that share most of their shingles differ in few of them.
Two fingerprints within ``radius`` bits agree in full on at least one of ``radius + 1`` equal
blocks of bits, so the fingerprints are dealt into shards by the value of each block and a
BK-tree is built for every shard. Inside a tree a child hangs on the edge whose number is its
Hamming distance to the parent, so a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.rows import saved

SEED = 42
# Fingerprints that one task compares with each other; a larger shard is cut into tiles.
TILE = 20_000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = (np.arange(8) * 256).astype(np.int64)


def text_fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of one text: a bit is 1 if over half of the shingles' hashes have it.

    A-Z are lower-cased. A text with fewer than ``width`` words is one shingle; a NULL
    text and one without words have fingerprint 0. Repeated shingles count as often as
    they occur. The result is a signed 64-bit number.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[:len(words) - width + 1].tolist(),
                                                            ends[width - 1:].tolist())]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8) + _BYTE_AT
    seen = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (seen.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """``text_fingerprint`` as a column of BIGINT."""
    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, width) for t in texts], dtype="int64")
    return run(text)


class BKTree:
    """Numbers filed by Hamming distance; ``add`` also returns the members near the new one."""

    def __init__(self, radius: int):
        self.radius, self.values, self.children = radius, [], []

    def add(self, value: int) -> list[int]:
        """Files ``value`` and returns the places of all earlier members within the radius."""
        values, children, radius = self.values, self.children, self.radius
        near, todo = [], [0] if values else []
        while todo:
            node = todo.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                near.append(node)
            if below := children[node]:
                todo.extend(n for d, n in below.items() if -radius <= d - distance <= radius)
        place, node = len(values), 0
        values.append(value)
        children.append({})
        while place:
            distance = (values[node] ^ value).bit_count()
            if distance not in children[node]:
                children[node][distance] = place
                break
            node = children[node][distance]
        return near


def _shard_links(fingerprints: list[int], nodes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what is near inside one shard: one per member at most, to the smallest
    node of its set, however many pairs are near each other."""
    tree, parent = BKTree(radius), list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(fingerprints):
        for j in tree.add(value):
            a, b = root(i), root(j)
            if a != b:
                small, large = (a, b) if nodes[a] < nodes[b] else (b, a)
                parent[large] = small
    for i, node in enumerate(nodes):
        if (r := root(i)) != i:
            yield node, nodes[r]


def link_fingerprints(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` between nodes whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row per different ``fingerprint`` with its ``node`` id. The links
    connect everything that is near, directly or through others, without listing all pairs.
    A shard of more than ``tile`` fingerprints is cut into tiles, and each pair of tiles is
    compared in a task of its own, so memory stays bounded and no pair is left out.
    """
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = [F.struct(F.lit(i).alias("block"),
                     F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("key"))
            for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    dealt = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("at")).select(
        "fingerprint", "node", "at.*")
    large = (dealt.groupBy("block", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > tile)
             .select("block", "key", F.ceil(F.col("_n") / tile).cast("int").alias("_tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_tiles")).cast("int")
    dealt = (dealt.join(large, ["block", "key"], "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
             .withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
             .select("block", "key", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"),
                     "fingerprint", "node"))
    shard = ["block", "key", "i", "j"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mask, now, values, nodes = (1 << 64) - 1, None, [], []
        for batch in batches:
            out: list[tuple[int, int]] = []
            for *key, value, node in zip(*(batch[c].tolist() for c in (*shard, "fingerprint", "node"))):
                if key != now:
                    if len(nodes) > 1:
                        out.extend(_shard_links(values, nodes, radius))
                    now, values, nodes = key, [], []
                values.append(value & mask)
                nodes.append(node)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
        if len(nodes) > 1:
            yield pd.DataFrame(list(_shard_links(values, nodes, radius)), columns=["a", "b"], dtype="int64")

    return dealt.repartition(*shard).sortWithinPartitions(*shard).mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ
    in at most ``radius`` bits, the document's own id included. Equal texts share a
    fingerprint, so a group of copies counts as one node. Texts that are NULL or have no
    words have fingerprint 0 and are linked like any other. Rows with a NULL id are left
    out; repeated ids get one row each time. Other columns of ``docs`` are not read.
    """
    prints = saved(docs.where(F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("bigint").alias("doc_id"),
                           fingerprint(F.col(text_col), width).alias("fingerprint")))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(link_fingerprints(nodes, radius))
    labels = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    from tidemark.llm.rows import read_corpus
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", hex_fingerprint(F.col("fingerprint")))


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Repeated rows of that document are dropped too. Columns are those of ``docs``.
    """
    found = near_duplicates(docs, width, radius)
    keep = saved(found.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")))
    kept = docs.join(keep.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept if keep.where("_rows > 1").isEmpty() else kept.dropDuplicates(["doc_id"])
