"""Finding benchmark items that leaked into documents, with SQL functions only.

A document is looked at through windows as long as the item. Windows start where the item would
have to start for a common shingle to be in its place. Where the common shingles disagree about
that, as when parts of the item are swapped, windows also start at the common shingles themselves:
moving a window on to its first common shingle never makes it less similar.
Each window gets a SimHash, and a multi-index finds the items within the radius: two
fingerprints that differ in at most ``RADIUS`` bits agree in full on one of ``RADIUS + 1``
blocks. What it finds is verified with the exact similarity of the weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import lower_ascii, read_corpus, saved, word_list

# Texts with a shingle similarity of 0.8 differ in 10 of 64 bits on average; over 21 bits are
# as rare as one pair in ten thousand.
RADIUS = 21
BITS = 64


def given(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    def runs(ws: Column) -> Column:
        run = lambda w, i: F.xxhash64(w, *(F.get(ws, i + n) for n in range(1, width)))
        return (F.when(F.size(ws) >= width, F.slice(F.transform(ws, run), 1, F.size(ws) - (width - 1)))
                .when(F.size(ws) > 0, F.array(F.xxhash64(F.concat_ws(" ", ws))))
                .otherwise(F.array().cast("array<bigint>")))
    return given(words, runs)


def simhash(hashes: Column) -> Column:
    """64 bits, each 1 if over half of the hashes have it."""
    def bits(hs: Column) -> Column:
        votes = lambda b: F.aggregate(hs, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        one = lambda b: F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
        return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"), lambda value, b:
                           F.when(votes(b) * 2 > F.size(hs), value.bitwiseOR(one(b))).otherwise(value))
    return given(hashes, bits)


def blocks(value: Column, radius: int = RADIUS) -> Column:
    """The fingerprint's ``radius + 1`` blocks as ``struct(block, bits)``."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, low)
                              .bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def window_starts(size: Column, length: Column, aligned: Column, shared: Column, min_similarity: float) -> Column:
    """Where windows of ``length`` shingles start in a document of ``size`` shingles.

    ``aligned`` are the starts that put a common shingle in its place, ``shared`` the sorted
    places of all common shingles. If there are several of the former, windows from the latter
    are added, but for those with too few common shingles to reach ``min_similarity``.
    """
    least = F.ceil((F.least(size, length) + length) * min_similarity / (1 + min_similarity) - 1e-9).cast("int")
    enough = lambda p, i: F.get(shared, i + F.greatest(least, F.lit(1)) - 1) - p < length
    last = F.greatest(size - length, F.lit(0))
    own = F.transform(F.filter(shared, enough), lambda p: F.least(p, last))
    return F.when(F.size(aligned) > 1, F.array_union(aligned, own)).otherwise(aligned)


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, min_similarity: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, start, words)``: the most similar window of each
    document for each item it contains, with the window's first word and length in words.

    A-Z are lower-cased and any white space parts words. NULL, empty and blank texts on
    either side match nothing. An item or document shorter than ``width`` words is one
    shingle. Repeated documents or items give one row per pair of ids.
    """
    words = lambda text: word_list(lower_ascii(F.col(text)))
    wanted = saved(items.where(F.col("item_id").isNotNull()).select("item_id", words("text").alias("_words"))
                   .where(F.size("_words") > 0)
                   .select("item_id", F.size("_words").alias("length"), shingles(F.col("_words"), width).alias("item"))
                   .withColumn("item_print", simhash(F.col("item"))).distinct())
    anchors = wanted.select("item_id", "length", F.posexplode("item").alias("_at", "shingle"))
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    hashed = lambda df: df.select("doc_id", shingles(word_list(lower_ascii(F.col("_text"))), width).alias("_all"))
    met = saved(hashed(source).select("doc_id", F.posexplode_outer("_all").alias("_pos", "shingle"))
                .join(anchors, "shingle")
                .groupBy("doc_id", "item_id", "length")
                .agg(F.collect_set(F.greatest(F.col("_pos") - F.col("_at"), F.lit(0))).alias("_aligned"),
                     F.sort_array(F.collect_set("_pos")).alias("_shared")))
    found = hashed(source.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))
    span = F.greatest(F.col("length") - (width - 1), F.lit(1))
    starts = window_starts(F.size("_all"), span, F.col("_aligned"), F.col("_shared"), min_similarity)
    windows = (found.join(met, "doc_id")
               .withColumn("start", F.explode(starts))
               .withColumn("window", F.slice("_all", F.col("start") + 1, span))
               .select("doc_id", "item_id", "length", "start", "window")
               .withColumn("window_print", simhash(F.col("window"))))
    index = wanted.select("item_id", "item", "item_print", F.explode(blocks(F.col("item_print"))).alias("_block"))
    near = (windows.withColumn("_block", F.explode(blocks(F.col("window_print"))))
            .join(index, ["item_id", "_block"])
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["doc_id", "item_id", "start"]))
    return (near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("_s"), "length")).alias("_best"))
            .select("doc_id", "item_id", "_best.similarity", (-F.col("_best._s")).alias("start"),
                    F.col("_best.length").alias("words")))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaked = find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_items(spark, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the similarity."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
