"""Phrases whose words belong together, mined from the counts of all word sequences.

Every place of a text gives one window: its language and the next four words. Windows are kept
as sorted streams, so all sequences that begin alike lie side by side, and one walk along a stream
counts the sequences of every length. Tasks sort and add up their own windows first, then
each takes a range of the whole order and merges the streams that fall into it; a very common
phrase arrives there as one row per lot of texts. The counts then meet as streams in prefix
order and in suffix order, joined by merging: a phrase with the counts of its parts, and with
those of the phrases that extend it by a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import free_name, read_corpus, saved

LONGEST = 4             # words of the longest phrase
LOT = 500_000           # windows that a task sorts together
RANGE_BYTES = 1 << 23   # text whose windows one range of the order should hold
LOOKS = 64              # windows looked at to place each border between ranges
COMMON = 1 << 15        # common words that streams name by number instead of spelling them out

# A-Z in lower case; punctuation and line ends, which no phrase crosses, as line ends.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if c in PIECE_ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256))

Columns = list[np.ndarray]


def pieces(text: bytes | None) -> list[list[bytes]]:
    """The words of each piece of a text, in order."""
    return [words for piece in (text or b"").translate(_PLAIN).split(b"\n") if (words := piece.split())]


def _ranks(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place among the different words in byte order, and these."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    return rank[coded.indices.to_numpy(zero_copy_only=False)], coded.dictionary.take(order)


def _tallied(columns: Columns, counts: np.ndarray) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Equal rows together, in order, with their counts added up, and the place of each input row."""
    wide = [c.astype(np.int64) for c in columns] + [np.zeros(len(counts), np.int64)] * (len(columns) % 2)
    order = np.lexsort([wide[i] << 32 | wide[i + 1] for i in range(len(wide) - 2, -1, -2)])
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.add.reduceat(counts[order], starts), place


def sorted_windows(texts: list[tuple[bytes, list[list[bytes]]]], borders: list[tuple[bytes, ...]], common: list[bytes]
                   ) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The different windows of ``(language, pieces)`` in order: the ranks of language and words
    (0 after the end of a piece), how often each occurs, where each range begins, the ranks of
    the common words, and all words by rank."""
    flat = [w for _, ps in texts for p in ps for w in p]
    lengths = np.array([len(p) for _, ps in texts for p in ps], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [sum(map(len, ps)) for _, ps in texts])
    rank, words = _ranks(pa.array([*flat, *(lang for lang, _ in texts), *(w for b in borders for w in b), *common, b""],
                                  pa.binary()))
    n = len(flat)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n)
    code = np.concatenate([rank[:n], np.zeros(LONGEST, dtype=np.int32)])
    columns = [rank[n:n + len(texts)][owner], *(np.where(left > j, code[j:j + n], 0) for j in range(LONGEST))]
    limits, listed = np.split(rank[n + len(texts):-1], [len(borders) * (LONGEST + 1)])
    limits = limits.reshape(-1, LONGEST + 1)
    columns = [np.concatenate([c, limits[:, j]]) for j, c in enumerate(columns)]
    columns, counts, place = _tallied(columns, np.concatenate([np.ones(n, np.int64), np.zeros(len(borders), np.int64)]))
    there = counts > 0
    begins = np.concatenate([[0], np.cumsum(there)[place[n:]] - there[place[n:]]]).astype(np.int64)
    return [c[there] for c in columns], counts[there], begins, listed, words


def prefix_counts(columns: Columns, counts: np.ndarray, words: pa.Array, least: int
                  ) -> Iterator[tuple[bytes, bytes | None, int]]:
    """``(language, phrase, count)`` of the phrases that begin the sorted windows at least
    ``least`` times, and per language the number of windows, without a phrase.

    A phrase that begins the first or the last window may go on in a neighbouring range, so
    it is given with any count.
    """
    new = np.zeros(len(counts), dtype=bool)
    new[:1] = True
    for k, column in enumerate(columns):
        new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
        wanted = sums >= least
        wanted[[0, -1] if len(wanted) else []] = True
        if k:
            wanted &= column[starts] > 0
        else:
            wanted[:] = True
        rows = [words.take(pa.array(c[starts[wanted]])).to_pylist() for c in columns[:k + 1]]
        for n, lang, *phrase in zip(sums[wanted].tolist(), *rows):
            yield lang, b" ".join(phrase) if k else None, n


def _look_around(docs: DataFrame, ranges: int, size: int) -> tuple[list[tuple[bytes, ...]], list[bytes]]:
    """Windows that divide the order into ranges of about equal numbers, and the commonest words,
    from a sample of places. They decide which task counts what and how words are written on
    the way, not what is counted."""
    n = docs.count()
    looks = ranges * LOOKS + 4 * COMMON
    share = min(1.0, looks / 32 / max(n, 1))
    rate = min(1.0, 6 * looks / max(size * share, 1))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for words in pieces(text):
                    for i in np.flatnonzero(rng.random(len(words)) < rate).tolist():
                        found.append([lang, *(words[i:i + LONGEST] + [b""] * LONGEST)[:LONGEST]])
            yield pa.record_batch([pa.array(found, pa.list_(pa.binary()))], ["window"])

    seen = sorted(tuple(map(bytes, r["window"])) for r in
                  docs.sample(share, seed=1).mapInArrow(look, "window array<binary>").collect())
    if not seen:
        return [], [b""]
    words = Counter(w for window in seen for w in window)
    return sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}), [w for w, _ in words.most_common(COMMON)]


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, n)``: phrases of up to four words that occur at least ``least`` times in
    texts of a language, and per language a row without phrase that counts all words."""
    spark = docs.sparkSession
    docs = docs.select(F.col(lang_col).cast("binary").alias("lang"), F.col(text_col).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    borders, common = _look_around(docs, ranges, size)

    def deal(texts: list) -> pa.RecordBatch:
        columns, counts, begins, listed, words = sorted_windows(texts, borders, common)
        number = np.full(len(words), -1, dtype=np.int64)
        number[listed] = np.arange(len(listed))
        rows = {"part": [], "words": [], "codes": [], "counts": []}
        for part, (a, b) in enumerate(zip(begins, [*begins[1:], len(counts)])):
            if a < b:
                windows = np.stack([c[a:b] for c in columns])
                codes = number[windows]
                spelt, codes[codes < 0] = np.unique(windows[codes < 0], return_inverse=True)
                codes[number[windows] < 0] += len(common)
                rows["part"].append(part)
                rows["words"].append(words.take(pa.array(spelt)))
                rows["codes"].append(codes.astype("<u2" if len(common) + len(spelt) <= 1 << 16 else "<u4").tobytes())
                rows["counts"].append(counts[a:b].astype("<i8").tobytes())
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows["words"])]).astype(np.int32),
                                         pa.concat_arrays([pa.array([], pa.binary()), *rows["words"]]))
        return pa.record_batch([pa.array(rows["part"], pa.int32()), lists, pa.array(rows["codes"], pa.binary()),
                                pa.array(rows["counts"], pa.binary())], ["part", "words", "codes", "counts"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = pieces(text.as_py())
                held.append((lang.as_py(), found))
                size += sum(map(len, found))
                if size >= LOT:
                    yield deal(held)
                    held, size = [], 0
        if size:
            yield deal(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["part"].to_pylist(), b["words"], b["codes"], b["counts"]))
        for _, streams in groupby(rows, key=lambda r: r[0]):
            _, lists, codes, counts = zip(*streams)
            rank, words = _ranks(pa.concat_arrays([pa.array([*common, b""], pa.binary()), *(x.values for x in lists)]))
            first = np.cumsum([1, *(len(x.values) for x in lists)])  # less the number of the first word spelt out
            counts = [np.frombuffer(c.as_py(), "<i8") for c in counts]
            parts = []
            for code, n, at in zip(codes, map(len, counts), first):
                code = code.as_py()
                code = np.frombuffer(code, f"<u{len(code) // n // (LONGEST + 1)}").reshape(LONGEST + 1, n)
                parts.append(rank[np.where(code < len(common), code, code.astype(np.int64) + at)])
            columns, sums, _ = _tallied(list(np.concatenate(parts, axis=1)), np.concatenate(counts))
            del lists, codes, counts, parts
            found = list(zip(*prefix_counts(columns, sums, words, least)))
            yield pa.record_batch([pa.array(found[0], pa.binary()), pa.array(found[1], pa.binary()),
                                   pa.array(found[2], pa.int64())], ["lang", "phrase", "n"])

    streams = docs.mapInArrow(sort, "part int, words array<binary>, codes binary, counts binary")
    counted = (streams.repartitionById(len(borders) + 1, F.col("part")).sortWithinPartitions("part")
               .mapInArrow(merge, "lang binary, phrase binary, n bigint"))
    return (counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))
            .select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "n"))


def _exact(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, kept: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut and ``n`` all words of
    the language. The score is the share of the parts' occurrences that belong to the phrase, in
    millionths. A phrase occurring at least ``kept`` percent as often inside a longer one is left
    to that. Ties go to the more frequent phrase, then to byte order. A NULL language counts as
    ``und``, a NULL text as empty. No phrases give no rows.
    """
    lang = free_name(docs, "_lang")
    docs = docs.withColumn(lang, F.coalesce(F.col(lang_col), F.lit("und")))
    counts = saved(phrase_counts(docs, least, text_col, lang))
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    known = counts.where("phrase is not null").withColumn("words", words)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size, k = F.size("words"), F.col("k")
    cuts = (known.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest")))
    # the same counts as two streams, met in the order of first parts and in that of last parts
    stream = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n)).hint("merge")
    scored = cuts.join(stream("first", "l"), ["lang", "first"]).join(stream("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # a longer phrase holding this one is no more frequent than one that has a single word more
    longer = (known.where(size > 2).select("lang", "n", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * kept)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(own)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_corpus(spark, data_dir, "documents"))
