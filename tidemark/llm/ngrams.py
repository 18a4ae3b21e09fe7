"""A word-pair language model in a compact trie, trained on the corpus it scores.

The first level holds every word with its count, the second the words seen after each. Sorted
numbers are kept as Elias-Fano lists: the low bytes as they are, the high bits in unary. Words
after a context are stored relative to it, so the whole second level is one rising list; rising
pointers bound each context's part of it, and a lookup is a successor search within that part.
Counts of pairs are quantised to one byte.

Both levels are cut into shards by hash, each built by one task and written to the shared
folder. Scoring tasks map the files into memory and touch only what their texts need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import qualified, read_corpus
from tidemark.session import new_run_dir

END = 1        # counted once per text, after its last word
BEGIN = 2      # the context of the first word
PRIOR = 200.0  # weight of the single-word model when pairs are smoothed
TOKENS = 1_000_000  # tokens that a task looks at together
STEP = 1.09    # ratio between neighbouring quantised counts; exact up to about ten

_U = np.uint64


class RisingList:
    """An Elias-Fano list of rising 64-bit numbers, kept in three arrays."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.low, self.high, self.zeros = low, high, zeros
        self.shift = _U(8 * low.shape[1])

    @classmethod
    def of(cls, values: np.ndarray) -> "RisingList":
        values = values.astype(_U)
        spread = int(values[-1]) // max(1, len(values)) if len(values) else 0
        width = min(7, -(-spread.bit_length() // 8))
        low = values[:, None].view(np.uint8).reshape(-1, 8)[:, :width].copy()
        top = (values >> _U(8 * width)).astype(np.int64)
        length = (int(top[-1]) if len(top) else 0) + len(values) + 64
        bits = np.zeros(-(-length // 64) * 64, dtype=np.uint8)
        bits[top + np.arange(len(values))] = 1
        words = bits.reshape(-1, 64)
        return cls(low, np.packbits(words, axis=1, bitorder="little"),
                   np.concatenate(([0], np.cumsum(64 - words.sum(axis=1, dtype=np.int64)))))

    def _begin(self, top: np.ndarray) -> np.ndarray:
        """How many members have a high part below ``top``: the zeros before it end there."""
        top = np.minimum(top, self.zeros[-1] - 1)
        word = np.searchsorted(self.zeros, top, side="left") - 1
        word = np.maximum(word, 0)
        clear = 1 - np.unpackbits(self.high[word], axis=1, bitorder="little")
        nth = top - self.zeros[word]
        place = (np.cumsum(clear, axis=1, dtype=np.int16) >= nth[:, None]).argmax(axis=1) + 1
        return np.where(top == 0, 0, word * 64 + place - top)

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), dtype=np.uint8)
        out[:, :self.low.shape[1]] = self.low[at]
        return out.view("<u8").ravel()

    def find(self, values: np.ndarray, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """The place of each value, or -1: the successor within [begin, end) must be the value."""
        size = len(self.low)
        if not size or not len(values):
            return np.full(len(values), -1, dtype=np.int64)
        top = (values >> self.shift).astype(np.int64)
        lo, hi = self._begin(top), self._begin(top + 1)
        if begin is not None:
            lo, hi = np.maximum(lo, begin), np.minimum(hi, end)
        stop, rest = hi.copy(), values & ((_U(1) << self.shift) - _U(1))
        while (lo < hi).any():
            middle = (lo + hi) // 2
            less = (self._low(np.minimum(middle, size - 1)) < rest) & (lo < hi)
            hi = np.where(less | (lo >= hi), hi, middle)
            lo = np.where(less, middle + 1, lo)
        found = lo < stop
        found[found] = self._low(lo[found]) == rest[found]
        return np.where(found, lo, -1)

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        return {f"{name}_low": self.low, f"{name}_high": self.high, f"{name}_zeros": self.zeros}


def quantised(counts: np.ndarray) -> np.ndarray:
    return np.minimum(255, np.rint(np.log(counts) / np.log(STEP))).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return STEP ** codes.astype(np.float64)


def token_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words (A-Z lower-cased) and of its end."""
    digest = xxhash.xxh64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.array([*map(digest, words), END], dtype=_U)


def _context(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    out = np.concatenate(([_U(BEGIN)], tokens[:-1]))
    out[firsts] = BEGIN
    return out


def _pair_shard(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    return (((context ^ (word >> _U(7))) * _U(0x9E3779B97F4A7C15)) >> _U(33)).astype(np.int64) % shards


def _lots(texts: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in lots of about TOKENS tokens: first and last text, tokens and where texts begin."""
    held, size, since = [], 0, 0
    for i, text in enumerate(texts):
        held.append(token_hashes(text))
        size += len(held[-1])
        if size >= TOKENS or i == len(texts) - 1:
            yield since, i + 1, np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            held, size, since = [], 0, i + 1


def _tallied(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal keys together, in order, with their counts added up."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))))
    return [k[new] for k in keys], np.add.reduceat(counts[order], new)


def build(docs: DataFrame, path: str, shards: int, text_col: str = "text") -> list[dict]:
    """Counts words and pairs of ``docs`` and writes the trie below ``path``. Returns a row per
    shard: level (1 or 2), shard, file, words (different ones) and tokens.

    Tasks first add up their own counts, so a very common pair reaches its shard once per lot
    of texts. Nothing is pruned: the trie grows with the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, tokens, firsts in _lots(batch["text"]):
                rows = []
                (word,), n = _tallied([tokens], np.ones(len(tokens), dtype=np.int64))
                home = (word >> _U(20)).astype(np.int64) % shards
                for s in np.unique(home):
                    at = home == s
                    rows.append((1, s, word[at].tobytes(), b"", n[at].astype("<u4").tobytes()))
                (context, after), n = _tallied([_context(tokens, firsts), tokens & _U(0xFFFFFFFF)],
                                               np.ones(len(tokens), dtype=np.int64))
                home = _pair_shard(context, after, shards)
                for s in np.unique(home):
                    at = home == s
                    rows.append((2, s, context[at].tobytes(), after[at].astype("<u4").tobytes(), n[at].astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["level", "shard", "a", "b", "n"])

    def write(level: int, shard: int, parts: list[tuple[bytes, bytes, bytes]]) -> dict:
        a, b, n = (b"".join(p[i] for p in parts) for i in range(3))
        keys, counts = [np.frombuffer(a, "<u8")], np.frombuffer(n, "<u4").astype(np.int64)
        if level == 2:
            keys.append(np.frombuffer(b, "<u4").astype(_U))
        keys, counts = _tallied(keys, counts)
        if level == 1:
            arrays = RisingList.of(keys[0]).arrays("word") | {"count": counts}
        else:
            begins = np.flatnonzero(np.concatenate(([True], keys[0][1:] != keys[0][:-1])))
            place = np.repeat(np.arange(len(begins)), np.diff([*begins, len(counts)]))
            arrays = (RisingList.of(keys[0][begins]).arrays("context")
                      | {"pointer": np.array([*begins, len(counts)], dtype=np.int64 if len(counts) >> 31 else np.int32)}
                      | RisingList.of((place.astype(_U) << _U(32)) | keys[1]).arrays("after") | {"count": quantised(counts)})
        store, base = fs.FileSystem.from_uri(path)
        name = f"{level}-{shard}-{uuid.uuid4().hex}"
        store.create_dir(f"{base}/{name}")
        for k, v in arrays.items():
            with store.open_output_stream(f"{base}/{name}/{k}.npy") as out:
                np.save(out, v)
        return {"level": level, "shard": shard, "file": name, "words": len(counts), "tokens": int(counts.sum())}

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, parts = None, []
        for batch in batches:
            for level, shard, a, b, n in zip(*(batch[c] for c in batch.columns)):
                if (level, shard) != now:
                    if parts:
                        yield pd.DataFrame([write(*now, parts)])
                    now, parts = (level, shard), []
                parts.append((a, b, n))
        if parts:
            yield pd.DataFrame([write(*now, parts)])

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "level int, shard int, a binary, b binary, n binary")
    return [r.asDict() for r in counted.repartition(2 * shards, "level", "shard").sortWithinPartitions("level", "shard")
            .mapInPandas(merge, "level int, shard int, file string, words bigint, tokens bigint").collect()]


class Trie:
    """The shards below ``path``, mapped into memory."""

    def __init__(self, path: str, files: list[dict]):
        store, base = fs.FileSystem.from_uri(path)
        self.copy = None
        if not isinstance(store, fs.LocalFileSystem):
            self.copy = tempfile.TemporaryDirectory()
            fs.copy_files(base, self.copy.name, source_filesystem=store)
            base = self.copy.name
        self.words, self.pairs = {}, {}
        for f in files:
            a = {n[:-4]: np.load(f"{base}/{f['file']}/{n}", mmap_mode="r") for n in os.listdir(f"{base}/{f['file']}")}
            rising = lambda name: RisingList(*(a[f"{name}_{p}"] for p in ("low", "high", "zeros")))
            if f["level"] == 1:
                self.words[f["shard"]] = rising("word"), a["count"]
            else:
                self.pairs[f["shard"]] = rising("context"), a["pointer"], rising("after"), a["count"]

    def word_counts(self, words: np.ndarray, shards: int) -> np.ndarray:
        out, home = np.zeros(len(words), dtype=np.int64), (words >> _U(20)).astype(np.int64) % shards
        for s, (known, counts) in self.words.items():
            at = np.flatnonzero(home == s)
            found = known.find(words[at])
            out[at[found >= 0]] = counts[found[found >= 0]]
        return out

    def pair_counts(self, context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
        word = word & _U(0xFFFFFFFF)
        out, home = np.zeros(len(word)), _pair_shard(context, word, shards)
        for s, (contexts, pointers, after, codes) in self.pairs.items():
            at = np.flatnonzero(home == s)
            place = contexts.find(context[at])
            at, place = at[place >= 0], place[place >= 0]
            found = after.find((place.astype(_U) << _U(32)) | word[at], pointers[place], pointers[place + 1])
            out[at[found >= 0]] = restored(codes[found[found >= 0]])
        return out


def score(docs: DataFrame, training: DataFrame, text_col: str = "text", prior: float = PRIOR) -> DataFrame:
    """``docs`` with a column ``lm``: ``struct(n_tokens, n_known, train_tokens, base_score, score)``.

    ``score`` is the log10 probability of the text and its end under the pair model learned
    from ``training``: a pair's count and ``prior`` times the word's own probability, over the
    context's count and ``prior``. ``base_score`` is that of the single words. A NULL text is
    empty and has one token, its end. An empty training table makes every word unknown.
    """
    spark = docs.sparkSession
    path = qualified(spark, new_run_dir(spark, "trie"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = build(training, path, shards, text_col)
    level = [f for f in files if f["level"] == 1]
    total, different = sum(f["tokens"] for f in level), sum(f["words"] for f in level)

    @F.pandas_udf("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = Trie(path, files)
        ends = trie.word_counts(np.array([END], dtype=_U), shards)[0]
        for batch in batches:
            out = [pd.DataFrame({"n_tokens": [], "n_known": [], "train_tokens": [], "base_score": [], "score": []})]
            for _, _, tokens, firsts in _lots(batch):
                words, of_word = np.unique(tokens, return_inverse=True)
                counts = trie.word_counts(words, shards)[of_word]
                context = _context(tokens, firsts)
                before = np.concatenate(([0], counts[:-1]))
                before[firsts] = ends  # as many texts begin as end
                alone = (counts + 0.1) / (total + 0.1 * (different + 1))
                # each different pair is looked up once, in order, whatever its number in the lot
                _, one, of_pair = np.unique(context * _U(0x9E3779B97F4A7C15) + tokens, return_index=True, return_inverse=True)
                pairs = trie.pair_counts(context[one], tokens[one], shards)[of_pair]
                pairs = np.minimum(pairs, before)  # a quantised count may be rounded up
                both = (pairs + prior * alone) / (before + prior)
                add = lambda x: np.add.reduceat(x, firsts)
                out.append(pd.DataFrame({"n_tokens": add(np.ones(len(tokens), dtype=np.int64)), "n_known": add((counts > 0).astype(np.int64)),
                                         "train_tokens": total, "base_score": add(np.log10(alone)), "score": add(np.log10(both))}))
            yield pd.concat(out[1:] or out, ignore_index=True)

    return docs.withColumn("lm", run(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 10 == 0


def document_scores(spark, data_dir: str) -> DataFrame:
    """How probable every document is to a model that learned from nine tenths of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"))
    return score(docs, docs.where(~apart)).select("doc_id", apart.alias("held_out"), "lm.*")
