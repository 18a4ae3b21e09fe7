"""Document quality by a regularised quadratic discriminant over statistics of the text.

Good and bad documents each get a mean and a covariance of their own, so a statistic may be
tightly bound in one class and loose in the other. Each covariance is shrunk towards the pooled
one and then towards its diagonal, which keeps it invertible when a class has few documents.
A document's score comes from the difference of the two log-densities, whose Mahalanobis
distances use Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import free_name, read_corpus, saved

STATISTICS = ("words", "word_length", "short_words", "distinct_words", "distinct_pairs", "capitals", "digits",
              "marks", "symbols", "shouts")

_BYTE = np.arange(256)
_CAPITALS = (_BYTE >= 65) & (_BYTE <= 90)
_LETTERS = _CAPITALS | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 0xC0)  # the first byte of a longer character
_DIGITS = (_BYTE >= 48) & (_BYTE <= 57)
_MARKS = np.isin(_BYTE, list(b".,;:?'\"-()"))
_SHOUTS = _BYTE == ord("!")
_SYMBOLS = (_BYTE > 32) & (_BYTE < 127) & ~(_LETTERS | _DIGITS | _MARKS | _SHOUTS)
_KINDS = np.stack([_LETTERS, _CAPITALS, _DIGITS, _MARKS, _SYMBOLS, _SHOUTS], axis=1).astype(np.int64)


# Shares usual in prose. A text's shares are drawn towards them as if it had so many more words,
# so that a text of a few words is not extreme for what it happens to lack or hold.
USUAL = {"short_words": 0.4, "distinct_words": 0.8, "distinct_pairs": 0.95, "capitals": 0.05, "digits": 0.01,
         "marks": 0.15, "symbols": 0.01, "shouts": 0.01}
DRAWN = 10


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text, transformed to be roughly normal: counts as logarithms,
    shares as square roots. NULL counts as empty, and an empty text has the usual values."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    n = len(words)
    letters, capitals, digits, marks, symbols, shouts = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS).tolist()
    shares = {"short_words": (sum(len(w) < 4 for w in words), n), "distinct_words": (len(set(words)), n),
              "distinct_pairs": (len(set(zip(words, words[1:]))), max(n - 1, 0)), "capitals": (capitals, letters),
              "digits": (digits, letters + digits), "marks": (marks, n), "symbols": (symbols, n), "shouts": (shouts, n)}
    return [float(np.log1p(n)), float(np.log((letters + digits + 5 * DRAWN) / (n + DRAWN))),
            *(((part + DRAWN * USUAL[name]) / (of + DRAWN)) ** 0.5 for name, (part, of) in shares.items())]


def statistics(text: Column) -> Column:
    """``text_statistics`` as a column of ARRAY<DOUBLE>."""
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)
    return run(text)


@dataclass
class Discriminant:
    """A fitted model: per class (0 and 1) the mean, the inverse of the covariance's Cholesky
    factor, and the log of the class's share times its density at the mean."""

    means: np.ndarray
    factors: np.ndarray
    peaks: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, to_pooled: float = 0.5,
            to_diagonal: float = 0.1, floor: float = 1e-4) -> "Discriminant":
        """Fits from the classes' numbers of documents (2), sums (2 x d) and sums of products
        (2 x d x d) of the statistics. ``floor`` is the least variance, for statistics that never vary."""
        means = sums / counts[:, None]
        spread = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), spread, 1)
        spread = (1 - to_pooled) * spread + to_pooled * pooled
        own = np.einsum("kii->ki", spread)
        spread = (1 - to_diagonal) * spread + np.stack([np.diag(to_diagonal * v + floor) for v in own])
        lower = np.linalg.cholesky(spread)
        peaks = np.log(counts / counts.sum()) - np.log(np.einsum("kii->ki", lower)).sum(axis=1)
        return cls(means, np.linalg.inv(lower), peaks)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        away = np.einsum("kij,knj->kni", self.factors, rows[None] - self.means[:, None])
        logs = self.peaks[:, None] - 0.5 * (away ** 2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def class_moments(rows: DataFrame, stats_col: str = "stats", label_col: str = "label") -> tuple[np.ndarray, ...]:
    """``(counts, sums, squares)`` per class over all rows with a label of 0 or 1.

    Each task adds up its own rows; the driver gets one number per class and product, however
    many rows there are.
    """
    d = len(STATISTICS)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            x = np.ones((len(batch), d + 1))
            if len(batch):
                x[:, 1:] = np.stack(batch["stats"].to_numpy())
            for label in (0, 1):
                part = x[(batch["label"] == label).to_numpy()]
                total[label] += part.T @ part
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    wanted = rows.select(F.col(stats_col).alias("stats"), F.col(label_col).alias("label")).where("label in (0, 1)")
    found = wanted.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * (d + 1) ** 2)
    for r in found:
        total[r["place"]] = r["value"]
    total = total.reshape(2, d + 1, d + 1)
    return total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:]


def rate(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text",
         id_col: str = "doc_id", out: str = "score") -> DataFrame:
    """``docs`` without the text, with ``score`` from 0 to 1: how likely a document has label 1.

    ``labels`` holds ids and labels of the documents to learn from; all of them are used, and
    those that are neither 0 nor 1 are ignored. A NULL text counts as empty. If only one label
    occurs every document gets that label, and without any label 0.5. A column named like
    ``out`` is replaced.
    """
    docs = docs.drop(out)
    stats = free_name(docs, "_stats")
    rows = saved(docs.withColumn(stats, statistics(F.col(text_col))).drop(text_col))
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).where("_label in (0, 1)")
    learn = rows.select(F.col(id_col).alias("_id"), stats).join(known, "_id")
    counts, sums, squares = class_moments(learn, stats, "_label")
    if not counts.all():
        certain = 0.5 if not counts.any() else float(counts[1] > 0)
        return rows.withColumn(out, F.lit(certain)).drop(stats)
    model = Discriminant.fit(counts, sums, squares)

    @F.pandas_udf("double")
    def run(found: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(found.to_numpy())) if len(found) else [], dtype="float64")

    return rows.withColumn(out, run(F.col(stats))).drop(stats)


def document_quality(spark, data_dir: str, accept: float = 0.3) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out of training."""
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    rated = rate(docs, read_corpus(spark, data_dir, "labels").where(~apart))
    return rated.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
