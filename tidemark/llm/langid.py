"""Language identification word by word, with a linear-chain conditional random field.

Each word has features (itself, its affixes, its letter n-grams) whose learned weights speak
for the languages; learned transitions say how rarely a text switches. Forward-backward then
gives every word a probability for each language, so code-switched texts get their shares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import read_corpus, word_list

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
# Weights are kept in this many hashed places.
PLACES = 1 << 17
# Words of one text that are decoded as one chain; longer texts are decoded in such pieces.
CHAIN = 200_000
# Known words whose scores a task keeps at hand.
REMEMBERED = 400_000


def letter_words(text: str | None) -> list[str]:
    """The lower-cased words of a text. Signs such as \u00bd or \u00b2, which are numbers to Unicode, are none."""
    words = WORD.findall(text.lower()) if text else []
    return words if not words or text.isascii() else [w for w in words if w.isalpha() or any(map(str.isalpha, w))]


def word_features(word: str) -> list[int]:
    """Hashed places of the word itself, its prefixes and suffixes, and its letter trigrams."""
    w = f"<{word}>".encode("utf-8", "replace")
    parts = {b"w" + w, *(b"p" + w[:n] for n in (2, 3, 4, 5)), *(b"s" + w[-n:] for n in (2, 3, 4, 5)),
             *(w[i:i + 3] for i in range(len(w) - 2))}
    return [zlib.crc32(p) % PLACES for p in parts]


@dataclass
class Crf:
    """A trained model: languages, feature weights (PLACES x languages) and transitions."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, words: Sequence[str]) -> np.ndarray:
        """How strongly each word speaks for each language, the strongest being 1."""
        places = [word_features(w) for w in words]
        counts = np.fromiter(map(len, places), np.int64, len(places))
        flat = np.fromiter((p for ps in places for p in ps), np.int64, int(counts.sum()))
        return _strengths(self.weights, flat, counts)


def _strengths(weights: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(counts):
        return np.ones((0, weights.shape[1]))
    sums = np.add.reduceat(weights[flat], np.concatenate(([0], np.cumsum(counts)[:-1])), axis=0)
    sums = sums / np.sqrt(counts)[:, None]
    return np.maximum(np.exp(sums - sums.max(axis=1, keepdims=True)), 1e-6)


def forward_backward(emissions: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many chains laid end to end.

    ``first`` marks the word that begins each chain, where any language is as likely. The
    row of words is cut into equal pieces; the effect of each piece is a small matrix, so
    the pieces are walked side by side and then joined. The result is that of one long walk.
    """
    total, langs = emissions.shape
    steps = max(1, int(np.sqrt(total)))
    pieces = -(-total // steps)
    pad = pieces * steps - total
    e = np.concatenate([emissions, np.ones((pad, langs))]).reshape(pieces, steps, langs).swapaxes(0, 1)
    new = np.concatenate([first, np.ones(pad, dtype=bool)]).reshape(pieces, steps).T

    def step(message: np.ndarray, s: int) -> np.ndarray:
        out = message @ moves
        if new[s].any():
            out[new[s]] = message[new[s]].sum(-1, keepdims=True) / langs
        return out

    effect = np.broadcast_to(np.eye(langs), (pieces, langs, langs)).copy()
    for s in range(steps):
        effect = step(effect, s) * e[s][:, None, :]
        effect /= effect.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.empty((pieces, langs)), np.empty((pieces, langs))
    message = np.full(langs, 1 / langs)
    for k in range(pieces):
        ahead[k] = message
        message = message @ effect[k]
        message /= message.sum()
    message = np.ones(langs)
    for k in range(pieces - 1, -1, -1):
        behind[k] = message
        message = effect[k] @ message
        message /= message.sum()
    forward, backward = np.empty_like(e), np.empty_like(e)
    message = ahead
    for s in range(steps):
        message = step(message, s) * e[s]
        message /= message.sum(-1, keepdims=True)
        forward[s] = message
    message = behind
    for s in range(steps - 1, -1, -1):
        backward[s] = message
        back = message * e[s]
        message = back @ moves.T
        if new[s].any():
            message[new[s]] = back[new[s]].sum(-1, keepdims=True) / langs
        message /= message.sum(-1, keepdims=True)
    flat = lambda x: x.swapaxes(0, 1).reshape(-1, langs)[:total]
    return flat(forward), flat(backward)


def _summed(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, groups) for column in rows.T], axis=1)


def train(texts: Sequence[tuple[str, Sequence[str]]], rounds: int = 25, seed: int = 5,
          chain_words: int = 120, run_words: int = 12) -> Crf:
    """Fits a model on ``(language, words)`` pairs.

    The texts are cut into runs of up to ``run_words`` words and the runs of all languages
    are shuffled into common chains, so the transitions are learned from switches made this way.
    """
    languages = sorted({lang for lang, _ in texts})
    rng = np.random.default_rng(seed)
    runs = [(languages.index(lang), words[i:i + run_words])
            for lang, words in sorted(texts) for i in range(0, len(words), run_words)]
    order = rng.permutation(len(runs))
    words = [w for i in order for w in runs[i][1]]
    truth = np.array([runs[i][0] for i in order for _ in runs[i][1]], dtype=np.int64)
    types = sorted(set(words))
    at = {w: i for i, w in enumerate(types)}
    ids = np.fromiter((at[w] for w in words), np.int64, len(words))
    places = [word_features(w) for w in types]
    counts = np.fromiter(map(len, places), np.int64, len(places))
    flat = np.fromiter((p for ps in places for p in ps), np.int64, int(counts.sum()))
    owner = np.repeat(np.arange(len(types)), counts)
    langs = len(languages)
    used, flat = np.unique(flat, return_inverse=True)
    weights, moves = np.zeros((len(used), langs)), np.zeros((langs, langs))
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    first = np.arange(len(words)) % chain_words == 0
    goal = np.eye(langs)[truth]
    real = np.zeros((langs, langs))
    inner = np.flatnonzero(~first)
    np.add.at(real, (truth[inner - 1], truth[inner]), 1)
    for _ in range(rounds if words else 0):
        likely = np.exp(moves - moves.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        e = _strengths(weights, flat, counts)[ids]
        forward, backward = forward_backward(e, first, likely)
        share = forward * backward
        share /= share.sum(axis=1, keepdims=True)
        pair = forward[inner - 1][:, :, None] * likely * (e * backward)[inner][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected = pair.sum(axis=0)
        slope_m = real - likely * real.sum(axis=1, keepdims=True) + 0.5 * (real - expected)
        by_type = _summed(goal - share, ids, len(types)) / np.sqrt(counts)[:, None]
        slope = _summed(by_type[owner], flat, len(used)) - 1e-3 * weights
        seen_w += slope ** 2
        seen_m += slope_m ** 2
        weights += 0.5 * slope / np.sqrt(seen_w)
        moves += 0.5 * slope_m / np.sqrt(seen_m)
    likely = np.exp(moves - moves.max(axis=1, keepdims=True))
    spread = np.zeros((PLACES, langs), dtype=np.float32)
    spread[used] = weights
    return Crf(languages, spread, likely / likely.sum(axis=1, keepdims=True))


def training_sample(docs: DataFrame, per_language: int = 150, words_each: int = 150,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
                    ) -> list[tuple[str, list[str]]]:
    """At most ``per_language`` labelled documents of each language, chosen by a hash of the
    id, and from each a run of at most ``words_each`` words that begins at a hashed place."""
    lot = F.xxhash64(F.lit("language"), F.col(id_col))
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    chosen = (usable.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), lot.alias("_lot"))
              .withColumn("_rank", F.row_number().over(Window.partitionBy("_lang").orderBy("_lot", "_id")))
              .where(F.col("_rank") <= per_language).select("_id").distinct())
    words = word_list(F.col(text_col))
    start = F.pmod(lot, F.greatest(F.size("_words") - words_each, F.lit(0)) + 1).cast("int") + 1
    rows = (usable.join(F.broadcast(chosen), usable[id_col] == chosen["_id"])
            .select(F.col(lang_col).alias("lang"), F.col(id_col), words.alias("_words"))
            .select("lang", F.slice("_words", start, words_each).alias("words")).collect())
    found = [(r["lang"], letter_words(" ".join(r["words"]))) for r in rows]
    return [(lang, ws) for lang, ws in found if ws]


def predict(model: Crf, text: Column) -> Column:
    """``struct(lang_pred, score, certainty, n_words)`` of a text: the language with the greatest
    share of its words, that share, and the mean over the words of their likeliest language's
    probability. A text in several languages has a low share and yet a high certainty. A text
    that is NULL or has no letter gets ``und`` and 0."""
    langs = len(model.languages)

    @F.pandas_udf("lang_pred string, score double, certainty double, n_words bigint")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place: dict[str, int] = {}
        known = np.ones((0, langs))
        for texts in batches:
            if len(place) > REMEMBERED:
                place, known = {}, np.ones((0, langs))
            shares, sure, sizes = np.zeros((len(texts), langs)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            queue, owners, size = [], [], 0

            def settle() -> None:
                nonlocal queue, owners, size, known
                if not queue:
                    return
                fresh = [w for w in dict.fromkeys(w for ws in queue for w in ws) if w not in place]
                place.update(zip(fresh, range(len(place), len(place) + len(fresh))))
                known = np.concatenate([known, model.emissions(fresh)])
                ids = np.fromiter((place[w] for ws in queue for w in ws), np.int64, size)
                first = np.zeros(size, dtype=bool)
                lengths = np.fromiter(map(len, queue), np.int64, len(queue))
                starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
                first[starts] = True
                forward, backward = forward_backward(known[ids], first, model.moves)
                part = forward * backward
                part /= part.sum(axis=1, keepdims=True)
                np.add.at(shares, owners, np.add.reduceat(part, starts, axis=0))
                np.add.at(sure, owners, np.add.reduceat(part.max(axis=1), starts))
                queue, owners, size = [], [], 0

            for i, t in enumerate(texts):
                words = letter_words(t)
                sizes[i] = len(words)
                for at in range(0, len(words), CHAIN):
                    piece = words[at:at + CHAIN]
                    queue.append(piece)
                    owners.append(i)
                    size += len(piece)
                    if size >= CHAIN:
                        settle()
            settle()
            total = shares.sum(axis=1)
            best = shares.argmax(axis=1)
            score = shares[np.arange(len(texts)), best] / np.maximum(total, 1e-12)
            names = np.array([*model.languages, UNKNOWN], dtype=object)
            yield pd.DataFrame({"lang_pred": names[np.where(total > 0, best, langs)],
                                "score": np.where(total > 0, np.clip(score, 0, 1), 0.0),
                                "certainty": np.clip(sure / np.maximum(sizes, 1), 0, 1), "n_words": sizes})
    return run(text)


def identify(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from a model trained on ``labelled`` rows
    (doc_id, text, lang). Existing columns of these names are replaced. Without a labelled
    text every document gets ``und``."""
    sample = training_sample(labelled)
    docs = docs.drop("lang_pred", "score")
    if not sample:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    return docs.withColumn("_found", predict(train(sample), F.col(text_col))).select(
        *docs.columns, "_found.lang_pred", "_found.score")


def keep_identified(docs: DataFrame, labelled: DataFrame, min_certainty: float = 0.5) -> DataFrame:
    """Drops documents without any letter and those whose words fit none of the languages: the
    likeliest language of a word has a probability under a limit on average. A mean over n words
    is only known to about 1/sqrt(n), so the limit is that share below ``min_certainty``: one
    unseen word of a known language stays. Texts in several languages stay too. Without a
    labelled text every document with a letter stays. Columns are those of ``docs``."""
    sample = training_sample(labelled)
    if not sample:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    tagged = docs.select(F.struct(*docs.columns).alias("_row"), predict(train(sample), F.col("text")).alias("_found"))
    fits = F.col("_found.certainty") >= F.lit(min_certainty) * (1 - 1 / F.sqrt(F.greatest("_found.n_words", F.lit(1))))
    return tagged.where((F.col("_found.lang_pred") != UNKNOWN) & fits).select("_row.*")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs.select("doc_id", "text"), docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
