"""Order MinHash: document fingerprints that feel edits and not only shared content.

The k-mers of a text are numbered by occurrence, so repeats count. Every slot of the signature
orders all k-mers by its own hash, selects the two minimal ones, puts them back into text order
and hashes the pair: two texts agree on a slot only if they share the k-mers and their order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

K = 8        # bytes per k-mer
SLOTS = 64   # pairs of k-mers per signature
PIECE = 2048  # k-mers ranked for all slots at once

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x *= _B
    x ^= x >> np.uint64(27)
    x *= _C
    x ^= x >> np.uint64(31)
    return x


# Each slot's order of the k-mers: their hash times an odd factor, modulo 2**32.
_FACTOR = _mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * _A)[:, None].astype(np.uint32) | np.uint32(1)
_LAST = np.uint32(0xFFFFFFFF)


def _numbered_kmers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every k-mer, the same k-mer hashing differently each time it occurs.

    Zero bytes before the text give its first letters k-mers of their own, so that very
    short texts have something to share too.
    """
    b = np.frombuffer(bytes(K - 1) + data, np.uint8).astype(np.uint64)
    two = b[:-1] | b[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    hashes = _mix((four[:-4] | four[4:] << np.uint64(32)) + _A)
    # sorting hash and place together brings equal k-mers together in text order
    bits = np.uint64(max(1, int(len(hashes) - 1).bit_length()))
    keyed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    place = (keyed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    value = keyed >> bits
    again = np.flatnonzero(value[1:] == value[:-1]) + 1
    hashes = hashes[place]
    if len(again):
        # how often it occurred before: the length of the unbroken run of repeats up to here
        step = np.arange(len(again))
        breaks = np.concatenate(([True], np.diff(again) != 1))
        nth = step - np.maximum.accumulate(np.where(breaks, step, 0)) + 1
        hashes[again] = _mix(hashes[again] + nth.astype(np.uint64) * _A)
    return hashes, place


def signature(text: str | None) -> bytes:
    """The text's fingerprint: ``SLOTS`` numbers of two bytes.

    Every slot ranks all k-mers by a hash of its own and takes the two lowest. Long texts are
    ranked piece by piece, the lowest of the pieces then against each other, so memory does
    not grow with the text. The one k-mer of a one-byte text is paired with itself. NULL counts
    as empty; an empty text has the signature of zeros.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return bytes(2 * SLOTS)
    hashes, places = _numbered_kmers(data)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    slots = np.arange(SLOTS)
    ranks, kmers = [], []
    for start in range(0, len(short), PIECE):
        rank = short[start:start + PIECE] * _FACTOR
        for _ in range(2):
            lowest = rank.argmin(axis=1)
            ranks.append(rank[slots, lowest])
            kmers.append(lowest + start)
            rank[slots, lowest] = _LAST
    kmers, ranks = np.array(kmers), np.array(ranks)
    if len(kmers) > 2:
        kmers = np.take_along_axis(kmers, ranks.argsort(axis=0, kind="stable")[:2], axis=0)
    one, two = kmers
    swap = places[two] < places[one]
    tuples = _mix(hashes[np.where(swap, two, one)] * _A + hashes[np.where(swap, one, two)])
    return (tuples >> np.uint64(48)).astype(">u2").tobytes()


def fingerprint(text: Column) -> Column:
    """``signature`` as a column of BINARY."""
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t) for t in texts], dtype=object)
    return run(text)


def agreement(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """The share of slots on which signatures agree, pair by pair."""
    both = [np.frombuffer(b"".join(x), ">u2").reshape(-1, SLOTS) for x in (a, b)]
    return (both[0] == both[1]).mean(axis=1)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, how alike two fingerprints are; NULL if either is NULL."""
    @F.pandas_udf("double")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        out = np.full(len(x), np.nan)
        there = (x.notna() & y.notna()).to_numpy()
        if there.any():
            out[there] = agreement(list(map(bytes, x[there])), list(map(bytes, y[there])))
        return pd.Series(out).astype(object).where(there, None)
    return run(a, b)
