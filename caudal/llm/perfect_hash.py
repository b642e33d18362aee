"""Minimal perfect hashing: distinct whole numbers onto 0 to n - 1 with a few bits for each.

Keys are dealt to buckets that tasks work on separately. In a bucket each key
hashes to a bit twice as many as there are keys; keys that are alone on theirs
keep it, and the others go on to the next level. A key's number is the count of
kept bits before its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_KEYS = 50_000
WORD = 64


def scramble(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each key, another one for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_bucket(keys: np.ndarray) -> list[np.ndarray]:
    """The kept bits of distinct ``keys``, one array of 64-bit words for each level."""
    levels = []
    while len(keys):
        size = -(-2 * len(keys) // WORD) * WORD
        at = (scramble(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[at]]
    return levels


class PerfectHash:
    """The hash function of all buckets, from ``(bucket, level, words)`` rows."""

    def __init__(self, buckets: int, rows: Iterable[tuple[int, int, bytes]]) -> None:
        self.buckets = buckets
        rows = sorted(rows, key=lambda row: (row[1], row[0]))
        words = [np.frombuffer(row[2], np.uint64) for row in rows]
        shape = (max((row[1] for row in rows), default=-1) + 1, buckets)
        self.starts, self.sizes = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        start = 0
        for (bucket, level, _), part in zip(rows, words):
            self.starts[level, bucket], self.sizes[level, bucket] = start, len(part)
            start += len(part)
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        kept = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(kept) - kept
        self.n_keys = int(kept.sum())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys that were not hashed."""
        found = np.full(len(keys), -1, np.int64)
        left, bucket = np.arange(len(keys)), keys % self.buckets
        for level in range(len(self.sizes)):
            here = self.sizes[level][bucket[left]]
            left, here = left[here > 0], here[here > 0]
            at = (scramble(keys[left], level) % (here * WORD).astype(np.uint64)).astype(np.int64)
            word, bit = self.starts[level][bucket[left]] + at // WORD, (at % WORD).astype(np.uint64)
            bits = self.words[word] >> bit
            alone = (bits & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[alone]] = (self.before[word] + np.bitwise_count(below))[alone]
            left = left[~alone]
        return found


def build(keys: DataFrame, stride: int = 1) -> PerfectHash:
    """Hash the distinct long values of the only column of ``keys``, a written table.

    ``stride`` is a step that many keys may have in common; buckets are dealt across it.
    """
    column = keys.columns[0]
    buckets = keys.count() // BUCKET_KEYS + 1
    while math.gcd(buckets, stride) > 1:
        buckets += 1

    def build_one(group: pd.DataFrame) -> pd.DataFrame:
        levels = build_bucket(group["key"].to_numpy())
        return pd.DataFrame({"bucket": group["bucket"].iloc[0], "level": range(len(levels)), "words": [w.tobytes() for w in levels]})

    dealt = keys.select(F.col(column).alias("key"), F.pmod(column, F.lit(buckets)).cast("int").alias("bucket"))
    rows = dealt.groupBy("bucket").applyInPandas(build_one, "bucket int, level int, words binary")
    return PerfectHash(buckets, (tuple(row) for row in rows.collect()))  # a few bits for each key
