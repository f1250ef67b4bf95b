"""Asking the whole corpus which hashes it shares, without a row for each hash.

Texts are dealt into chunks by their id. A chunk packs its distinct hashes into one byte
string for each range of hash values; all strings of a range meet in one task, which
answers each chunk with those of its hashes that concern it. A passage that stands in a
third of all texts is one hash for each chunk, so no range outgrows the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.frames import col

#: Texts in a chunk, on average: a few MB, held as a whole by one task.
CHUNK_TEXTS = 2000


def chunk_count(docs: DataFrame) -> int:
    return docs.count() // CHUNK_TEXTS + 1


def chunk_of(key: str, chunks: int) -> Column:
    return F.pmod(F.xxhash64(col(key)), F.lit(chunks)).cast("int")


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of so many equal ranges of 64-bit values each hash is in (ascending with the hash)."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def split_by_range(hashes: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """(range, from, to) of each range that occurs among ascending hashes."""
    which = range_of(hashes, ranges)
    return [(int(which[a]), a, b) for a, b in runs(which)]


def contained(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values are among the ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values


def group_starts(ascending: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(ascending):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ascending[1:] != ascending[:-1])))


def runs(ascending: np.ndarray) -> list[tuple[int, int]]:
    """From and to of each run of equal values."""
    begins = group_starts(ascending).tolist()
    return list(zip(begins, [*begins[1:], len(ascending)][: len(begins)], strict=True))
