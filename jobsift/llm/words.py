"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Texts arrive as Arrow strings. Word boundaries are ASCII characters in every rule used
here, so UTF-8 bytes can be classed one by one without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096
_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: neighbouring bytes that swap places change the hash
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)

WHITESPACE = (0x20, *range(0x09, 0x0E))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z are lower-cased first."""

    separators: tuple[int, ...]
    lower: bool

    def byte_values(self) -> np.ndarray:
        """A fixed random 64-bit value for each byte of a word; 0 for a separator."""
        values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        if self.lower:
            values[65:91] = values[97:123]
        values[list(self.separators)] = 0
        return values


#: Letters, digits and everything outside ASCII; case ignored.
ALPHANUMERIC = WordRule((*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)), lower=True)
#: Runs between white space, as written.
VERBATIM = WordRule(WHITESPACE, lower=False)
#: Lines, white space included.
LINES = WordRule((0x0A,), lower=False)
#: Runs between white space; case of A-Z ignored.
CASELESS = WordRule(WHITESPACE, lower=True)


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte ranges, and for each text its range of words."""

    first: int  # position of the first text in its column
    data: np.ndarray  # bytes of the texts
    text_at: np.ndarray  # where each text begins in data, and the end
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray  # where each text begins in hashes, and the end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `size` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out[: max(n - k, 0)] = out[: max(n - k, 0)] * _WORD_STEP + self.hashes[k:]
        left = np.repeat(self.at[1:], np.diff(self.at)) - np.arange(n)
        return mix(out), left >= size


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each text begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about SLICE_BYTES together; a longer text has a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, min(i + SLICE_TEXTS, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1))
        yield i, j
        i = j


class Splitter:
    """Splits texts into words by one rule; holds the tables that every slice uses."""

    def __init__(self, rule: WordRule):
        self.values = rule.byte_values()
        self.up = self.down = np.ones(1, np.uint64)

    def split(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
        """Words of the texts, in slices of bounded size."""
        data, offsets = text_buffers(texts)
        for i, j in slices(offsets):
            yield self.words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)

    def words(self, data: np.ndarray, text_at: np.ndarray, first: int = 0) -> Words:
        if len(data) > len(self.up):
            size = max(len(data), SLICE_BYTES)
            self.up, self.down = powers(_BASE, size), powers(_BASE_INVERSE, size)
        values = self.values[data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = text_at[:-1][text_at[:-1] < len(data)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        last = text_at[1:][text_at[1:] > 0] - 1
        stops[last] = inside[last]
        ends = np.flatnonzero(stops) + 1
        hashes = np.zeros(0, np.uint64)
        if len(starts):
            values *= self.up[: len(values)]
            hashes = mix(np.add.reduceat(values, starts) * self.down[starts])
        return Words(first, data, text_at, hashes, starts, ends, np.searchsorted(starts, text_at))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n places lie in [s, s + size) for any of the starts."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0
