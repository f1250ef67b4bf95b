"""Suffix arrays by induced sorting, with numpy.

Suffixes are classed as smaller or larger than their right neighbour. The leftmost smaller
ones are sorted through the substrings between them; all others follow from these in two
passes over the buckets of first symbols. A bucket's suffixes move together, so the work per
symbol is done by numpy.
"""

from __future__ import annotations

import numpy as np

from jobsift.llm.words import mix, powers

_BASE = 0xA24BAED4963EE407
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class RangeHashes:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self, text: np.ndarray):
        self.down = powers(_BASE_INVERSE, len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(text)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that begins a place later; the last one is."""
    step = np.diff(text.astype(np.int64))
    place = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    decides = np.minimum.accumulate(place[::-1])[::-1]
    return np.append(step[decides] > 0, True)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the order of the leftmost smaller ones."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.full(len(text), -1, np.int64)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=len(counts)))
    present = np.flatnonzero(counts)

    def before(batch: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes one place further left, of one class, by first symbol and in the order given."""
        left = batch[batch > 0] - 1
        left = left[smaller[left] == kind]
        symbol = text[left]
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        sizes = np.bincount(symbol, minlength=len(counts))
        return left[order], symbol, np.arange(len(order)) - (np.cumsum(sizes) - sizes)[symbol], sizes

    head = starts.copy()
    for c in present:
        at = starts[c]
        while at < head[c]:
            batch, at = out[at : head[c]], head[c]
            left, symbol, place, sizes = before(batch, False)
            out[head[symbol] + place] = left
            head += sizes
        left, symbol, place, sizes = before(seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]], False)
        out[head[symbol] + place] = left
        head += sizes
    tail = ends.copy()
    last = text[-1]
    tail[last] -= 1
    out[tail[last]] = len(text) - 1
    for c in present[::-1]:
        at = ends[c]
        while at > tail[c]:
            batch, at = out[tail[c] : at][::-1], tail[c]
            left, symbol, place, sizes = before(batch, True)
            out[tail[symbol] - 1 - place] = left
            tail -= sizes
        left, symbol, place, sizes = before(out[starts[c] : head[c]][::-1], True)
        out[tail[symbol] - 1 - place] = left
        tail -= sizes
    return out


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order. The last symbol must be 0 and stand nowhere else."""
    if len(text) < 3:
        return np.arange(len(text))[::-1].copy()
    smaller = _smaller_than_next(text)
    first = np.zeros(len(text), bool)
    first[1:] = smaller[1:] & ~smaller[:-1]
    leftmost = np.flatnonzero(first)
    order = _induce(text, smaller, leftmost)
    order = order[first[order]]
    # The substrings from one leftmost smaller suffix to the next, equal ones under one number.
    follows = np.zeros(len(text), np.int64)
    follows[leftmost] = np.append(leftmost[1:] + 1, len(text))
    key = RangeHashes(text).of(order, follows[order]) + (follows[order] - order).astype(np.uint64)
    number = np.zeros(len(text), np.int64)
    number[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
    reduced = number[leftmost]
    symbols = int(reduced.max()) + 1
    if symbols == len(reduced):
        ranked = np.argsort(reduced)
    elif symbols * 64 < len(reduced):
        ranked = sort_suffixes(reduced)
    else:
        ranked = _sort_by_doubling(reduced)
    return _induce(text, smaller, leftmost[ranked])


def _sort_by_doubling(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text with many different symbols, where buckets are too small to move together."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or step * 2 >= n:
            return order
        step *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix before its own in order (-1: none) and how much both have in common.

    Where the symbols to the left are equal too, the length is one less than a place earlier;
    only the others are measured.
    """
    n = len(text)
    above = np.full(n, -1, np.int64)
    above[order[1:]] = order[:-1]
    places = np.arange(n)
    measured = (places == 0) | (above <= 0)
    measured[1:] |= text[places[1:] - 1] != text[np.maximum(above[1:], 1) - 1]
    own = np.flatnonzero(measured)
    other = above[own]
    hashes = RangeHashes(text)
    limit = np.where(other < 0, 0, n - np.maximum(own, other))
    low, high = np.zeros(len(own), np.int64), limit.copy()

    def common(which: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether so much is common; narrows the range of the lengths."""
        a, b = own[which], other[which]
        same = hashes.of(a, a + size) == hashes.of(b, b + size)
        low[which[same]] = size[same]
        high[which[~same]] = size[~same] - 1
        return same

    near, size = np.flatnonzero(limit > 0), 8
    while len(near):  # most have little in common
        same = common(near, np.minimum(size, limit[near]))
        near, size = near[same & (limit[near] > size)], size * 8
    while len(open_ := np.flatnonzero(low < high)):
        common(open_, (low[open_] + high[open_] + 1) // 2)
    since = np.maximum.accumulate(np.where(measured, places, 0))
    length = np.zeros(n, np.int64)
    length[own] = low
    return above, np.maximum(length[since] - (places - since), 0)
