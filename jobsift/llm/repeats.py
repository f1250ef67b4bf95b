"""Removes long byte strings that occur more than once anywhere in a corpus.

Every window of the given length belongs to the smallest hash among its long substrings, so
equal windows belong to the same one wherever they stand. Neighbouring windows of one hash
form a stretch. Stretches whose hash occurs once in the corpus are done with, and so are those
that only have identical copies. The others meet by hash in a suffix array, where a window is
repeated if its suffix has the full length in common with a neighbour. Where a common passage
stands in so many surroundings that its stretches would not fit into one array, the 64-bit
hashes of their windows are counted instead, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.chunks import chunk_count, contained, group_starts, runs, split_by_range
from jobsift.llm.frames import col, field, free_name, without
from jobsift.llm.suffix_array import RangeHashes, common_prefixes, sort_suffixes
from jobsift.plans.tables import load

REPEAT_BYTES = 400
#: Length of the substrings that windows are assigned by, as a share of the window. Shorter common passages bring nothing together.
SEED_SHARE = 0.5
#: Bytes in one suffix array. Stretches of one hash that are longer together are compared by the hashes of their windows.
ARRAY_SYMBOLS = 1 << 20

_SEED = np.dtype([("seed", "u8"), ("digest", "u8"), ("several", "u1"), ("inner", "u1")])
_STRETCH = np.dtype([("seed", "u8"), ("digest", "u8"), ("size", "u4"), ("several", "u4")])


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", repeat_bytes: int = REPEAT_BYTES, over_words: int = 0) -> DataFrame:
    """Takes out every byte covered by a string of `repeat_bytes` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross rows, may overlap, and are judged on the texts as
    given: all occurrences go, the first one too. Adds n_bytes, n_removed, n_spans (maximal
    removed runs) and rest (the remaining bytes); the text becomes `rest` read as UTF-8, where
    characters that lost some of their bytes are left out. Null texts stay null and count as
    empty. Repeated rows remove each other if long enough. Other columns stay; those named like
    an added one are replaced. With `over_words`, removed runs that hold no more whole words than
    that stay.
    """
    chunks = chunk_count(docs)
    chunk = free_name(docs, "chunk")
    names = without(docs, "n_bytes", "n_removed", "n_spans", "rest")
    seed = max(1, int(repeat_bytes * SEED_SHARE))
    # Rows that share an id may be many: the text decides their chunk as well.
    texts = docs.select(F.pmod(F.xxhash64(col(key), F.xxhash64(col(text))), F.lit(chunks)).cast("int").alias(chunk), *(col(c) for c in names))

    most = ARRAY_SYMBOLS
    seeds = texts.groupBy(chunk).applyInArrow(lambda t: _seeds(t, chunk, text, repeat_bytes, seed, chunks), "part int, chunk int, stretches binary")
    shared = seeds.groupBy("part").applyInArrow(lambda t: _shared_seeds(t, repeat_bytes, most), "chunk int, searched binary, counted binary, copied binary")
    stretches = texts.groupBy(chunk).cogroup(shared.groupBy("chunk")).applyInArrow(
        lambda t, a: _compared(t, a, chunk, text, repeat_bytes, seed, chunks), "part int, chunk int, stretches binary, bytes binary, hashes binary"
    )
    repeated = stretches.groupBy("part").applyInArrow(lambda t: _repeated_windows(t, repeat_bytes), "chunk int, answer binary")
    nothing = F.unhex(F.lit(""))
    gone = repeated.withColumn("copied", nothing).unionByName(shared.select("chunk", "copied", nothing.alias("answer")))
    added = [field("n_bytes", "bigint"), field("n_removed", "bigint"), field("n_spans", "bigint"), field("rest", "binary")]
    schema = T.StructType([*(docs.schema[c] for c in names), *added])
    return texts.groupBy(chunk).cogroup(gone.groupBy("chunk")).applyInArrow(lambda t, a: _without_repeats(t, a, names, text, repeat_bytes, seed, over_words), schema)


def _stretches(data: np.ndarray, text_at: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """(seed, first window, last window, whether the seed recurs within) of each stretch of the texts."""
    hashes = RangeHashes(data)
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), hashes
    at = np.arange(len(data) - seed + 1)
    width = size - seed + 1
    values = W.mix(hashes.of(at, at + seed))
    least = _sliding_minimum(values, width)
    sizes = np.diff(text_at)
    left = np.repeat(text_at[1:], sizes)[:n] - np.arange(n)
    change = np.ones(n, bool)
    change[1:] = least[1:] != least[:-1]
    begins = text_at[:-1][text_at[:-1] < n]
    change[begins] = True
    valid = left >= size
    change |= np.diff(valid, prepend=valid[:1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    good = valid[first]
    first, last = first[good], last[good]
    # Substrings that are the smallest of some window; a stretch holds two alike only if it repeats itself.
    around = np.zeros(len(values) + width - 1, np.uint64)
    around[width - 1 : width - 1 + n] = least
    chosen = np.flatnonzero(~_sliding_minimum(~around, width) == values)
    begin, end = np.searchsorted(chosen, first), np.searchsorted(chosen, last + width)
    owner = np.repeat(np.arange(len(first)), end - begin)
    inside = chosen[np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin) + np.arange(len(owner))]
    inner = np.bincount(owner[values[inside] == least[first[owner]]], minlength=len(first)) > 1
    return W.mix(least[first]), first, last, inner, hashes  # minima are small numbers; mixed, they spread over all ranges


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _slices(texts: pa.ChunkedArray):
    data, offsets = W.text_buffers(texts)
    for i, j in W.slices(offsets):
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]


def _rows(columns: dict[str, tuple[pa.DataType, list]]) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for name, (kind, values) in columns.items()})


def _buffers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for part in column.chunks for x in part]


def _answered(answers: pa.Table, name: str) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *_buffers(answers.column(name), np.uint64)]))


def _places(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Where the values are that are among the ascending ones; most are ruled out by their first 20 bits."""
    begins = np.zeros(1 << 20, bool)
    begins[ascending >> np.uint64(44)] = True
    near = np.flatnonzero(begins[values >> np.uint64(44)])
    return near[contained(values[near], ascending)]


def _digests(first: np.ndarray, last: np.ndarray, size: int, hashes: RangeHashes) -> np.ndarray:
    return W.mix(hashes.of(first, last + size) + (last - first).astype(np.uint64))


def _seeds(table: pa.Table, chunk: str, text: str, size: int, seed: int, ranges: int) -> pa.Table:
    """Seed and digest of a chunk's distinct stretches."""
    heads = [np.zeros(0, _SEED)]
    for part in _slices(table.column(text)):
        seeds, first, last, inner, hashes = _stretches(*part, size, seed)
        head = np.zeros(len(seeds), _SEED)
        head["seed"], head["digest"], head["inner"] = seeds, _digests(first, last, size, hashes), inner
        heads.append(head)
    head = np.concatenate(heads)
    head = head[np.lexsort((head["digest"], head["seed"]))]
    at = np.flatnonzero(_changes(head["seed"], head["digest"]))
    several = np.diff(at, append=len(head)) > 1
    head = head[at]
    head["several"] = several
    parts = split_by_range(head["seed"], ranges)
    own = table.column(chunk)[0].as_py()
    return _rows({"part": (pa.int32(), [p for p, _, _ in parts]), "chunk": (pa.int32(), [own] * len(parts)), "stretches": (pa.binary(), [head[a:b].tobytes() for _, a, b in parts])})


def _shared_seeds(table: pa.Table, size: int, most: int) -> pa.Table:
    """For each chunk, seeds whose stretches have to be compared, and digests of stretches that only have identical copies.

    Seeds with few different stretches are searched by a suffix array, those with many by counting.
    """
    pieces = _buffers(table.column("stretches"), _SEED)
    head = np.concatenate(pieces)
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    order = np.lexsort((head["digest"], head["seed"]))
    head, owner = head[order], owner[order]
    at = np.flatnonzero(_changes(head["seed"], head["digest"]))
    sizes = np.diff(at, append=len(head))
    copied = sizes + np.add.reduceat(head["several"].astype(np.int64), at) > 1
    seeds = group_starts(head["seed"][at])
    different = np.diff(seeds, append=len(at))
    compared = ~np.logical_and.reduceat(copied, seeds) & ((different > 1) | np.logical_or.reduceat(head["inner"][at] > 0, seeds))
    compared = np.repeat(compared, different)
    many = np.repeat(different * 2 * size > most, different)
    searched, counted, done = (np.repeat(x, sizes) for x in (compared & ~many, compared & many, copied & ~compared))

    def by_chunk(values: np.ndarray, which: np.ndarray) -> list[bytes]:
        values, owners = values[which], owner[which]
        order = np.argsort(owners, kind="stable")
        return [np.unique(v).tobytes() for v in np.split(values[order], np.searchsorted(owners[order], np.arange(1, len(pieces))))]

    answers = {"searched": by_chunk(head["seed"], searched), "counted": by_chunk(head["seed"], counted), "copied": by_chunk(head["digest"], done)}
    return _rows({"chunk": (pa.int32(), table.column("chunk").to_pylist())} | {name: (pa.binary(), values) for name, values in answers.items()})


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which of the sorted rows differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _compared(table: pa.Table, answers: pa.Table, chunk: str, text: str, size: int, seed: int, ranges: int) -> pa.Table:
    """A chunk's distinct stretches to be searched, with their bytes, and hashes of the windows to be counted."""
    kinds = {"part": (pa.int32(), []), "chunk": (pa.int32(), []), "stretches": (pa.binary(), []), "bytes": (pa.binary(), []), "hashes": (pa.binary(), [])}
    if not len(table) or not len(answers):
        return _rows(kinds)
    searched, counted = _answered(answers, "searched"), _answered(answers, "counted")
    own = table.column(chunk)[0].as_py()

    def send(*row: object) -> None:
        for (_, values), value in zip(kinds.values(), row, strict=True):
            values.append(value)

    heads, texts, keys = [np.zeros(0, _STRETCH)], [], [np.zeros(0, np.uint64)]
    for data, text_at in _slices(table.column(text)):
        seeds, first, last, _, hashes = _stretches(data, text_at, size, seed)
        hit = contained(seeds, counted)
        at = np.flatnonzero(_between(first[hit], last[hit], len(data)))
        keys.append(W.mix(hashes.of(at, at + size)))
        hit = contained(seeds, searched)
        begin, end = first[hit], last[hit] + size
        head = np.zeros(len(begin), _STRETCH)
        head["seed"], head["digest"], head["size"] = seeds[hit], hashes.of(begin, end), end - begin
        heads.append(head)
        texts += [data[a:b].tobytes() for a, b in zip(begin, end, strict=True)]
    head = np.concatenate(heads)
    order = np.lexsort((head["size"], head["digest"], head["seed"]))
    head = head[order]
    at = np.flatnonzero(_changes(head["seed"], head["digest"], head["size"]))
    head["several"][at] = np.diff(at, append=len(head)) > 1
    head, order = head[at], order[at]
    for part, a, b in split_by_range(head["seed"], ranges):
        send(part, own, head[a:b].tobytes(), b"".join(texts[i] for i in order[a:b]), b"")
    # A window that the chunk has several times is sent twice.
    key = np.sort(np.concatenate(keys))
    at = group_starts(key)
    key = np.repeat(key[at], np.minimum(np.diff(at, append=len(key)), 2))
    for part, a, b in split_by_range(key, ranges):
        send(part, own, b"", b"", key[a:b].tobytes())
    return _rows(kinds)


def _between(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the ranges, both ends included."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1))[:n] > 0


def _repeated_windows(table: pa.Table, size: int) -> pa.Table:
    """For each chunk, hashes of its windows that start more than once in the corpus."""
    counted = _buffers(table.column("hashes"), np.uint64)
    every = np.sort(np.concatenate(counted))
    at = group_starts(every)
    recurring = every[at][np.diff(at, append=len(every)) > 1]
    answers = [[np.unique(keys[contained(keys, recurring)])] for keys in counted]
    pieces = _buffers(table.column("stretches"), _STRETCH)
    head = np.concatenate(pieces)
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    data = np.concatenate(_buffers(table.column("bytes"), np.uint8))
    start = np.cumsum(head["size"].astype(np.int64)) - head["size"]
    order = np.lexsort((head["size"], head["digest"], head["seed"]))
    head, owner, start = head[order], owner[order], start[order]
    new = _changes(head["seed"], head["digest"], head["size"])
    at = np.flatnonzero(new)
    whole = np.diff(at, append=len(head)) + np.add.reduceat(head["several"], at) > 1
    which = np.cumsum(new) - 1
    places, sizes, seeds = start[at], head["size"][at].astype(np.int64), head["seed"][at]
    found: list[np.ndarray] = []
    for i, j in _batches(seeds, sizes):
        text, begins = _gathered(data, places[i:j], sizes[i:j])
        repeated = np.repeat(whole[i:j], sizes[i:j])
        # Stretches that were sent once are compared with all others of their seed.
        open_ = np.flatnonzero(np.isin(seeds[i:j], seeds[i:j][~whole[i:j]]))
        if len(open_):
            inside, _ = _gathered(np.arange(len(text)), begins[open_], sizes[i:j][open_])
            repeated[inside] |= _twice(text[inside], sizes[i:j][open_], size)
        repeated &= np.repeat(begins[1:], sizes[i:j]) - np.arange(len(text)) >= size
        starts = np.flatnonzero(repeated)
        keys = W.mix(RangeHashes(text).of(starts, starts + size))
        found += np.split(keys, np.searchsorted(starts, begins[1:-1]))
    for n, piece in zip(which.tolist(), owner.tolist(), strict=True):
        answers[piece].append(found[n])
    return _rows({"chunk": (pa.int32(), table.column("chunk").to_pylist()), "answer": (pa.binary(), [np.unique(np.concatenate(a)).tobytes() for a in answers])})


def _batches(seeds: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """From and to of whole seeds whose stretches have about ARRAY_SYMBOLS bytes together."""
    out: list[tuple[int, int]] = []
    ends = np.concatenate(([0], np.cumsum(sizes)))
    for a, b in runs(seeds):
        if out and ends[b] - ends[out[-1][0]] <= ARRAY_SYMBOLS:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def _gathered(data: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of the data in a row, and where each begins there."""
    at = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.repeat(places - at[:-1], sizes) + np.arange(at[-1])], at


def _twice(data: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """Whether the window from each byte on occurs twice in the stretches, by one suffix array.

    What has no window with a recurring hash is left out of the array.
    """
    starts = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) >= size)
    keys = RangeHashes(data).of(starts, starts + size)
    every = np.sort(keys)
    near = np.zeros(len(data), bool)
    near[starts] = contained(keys, np.unique(every[1:][every[1:] == every[:-1]]))
    edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
    first, lengths = edges[::2], edges[1::2] - edges[::2] + size - 1
    out = np.zeros(len(data), bool)
    if not len(first):
        return out
    inside, _ = _gathered(np.arange(len(data)), first, lengths)
    text = np.ones(len(inside) + len(first) + 1, np.int32)  # 1 parts the ranges, 0 ends the text
    text[-1] = 0
    at = np.arange(len(inside)) + np.repeat(np.arange(len(first)), lengths)
    text[at] = data[inside].astype(np.int32) + 2
    above, length = common_prefixes(text, sort_suffixes(text))
    # What is in common may run over the end of a range, but no window does.
    twice = length >= size
    twice[above[twice]] = True
    fits = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(inside)) >= size
    out[inside[fits & twice[at]]] = True
    return out


def _run_starts(gone: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    inner = text_at[:-1][text_at[:-1] < len(gone)]
    starts[inner] = gone[inner]
    return starts


def _whole_words(data: np.ndarray, text_at: np.ndarray, gone: np.ndarray, run: np.ndarray) -> np.ndarray:
    """For each run (from 1 on), how many words have all their letters and digits in it."""
    found = W.Splitter(W.VERBATIM).words(data, text_at)
    letters = W.ALPHANUMERIC.byte_values()[data] != 0
    count = np.concatenate(([0], np.cumsum(letters)))
    left = np.concatenate(([0], np.cumsum(letters & ~gone)))
    whole = (count[found.ends] > count[found.starts]) & (left[found.ends] == left[found.starts])
    first = np.flatnonzero(letters)[count[found.starts[whole]]]
    return np.bincount(run[first], minlength=int(run[-1]) + 1)


def _without_repeats(table: pa.Table, answers: pa.Table, names: list[str], text: str, size: int, seed: int, over_words: int) -> pa.Table:
    repeated, copied = _answered(answers, "answer"), _answered(answers, "copied")
    rest, texts, n_removed, n_spans = [], [], [], []
    for data, text_at in _slices(table.column(text)):
        at = np.zeros(0, np.int64)
        if len(repeated) or len(copied):
            _, first, last, _, hashes = _stretches(data, text_at, size, seed)
            whole = contained(_digests(first, last, size, hashes), copied)
            at = np.flatnonzero(_between(first[~whole], last[~whole], len(data)))
            at = at[_places(W.mix(hashes.of(at, at + size)), repeated)]
            at = np.concatenate((at, np.flatnonzero(_between(first[whole], last[whole], len(data)))))
        gone = W.covered(at, size, len(data))
        starts = _run_starts(gone, text_at)
        if over_words and len(at):
            run = np.cumsum(starts)
            gone &= (_whole_words(data, text_at, gone, run) > over_words)[run]
            starts &= gone
        total = lambda flags, text_at=text_at: np.diff(np.concatenate(([0], np.cumsum(flags)))[text_at])
        n_removed.append(total(gone))
        n_spans.append(total(starts))
        offsets = np.concatenate(([0], np.cumsum(~gone)))[text_at].astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[~gone].tobytes())])
        rest.append(left)
        cut = n_removed[-1] > 0
        texts += [left[i].as_py().decode("utf-8", "ignore") if cut[i] else None for i in range(len(left))]
    numbers = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
    before = table.column(text).combine_chunks()
    before = before.combine_chunks() if isinstance(before, pa.ChunkedArray) else before
    changed = pa.array(texts, before.type)
    added = {c: table.column(c) for c in names if c != text} | {
        text: pc.coalesce(changed, before),
        "n_bytes": pa.array(np.diff(W.text_buffers(table.column(text))[1]), pa.int64()),
        "n_removed": numbers(n_removed),
        "n_spans": numbers(n_spans),
        "rest": pa.chunked_array(rest, pa.binary()),
    }
    return pa.table({c: added[c] for c in (*names, "n_bytes", "n_removed", "n_spans", "rest")})


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as part of strings of 400 bytes that occur twice, and the digest of the rest."""
    out = remove_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
