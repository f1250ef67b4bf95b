"""Removes passages that an earlier document has word for word.

Fixed blocks of a few words, taken without overlap from every document, form the index.
Every window of that length in every document is looked up in it, so a copied passage is
found whatever its offset. Hits are extended: the full windows around them are compared by
hash, and a window goes if a document with a smaller id has it too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.chunks import chunk_count, chunk_of, contained, group_starts, range_of, runs, split_by_range
from jobsift.llm.frames import col, field, free_name, without
from jobsift.plans.tables import load

WINDOW_WORDS = 13
_PIECES = "part int, chunk int, hashes binary, docs binary"
_ANSWERS = "chunk int, hashes binary"
_ALIGNED, _SEVERAL = np.uint32(1), np.uint32(2)


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Takes out each word covered by a window of words that also starts in a document with a smaller id.

    Windows are judged on the texts as given, not on what is left of them. Adds n_words and
    n_removed; the text becomes the remaining words joined by one space. Null and empty texts
    have no words and give an empty text. Rows that share an id are one document as far as
    "smaller" goes: they do not remove each other's words, and each keeps its row. Rows with a
    null id are compared as if their id were the smallest. Other columns stay; those named
    like an added one are replaced.
    """
    chunks = chunk_count(docs)
    block = (window_words + 1) // 2  # any window holds a whole block of every document that has it
    chunk = free_name(docs, "chunk")
    kept = [c for c in without(docs, "n_words", "n_removed") if c not in (key, text)]
    placed = docs.select(chunk_of(key, chunks).alias(chunk), F.coalesce(col(key).cast("bigint"), F.lit(-(2**63))).alias("id"), *(col(c) for c in (key, text, *kept)))
    texts = placed.select(*placed.columns)

    blocks = texts.groupBy(chunk).applyInArrow(lambda t: _blocks(t, chunk, text, block, chunks), _PIECES)
    shared = blocks.groupBy("part").applyInArrow(_shared_blocks, _ANSWERS)
    windows = texts.groupBy(chunk).cogroup(shared.groupBy("chunk")).applyInArrow(lambda t, a: _windows(t, a, chunk, text, block, window_words, chunks), _PIECES)
    earlier = windows.groupBy("part").applyInArrow(_in_earlier_document, _ANSWERS)
    schema = T.StructType([docs.schema[key], docs.schema[text], *(docs.schema[c] for c in kept), field("n_words", "bigint"), field("n_removed", "bigint")])
    return texts.groupBy(chunk).cogroup(earlier.groupBy("chunk")).applyInArrow(lambda t, a: _without_repeats(t, a, [key, text, *kept], text, window_words), schema)


def _pieces(chunk: int, rows: list[tuple[int, bytes, bytes | None]]) -> pa.Table:
    part, hashes, docs = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "chunk": pa.array([chunk] * len(part), pa.int32()), "hashes": pa.array(hashes, pa.binary()), "docs": pa.array(docs, pa.binary())})


def _answers(rows: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table({"chunk": pa.array([r[0] for r in rows], pa.int32()), "hashes": pa.array([r[1] for r in rows], pa.binary())})


def _joined(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for part in column.chunks for x in part]


def _short(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """A block hash as looked up: its range, and 30 bits. Hits are confirmed later by the full windows."""
    return range_of(hashes, ranges) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFC)


def _blocks(table: pa.Table, chunk: str, text: str, block: int, ranges: int) -> pa.Table:
    """A chunk's distinct blocks, flagged if at a fixed place of a document, and if in several documents."""
    keys, flags, docs = [], [], []
    for found in W.Splitter(W.VERBATIM).split(table.column(text)):
        hashes, whole = found.windows(block)
        doc = found.text_of_word()
        fixed = (np.arange(len(hashes)) - found.at[doc]) % block == 0
        keys.append(_short(hashes[whole], ranges))
        flags.append(fixed[whole])
        docs.append((doc[whole] + found.first).astype(np.int32))
    key, flag, doc = map(np.concatenate, (keys, flags, docs)) if keys else (np.zeros(0, np.uint64),) * 3
    order = np.argsort(key)
    key, flag, doc = key[order], flag[order], doc[order]
    at = group_starts(key)
    if not len(at):
        return _pieces(0, [])
    out = key[at].astype(np.uint32) | np.logical_or.reduceat(flag, at) * _ALIGNED | (np.minimum.reduceat(doc, at) != np.maximum.reduceat(doc, at)) * _SEVERAL
    which = key[at] >> np.uint64(32)
    return _pieces(table.column(chunk)[0].as_py(), [(int(which[a]), out[a:b].tobytes(), None) for a, b in runs(which)])


def _shared_blocks(table: pa.Table) -> pa.Table:
    """For each chunk, its blocks that the index has and that stand in more than one document."""
    pieces = _joined(table.column("hashes"), np.uint32)
    entries = np.concatenate(pieces)
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    order = np.argsort(entries >> np.uint32(2), kind="stable")
    entries, owner = entries[order], owner[order]
    at = group_starts(entries >> np.uint32(2))
    sizes = np.diff(at, append=len(entries))
    flags = np.bitwise_or.reduceat(entries & np.uint32(3), at)
    hit = np.repeat((flags & _ALIGNED > 0) & ((sizes > 1) | (flags & _SEVERAL > 0)), sizes)
    return _sent_back(table, entries[hit].astype(np.uint64) & np.uint64(0xFFFFFFFC) | np.uint64(table.column("part")[0].as_py() << 32), owner[hit])


def _sent_back(table: pa.Table, hashes: np.ndarray, owner: np.ndarray) -> pa.Table:
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    chunks = table.column("chunk").to_pylist()
    return _answers([(chunks[owner[a]], hashes[a:b].tobytes()) for a, b in runs(owner)])


def _windows(table: pa.Table, answers: pa.Table, chunk: str, text: str, block: int, size: int, ranges: int) -> pa.Table:
    """A chunk's distinct full windows around shared blocks, each with the smallest id that has it."""
    if not len(table) or not len(answers):
        return _pieces(0, [])
    shared = np.sort(np.concatenate(_joined(answers.column("hashes"), np.uint64)))
    ids = table.column("id").to_numpy()
    keys, docs = [], []
    for found in W.Splitter(W.VERBATIM).split(table.column(text)):
        hashes, whole = found.windows(block)
        hit = np.flatnonzero(contained(_short(hashes, ranges), shared) & whole)
        near = W.covered(np.maximum(hit - (size - block), 0), size - block + 1, len(hashes))
        hashes, whole = found.windows(size)
        near &= whole
        keys.append(hashes[near])
        docs.append(ids[found.text_of_word()[near] + found.first])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    at = group_starts(key)
    key, doc = key[at], doc[at]
    return _pieces(table.column(chunk)[0].as_py(), [(part, key[a:b].tobytes(), doc[a:b].tobytes()) for part, a, b in split_by_range(key, ranges)])


def _in_earlier_document(table: pa.Table) -> pa.Table:
    """For each chunk, its windows that a document of another chunk with a smaller id has."""
    pieces = _joined(table.column("hashes"), np.uint64)
    key, doc = np.concatenate(pieces), np.concatenate(_joined(table.column("docs"), np.int64))
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    order = np.lexsort((doc, key))
    key, doc, owner = key[order], doc[order], owner[order]
    at = group_starts(key)
    later = doc > np.repeat(doc[at], np.diff(at, append=len(key)))
    return _sent_back(table, key[later], owner[later])


def _without_repeats(table: pa.Table, answers: pa.Table, columns: list[str], text: str, size: int) -> pa.Table:
    ids = table.column("id").to_numpy()
    earlier = np.sort(np.concatenate(_joined(answers.column("hashes"), np.uint64))) if len(answers) else np.zeros(0, np.uint64)
    slices = list(_slices_with_windows(table.column(text), size))
    key = np.concatenate([k for _, k, _ in slices]) if slices else np.zeros(0, np.uint64)
    doc = np.concatenate([ids[w.text_of_word() + w.first] for w, _, _ in slices]) if slices else ids[:0]
    valid = np.concatenate([v for _, _, v in slices]) if slices else np.zeros(0, bool)
    # Within the chunk: windows that one of its own documents with a smaller id has.
    places = np.flatnonzero(valid)
    order = places[np.lexsort((doc[places], key[places]))]
    at = group_starts(key[order])
    repeated = np.zeros(len(key), bool)
    repeated[order] = doc[order] > np.repeat(doc[order][at], np.diff(at, append=len(order)))
    repeated |= contained(key, earlier) & valid
    texts, n_words, n_removed, done = [], [], [], 0
    for found, keys, _ in slices:
        gone = W.covered(np.flatnonzero(repeated[done : done + len(keys)]), size, len(keys))
        done += len(keys)
        texts.append(_kept_text(found, ~gone))
        n_words.append(np.diff(found.at))
        n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[found.at]))
    added = {c: table.column(c) for c in columns if c != text} | {
        text: pa.chunked_array(texts, pa.string()),
        "n_words": pa.chunked_array([pa.array(x, pa.int64()) for x in n_words], pa.int64()),
        "n_removed": pa.chunked_array([pa.array(x, pa.int64()) for x in n_removed], pa.int64()),
    }
    return pa.table({c: added[c] for c in (*columns, "n_words", "n_removed")})


def _slices_with_windows(texts: pa.ChunkedArray, size: int):
    for found in W.Splitter(W.VERBATIM).split(texts):
        keys, whole = found.windows(size)
        yield found, keys, whole


def _kept_text(found: W.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text joined by one space."""
    data = found.data.copy()
    starts, ends = found.starts[keep], found.ends[keep]
    doc = found.text_of_word()[keep]
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    chosen = np.cumsum(change[: len(data)]) > 0
    gaps = starts[1:][doc[1:] == doc[:-1]] - 1  # the white space before a word that is not its text's first
    data[gaps] = 0x20
    chosen[gaps] = True
    at = np.concatenate(([0], np.cumsum(chosen)))[found.text_at].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(data[chosen].tobytes())])


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed because an earlier document has the passage, and the digest of the rest."""
    out = remove_repeated_passages(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
