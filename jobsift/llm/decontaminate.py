"""Finds and removes test-set passages in training texts.

Every window of consecutive words of a benchmark item goes into a hash set that is sent to
all tasks. Training texts are scanned once, window by window; a hash found in the set is
confirmed by comparing the words themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.frames import col, field, free_name, settled, without
from jobsift.plans.tables import load

WINDOW_WORDS = 10
#: Windows in one broadcast, about 200 bytes each. A larger benchmark is scanned for in several passes.
BROADCAST_WINDOWS = 500_000


class WindowSet:
    """Benchmark windows by length, found by hash and confirmed by their words."""

    def __init__(self, rows: list[tuple[int, int, bytes, str]]):
        by_size: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for size, key, text, item in rows:
            by_size[size][key][text].add(item)
        self.by_size = {size: (self._marks(windows), dict(windows.items())) for size, windows in by_size.items()}
        for _, windows in self.by_size.values():
            for key in windows:
                windows[key] = dict(windows[key])

    @staticmethod
    def _marks(windows: dict[int, dict]) -> np.ndarray:
        """A table of flags by the low bits of a hash: most windows of a text are settled by one look."""
        bits = max(12, math.ceil(math.log2(len(windows) * 16)))
        marks = np.zeros(1 << bits, bool)
        marks[np.fromiter(windows, np.uint64) & np.uint64(len(marks) - 1)] = True
        return marks

    def find(self, found: W.Words) -> Iterator[tuple[int, int, set[str]]]:
        """(word, window length, items) of every window of the texts that is in the set."""
        for size, (marks, windows) in self.by_size.items():
            keys, whole = found.windows(size)
            for i in np.flatnonzero(marks[keys & np.uint64(len(marks) - 1)] & whole).tolist():
                if (texts := windows.get(int(keys[i]))) and (items := texts.get(_text(found, i, size))):
                    yield i, size, items


def _text(found: W.Words, i: int, size: int) -> bytes:
    return b" ".join(found.data[a:b].tobytes().lower() for a, b in zip(found.starts[i : i + size], found.ends[i : i + size], strict=True))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """One row for each window of each item: length, hash, words, item. An item of fewer words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.ALPHANUMERIC)
        for batch in batches:
            for found in splitter.split(batch.column(1)):
                rows = []
                for t in range(len(found.at) - 1):
                    a, b = int(found.at[t]), int(found.at[t + 1])
                    item = batch.column(0)[found.first + t].as_py()
                    length = min(size, b - a)
                    rows += [(length, i, item) for i in range(a, b - length + 1) if length]
                keys = {n: found.windows(n)[0].view(np.int64) for n in {r[0] for r in rows}}
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int32()),
                        pa.array([int(keys[n][i]) for n, i, _ in rows], pa.int64()),
                        pa.array([_text(found, i, n) for n, i, _ in rows], pa.binary()),
                        pa.array([r[2] for r in rows], pa.string()),
                    ],
                    ["size", "key", "words", "item"],
                )

    rows = benchmark.select(F.coalesce(col(item_id).cast("string"), F.lit("")).alias("item"), col(text).alias("text"))
    return rows.mapInArrow(cut, "size int, key bigint, words binary, item string").distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Adds to each row: n_words, hits (runs of hit words with their byte range in the text) and items.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A word is hit
    if it lies in any occurrence of a benchmark window. Null and empty texts have no words and
    no hits; repeated rows each get their own; an empty benchmark hits nothing. Columns of the
    table that bear the name of an added one are replaced.

    A benchmark with more windows than `broadcast_windows` is split by hash, one pass over the
    texts for each part, so neither the driver nor a task ever holds more than that.
    """
    windows = settled(benchmark_windows(benchmark, item_id, item_text, window_words))
    passes = max(1, math.ceil(windows.count() / broadcast_windows))
    out = docs.select(*(col(c) for c in without(docs, "n_words", "hits", "items") if c != text), col(text))
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("key", "item"), F.lit(passes)) == k) if passes > 1 else windows
        out = _scan(out, part, text)
        if k < passes - 1:
            out = settled(out)
    return out


def _scan(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    rows = [(r["size"], r["key"] & (1 << 64) - 1, bytes(r["words"]), r["item"]) for r in windows.collect()]
    known = docs.sparkSession.sparkContext.broadcast(WindowSet(rows))
    kept = without(docs, "n_words", "hits", "items")
    again = len(kept) < len(docs.columns)
    run = "array<struct<first_word:int,last_word:int,start:int,end:int>>"
    schema = T.StructType([*(docs.schema[c] for c in kept), field("n_words", "bigint"), field("hits", run), field("items", "array<string>")])
    run_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = W.Splitter(W.ALPHANUMERIC)
        for batch in batches:
            for found in splitter.split(batch.column(text)):
                n = len(found.at) - 1
                here = batch.slice(found.first, n)
                hits = np.zeros(len(found.hashes) + 1, np.int32)
                items: list[set[str]] = [set() for _ in range(n)]
                for i, size, which in known.value.find(found):
                    hits[i] += 1
                    hits[i + size] -= 1
                    items[int(np.searchsorted(found.at, i, "right")) - 1] |= which
                inside = np.cumsum(hits[:-1]) > 0
                if again:
                    for t, (runs, before) in enumerate(zip(here.column("hits").to_pylist(), here.column("items").to_pylist(), strict=True)):
                        items[t] |= set(before)
                        for r in runs:
                            inside[found.at[t] + r["first_word"] : found.at[t] + r["last_word"] + 1] = True
                runs = [_runs(found, inside, t) if items[t] else [] for t in range(n)]
                added = [pa.array(np.diff(found.at), pa.int64()), pa.array(runs, run_type), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*(here.column(c) for c in kept), *added], [*kept, "n_words", "hits", "items"])

    return docs.mapInArrow(scan, schema)


def _runs(found: W.Words, inside: np.ndarray, t: int) -> list[dict[str, int]]:
    a, b = found.at[t], found.at[t + 1]
    edges = np.flatnonzero(np.diff(inside[a:b], prepend=False, append=False))
    return [
        {"first_word": int(i), "last_word": int(j - 1), "start": int(found.starts[a + i] - found.text_at[t]), "end": int(found.ends[a + j - 1] - found.text_at[t])}
        for i, j in zip(edges[::2], edges[1::2], strict=True)
    ]


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", remove: str = "spans", **options) -> DataFrame:
    """The table without benchmark passages: hit spans cut out of the texts, or (remove="documents") their rows left out.

    Columns and clean rows stay as they are. A text that loses spans keeps what stood around them.
    """
    if remove not in ("spans", "documents"):
        raise ValueError("remove must be 'spans' or 'documents'")
    row, names = free_name(docs, "source_row"), docs.columns
    wrapped = docs.select(F.struct(*(col(c) for c in names if c != text)).alias(row) if len(names) > 1 else F.lit(None).alias(row), col(text))
    found = find_contamination(wrapped, benchmark, text=text, **options)
    if remove == "documents":
        found = found.where(F.size("hits") == 0)
    else:
        found = found.withColumn(text, F.when(F.size("hits") == 0, col(text)).otherwise(_cut(col(text))))
    return found.select(*(col(text) if c == text else F.col(row)[c].alias(c) for c in names))


def _cut(text: F.Column) -> F.Column:
    """The text without its hit runs, whose ranges count bytes."""
    data = F.encode(text, "utf-8")
    places = F.concat(F.array(F.lit(0)), F.col("hits.end"))
    stops = F.concat(F.col("hits.start"), F.array(F.octet_length(data)))
    pieces = F.transform(F.arrays_zip(places.alias("a"), stops.alias("b")), lambda p: F.decode(F.substring(data, p["a"] + 1, p["b"] - p["a"]), "utf-8"))
    return F.array_join(pieces, "")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which benchmark items occur."""
    found = find_contamination(load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r["last_word"] - r["first_word"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
