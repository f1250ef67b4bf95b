"""Draws the documents that look most like a target text collection.

Words and word pairs fall into hash buckets. How much more frequent a bucket is in the target
than in all documents is its gain, and the mean gain of a document's features its weight. A
draw without replacement takes the highest weights after each has got random noise (Gumbel).

The draw needs exact ranks over all documents. They come from sorting by regular sampling:
each partition sorts its scores and gives every m-th one as a sample; the samples split all
scores into ranges of nearly equal size; each range is sorted by itself, and the sizes of the
ranges before it say where its ranks begin.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm import words as W
from jobsift.llm.frames import col, field, settled, without
from jobsift.plans.tables import load

BUCKETS = 10_000
#: Most scores that all partitions together send to the driver as samples.
SAMPLES = 1 << 20
#: Rows of a range that one task sorts.
RANGE_ROWS = 1_000_000
#: Bytes of a word whose checksum is taken together with those of other words.
SHORT_WORD = 40


def _crc_table() -> np.ndarray:
    """CRC-32 of each byte value, as its table-driven form uses it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each byte range, continued from the checksums of what stands before, if given."""
    state = ~(np.zeros(len(starts), np.uint32) if before is None else before)
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, SHORT_WORD), kind="stable")
    open_ = np.searchsorted(-np.minimum(sizes, SHORT_WORD)[order], -np.arange(SHORT_WORD), "left")
    at, part = starts[order], state[order]
    for k, n in enumerate(open_):  # the first n ranges have a k-th byte
        if not n:
            break
        part[:n] = CRC[(part[:n] ^ data[at[:n] + k]) & 0xFF] ^ (part[:n] >> 8)
    state[order] = part
    out = ~state
    for i in np.flatnonzero(sizes > SHORT_WORD):
        out[i] = zlib.crc32(data[starts[i] + SHORT_WORD : ends[i]], int(out[i]))
    return out


def features(found: W.Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each word, and of each two consecutive words joined by a space; A-Z lower-cased."""
    data = np.where((found.data >= 65) & (found.data <= 90), found.data + 32, found.data).astype(np.uint8)
    text = found.text_of_word()
    words = checksums(data, found.starts, found.ends)
    first = np.flatnonzero(text[:-1] == text[1:])
    state = ~words[first]
    spaced = ~(CRC[(state ^ 0x20) & 0xFF] ^ (state >> 8))
    pairs = checksums(data, found.starts[first + 1], found.ends[first + 1], spaced)
    return np.concatenate((text, text[first])), np.concatenate((words, pairs)) % buckets


def bucket_counts(docs: DataFrame, *, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, total = W.Splitter(W.ALPHANUMERIC), np.zeros(buckets, np.int64)
        for batch in batches:
            for found in splitter.split(batch.column(0)):
                total += np.bincount(features(found, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["bucket", "n"])

    found = docs.select(col(text)).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down; one is added to all counts."""
    n, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, *, text: str = "text") -> DataFrame:
    """The table with n_words, n_features and weight in place of the text.

    The weight is the mean gain of the features, rounded down; 0 for a text without words.
    Columns that bear the name of an added one are replaced.
    """
    added = ("n_words", "n_features", "weight")
    kept = without(docs, text, *added)
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, gain = W.Splitter(W.ALPHANUMERIC), shared.value
        for batch in batches:
            for found in splitter.split(batch.column(len(kept))):
                n = len(found.at) - 1
                texts, bucket = features(found, len(gain))
                count = np.bincount(texts, minlength=n)
                total = np.bincount(texts, weights=gain[bucket], minlength=n).astype(np.int64)
                numbers = (np.diff(found.at), count, total // np.maximum(count, 1))
                yield pa.RecordBatch.from_arrays([*batch.slice(found.first, n).columns[:-1], *(pa.array(x, pa.int64()) for x in numbers)], [*kept, *added])

    schema = T.StructType([*(docs.schema[c] for c in kept), *(field(c, "bigint") for c in added)])
    return docs.select(*map(col, kept), col(text)).mapInArrow(weigh, schema)


def noise(key: str, seed: int) -> Column:
    """Thousand times a Gumbel-distributed number that depends on the seed and the key alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), col(key).cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296)))


def _place(score: int, key: object) -> tuple:
    """Sorts by descending score, then key; a null key comes last."""
    return -score, key is None, key if key is not None else 0


def ranked(rows: DataFrame, first: int, *, score: str = "score", key: str = "doc_id", rank: str = "rank", range_rows: int = RANGE_ROWS) -> DataFrame:
    """The rows with their rank by descending score; null beyond rank `first`.

    Equal scores go to the smaller key, and null keys come last. Scores are whole numbers, never
    null. Rows alike in both take their ranks in any order. A column that bears the name of the rank is replaced.
    """
    rows = rows.select(*map(col, without(rows, rank)))
    order = [col(score).desc(), col(key).asc_nulls_last()]
    runs = settled(rows.sortWithinPartitions(*order))
    total = runs.count()
    ranges = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // range_rows))
    step = max(1, total // min(SAMPLES, 32 * ranges**2))
    ends = _range_ends(runs, score, key, step, ranges)
    numbered = _numbered(runs, score, key, ends)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("part").agg(F.count("*").alias("n"))
    starts = F.broadcast(sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))  # one row for each range
    placed = numbered.join(starts, "part")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    drawn = placed.where(F.col("ahead") < first).withColumn(rank, F.when(place <= first, place).cast("bigint"))
    rest = placed.where(F.col("ahead") >= first).withColumn(rank, F.lit(None).cast("bigint"))
    return drawn.unionByName(rest).select(*map(col, rows.columns), col(rank))


def _range_ends(runs: DataFrame, score: str, key: str, step: int, ranges: int) -> list[tuple]:
    """Where all ranges but the last end, from every step-th row of each sorted run."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            chosen = np.arange(skip, batch.num_rows, step)
            skip += len(chosen) * step - batch.num_rows
            yield batch.take(pa.array(chosen))

    both = runs.select(col(score).alias("score"), col(key).alias("key"))
    found = both.mapInArrow(pick, both.schema).toArrow()
    samples = sorted(map(_place, found.column("score").to_pylist(), found.column("key").to_pylist()))
    return [samples[len(samples) * n // ranges] for n in range(1, ranges)] if samples else []


def _numbered(runs: DataFrame, score: str, key: str, ends: list[tuple]) -> DataFrame:
    """The rows with `part`, the number of their range. Runs are sorted, so each end is looked up once in a batch."""
    shared = runs.sparkSession.sparkContext.broadcast(ends)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, at = shared.value, 0
        for batch in batches:
            scores, keys = batch.column(score).to_pylist(), batch.column(key).to_pylist()
            cuts = [0]
            place = lambda i: _place(scores[i], keys[i])
            first = at
            while at < len(ends) and batch.num_rows and ends[at] < place(batch.num_rows - 1):
                cuts.append(bisect.bisect_right(range(batch.num_rows), ends[at], key=place))
                at += 1
            sizes = np.diff([*cuts, batch.num_rows])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(first, at + 1), sizes), pa.int32()), *batch.columns], ["part", *batch.schema.names])

    return runs.mapInArrow(number, T.StructType([field("part", "int"), *runs.schema.fields]))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, *, key: str = "doc_id", text: str = "text", target_text: str = "text", min_words: int = 20, buckets: int = BUCKETS, seed: int = 7
) -> DataFrame:
    """Per row: key, n_features, weight, score and rank, for a draw of `percent` of the documents that are long enough.

    Drawn documents have ranks 1, 2, 3... from the highest score; the rank of all others is null.
    A null or empty text has no features, weight 0 and no rank. Noise depends on the key, so rows
    that share one share their luck, and a null key has score null and is never drawn. Only key and text are read.
    """
    gain = gains(bucket_counts(docs, text=text, buckets=buckets), bucket_counts(target, text=target_text, buckets=buckets))
    weighed = with_weights(docs.select(col(key), col(text)), gain, text=text).withColumn("score", F.col("weight") + noise(key, seed))
    weighed = settled(weighed)
    may = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    size = weighed.where(may).count() * percent // 100
    drawn = ranked(weighed.where(may), size, key=key)
    return drawn.unionByName(weighed.where(~may).withColumn("rank", F.lit(None).cast("bigint"))).select(col(key), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts, with ranks; the others without."""
    return resample(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), 25)
