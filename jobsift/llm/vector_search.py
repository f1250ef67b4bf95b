"""Exact nearest neighbours by inner product.

Queries are packed into tiles that fit in memory. Each tile goes to every task and is
multiplied with the candidates a block at a time; a block keeps only the best of each
query. Partial lists are merged per query, first within groups of partitions and then over
all of them. One tile is searched at a time, and its lists are stored before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import col, id_type, settled
from jobsift.plans.tables import load

#: Numbers in a tile of queries that is sent to all tasks: 32 MB.
TILE_NUMBERS = 1 << 23
#: Candidates multiplied with a tile at a time, and queries of a tile.
BLOCK_ROWS, BLOCK_QUERIES = 2048, 1024
#: First merge: partial lists of so many partitions meet.
MERGE_PARTITIONS = 32


def whole_numbers(vector: str, scale: int = 64) -> Column:
    """The vector with each component x as floor(scale * x); null if any component is null or not finite."""
    x = F.transform(col(vector), lambda v: v.cast("double"))
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(good, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, *, key: str = "vec_id", vector: str = "vector", tile_numbers: int = TILE_NUMBERS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best matches among all other rows.

    Vectors hold whole numbers as doubles; a null vector takes no part. Equal scores go to the
    smaller id. A shorter vector counts as filled up with zeros. Fewer than k candidates give
    fewer rows. Rows that share an id are candidates each on their own, but an id is never its
    own match, and an id that is a query several times is asked once, with its first vector in order.
    Scores are exact while they stay below 2^53. Ids are whole numbers or text.
    """
    kind = id_type(vectors, key)
    rows = settled(vectors.select(col(key).cast(kind).alias("id"), col(vector).alias("v"), is_query.alias("asked")).where("id is not null and v is not null"))
    queries = settled(rows.where("asked").groupBy("id").agg(F.min("v").alias("v")))
    count, width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    tiles = -(-count * max(width, 1) // tile_numbers)
    parts = [_tile_matches(rows, queries.where(F.pmod(F.xxhash64("id"), F.lit(tiles)) == t) if tiles > 1 else queries, k, kind) for t in range(max(tiles, 1))]
    return reduce(DataFrame.union, parts).select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def _tile_matches(rows: DataFrame, queries: DataFrame, k: int, kind: str) -> DataFrame:
    """The best matches of one tile of queries, stored; nothing of the tile stays in memory."""
    table = queries.orderBy("id").toArrow()
    tile = rows.sparkSession.sparkContext.broadcast((_ids(table.column("id")), _matrix(table.column("v").combine_chunks(), 0)))
    best = lambda *by: F.row_number().over(Window.partitionBy("query_id", *by).orderBy(F.desc("score"), "vec_id"))
    merged = _partial_lists(rows, tile, k, kind).withColumn("rank", best("part")).where(F.col("rank") <= k)
    found = settled(merged.withColumn("rank", best()).where(F.col("rank") <= k))
    tile.destroy()
    return found


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Ids as numbers, or as strings of one width, which numpy can sort."""
    return column.to_numpy() if pa.types.is_integer(column.type) else column.to_numpy(zero_copy_only=False).astype(str)


def _partial_lists(rows: DataFrame, tile: Broadcast, k: int, kind: str) -> DataFrame:
    """Each partition's best matches of the tile's queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        asked, theirs = tile.value
        part = TaskContext.get().partitionId() // MERGE_PARTITIONS
        best_id, best_score = np.zeros((len(asked), 0), asked.dtype), np.zeros((len(asked), 0))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                own_id, own = _ids(block.column(0)), _matrix(block.column(1), theirs.shape[1])
                found = [_best(asked[q : q + BLOCK_QUERIES], theirs[q : q + BLOCK_QUERIES], own_id, own, best_id[q : q + BLOCK_QUERIES], best_score[q : q + BLOCK_QUERIES], k) for q in range(0, len(asked), BLOCK_QUERIES)]
                if found:
                    best_id, best_score = (np.concatenate(x) for x in zip(*found, strict=True))
        real = np.isfinite(best_score)
        query = np.repeat(asked, real.sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best_id[real]), pa.array(best_score[real]), pa.array(np.full(len(query), part, np.int32))], ["query_id", "vec_id", "score", "part"]
        )

    return rows.select("id", "v").mapInArrow(search, f"query_id {kind}, vec_id {kind}, score double, part int")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width: at least `width`, or the longest vector's if that is 0; longer ones are cut, as zeros meet them."""
    vectors = vectors if isinstance(vectors, pa.Array) else vectors.combine_chunks()
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    width = width or int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = place < width
    out[row[fits], place[fits]] = vectors.flatten().to_numpy(zero_copy_only=False)[fits]
    return out


def _best(asked, theirs, own_id, own, best_id, best_score, k):
    """Best k of what a block of queries had and what it finds in a block of candidates."""
    score = _product(theirs, own)
    score[own_id[None, :] == asked[:, None]] = -np.inf
    if score.shape[1] > k:
        # Everything as good as the k-th best, ties included; the order among them is settled below.
        least = np.partition(score, -k, axis=1)[:, -k]
        row, column = np.nonzero(score >= least[:, None])
    else:
        row, column = np.nonzero(np.isfinite(score))
    row = np.concatenate((row, np.repeat(np.arange(len(asked)), best_id.shape[1])))
    ids = np.concatenate((own_id[column], best_id.ravel()))
    scores = np.concatenate((score[row[: len(column)], column], best_score.ravel()))
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    rank = np.arange(len(row)) - np.searchsorted(row, np.arange(len(asked)))[row]
    keep = rank < k
    out_id, out_score = np.zeros((len(asked), k), ids.dtype), np.full((len(asked), k), -np.inf)
    out_id[row[keep], rank[keep]], out_score[row[keep], rank[keep]] = ids[keep], scores[keep]
    return out_id, out_score


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; in single precision where that holds every partial sum exactly."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.float64) if most < 1 << 24 else a @ b.T


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others, by inner product of scaled components, of every 20th embedding."""
    rows = load(spark, tables_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_matches(rows, F.col("vec_id") % 20 == 0, 20)
