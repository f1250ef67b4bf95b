"""Skew-safe grouping helpers.

One group key (a class code, a title) may hold a large share of all rows. These
helpers keep such a key from landing whole in one task: top-k runs in two rounds over
salted sub-groups, and single "best row" picks use aggregations that combine map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a thin batch scan at least ``min_partitions`` partitions (default: cluster parallelism).

    Extraction is CPU-bound regex work per row; a table stored as a few large row groups
    would otherwise run in a few tasks. Streams and already-wide inputs are left alone.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_from: str,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows ranked 1..k per ``keys`` by ``order`` (a total order), in two rounds.

    Round one ranks within (keys, salt) sub-groups, so a hot key is split over
    ``salt_buckets`` tasks and each keeps at most ``k`` rows; round two ranks the at
    most ``k * salt_buckets`` survivors per key. ``salt_from`` names a column to hash
    for the salt (any column that varies within a key); hashing a column keeps the
    result independent of input order and of task retries.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def count_words(df: DataFrame, doc: str, words: Column, word_name: str) -> DataFrame:
    """Occurrences and documents per word, from an array column of words per document.

    Counts per (document, word) first, so the per-word totals combine already-reduced
    rows and a very common word does not pile all its occurrences into one task.
    """
    per_doc = df.select(doc, F.explode(words).alias(word_name)).groupBy(doc, word_name).count()
    return per_doc.groupBy(word_name).agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("bulletins"),
    )
