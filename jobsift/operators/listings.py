"""Listing hygiene: repeated deliveries, rewritten files and the current state of a folder.

An intake table holds one row per file listing (``path``, ``modification_time`` and the
file's contents). A path can be listed more than once: the same listing delivered twice
(all columns equal) or an edited re-drop with a later ``modification_time``. These jobs
reduce listings with aggregations that combine map-side, so a path listed very often
is folded before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.extract import extract_postings


def distinct_listings(df: DataFrame) -> DataFrame:
    """One row per distinct (path, modification_time); versions of a path are all kept.

    Rows equal in path and modification_time are copies, so any one of them stands for
    the listing; the choice is made map-side with ``first`` instead of comparing texts.
    """
    others = [c for c in df.columns if c not in ("path", "modification_time")]
    return df.groupBy("path", "modification_time").agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)


def _pick_per_path(df: DataFrame, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in ("path", "modification_time")]
    pick = F.max_by if latest else F.min_by
    agg = F.max if latest else F.min
    # Copies share every column, so max_by/min_by over modification_time is well defined.
    return (
        df.groupBy("path")
        .agg(agg("modification_time").alias("modification_time"), *[pick(c, "modification_time").alias(c) for c in others])
        .select(*df.columns)
    )


def latest_listing(df: DataFrame) -> DataFrame:
    """For each path, only its most recent listing (the current state of the folder)."""
    return _pick_per_path(df, latest=True)


def earliest_listing(df: DataFrame) -> DataFrame:
    """For each path, only its first listing (what a folder watcher ingests once per path)."""
    return _pick_per_path(df, latest=False)


def edited_report(df: DataFrame) -> DataFrame:
    """Paths rewritten after first delivery: version count, first/last times and sizes, text changed."""
    first = F.min_by(F.struct("length", "value"), "modification_time")
    last = F.max_by(F.struct("length", "value"), "modification_time")
    return (
        df.groupBy("path")
        .agg(
            F.count_distinct("modification_time").alias("versions"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "path",
            "versions",
            "first_modified",
            "last_modified",
            F.col("_first.length").alias("first_length"),
            F.col("_last.length").alias("last_length"),
            (F.col("_first.value") != F.col("_last.value")).alias("text_changed"),
        )
    )


def current_postings(bulletins: DataFrame, keep_text: bool = False) -> DataFrame:
    """Posting fields of the latest listing of each distinct path ("current postings").

    Fields are extracted where the listings are read, before the per-path reduction, so
    the CPU-heavy rules run in parallel over the input splits and the shuffle carries
    typed records rather than raw texts (older versions are few).
    """
    cols = ["path", "modification_time", "length", "value"]
    return latest_listing(extract_postings(bulletins.select(*cols), keep_text=keep_text))
