"""Matching misspelt job titles to the titles of bulletins.

With at most two edits, at least one third of a title stays as it is and moves by two places at
most. Bulletin titles are filed under their thirds, feed titles look up their own pieces at the
places where such a third could stand, and only titles that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.reports import normalised_title

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def _titles(records: DataFrame, count: str) -> DataFrame:
    title = F.nullif(F.trim(normalised_title(F.col("file_name"))), F.lit(""))
    return records.select(title.alias("title")).where(F.col("title").isNotNull()).groupBy("title").agg(F.count("*").alias(count))


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _part(size: Column, part: Column) -> tuple[Column, Column]:
    """Where a part of a title of this size begins, and how long it is."""
    begin, end = (F.floor(size * p / PARTS).cast("int") for p in (part, part + 1))
    return begin, end - begin


def match_titles(feed_records: DataFrame, postings: DataFrame) -> DataFrame:
    """Per distinct title (``file_name``) of the feeds: its records, and the bulletin title it most likely means.

    Titles are compared in upper case with single spaces. The fewest edits win (characters
    inserted, deleted or replaced, at most two), then the title of more bulletins, then the first by code point.
    """
    feeds, known = _titles(feed_records, "records"), _titles(postings, "bulletins")
    size = F.char_length("title")
    begin, length = _part(size, F.col("part"))
    filed = known.withColumn("part", _numbers(0, PARTS - 1)).select(
        F.col("title").alias("bulletin_title"), "bulletins", "part", size.alias("size"), F.substring("title", begin + 1, length).alias("piece")
    )
    begin, length = _part(F.col("size"), F.col("part"))
    at = begin + F.col("moved")
    sizes = F.sequence(size - MOST_EDITS, size + MOST_EDITS)
    tried = feeds.select("title", F.explode(sizes).alias("size")).where("size > 0")
    tried = tried.withColumn("part", _numbers(0, PARTS - 1)).withColumn("moved", _numbers(-MOST_EDITS, MOST_EDITS))
    tried = tried.where((at >= 0) & (at + length <= size)).select("title", "size", "part", F.substring("title", at + 1, length).alias("piece")).distinct()
    met = tried.join(filed, ["size", "part", "piece"]).withColumn("distance", F.levenshtein("title", "bulletin_title", MOST_EDITS)).where("distance >= 0")
    best = met.groupBy("title").agg(F.min(F.struct("distance", (-F.col("bulletins")).alias("fewer"), "bulletin_title")).alias("best"))
    return feeds.join(best, "title", "left").select("title", "records", "best.bulletin_title", "best.distance")
