"""Attachment inventory jobs over binary file listings.

Hashes and signatures are computed where the bytes are read, so only fixed-size
digests (never file contents) travel through the shuffles that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.media import file_name, kind_from_bytes, kind_from_path, sha256_hex
from jobsift.functions.times import utc_date
from jobsift.operators.listings import earliest_listing, latest_listing


def digest_listings(files: DataFrame) -> DataFrame:
    """path, modification_time, length, kind, detected and sha256 of each listing; content dropped."""
    return files.select(
        "path",
        "modification_time",
        "length",
        kind_from_path(F.col("path")).alias("kind"),
        kind_from_bytes(F.col("content")).alias("detected"),
        sha256_hex(F.col("content")).alias("sha256"),
    )


def current_media(files: DataFrame) -> DataFrame:
    """Digests of the latest listing of each distinct path."""
    return latest_listing(digest_listings(files))


def catalog(files: DataFrame, first_seen: bool = True) -> DataFrame:
    """One catalogue row per distinct path: path, kind, length, sha256 (no decoding)."""
    pick = earliest_listing if first_seen else latest_listing
    return pick(digest_listings(files)).select("path", "kind", "length", "sha256")


def media_kind_summary(files: DataFrame) -> DataFrame:
    """Per kind: files, bytes, distinct contents and largest size."""
    return (
        current_media(files)
        .groupBy("kind")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.count_distinct("sha256").alias("distinct_contents"),
            F.max("length").alias("max_length"),
        )
    )


def media_signature_mismatch(files: DataFrame) -> DataFrame:
    """Paths whose leading bytes disagree with their extension (other + unknown is no mismatch)."""
    cur = current_media(files)
    agree = (F.col("kind") == F.col("detected")) | ((F.col("kind") == "other") & (F.col("detected") == "unknown"))
    return cur.where(~agree).select("path", "kind", "detected", "length")


def duplicate_media_content(files: DataFrame) -> DataFrame:
    """Groups of two or more paths with byte-identical content."""
    return (
        current_media(files)
        .groupBy("sha256")
        .agg(F.count("*").alias("copies"), F.first("length").alias("length"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
        .select("sha256", "copies", "length", "paths")
    )


def link_media_to_postings(files: DataFrame, postings: DataFrame) -> DataFrame:
    """Each current attachment with the posting of its class code that had opened most recently when it arrived.

    The class code is the first number in the file name. ``postings`` are current ones (one
    row per path). Both sides are first reduced to one row per class code and day, so the
    ordered pass over a class code is bounded by the calendar however many files it has.
    """
    arrived = utc_date(F.col("modification_time"))
    code = F.nullif(F.regexp_extract(file_name(F.col("path")), r"\d+", 0), F.lit(""))
    media = latest_listing(files.select("path", "modification_time")).select(
        "path", kind_from_path(F.col("path")).alias("kind"), code.alias("classcode"), arrived.alias("day")
    )
    newest = F.min(F.struct((-F.unix_micros("modification_time")).alias("newer"), F.col("path")))["path"]
    opened = (
        postings.where("classcode is not null and start_date is not null")
        .groupBy("classcode", F.col("start_date").alias("day"))
        .agg(newest.alias("posting_path"))
        .withColumn("opened", F.struct("posting_path", F.col("day").alias("start_date")))
    )
    days = media.where("classcode is not null").select("classcode", "day").distinct().withColumn("wanted", F.lit(True))
    calendar = days.join(opened, ["classcode", "day"], "full")
    so_far = Window.partitionBy("classcode").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = calendar.select("classcode", "day", "wanted", F.last("opened", ignorenulls=True).over(so_far).alias("posting")).where("wanted")
    return media.join(linked, ["classcode", "day"], "left").select(
        "path",
        "kind",
        "classcode",
        "posting.posting_path",
        "posting.start_date",
        F.datediff("day", "posting.start_date").alias("days_after"),
    )
