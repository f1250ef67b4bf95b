"""Intake quality: text hygiene profiles and routing of unusable bulletins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.bulletin import title
from jobsift.functions.text import flatten
from jobsift.operators.extract import extract_postings
from jobsift.schema import PUBLISHED_COLUMNS

PORTAL_FIRST_LINE = "SALARY"
CLASSIC_MARKERS = r"Class Code:|Open Date:"


def text_hygiene_report(bulletins: DataFrame) -> DataFrame:
    """Per listing: line endings, byte-order mark, odd spaces, tabs, non-ASCII, lines and layout."""
    v = F.col("value")
    crlf = F.regexp_count(v, F.lit(r"\r\n"))
    cr = F.regexp_count(v, F.lit(r"\r"))
    lf = F.regexp_count(v, F.lit(r"\n"))
    line_ending = (
        F.when((cr == 0) & (lf == 0), "none")
        .when((crlf == cr) & (crlf == lf), "crlf")
        .when(cr == 0, "lf")
        .otherwise("mixed")
    )
    breaks = F.regexp_count(v, F.lit(r"\r\n|\r|\n"))
    layout = (
        F.when(title(v) == PORTAL_FIRST_LINE, "portal")
        .when(flatten(v).rlike(CLASSIC_MARKERS), "classic")
        .otherwise("other")
    )
    return bulletins.select(
        "path",
        "modification_time",
        line_ending.alias("line_ending"),
        v.startswith("\ufeff").alias("has_bom"),
        F.regexp_count(v, F.lit("\u00a0")).cast("long").alias("nbsp"),
        F.regexp_count(v, F.lit(r"\t")).cast("long").alias("tabs"),
        F.regexp_count(v, F.lit(r"[^\x00-\x7F]")).cast("long").alias("non_ascii"),
        F.when(F.length(v) == 0, F.lit(0)).otherwise(breaks + 1).cast("long").alias("lines"),
        layout.alias("layout"),
    )


def route_bulletins(bulletins: DataFrame) -> DataFrame:
    """Every listing with its posting fields and a quarantine ``reason`` (NULL when usable).

    ``blank``: no first line at all. ``no_fields``: no class code, dates or pay were found.
    """
    posts = extract_postings(bulletins)
    reason = F.when(F.col("file_name").isNull(), "blank").when(
        F.col("classcode").isNull()
        & F.col("start_date").isNull()
        & F.col("end_date").isNull()
        & F.col("salary_start").isNull(),
        "no_fields",
    )
    return posts.withColumn("reason", reason)


def split_routes(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(published 13-column records, quarantined path/modification_time/length/reason rows)."""
    published = routed.where(F.col("reason").isNull()).select(*PUBLISHED_COLUMNS)
    quarantined = routed.where(F.col("reason").isNotNull()).select("path", "modification_time", "length", "reason")
    return published, quarantined
