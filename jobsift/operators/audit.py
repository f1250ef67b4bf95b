"""Checking bulletins against their own past and against their file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.bulletin import two_digit_year_date
from jobsift.functions.media import file_name
from jobsift.functions.text import first_capture
from jobsift.operators.extract import extract_postings
from jobsift.operators.listings import distinct_listings, latest_listing
from jobsift.operators.quality import route_bulletins
from jobsift.schema import POSTING_TYPES, PUBLISHED_COLUMNS

# "<title> <class code> <MMddyy> <number>.txt"
DATED_NAME = r" (\d{4}) (\d{2})(\d{2})(\d{2}) \d+\.(?i:txt)\z"


def _as_text(value: Column, dtype: T.DataType) -> Column:
    """Pay with two decimals and no separators, dates as yyyy-MM-dd, strings unchanged."""
    return value.cast("decimal(38,2)").cast("string") if isinstance(dtype, T.DoubleType) else value.cast("string")


def posting_change_log(bulletins: DataFrame) -> DataFrame:
    """One row per path, version and published field whose value differs from the version before.

    Repeated deliveries are one version, the first version gives nothing, and NULL differs
    from any value. Fields are extracted before the shuffle, so it carries records and not texts.
    """
    records = extract_postings(bulletins.select("path", "modification_time", "value"))
    fields = F.struct(*[_as_text(F.col(c), POSTING_TYPES[c]).alias(c) for c in PUBLISHED_COLUMNS])
    versions = distinct_listings(records.select("path", "modification_time", fields.alias("new")))
    by_time = Window.partitionBy("path").orderBy("modification_time")
    pairs = versions.select(
        "*", F.lag("modification_time").over(by_time).alias("previous_time"), F.lag("new").over(by_time).alias("old")
    ).where(F.col("previous_time").isNotNull())
    changes = [
        F.when(
            ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
            F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")),
        )
        for c in PUBLISHED_COLUMNS
    ]
    found = pairs.select("path", "modification_time", "previous_time", F.explode(F.array_compact(F.array(*changes))).alias("change"))
    return found.select("path", "modification_time", "change.field", "previous_time", "change.old_value", "change.new_value")


def recover_fields_from_file_names(bulletins: DataFrame) -> DataFrame:
    """Class code and opening date of each usable current bulletin: the text's, else the file name's.

    ``*_source`` says which was used ('text' or 'name', NULL for none); ``conflict`` is true
    when text and name both have a class code, or both a date, and disagree.
    """
    judged = route_bulletins(bulletins).select("path", "modification_time", "classcode", "start_date", "reason")
    name = file_name(F.col("path"))
    month, day, year = (first_capture(name, DATED_NAME, group) for group in (2, 3, 4))
    opened = F.concat(month, F.lit("-"), day, F.lit("-"), year)
    current = latest_listing(judged).where(F.col("reason").isNull()).select(
        "path",
        "classcode",
        "start_date",
        first_capture(name, DATED_NAME).alias("name_code"),
        two_digit_year_date(opened).alias("name_date"),
    )

    def source(text: str, named: str) -> Column:
        return F.when(F.col(text).isNotNull(), "text").when(F.col(named).isNotNull(), "name")

    differs = [F.coalesce(F.col(a) != F.col(b), F.lit(False)) for a, b in (("classcode", "name_code"), ("start_date", "name_date"))]
    return current.select(
        "path",
        F.coalesce("classcode", "name_code").alias("classcode"),
        source("classcode", "name_code").alias("classcode_source"),
        F.coalesce("start_date", "name_date").alias("start_date"),
        source("start_date", "name_date").alias("start_date_source"),
        (differs[0] | differs[1]).alias("conflict"),
    )
