"""Reports over current postings: pay, volumes, requirements and titles.

Inputs are posting records with one row per path (see
:func:`jobsift.operators.listings.current_postings`). Every aggregate here is
decomposable, so Spark combines it map-side before the shuffle and a hot key is
folded early; global rankings use Spark's top-k (``orderBy`` + ``limit``), which keeps
only ``k`` rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.bulletin import ONLINE_LABEL
from jobsift.operators.grouping import count_words, top_k_per_group

# Number words of experience requirements and their values (case-insensitive).
NUMBER_WORDS = {
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
    "ten": 10,
}


def normalised_title(position: Column) -> Column:
    """Title upper-cased with runs of white space collapsed to one space."""
    return F.upper(F.regexp_replace(position, r"(?U)\s+", " "))


def salary_range_by_classcode(postings: DataFrame) -> DataFrame:
    """Pay range per class code: postings, with pay, least start, greatest end, mean start."""
    return (
        postings.where(F.col("classcode").isNotNull())
        .groupBy("classcode")
        .agg(
            F.count("*").alias("postings"),
            F.count("salary_start").alias("with_salary"),
            F.min("salary_start").alias("min_salary_start"),
            F.max("salary_end").alias("max_salary_end"),
            F.avg("salary_start").alias("avg_salary_start"),
        )
    )


def postings_per_month(postings: DataFrame) -> DataFrame:
    """Postings opened per calendar month, distinct class codes and online-only postings."""
    return (
        postings.where(F.col("start_date").isNotNull())
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("classcode").alias("classcodes"),
            F.count(F.when(F.col("application_location") == ONLINE_LABEL, 1)).alias("online"),
        )
    )


def open_postings_on_date(postings: DataFrame, day: dt.date | str) -> DataFrame:
    """Postings open for applications on ``day``, both ends inclusive."""
    d = F.lit(day).cast("date")
    return postings.where((F.col("start_date") <= d) & (d <= F.col("end_date"))).select(
        "path", "file_name", "classcode", "start_date", "end_date"
    )


def _valid_windows(postings: DataFrame) -> DataFrame:
    return postings.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    )


def filing_period_stats(postings: DataFrame) -> DataFrame:
    """Length of the application window (days) per opening year."""
    days = F.datediff("end_date", "start_date")
    return (
        _valid_windows(postings)
        .groupBy(F.year("start_date").alias("open_year"))
        .agg(
            F.count("*").alias("postings"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.avg(days).alias("avg_days"),
        )
    )


def selection_component_counts(parts: DataFrame) -> DataFrame:
    """Occurrences and bulletins per exam component, from ``path`` and ``parts`` columns."""
    return count_words(parts.where(F.col("parts").isNotNull()), "path", F.col("parts"), "part")


def experience_requirement_counts(postings: DataFrame) -> DataFrame:
    """Paths per required years of full-time experience (number words to numbers; NULL its own row)."""
    words = F.create_map(*[F.lit(x) for kv in NUMBER_WORDS.items() for x in kv])
    years = words[F.lower("experience_length")].cast("int")
    return postings.groupBy(years.alias("years")).agg(F.count("*").alias("postings"))


def school_type_by_job_type(postings: DataFrame) -> DataFrame:
    """Cross-count of job type against school type, NULL a value of its own in both."""
    return postings.groupBy("job_type", "school_type").agg(F.count("*").alias("postings"))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit already ran.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_titles_by_postings(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most posted normalised titles, ranked by postings then title."""
    counts = (
        postings.where(F.col("position").isNotNull())
        .groupBy(normalised_title(F.col("position")).alias("title"))
        .agg(F.count("*").alias("postings"))
    )
    return _ranked(counts, [F.col("postings").desc(), F.col("title").asc()], k).select("rank", "title", "postings")


def classcode_title_conflicts(postings: DataFrame) -> DataFrame:
    """Class codes posted under two or more distinct normalised titles."""
    per_title = (
        postings.where(F.col("classcode").isNotNull() & F.col("position").isNotNull())
        .groupBy("classcode", normalised_title(F.col("position")).alias("title"))
        .agg(F.count("*").alias("n"))
    )
    return (
        per_title.groupBy("classcode")
        .agg(F.array_sort(F.collect_list("title")).alias("titles"), F.sum("n").alias("postings"))
        .where(F.size("titles") >= 2)
    )


def requirement_term_counts(requirements: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms (ASCII letter runs of 3+, lower-cased) in requirements."""
    terms = F.transform(F.regexp_extract_all("req", F.lit("[A-Za-z]{3,}"), 0), F.lower)
    counted = count_words(requirements.where(F.col("req").isNotNull()), "path", terms, "term")
    ranked = _ranked(counted, [F.col("occurrences").desc(), F.col("term").asc()], k)
    return ranked.select("rank", "term", "occurrences", "bulletins")


def salary_band_counts(postings: DataFrame, width: float = 10000.0) -> DataFrame:
    """Histogram of starting pay in bands of ``width``."""
    band = (F.floor(F.col("salary_start") / width) * width).cast("double")
    return (
        postings.where(F.col("salary_start").isNotNull())
        .groupBy(band.alias("band_low"))
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("classcode").alias("classcodes"),
            F.avg(F.col("salary_end") - F.col("salary_start")).alias("avg_width"),
        )
    )


def validate_posting_ranges(postings: DataFrame) -> DataFrame:
    """One row per posting and failed check: inverted pay, inverted dates."""
    checks = F.array(
        F.when(F.col("salary_start") > F.col("salary_end"), F.lit("salary_inverted")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("dates_inverted")),
    )
    return (
        postings.select("path", "salary_start", "salary_end", "start_date", "end_date", F.explode(checks).alias("check"))
        .where(F.col("check").isNotNull())
        .select("path", "check", "salary_start", "salary_end", "start_date", "end_date")
    )


def latest_posting_per_classcode(postings: DataFrame) -> DataFrame:
    """The posting with the greatest start date per class code (then later listing, then smaller path)."""
    best = F.min(
        F.struct(
            (-F.unix_date("start_date")).alias("k1"),
            (-F.unix_micros("modification_time")).alias("k2"),
            F.col("path"),
            F.col("file_name"),
            F.col("start_date"),
            F.col("end_date"),
            F.col("salary_start"),
            F.col("salary_end"),
        )
    )
    return (
        postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("classcode")
        .agg(best.alias("b"))
        .select("classcode", "b.path", "b.file_name", "b.start_date", "b.end_date", "b.salary_start", "b.salary_end")
    )


def sample_bulletins_per_classcode(postings: DataFrame, per_class: int = 3) -> DataFrame:
    """A repeatable sample: per class code, the paths with the smallest SHA-256 of the path."""
    picks = postings.where(F.col("classcode").isNotNull()).select(
        "classcode", "path", F.sha2(F.encode("path", "UTF-8"), 256).alias("pick"), "file_name"
    )
    top = top_k_per_group(picks, ["classcode"], [F.col("pick"), F.col("path")], per_class, salt_from="path")
    return top.select("classcode", "path", "pick", "file_name")


def classcode_salary_trend(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per class code and opening year: postings with pay and the median starting pay.

    The median is ``percentile_approx`` (rank error at most n/``accuracy``; exact nearest
    rank for groups smaller than ``accuracy``), a combinable aggregate, so a class code
    with very many postings is summarised map-side.
    """
    return (
        postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull() & F.col("salary_start").isNotNull())
        .groupBy("classcode", F.year("start_date").alias("open_year"))
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx("salary_start", 0.5, accuracy).alias("median_salary_start"),
            F.min("salary_start").alias("min_salary_start"),
            F.max("salary_start").alias("max_salary_start"),
        )
    )
