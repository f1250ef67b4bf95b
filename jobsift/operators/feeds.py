"""Reconciling postings across sources: text bulletins, JSON feeds and CSV feeds.

A posting is identified by its key (trimmed class code, opening date). Candidate records
from each source are reduced per key with a ``min`` over an ordering struct, an
aggregation Spark combines map-side, so a key with very many candidates is folded before
the shuffle rather than sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.extract import extract_postings
from jobsift.operators.listings import latest_listing
from jobsift.schema import POSTING_FIELDS
from jobsift.sources.postings import parse_csv_postings, parse_json_postings

# Source names and their precedence (lower wins).
SOURCE_RANK = {"text": 0, "json": 1, "csv": 2}
ENRICHED_FIELDS = ["end_date", "salary_start", "salary_end", "selection", "job_type", "school_type"]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_candidates(bulletins: DataFrame) -> DataFrame:
    """Posting records of the current bulletins (latest listing per path), one per path."""
    cur = latest_listing(extract_postings(bulletins.select("path", "modification_time", "value")))
    return cur.withColumn("record_no", F.lit(1)).withColumn("source", F.lit("text"))


def json_candidates(json_files: DataFrame) -> DataFrame:
    """Records of the latest listing of each JSON file, with their position in the file."""
    cur = latest_listing(json_files.select("path", "modification_time", "body"))
    return parse_json_postings(cur, keep=("path", "modification_time"), with_record_no=True).withColumn(
        "source", F.lit("json")
    )


def csv_candidates(csv_files: DataFrame) -> DataFrame:
    """Records of the latest listing of each CSV file, with their position in the file."""
    cur = latest_listing(csv_files.select("path", "modification_time", "body"))
    return parse_csv_postings(cur, keep=("path", "modification_time"), with_record_no=True).withColumn("source", F.lit("csv"))


def keyed(candidates: DataFrame) -> DataFrame:
    """Candidates with a complete key: ``classcode`` trimmed, ``start_date`` present."""
    return candidates.withColumn("classcode", _trim(F.col("classcode"))).where(
        F.col("classcode").isNotNull() & F.col("start_date").isNotNull()
    )


def _preference(*payload: str) -> Column:
    """Ordering struct: source rank, later modification time, smaller path, smaller record number."""
    return F.struct(
        F.create_map(*[F.lit(x) for kv in SOURCE_RANK.items() for x in kv])[F.col("source")].alias("_rank"),
        (-F.unix_micros("modification_time")).alias("_newer"),
        F.col("path"),
        F.col("record_no"),
        *[F.col(c) for c in payload],
    )


def _aligned(df: DataFrame) -> DataFrame:
    return keyed(df).select("source", "path", "modification_time", "record_no", *POSTING_FIELDS)


def candidates_by_key(*sources: DataFrame) -> DataFrame:
    """All keyed candidates of the given sources, aligned to one schema."""
    out = None
    for s in sources:
        a = _aligned(s)
        out = a if out is None else out.unionByName(a)
    return out


def pick_per_key(candidates: DataFrame, payload: list[str]) -> DataFrame:
    """One record per key by source precedence, then later listing, smaller path, smaller record."""
    best = F.min(_preference(*payload)).alias("_best")
    bits = F.create_map(*[F.lit(x) for name, rank in SOURCE_RANK.items() for x in (name, 1 << rank)])
    seen = F.bit_or(bits[F.col("source")])
    return (
        candidates.groupBy("classcode", "start_date")
        .agg(best, seen.alias("_seen"))
        .select(
            "classcode",
            "start_date",
            F.element_at(F.array(*[F.lit(s) for s in SOURCE_RANK]), F.col("_best._rank") + 1).alias("source"),
            "_best.path",
            "_best.record_no",
            *[F.col(f"_best.{c}").alias(c) for c in payload],
            F.bit_count("_seen").cast("int").alias("sources"),
        )
    )


def dedupe_postings_across_sources(bulletins: DataFrame, json_files: DataFrame, csv_files: DataFrame) -> DataFrame:
    """One record per posting key across the three sources, preferring the text bulletin."""
    cands = candidates_by_key(text_candidates(bulletins), json_candidates(json_files), csv_candidates(csv_files))
    picked = pick_per_key(cands, ["file_name", "end_date", "salary_start", "salary_end"])
    return picked.select("classcode", "start_date", "source", "path", "file_name", "end_date", "salary_start", "salary_end", "sources")


def cross_source_conflicts(bulletins: DataFrame, json_files: DataFrame) -> DataFrame:
    """Keys described by both a bulletin and a JSON record whose pay or deadline disagree."""
    fields = ["salary_start", "end_date", "salary_end"]
    text = pick_per_key(candidates_by_key(text_candidates(bulletins)), fields)
    js = pick_per_key(candidates_by_key(json_candidates(json_files)), fields)
    t = text.select("classcode", "start_date", *[F.col(f).alias(f"text_{f}") for f in fields])
    j = js.select("classcode", "start_date", *[F.col(f).alias(f"json_{f}") for f in fields])
    differs = None
    for f in fields:
        d = ~F.col(f"text_{f}").eqNullSafe(F.col(f"json_{f}"))
        differs = d if differs is None else differs | d
    return t.join(j, ["classcode", "start_date"]).where(differs).select(
        "classcode",
        "start_date",
        "text_salary_start",
        "json_salary_start",
        "text_salary_end",
        "json_salary_end",
        "text_end_date",
        "json_end_date",
    )


def enrich_text_postings(bulletins: DataFrame, json_files: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Fill empty fields of each current bulletin from the feed record of the same key (JSON, else CSV)."""
    text = _aligned(text_candidates(bulletins))
    feeds = pick_per_key(candidates_by_key(json_candidates(json_files), csv_candidates(csv_files)), ENRICHED_FIELDS)
    f = feeds.select("classcode", "start_date", F.lit(True).alias("_has_feed"), *[F.col(c).alias(f"feed_{c}") for c in ENRICHED_FIELDS])
    joined = text.join(f, ["classcode", "start_date"], "left")
    filled = sum(
        (F.col(c).isNull() & F.col(f"feed_{c}").isNotNull()).cast("int") for c in ENRICHED_FIELDS
    )
    return joined.select(
        "path",
        "classcode",
        "start_date",
        *[F.coalesce(F.col(c), F.col(f"feed_{c}")).alias(c) for c in ENRICHED_FIELDS],
        filled.cast("int").alias("filled"),
    )


def fill_rates(records: DataFrame, source: str) -> DataFrame:
    """Per posting field: records of ``source`` and how many carry a value (empty strings count)."""
    counts = records.agg(F.count("*").alias("records"), *[F.count(c).alias(c) for c in POSTING_FIELDS])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("filled")) for c in POSTING_FIELDS]))
    return counts.select(F.lit(source).alias("source"), "records", stacked.alias("s")).select(
        "source", "s.field", "records", "s.filled"
    )
