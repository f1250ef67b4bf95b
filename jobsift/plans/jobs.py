"""Batch jobs over a folder of intake tables (``<tables_dir>/<table>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that publish
folders write them under a fresh folder in the session's shared checkpoint folder and
return a read of what they wrote. Intake tables are ``bulletin_files``,
``json_posting_files``, ``csv_posting_files`` and ``media_files``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.bulletin import CLASSIC_LAYOUT_RULES, title
from jobsift.functions.times import utc_date
from jobsift.operators import audit, details, feeds, history, linkage, media, quality, reports, search, similarity, sketches, titles
from jobsift.operators.extract import apply_extractors as _apply_extractors
from jobsift.operators.extract import extract_field, extract_postings as _extract_postings
from jobsift.operators.field_rules import apply_rules, learn_rules, read_rules
from jobsift.operators.grouping import spread
from jobsift.operators.listings import current_postings, distinct_listings, earliest_listing, edited_report, latest_listing
from jobsift.operators.predict import predict_job_type as _predict_job_type
from jobsift.operators.quality import PORTAL_FIRST_LINE
from jobsift.plans.gate import publish_sound_months
from jobsift.plans.keyed import posting_records, read_table, upsert_postings_by_path as _upsert
from jobsift.plans.pay_summary import PaySummary
from jobsift.plans.publish import publish_partitioned_by_year, read_partitioned_by_year
from jobsift.plans.reprocess import publish_by_rules, reprocess
from jobsift.plans.tables import load, new_work_dir, shared_dir, stored
from jobsift.plans.versions import VersionedTable, version_sizes
from jobsift.plans.warehouse import load_warehouse, query_warehouse
from jobsift.sources import postings as feeds_parser
from jobsift.sources.repair import repair_feed_postings as _repair

OPEN_ON = dt.date(2020, 6, 15)
PAY_DATES = tuple(dt.date(2015 + n // 12, n % 12 + 1, 1) for n in range(121))
NEAR_DUPLICATE_THRESHOLD = 0.8
FAMILY_THRESHOLD = 0.8
LEARNED_FIELDS = ("classcode", "start_date", "end_date", "salary_start", "salary_end")
SEARCH_REQUESTS = ("electrical inspector", "night shift overtime", "animal care license")


def bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin listings, spread over the cluster for CPU-bound extraction."""
    return spread(load(spark, tables_dir, "bulletin_files"))


def current(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    """Current postings: posting fields of the latest listing of each path."""
    return current_postings(bulletins(spark, tables_dir), keep_text=keep_text)


# ---------------------------------------------------------------- extraction


def extract_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 16 posting fields of every bulletin listing."""
    return _extract_postings(bulletins(spark, tables_dir).select("path", "modification_time", "value"))


def apply_extractors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen classic extractors applied to every bulletin text."""
    return _apply_extractors(bulletins(spark, tables_dir).select("value"))


def _field(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return extract_field(bulletins(spark, tables_dir), name)

    job.__name__ = f"extract_{name}"
    job.__doc__ = f"Path, modification time and the extracted {name} of every bulletin listing."
    return job


extract_file_name = _field("file_name")
extract_position = _field("position")
extract_classcode = _field("classcode")
extract_salary = _field("salary")
extract_start_date = _field("start_date")
extract_end_date = _field("end_date")
extract_requirements = _field("req")
extract_notes = _field("notes")
extract_duties = _field("duties")
extract_selection = _field("selection")
extract_experience_length = _field("experience_length")
extract_education_length = _field("education_length")
extract_application_location = _field("application_location")
extract_job_type = _field("job_type")
extract_school_type = _field("school_type")


def learn_field_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class code, dates and pay of portal bulletins, read by rules learned from other bulletins of this layout.

    Bulletins with an odd length are the examples, whose values are known; the others are read.
    """
    layout = latest_listing(bulletins(spark, tables_dir)).where(title(F.col("value")) == PORTAL_FIRST_LINE)
    is_example = F.col("length") % 2 == 1
    folder = new_work_dir(spark, "field-rules")
    learn_rules(_extract_postings(layout.where(is_example), keep_text=True), LEARNED_FIELDS).coalesce(1).write.parquet(folder)
    return apply_rules(layout.where(~is_example), read_rules(spark, folder), LEARNED_FIELDS)


# ---------------------------------------------------------------- listings


def dedupe_bulletin_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (path, modification time): repeated deliveries collapse, every version is kept."""
    return distinct_listings(load(spark, tables_dir, "bulletin_files"))


def latest_bulletin_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of the bulletin folder: each path's most recent listing."""
    return latest_listing(load(spark, tables_dir, "bulletin_files"))


def edited_bulletin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletin files rewritten after first delivery, with first and last version times, sizes and whether the text changed."""
    return edited_report(load(spark, tables_dir, "bulletin_files"))


def text_hygiene_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: line endings, byte-order mark, no-break spaces, tabs, non-ASCII characters, line count and layout."""
    return quality.text_hygiene_report(bulletins(spark, tables_dir))


def posting_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which published fields changed, from what to what, with each rewritten version of a bulletin."""
    return audit.posting_change_log(bulletins(spark, tables_dir))


def recover_fields_from_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes and opening dates filled from file names where texts lack them, and disagreements flagged."""
    return audit.recover_fields_from_file_names(bulletins(spark, tables_dir))


def search_bulletins(spark: SparkSession, tables_dir: str, requests: tuple[str, ...] = SEARCH_REQUESTS) -> DataFrame:
    """Index the words of all current bulletins and return the twenty best bulletins for each request."""
    folder = new_work_dir(spark, "term-index")
    search.write_term_index(latest_listing(load(spark, tables_dir, "bulletin_files")), folder)
    return search.search(spark, folder, requests)


# ---------------------------------------------------------------- reports


def salary_range_by_classcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay range offered per class code across its current bulletins."""
    return reports.salary_range_by_classcode(current(spark, tables_dir))


def postings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings opened per calendar month, with distinct class codes and online-only postings."""
    return reports.postings_per_month(current(spark, tables_dir))


def open_postings_on_date(spark: SparkSession, tables_dir: str, day: dt.date = OPEN_ON) -> DataFrame:
    """Postings open for applications on ``day`` (both ends inclusive)."""
    return reports.open_postings_on_date(current(spark, tables_dir), day)


def filing_period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of the application window per opening year."""
    return reports.filing_period_stats(current(spark, tables_dir))


def selection_component_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exam component appears in current bulletins, and in how many."""
    return reports.selection_component_counts(latest_listing(extract_field(bulletins(spark, tables_dir), "selection")))


def experience_requirement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bulletins per required years of full-time experience (number words as numbers)."""
    return reports.experience_requirement_counts(latest_listing(extract_field(bulletins(spark, tables_dir), "experience_length")))


def school_type_by_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-count of job type against the school type a posting names."""
    return reports.school_type_by_job_type(current(spark, tables_dir))


def top_titles_by_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most posted normalised job titles."""
    return reports.top_titles_by_postings(current(spark, tables_dir))


def classcode_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes posted under two or more normalised titles (typos or reused codes)."""
    return reports.classcode_title_conflicts(current(spark, tables_dir))


def requirement_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most frequent terms of the requirements sections."""
    return reports.requirement_term_counts(latest_listing(extract_field(bulletins(spark, tables_dir), "req")))


def salary_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of starting pay in bands of 10,000."""
    return reports.salary_band_counts(current(spark, tables_dir))


def validate_posting_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings whose pay or dates are inverted, one row per failed check."""
    return reports.validate_posting_ranges(current(spark, tables_dir))


def latest_posting_per_classcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent posting of each class code."""
    return reports.latest_posting_per_classcode(current(spark, tables_dir))


def sample_bulletins_per_classcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable review sample: up to three bulletins per class code, picked by path hash."""
    return reports.sample_bulletins_per_classcode(current(spark, tables_dir))


def classcode_salary_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median starting pay per class code and opening year, to follow pay over time."""
    return reports.classcode_salary_trend(current(spark, tables_dir))


def repost_salary_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting-pay change of each posting against the previous posting of its class code."""
    return history.repost_salary_change(current(spark, tables_dir))


def pay_in_force(spark: SparkSession, tables_dir: str, dates: tuple[dt.date, ...] = PAY_DATES) -> DataFrame:
    """The pay that each class code offered on the first day of every month, as far as was known then."""
    return history.pay_in_force(extract_postings(spark, tables_dir), dates)


def repost_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hiring campaigns per class code, split by quiet gaps of more than 180 days."""
    return history.repost_campaigns(current(spark, tables_dir))


def postings_open_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings open and closing on each calendar day."""
    return history.postings_open_per_day(current(spark, tables_dir))


# ---------------------------------------------------------------- approximate reports


def approx_distinct_classcodes_per_year(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct class codes per opening year (relative SD ``rsd``)."""
    cur = current(spark, tables_dir).where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
    return cur.groupBy(F.year("start_date").alias("open_year")).agg(
        F.approx_count_distinct("classcode", rsd).cast("double").alias("classcodes_est")
    )


def distinct_classes_in_period(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2015, 1, 1), last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Estimated distinct class codes for every run of months, from stored monthly sketches."""
    folder = new_work_dir(spark, "class-sketches")
    sketches.write_class_sketches(current(spark, tables_dir), folder)
    return sketches.distinct_classes_in_spans(spark, folder, first, last)


def approx_salary_quantiles_by_job_type(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of starting pay per job type with a rank error of at most n/``accuracy``."""
    cur = current(spark, tables_dir).where(F.col("salary_start").isNotNull())
    q = F.percentile_approx("salary_start", [0.25, 0.5, 0.75], accuracy)
    return cur.groupBy("job_type").agg(F.count("*").alias("postings"), q.alias("q")).select(
        "job_type", "postings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_top_titles(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all postings, with their counts.

    Per-title counts are one combinable aggregation; the total is a scalar subquery over
    those counts, so the threshold never leaves the cluster. The counts are exact, which
    is within any approximation bound.
    """
    cur = current(spark, tables_dir).where(F.col("position").isNotNull())
    counts = cur.groupBy(reports.normalised_title(F.col("position")).alias("title")).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select("title", F.col("n").cast("double").alias("postings_est"))


# ---------------------------------------------------------------- similarity


def near_duplicate_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of current bulletins with shingle similarity of at least 0.8 (every pair at 0.9 or more is found)."""
    latest = latest_listing(bulletins(spark, tables_dir).select("path", "modification_time", "value"))
    return similarity.similar_pairs(similarity.shingle_sets(latest), NEAR_DUPLICATE_THRESHOLD)


def near_duplicate_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of near-copies: connected components of pairs with similarity of at least 0.8."""
    latest = latest_listing(bulletins(spark, tables_dir).select("path", "modification_time", "value"))
    return similarity.near_duplicate_families(similarity.shingle_sets(latest), FAMILY_THRESHOLD)


def predict_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job type of every current bulletin: its label's, else a learned one."""
    shared_dir(spark)
    return _predict_job_type(current(spark, tables_dir, keep_text=True))


# ---------------------------------------------------------------- media


def media_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment inventory per kind: files, bytes, distinct contents, largest size."""
    return media.media_kind_summary(load(spark, tables_dir, "media_files"))


def media_signature_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments whose leading bytes contradict their file extension."""
    return media.media_signature_mismatch(load(spark, tables_dir, "media_files"))


def duplicate_media_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of attachment paths with byte-identical content."""
    return media.duplicate_media_content(load(spark, tables_dir, "media_files"))


def link_media_to_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attachment with the posting of its class code that had opened most recently when it arrived."""
    return media.link_media_to_postings(load(spark, tables_dir, "media_files"), current(spark, tables_dir))


# ---------------------------------------------------------------- feeds


def read_json_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting records of every JSON posting file under the declared schema."""
    return feeds_parser.parse_json_postings(load(spark, tables_dir, "json_posting_files"))


def read_csv_postings(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Posting records of every CSV posting file with a header; paths of the others go to the folder ``quarantine`` (default: a fresh one)."""
    files = load(spark, tables_dir, "csv_posting_files")
    feeds_parser.csv_quarantine(files).write.parquet(quarantine or new_work_dir(spark, "headerless-csv"))
    return feeds_parser.parse_csv_postings(files)


def repair_feed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed postings of the current JSON and CSV feeds, with misspelt keys and other pay and date formats repaired."""
    return _repair(*(latest_listing(load(spark, tables_dir, f"{kind}_posting_files")) for kind in ("json", "csv")))


def match_incomplete_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin behind each feed record without class code or opening date, by how well their fields agree."""
    return linkage.match_incomplete_records(repair_feed_postings(spark, tables_dir), current(spark, tables_dir))


def match_misspelt_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin title that each title in the JSON and CSV feeds most likely means."""
    latest = {kind: latest_listing(load(spark, tables_dir, f"{kind}_posting_files")) for kind in ("json", "csv")}
    records = feeds_parser.parse_json_postings(latest["json"]).unionByName(feeds_parser.parse_csv_postings(latest["csv"]))
    return titles.match_titles(records, latest_listing(extract_field(bulletins(spark, tables_dir), "file_name")))


def quarantine_corrupt_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON posting files that are empty or not one complete JSON value, with the reason."""
    found = feeds_parser.json_problems(load(spark, tables_dir, "json_posting_files"))
    return found.select("path", "modification_time", "chars", "reason")


def quarantine_csv_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the CSV records that fit their header, and set aside the others and headerless files with the reason.

    They are written to ``postings`` and ``quarantine`` under ``out`` (default: a fresh folder); returns the quarantine.
    """
    root = out or new_work_dir(spark, "csv-routing")
    files = load(spark, tables_dir, "csv_posting_files")
    feeds_parser.csv_problems(files).write.parquet(f"{root}/quarantine")
    feeds_parser.parse_csv_postings(files, only_fitting=True).write.parquet(f"{root}/postings")
    return spark.read.parquet(f"{root}/quarantine")


def json_key_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Off-schema keys in JSON postings, how often they occur and the field each probably meant."""
    return feeds_parser.json_key_drift(load(spark, tables_dir, "json_posting_files"))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV file's header against the schema: missing, extra and reordered names."""
    return feeds_parser.csv_header_check(load(spark, tables_dir, "csv_posting_files"))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source (text, json, csv) and posting field: records and how many carry a value."""
    text = _extract_postings(bulletins(spark, tables_dir).select("path", "modification_time", "value"))
    js = read_json_postings(spark, tables_dir)
    cs = feeds_parser.parse_csv_postings(load(spark, tables_dir, "csv_posting_files"))
    return feeds.fill_rates(text, "text").unionByName(feeds.fill_rates(js, "json")).unionByName(feeds.fill_rates(cs, "csv"))


def dedupe_postings_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per posting key (class code, opening date) across bulletins, JSON and CSV, preferring bulletins."""
    return feeds.dedupe_postings_across_sources(
        bulletins(spark, tables_dir), load(spark, tables_dir, "json_posting_files"), load(spark, tables_dir, "csv_posting_files")
    )


def cross_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings described by a bulletin and a JSON record whose pay or deadline disagree."""
    return feeds.cross_source_conflicts(bulletins(spark, tables_dir), load(spark, tables_dir, "json_posting_files"))


def enrich_text_postings_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bulletins with empty fields filled from the feed record of the same posting key."""
    return feeds.enrich_text_postings(
        bulletins(spark, tables_dir), load(spark, tables_dir, "json_posting_files"), load(spark, tables_dir, "csv_posting_files")
    )


# ---------------------------------------------------------------- publishing


def partitioned_publish_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish current postings partitioned by opening year; return the folder read back."""
    out = new_work_dir(spark, "published-by-year")
    publish_partitioned_by_year(current(spark, tables_dir), out)
    return read_partitioned_by_year(spark, out)


def quarantine_unparsed_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write usable bulletins to a published folder and the rest to a quarantine folder; return the quarantine."""
    root = new_work_dir(spark, "bulletin-routing")
    routed = quality.route_bulletins(bulletins(spark, tables_dir)).checkpoint()
    published, quarantined = quality.split_routes(routed)
    published.write.parquet(f"{root}/published")
    quarantined.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def upsert_postings_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all bulletin listings to a fresh path-keyed table; return the table."""
    root = new_work_dir(spark, "postings-by-path")
    _upsert(spark, root, load(spark, tables_dir, "bulletin_files"))
    return read_table(spark, root)


def batches_by(spark: SparkSession, records: DataFrame, unit: str) -> list[tuple[dt.date, DataFrame]]:
    """Records by the UTC ``unit`` (month or year) of their ``modification_time``, oldest first, each read from its own folder."""
    folder = new_work_dir(spark, "dated-records")
    records.withColumn("since", F.trunc(utc_date(F.col("modification_time")), unit)).write.partitionBy("since").parquet(folder)
    written = spark.read.schema(T.StructType([*records.schema.fields, T.StructField("since", T.DateType())])).parquet(folder)
    dates = [row.since for row in written.select("since").distinct().orderBy("since").collect()]
    return [(date, written.where(F.col("since") == F.lit(date)).drop("since")) for date in dates]


def expire_published_versions(spark: SparkSession, tables_dir: str, keep: int = 12) -> DataFrame:
    """Apply all listings month by month to a table with versions, remove old versions, and measure those that are kept."""
    table = VersionedTable(spark, new_work_dir(spark, "postings-versions"), ["path"], "modification_time")
    for month, records in batches_by(spark, posting_records(bulletins(spark, tables_dir)), "month"):
        table.apply(records, str(month))
    table.expire(keep)
    return version_sizes(table)


def pay_summary_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay figures of each class code after each month, from that month's new and rewritten bulletins; delivered year by year."""
    summary = PaySummary(spark, new_work_dir(spark, "pay-summary"))
    for year, records in batches_by(spark, posting_records(bulletins(spark, tables_dir)), "year"):
        summary.apply(records, str(year))
    return summary.read()


def gate_monthly_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all months but those whose bulletins suddenly lack fields; returns how each month was judged."""
    records = earliest_listing(posting_records(bulletins(spark, tables_dir)))
    return publish_sound_months(records, new_work_dir(spark, "gated-postings"))


def reprocess_after_rule_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish postings by the rules of the classic layout, then read them again by all rules; returns the changed fields."""
    root = new_work_dir(spark, "reprocessed-postings")
    listings = bulletins(spark, tables_dir)
    publish_by_rules(listings, root, CLASSIC_LAYOUT_RULES)
    return reprocess(listings, root)


def publish_bulletin_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pay range, exam weight and filing period of the current bulletins, published as one table per kind."""
    root = new_work_dir(spark, "bulletin-details")
    found = details.find_details(latest_listing(bulletins(spark, tables_dir)))
    details.write_details(stored(found), root)
    return details.read_details(spark, root)


def load_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the postings of all sources into a fresh warehouse, and query its four tables together."""
    root = new_work_dir(spark, "warehouse")
    load_warehouse(dedupe_postings_across_sources(spark, tables_dir), root)
    return query_warehouse(spark, root)
