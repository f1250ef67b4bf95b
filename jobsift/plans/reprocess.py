"""Bringing a published postings table up to date after the extraction rules have changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.bulletin import POSTING_RULES, Rule
from jobsift.operators.extract import extract_postings
from jobsift.operators.listings import latest_listing
from jobsift.plans.publish import _fs, commit_version, current_version, new_version_name, write_version
from jobsift.plans.tables import new_work_dir
from jobsift.schema import PUBLISHED_COLUMNS

REPORT = "path string, modification_time timestamp, changed array<string>"


def records_by_rules(listings: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """The published record of each path's latest listing, as ``rules`` read it."""
    records = extract_postings(listings.select("path", "modification_time", "value"), rules=rules)
    return latest_listing(records.select("path", "modification_time", *PUBLISHED_COLUMNS))


def publish_by_rules(listings: DataFrame, root: str, rules: Mapping[str, Rule]) -> None:
    """Publish the postings table at ``root`` as ``rules`` read the listings."""
    write_version(records_by_rules(listings, rules), root)


def reprocess(listings: DataFrame, root: str, rules: Mapping[str, Rule] = POSTING_RULES) -> DataFrame:
    """Read the listings behind the table at ``root`` again by ``rules``; returns which fields changed per path.

    The new records are written beside the old ones and the report is written from both; then the
    table switches to the new version at once. Readers see the old table or the new one. If no record
    differs, the table keeps its version. NULL differs from any value; two NULLs are equal. A path that
    the table lacks counts as a record of NULLs.
    """
    spark = listings.sparkSession
    before = current_version(spark, root)
    if before is None:
        raise FileNotFoundError(f"no published version under {root}")
    version = new_version_name()
    records_by_rules(listings, rules).write.parquet(f"{root}/{version}")

    old = spark.read.parquet(before).select("path", F.struct(*PUBLISHED_COLUMNS).alias("old"))
    new = spark.read.parquet(f"{root}/{version}").select("path", "modification_time", F.struct(*PUBLISHED_COLUMNS).alias("new"))
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in PUBLISHED_COLUMNS]
    pairs = new.join(old, new["path"].eqNullSafe(old["path"]), "left").select(new["path"], "modification_time", F.array_compact(F.array(*differing)).alias("changed"))
    report = new_work_dir(spark, "changed-records")
    pairs.where(F.size("changed") > 0).write.parquet(report)

    changed = spark.read.schema(REPORT).parquet(report)
    if changed.isEmpty():
        fs, unneeded, _ = _fs(spark, f"{root}/{version}")
        fs.delete(unneeded, True)
    else:
        commit_version(spark, root, version)
    return changed
