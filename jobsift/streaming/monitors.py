"""Stateful monitoring streams over intake folders and listing logs.

Running totals (per hour, per class code, per media kind) are streaming aggregations
whose state lives in the checkpoint; in complete mode each micro-batch republishes the
whole (small, key-bounded) result table as a new version of a Parquet table. Weekly
posting counts use an event-time watermark so closed weeks are emitted once and their
state dropped. Keyed registries (first copy of each text, path-keyed upserts) merge each
micro-batch into a keyed table idempotently, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions import bulletin as rules
from jobsift.functions.media import kind_from_path, sha256_text
from jobsift.functions.text import flatten
from jobsift.functions.times import utc_date, utc_hour, utc_midnight
from jobsift.plans.keyed import merge_into, upsert_postings_by_path
from jobsift.plans.publish import write_version
from jobsift.sources.postings import parse_json_postings

# 1970-01-01 was a Thursday; weekly windows shifted by four days start on Mondays.
MONDAY_OFFSET = "4 days"


def _complete_to_table(agg: DataFrame, root: str, checkpoint: str, available_now: bool, trigger: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _epoch: write_version(batch, root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def new_files_per_hour(files: DataFrame) -> DataFrame:
    """Files and bytes per UTC hour of arrival (``path``, ``modification_time``, ``length``)."""
    return files.groupBy(utc_hour(F.col("modification_time")).alias("hour")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def with_classcode(docs: DataFrame) -> DataFrame:
    """Adds the class code extracted from the bulletin text (``value``)."""
    return docs.withColumn("classcode", rules.classcode(flatten(F.col("value"))))


def counts_by_classcode(rows: DataFrame) -> DataFrame:
    """Postings per class code (NULL its own row) from rows with a ``classcode`` column."""
    return rows.groupBy("classcode").agg(F.count("*").alias("postings"))


def running_counts_by_classcode(docs: DataFrame) -> DataFrame:
    """Postings per class code (NULL its own row) from bulletin texts (``value``)."""
    return counts_by_classcode(with_classcode(docs))


def media_bytes_per_kind(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files per media kind."""
    return files.groupBy(kind_from_path(F.col("path")).alias("kind")).agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"),
    )


def postings_per_open_week(docs: DataFrame, delay: str = "30 days") -> DataFrame:
    """Postings per Monday-based week of opening date, with an event-time watermark of ``delay``."""
    events = docs.select(utc_midnight(rules.start_date(flatten(F.col("value")))).alias("opened")).where(
        F.col("opened").isNotNull()
    )
    return (
        events.withWatermark("opened", delay)
        .groupBy(F.window("opened", "7 days", "7 days", MONDAY_OFFSET).alias("w"))
        .agg(F.count("*").alias("postings"))
        .select(utc_date(F.col("w.start")).alias("week_start"), "postings")
    )


def with_start_date(docs: DataFrame) -> DataFrame:
    """path, modification_time and the opening date extracted from the bulletin text (``value``)."""
    return docs.select("path", "modification_time", rules.start_date(flatten(F.col("value"))).alias("start_date"))


def late_openings(rows: DataFrame, min_lag_days: int = 365) -> DataFrame:
    """Rows (path, modification_time, start_date) arriving more than ``min_lag_days`` after opening."""
    lag = F.datediff(utc_date(F.col("modification_time")), F.col("start_date"))
    return rows.withColumn("lag_days", lag).where(F.col("lag_days") > min_lag_days)


def late_bulletins(docs: DataFrame, min_lag_days: int = 365) -> DataFrame:
    """Bulletins arriving more than ``min_lag_days`` after their opening date."""
    return late_openings(with_start_date(docs), min_lag_days)


def start_complete(agg: DataFrame, root: str, checkpoint: str, available_now: bool = False, trigger: str = "3 seconds") -> StreamingQuery:
    """Run a running aggregation in complete mode, republishing the table at ``root`` per batch."""
    return _complete_to_table(agg, root, checkpoint, available_now, trigger)


def start_update_to_table(
    agg: DataFrame, root: str, key: list[str], checkpoint: str, available_now: bool = False, trigger: str = "3 seconds"
) -> StreamingQuery:
    """Run a windowed aggregation in update mode, merging each batch's changed rows into a keyed table.

    Counts only grow, so the merge keeps the greatest value per key; a replayed batch
    changes nothing. Use this when results must include windows still open at the end.
    """

    def merge(batch: DataFrame, _epoch: int) -> None:
        value_cols = [c for c in batch.columns if c not in key]
        merge_into(batch.sparkSession, root, batch, key, [F.col(c) for c in value_cols], latest=True)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_append(df: DataFrame, out: str, checkpoint: str, available_now: bool = False, trigger: str = "3 seconds") -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out)


def start_upsert_by_path(listings: DataFrame, root: str, checkpoint: str, available_now: bool = False, trigger: str = "3 seconds") -> StreamingQuery:
    """Merge every arriving bulletin listing into the path-keyed postings table, per micro-batch."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_postings_by_path(batch.sparkSession, root, batch)

    writer = listings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()



def text_copies(listings: DataFrame) -> DataFrame:
    """SHA-256 of each listing's text (UTF-8), with path, time and length: the rows from which first copies are taken."""
    return listings.select(sha256_text(F.col("value")).alias("sha256"), "path", "modification_time", "length")


def _posting_key(missing: str) -> Column:
    """Class code and opening date in one value that is never NULL; ``missing`` if either is absent."""
    return F.coalesce(F.concat(F.date_format("start_date", "yyyy-MM-dd "), "classcode"), F.lit(missing))


def feed_arrivals(files: DataFrame) -> DataFrame:
    """Keys of the records in JSON posting files (``path``, ``modification_time``, ``body``), and one row without a key per file."""
    records = parse_json_postings(files, keep=("path", "modification_time"))
    trimmed = records.select("path", "modification_time", F.regexp_replace("classcode", r"^\s+|\s+$", "").alias("classcode"), "start_date")
    return files.selectExpr("path", "modification_time", "cast(null as string) classcode", "cast(null as date) start_date").unionByName(trimmed)


def missing_feed_records(bulletins: DataFrame, feeds: DataFrame, wait: str = "7 days") -> DataFrame:
    """Bulletins for which no feed record of the same class code and opening date arrives within ``wait``, before or after.

    Both streams have path, modification_time, classcode and start_date. A bulletin is reported
    once both have passed its time by ``wait``, and Spark then forgets it. Rows without a
    complete key are never matched or reported, but their time counts: keys are therefore never
    NULL, and the final filter names the event time, so that the optimizer drops no row before its time was seen.
    """
    asked = bulletins.withColumn("key", _posting_key("no bulletin key")).withWatermark("modification_time", "0 seconds")
    given = feeds.select(F.col("modification_time").alias("feed_time"), _posting_key("no feed key").alias("feed_key")).withWatermark("feed_time", "0 seconds")
    span = F.expr(f"interval {wait}")
    near = (F.col("feed_time") >= F.col("modification_time") - span) & (F.col("feed_time") <= F.col("modification_time") + span)
    joined = asked.join(given, (F.col("key") == F.col("feed_key")) & near, "left_outer")
    complete = F.when(F.col("modification_time").isNotNull(), F.col("key") != "no bulletin key")
    return joined.where(F.col("feed_time").isNull() & complete).select("path", "modification_time", "classcode", "start_date")
