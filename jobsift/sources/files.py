"""Folder readers for intake files, batch or streaming, in the shape of the intake tables.

Every reader goes through Spark's ``binaryFile`` source, which returns one row per file
(but none for an empty file) with its path and modification time.
Text is decoded from UTF-8 in the JVM, bad bytes replaced. In streaming mode the file source keeps, in its
checkpoint, the paths it has committed: a path is read once, so a rewritten file under
the same name adds nothing, and a restart ingests only files not yet committed. Files
are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import BINARY_FILE_SCHEMA


def read_binary_files(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """``path, modification_time, length, content`` for every file under ``folder`` (recursively)."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stream and max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _text(content: str) -> Column:
    """File bytes as text; bytes that are not UTF-8 become replacement characters, so one bad file stops nothing."""
    return F.make_valid_utf8(F.col(content).cast("string"))


def read_text_documents(spark: SparkSession, folder: str, stream: bool = False, **options) -> DataFrame:
    """Whole text files, one row per file: ``path, modification_time, length, value``."""
    files = read_binary_files(spark, folder, stream=stream, **options)
    return files.select("path", "modification_time", "length", _text("content").alias("value"))


def read_posting_files(spark: SparkSession, folder: str, stream: bool = False, **options) -> DataFrame:
    """Whole JSON or CSV posting files, one row per file: ``path, modification_time, body``."""
    files = read_binary_files(spark, folder, stream=stream, **options)
    return files.select("path", "modification_time", _text("content").alias("body"))


def read_listing_log(
    spark: SparkSession, folder: str, schema, stream: bool = True, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Listings recorded as Parquet files by an intake service (one row per listing, every rewrite included).

    A stream's micro-batches can be bounded by files or by bytes on disk, not by both.
    """
    reader = (spark.readStream if stream else spark.read).schema(schema)
    if stream and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
