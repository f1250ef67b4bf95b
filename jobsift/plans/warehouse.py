"""A small warehouse of postings: one table of facts that refers to classes, dates and sources.

All four tables are written together as one version, so a reader never sees a posting without
its class. Keys depend on what they stand for alone: a class code has the same key in every
load. Loading what is stored already writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.plans.publish import commit_version, current_version, new_version_name
from jobsift.plans.tables import shared_dir

#: Each table's own key.
KEYS = {"job_classes": "class_key", "opening_dates": "date_key", "sources": "source_key", "postings": "posting_key"}

POSTINGS_SQL = """
SELECT c.classcode, d.start_date, c.class_title, d.open_year, d.open_quarter, p.posting_no,
       s.source, p.end_date, p.salary_start, p.salary_end
FROM {postings} p
JOIN {job_classes} c USING (class_key)
JOIN {opening_dates} d USING (date_key)
JOIN {sources} s USING (source_key)
"""


def warehouse_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """The four tables from one fact per class code and opening date.

    A class takes its title from its newest fact. ``posting_no`` counts a class's facts by
    opening date; there is at most one a day, so no class is too large to number.
    """
    class_key, date_key, source_key = F.md5("classcode"), F.date_format("start_date", "yyyyMMdd").cast("int"), F.md5("source")
    by_date = Window.partitionBy("classcode").orderBy("start_date")
    return {
        "job_classes": facts.groupBy(class_key.alias("class_key"), "classcode").agg(F.max_by("file_name", "start_date").alias("class_title")),
        "opening_dates": facts.select(date_key.alias("date_key"), "start_date", F.year("start_date").alias("open_year"), F.quarter("start_date").alias("open_quarter")).distinct(),
        "sources": facts.select(source_key.alias("source_key"), "source").distinct(),
        "postings": facts.select(
            F.concat_ws("-", class_key, date_key).alias("posting_key"),
            class_key.alias("class_key"),
            date_key.alias("date_key"),
            source_key.alias("source_key"),
            F.row_number().over(by_date).cast("bigint").alias("posting_no"),
            "path",
            "end_date",
            "salary_start",
            "salary_end",
        ),
    }


def _differs(new: DataFrame, stored: DataFrame) -> bool:
    """Whether two tables hold different rows, counted with repeats."""
    both = new.withColumn("_times", F.lit(1)).unionByName(stored.withColumn("_times", F.lit(-1)))
    return not both.groupBy(*new.columns).agg(F.sum("_times").alias("_times")).where("_times != 0").isEmpty()


def load_warehouse(facts: DataFrame, root: str) -> bool:
    """Make the tables under ``root`` those of ``facts``; returns whether anything changed.

    ``facts`` are one posting per class code and opening date across all sources. Facts that
    are gone from them are gone from the tables too.
    """
    spark = facts.sparkSession
    shared_dir(spark)
    tables = warehouse_tables(facts.checkpoint())
    if current_version(spark, root):
        stored = read_warehouse(spark, root)
        if not any(_differs(table, stored[name]) for name, table in tables.items()):
            return False
    version = new_version_name()
    for name, table in tables.items():
        table.write.parquet(f"{root}/{version}/{name}")
    commit_version(spark, root, version)
    return True


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four tables of the current version."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no warehouse under {root}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in KEYS}


def query_warehouse(spark: SparkSession, root: str, sql: str = POSTINGS_SQL) -> DataFrame:
    """Run SQL over the tables, each written as its name in braces; by default all four joined, one row per posting."""
    return spark.sql(sql, **read_warehouse(spark, root))
