"""Distinct class codes over any span of months, from one small stored sketch per month.

A sketch (HyperLogLog) estimates how many different values it has seen, and sketches of several
months merge into that of the whole span without counting a class twice. Once they are
written, no question about a span reads the postings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sketches of 2^14 cells: a relative error of about 0.8 % (one standard deviation).
SKETCH_BITS = 14


def write_class_sketches(postings: DataFrame, folder: str, bits: int = SKETCH_BITS) -> None:
    """Store one sketch of class codes for each calendar month in which postings opened."""
    opened = postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
    monthly = opened.groupBy(F.trunc("start_date", "month").alias("month")).agg(F.hll_sketch_agg("classcode", bits).alias("classes"))
    monthly.write.parquet(folder)


def distinct_classes_in_spans(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct class codes for every run of months from ``first`` to ``last`` (first days of months).

    All spans that begin in one month are answered by merging its followers in turn, so each
    sketch is merged once per beginning. Spans without a posting are left out.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    spans = spark.range(1).select(months.alias("first_month")).select("first_month", F.explode(F.sequence("first_month", F.lit(last), F.expr("interval 1 month"))).alias("last_month"))
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    stored = spark.read.parquet(folder).withColumnRenamed("month", "last_month")
    merged = spans.join(stored, "last_month", "left").withColumn("some", F.count("classes").over(growing)).withColumn("classes", F.hll_union_agg("classes").over(growing))
    return merged.where("some > 0").select("first_month", "last_month", F.hll_sketch_estimate("classes").cast("double").alias("classcodes_est"))
