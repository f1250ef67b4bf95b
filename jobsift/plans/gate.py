"""A gate before the published folder: months with suddenly empty fields are held back.

When a bulletin layout changes, extraction goes on without errors but finds less. So each month's
share of filled fields is compared with all months published before, and only then do readers get it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.times import utc_date
from jobsift.plans.tables import stored
from jobsift.schema import PUBLISHED_COLUMNS

JUDGEMENT = T.StructType(
    [
        T.StructField("batch_month", T.DateType()),
        T.StructField("bulletins", T.LongType()),
        T.StructField("failed", T.ArrayType(T.StringType())),
        T.StructField("published", T.BooleanType()),
    ]
)


def judge_months(months: Iterable[Mapping], fields: list[str]) -> list[tuple[dt.date, int, list[str], bool]]:
    """Judge months, oldest first, from their number of ``bulletins`` and of values per field.

    A field fails if its share of values is less than half of its share in all months published
    before. Whole numbers are compared, so nothing is rounded. A month with a failed field
    is held back and does not count for later ones.
    """
    seen = dict.fromkeys(["bulletins", *fields], 0)
    judged = []
    for month in months:
        failed = [f for f in fields if 2 * month[f] * seen["bulletins"] < seen[f] * month["bulletins"]]
        if not failed:
            seen = {name: n + month[name] for name, n in seen.items()}
        judged.append((month["batch_month"], month["bulletins"], failed, not failed))
    return judged


def publish_sound_months(records: DataFrame, root: str) -> DataFrame:
    """Write sound months to ``<root>/published`` and the others to ``<root>/held``; returns the judgements.

    ``records`` has one row per path with ``modification_time`` and the published fields. Records
    are kept in a table of their own until all months are judged. Only counts per month reach the driver.
    """
    spark = records.sparkSession
    waiting = stored(records.withColumn("batch_month", F.trunc(utc_date(F.col("modification_time")), "month")))
    filled = [F.count(c).alias(c) for c in PUBLISHED_COLUMNS]
    months = waiting.groupBy("batch_month").agg(F.count("*").alias("bulletins"), *filled).orderBy("batch_month").collect()
    judged = judge_months(months, PUBLISHED_COLUMNS)
    held = [month for month, _, _, published in judged if not published]
    is_held = F.coalesce(F.col("batch_month").isin(held), F.lit(False)) if held else F.lit(False)
    for folder, rows in (("published", waiting.where(~is_held)), ("held", waiting.where(is_held))):
        rows.hint("rebalance", "batch_month").write.partitionBy("batch_month").parquet(f"{root}/{folder}")
    spark.createDataFrame(judged, JUDGEMENT).coalesce(1).write.parquet(f"{root}/judgements")
    return spark.read.schema(JUDGEMENT).parquet(f"{root}/judgements")
