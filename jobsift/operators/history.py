"""Time-ordered views of postings: re-posts, hiring campaigns and daily open counts.

Ordered logic per class code is split so no window has to hold a whole hot class code:
postings are first reduced to one row per (class code, date), whose count is bounded
by the calendar, and the per-path part runs in windows keyed by (class code, date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.times import utc_midnight


def repost_salary_change(postings: DataFrame) -> DataFrame:
    """Starting-pay change from each posting's predecessor within its class code.

    Order within a class code is (start_date, path). The predecessor is the previous path
    on the same date, or else the last path of the previous date of that class code.
    """
    base = postings.where(
        F.col("classcode").isNotNull() & F.col("start_date").isNotNull() & F.col("salary_start").isNotNull()
    ).select("path", "classcode", "start_date", "salary_start")

    same_day = Window.partitionBy("classcode", "start_date").orderBy("path")
    within = base.withColumn("_pp", F.lag("path").over(same_day)).withColumn("_ps", F.lag("salary_start").over(same_day))

    by_day = Window.partitionBy("classcode").orderBy("start_date")
    # Derived from the windowed rows, so both branches share one exchange (Spark reuses it)
    # and the postings are read and extracted once.
    tails = (
        within.groupBy("classcode", "start_date")
        .agg(F.max_by(F.struct("path", "salary_start"), "path").alias("_tail"))
        .select(
            "classcode",
            "start_date",
            F.lag("_tail").over(by_day).alias("_prev_tail"),
            F.lag("start_date").over(by_day).alias("_prev_day"),
        )
    )
    joined = within.join(tails, ["classcode", "start_date"], "left")
    has_same_day = F.col("_pp").isNotNull()
    out = joined.select(
        "path",
        "classcode",
        "start_date",
        "salary_start",
        F.when(has_same_day, F.col("_pp")).otherwise(F.col("_prev_tail.path")).alias("prev_path"),
        F.when(has_same_day, F.col("start_date")).otherwise(F.col("_prev_day")).alias("prev_start_date"),
        F.when(has_same_day, F.col("_ps")).otherwise(F.col("_prev_tail.salary_start")).alias("prev_salary_start"),
    ).where(F.col("prev_path").isNotNull())
    return out.withColumn("change", F.col("salary_start") - F.col("prev_salary_start"))


def repost_campaigns(postings: DataFrame, quiet_days: int = 180) -> DataFrame:
    """Hiring campaigns per class code: a new one starts after a gap of more than ``quiet_days``."""
    days = (
        postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("classcode", "start_date")
        .agg(F.count("*").alias("n"))
    )
    w = Window.partitionBy("classcode").orderBy("start_date")
    gap = F.datediff("start_date", F.lag("start_date").over(w))
    starts = days.withColumn("_new", F.when(gap.isNull() | (gap > quiet_days), 1).otherwise(0))
    numbered = starts.withColumn("campaign", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("classcode", "campaign").agg(
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.sum("n").alias("postings"),
    )


def postings_open_per_day(postings: DataFrame, max_span_days: int = 366) -> DataFrame:
    """Postings open on each day (start to end inclusive) and postings closing that day.

    Each posting adds +1 on its start date and -1 the day after its end date, and marks a
    closing on its end date. These changes are summed per day (one combinable
    aggregation), a running total in date order gives the open count from each change day
    until the next, and each change day is expanded over that stretch. Work after the
    first aggregation is bounded by the number of calendar days, not by the postings.
    """
    valid = postings.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
        & (F.datediff("end_date", "start_date") <= max_span_days)
    )
    events = valid.select(
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("delta"), F.lit(0).alias("closing")),
                F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("closing")),
                F.struct(F.col("end_date").alias("day"), F.lit(0).alias("delta"), F.lit(1).alias("closing")),
            )
        ).alias("e")
    ).select("e.*")
    daily = events.groupBy("day").agg(F.sum("delta").alias("delta"), F.sum("closing").alias("closing"))
    # Ordered over change days only (bounded by the calendar, not by the data volume).
    by_day = Window.orderBy("day")
    stretches = daily.select(
        "day",
        "closing",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("open_postings"),
        F.lead("day").over(by_day).alias("next_day"),
    ).where(F.col("open_postings") > 0)
    # A stretch runs to the day before the next change day; only its first day can have closings.
    last = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    return stretches.select(
        F.explode(F.sequence("day", last)).alias("d"), "day", "open_postings", "closing"
    ).select(
        F.col("d").alias("day"),
        F.col("open_postings").cast("long").alias("open_postings"),
        F.when(F.col("d") == F.col("day"), F.col("closing")).otherwise(F.lit(0)).cast("long").alias("closing"),
    )


def pay_in_force(versions: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """For each date and class code, the posting whose pay was in force, as far as was known then.

    ``versions`` are the posting fields of every listing. Known on a date is each path's latest
    listing before 00:00 UTC of that date. Of the known postings with pay that had opened, the
    one that opened last counts; ties go to the later listing, then the smaller path.

    A listing that no later one replaces stays known, so it is noted at its first date only and
    carried on from there; a replaced one is noted at each date in its span. Either way postings
    meet first in a minimum per class and date, and later work follows the calendar.
    """
    listed = versions.select("path", "modification_time", "classcode", "start_date", "salary_start", "salary_end").distinct()
    replaced = F.lead("modification_time").over(Window.partitionBy("path").orderBy("modification_time"))
    usable = F.col("classcode").isNotNull() & F.col("salary_start").isNotNull() & F.col("start_date").isNotNull()
    spans = listed.withColumn("replaced", replaced).where(usable)

    asked = F.array(*[F.lit(d) for d in sorted(set(dates))])
    known = F.filter(asked, lambda d: (utc_midnight(d) > F.col("modification_time")) & (d >= F.col("start_date")) & (F.col("replaced").isNull() | (utc_midnight(d) <= F.col("replaced"))))
    noted = F.when(F.col("replaced").isNull(), F.slice(known, 1, 1)).otherwise(known)
    best = F.struct((-F.unix_date("start_date")).alias("opened"), (-F.unix_micros("modification_time")).alias("listed"), "path", "start_date", "salary_start", "salary_end")
    notes = spans.select("classcode", F.explode(noted).alias("as_of"), F.col("replaced").isNull().alias("lasts"), best.alias("posting"))
    per_date = notes.groupBy("classcode", "as_of").agg(F.min(F.when(F.col("lasts"), F.col("posting"))).alias("lasting"), F.min(F.when(~F.col("lasts"), F.col("posting"))).alias("passing"))

    calendar = per_date.groupBy("classcode").agg(F.min("as_of").alias("first")).select("classcode", F.explode(F.filter(asked, lambda d: d >= F.col("first"))).alias("as_of"))
    so_far = Window.partitionBy("classcode").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(per_date, ["classcode", "as_of"], "left").withColumn("posting", F.least(F.min("lasting").over(so_far), "passing"))
    return filled.where(F.col("posting").isNotNull()).select("as_of", "classcode", "posting.path", "posting.start_date", "posting.salary_start", "posting.salary_end")
