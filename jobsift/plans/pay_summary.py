"""Pay figures per class code that are kept current from changes alone.

Each month adds what its records bring and takes back what they replace. A least or greatest value
can't be taken back from a single figure, so the summary also keeps how many postings of a class offer
each pay range. New months read these counts for the classes that they touch, and never an earlier listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.times import utc_date
from jobsift.plans.keyed import keep_per_key
from jobsift.plans.tables import stored
from jobsift.plans.versions import VersionedTable

OFFER = ["classcode", "salary_start", "salary_end"]
OFFER_TYPE = "struct<classcode:string,salary_start:double,salary_end:double>"
FIGURES = (
    "batch_month date, classcode string, postings bigint, with_salary bigint, "
    "min_salary_start double, max_salary_end double, avg_salary_start double"
)


class PaySummary:
    """Three tables under ``root``: the offer of each path, postings per offer, and figures per month and class.

    Deliveries hold the records of one or more whole months and are applied one at a time, oldest
    first; so a backlog needs few Spark jobs. A repeated delivery changes nothing, and one that was
    interrupted is applied again: the offers are written last and tell that it is complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.offers = VersionedTable(spark, f"{self.root}/offers", ["path"], "modification_time")
        self.counts = VersionedTable(spark, f"{self.root}/counts", OFFER, "batch_month")
        self.figures = VersionedTable(spark, f"{self.root}/figures", ["batch_month", "classcode"], "batch_month")

    def apply(self, records: DataFrame, delivery: str) -> None:
        """Apply posting records with path, modification_time, class code and pay.

        Of several records of a path in a month the newest counts, and none that is as old as the stored one or older.
        """
        if delivery in self.offers.versions:
            return
        steps = stored(self._steps(records))
        now = F.struct(*OFFER, F.lit(1).alias("n"))
        replaced = F.struct(*[F.col(f"replaced.{c}").alias(c) for c in OFFER], F.lit(-1).alias("n"))
        moves = steps.select("batch_month", F.explode(F.array(now, replaced)).alias("move")).select("batch_month", "move.*")
        changes = moves.where(F.col("classcode").isNotNull()).groupBy("batch_month", *OFFER).agg(F.sum("n").alias("n"))

        touched = changes.select("classcode", F.col("batch_month").alias("month")).distinct()
        counts = changes
        earlier = [version for version in self.counts.versions if version != delivery]
        if earlier:
            before = self.counts.read(earlier[-1]).join(touched, "classcode", "left_semi")
            counts = counts.unionByName(before.select("batch_month", *OFFER, "n"))
        self.figures.apply(self._figures(counts, touched), delivery)
        after = counts.groupBy(*OFFER).agg(F.max("batch_month").alias("batch_month"), F.sum("n").alias("n"))
        self.counts.apply(after, delivery)
        self.offers.apply(steps.select("path", "modification_time", *OFFER), delivery)

    def _steps(self, records: DataFrame) -> DataFrame:
        """The newest record per path and month, with the offer that it replaces."""
        dated = records.select("path", "modification_time", *OFFER).withColumn("batch_month", F.trunc(utc_date(F.col("modification_time")), "month"))
        newest = keep_per_key(dated, ["path", "batch_month"], [F.col("modification_time")], latest=True)
        stored_offer = F.lit(None).cast(OFFER_TYPE)
        if self.offers.versions:
            known = self.offers.read(next(reversed(self.offers.versions))).join(newest.select("path"), "path", "left_semi")
            known = known.select("path", F.col("modification_time").alias("stored_time"), F.struct(*OFFER).alias("stored_offer"))
            newest = newest.join(known, "path", "left").where(F.col("stored_time").isNull() | (F.col("modification_time") > F.col("stored_time")))
            stored_offer = F.col("stored_offer")
        previous = F.lag(F.struct(*OFFER)).over(Window.partitionBy("path").orderBy("batch_month"))
        return newest.select("path", "modification_time", "batch_month", *OFFER, F.coalesce(previous, stored_offer).alias("replaced"))

    @staticmethod
    def _figures(counts: DataFrame, touched: DataFrame) -> DataFrame:
        """Figures of each touched class right after each month that touches it, from all counts up to then."""
        known = counts.join(touched, "classcode").where(F.col("batch_month") <= F.col("month"))
        offers = known.groupBy(F.col("month").alias("batch_month"), *OFFER).agg(F.sum("n").alias("n"))
        offered = F.col("n") > 0
        with_salary = F.sum(F.when(F.col("salary_start").isNotNull(), F.col("n")).otherwise(0))
        return offers.groupBy("batch_month", "classcode").agg(
            F.sum("n").alias("postings"),
            with_salary.alias("with_salary"),
            F.min(F.when(offered, F.col("salary_start"))).alias("min_salary_start"),
            F.max(F.when(offered, F.col("salary_end"))).alias("max_salary_end"),
            F.try_divide(F.sum(F.when(offered, F.col("salary_start") * F.col("n"))), with_salary).alias("avg_salary_start"),
        )

    def read(self) -> DataFrame:
        """One row per month and class code that it touched, with the figures right after it."""
        columns = self.spark.createDataFrame([], FIGURES)
        if not self.figures.versions:
            return columns
        return self.figures.read(next(reversed(self.figures.versions))).select(*columns.columns)
