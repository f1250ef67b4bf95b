"""Finding the bulletin behind a feed record that lacks its class code or opening date.

Two records match if at least three of six fields agree and at most one differs. Comparing
pairs would let one common title or pay range meet in too many of them. Instead, each posting is filed
under every choice of three or more of its values. Of all postings with equal values there and
the same fields filled, the smallest path is kept; a record looks its own choices up.

A choice may leave out a field that agrees as well. The pair then also turns up under the
larger choice, which wins, so the best find of a record always states its true agreement.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.sources.repair import trimmed

COMPARED = ("file_name", "classcode", "start_date", "end_date", "salary_start", "salary_end")
LEAST_AGREEING, MOST_DIFFERING = 3, 1
_KEY_FIELDS = (1 << COMPARED.index("classcode")) | (1 << COMPARED.index("start_date"))


def _choices() -> list[int]:
    """Bit masks of the fields that can agree: class code and opening date never both, as one is missing."""
    masks = [sum(1 << i for i in chosen) for n in range(LEAST_AGREEING, len(COMPARED)) for chosen in combinations(range(len(COMPARED)), n)]
    return [m for m in masks if m & _KEY_FIELDS != _KEY_FIELDS]


def _compared(rows: DataFrame, *ids: str) -> DataFrame:
    """The ids, the compared values and ``filled``, a bit for each value that is present."""
    values = {c: F.lower(trimmed(F.col(c))) if c == "file_name" else F.col(c) for c in COMPARED}
    filled = sum((v.isNotNull().cast("int") * (1 << i) for i, v in enumerate(values.values())), F.lit(0))
    return rows.select(*ids, *[v.alias(c) for c, v in values.items()], filled.alias("filled"))


def _filed(rows: DataFrame, *keep: str) -> DataFrame:
    """Each row once for every choice of its present values, which are the ``key``."""
    chosen = F.filter(F.array(*map(F.lit, _choices())), lambda m: m.bitwiseAND(F.col("filled")) == m)
    each = rows.withColumn("agreeing", F.explode(chosen))
    values: list[Column] = [F.when(F.col("agreeing").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).alias(c) for i, c in enumerate(COMPARED)]
    return each.select(*keep, "filled", F.struct("agreeing", *values).alias("key"))


def match_incomplete_records(records: DataFrame, postings: DataFrame) -> DataFrame:
    """The best bulletin for each feed record without class code or opening date that has one.

    ``records`` are repaired feed postings, ``postings`` current bulletins with their ``path``. Most agreeing
    fields win, then fewest differing, then the smallest path. A value missing on either side
    neither agrees nor differs.
    """
    open_ = _compared(records.where("classcode is null or start_date is null"), "source", "path", "record_no")
    filed = _filed(_compared(postings, "path"), "path").groupBy("key", F.col("filled").alias("theirs")).agg(F.min("path").alias("bulletin_path"))
    # Records alike in all compared values have the same answer, so it is looked up once.
    asked = _filed(open_.select(*COMPARED, "filled").distinct(), *COMPARED)
    differing = F.bit_count(F.col("filled").bitwiseAND(F.col("theirs")).bitwiseAND(F.bitwise_not(F.col("key.agreeing"))))
    found = asked.join(filed, "key").withColumn("differing", differing).where(F.col("differing") <= MOST_DIFFERING)
    best = found.groupBy(*COMPARED).agg(F.min(F.struct((-F.bit_count("key.agreeing")).alias("less"), "differing", "bulletin_path")).alias("best"))
    alike = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COMPARED]
    matched = open_.alias("r").join(best.alias("b"), alike)
    return matched.select("r.source", "r.path", "r.record_no", "best.bulletin_path", (-F.col("best.less")).cast("int").alias("agreeing"), F.col("best.differing").cast("int").alias("differing"))
