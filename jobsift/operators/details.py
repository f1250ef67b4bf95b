"""Every pay range, exam weight and filing period of a bulletin, one row each.

The posting record keeps one pay range and one deadline; these tables keep all that a text
states. Each kind has its own table with its own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.bulletin import AMOUNT
from jobsift.functions.text import flatten

_MOMENT = r"\d{1,2}:\d\d [ap]\.m\.,? [A-Z][a-z]+, ([A-Z][a-z]+ \d{1,2}, \d{4})"

PAY = rf"\$({AMOUNT}) *(?:to|-) *\$({AMOUNT})"
EXAM = r"([A-Z][a-z]+) *\.[ .]*(\d{1,3})%"
FILING = rf"From {_MOMENT} to {_MOMENT}"


def _amount(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").cast("double")


def _date(text: Column) -> Column:
    return F.try_to_date(text, "MMMM d, yyyy")


# Kind -> pattern and, per column, how its part of a match is read.
KINDS = {
    "pay": (PAY, {"pay_from": _amount, "pay_to": _amount}),
    "exam": (EXAM, {"part": lambda text: text, "weight": lambda text: text.cast("int")}),
    "filing": (FILING, {"opens": _date, "closes": _date}),
}

DETAIL_COLUMNS = {
    "path": "string",
    "kind": "string",
    "item_no": "int",
    "pay_from": "double",
    "pay_to": "double",
    "part": "string",
    "weight": "int",
    "opens": "date",
    "closes": "date",
}


def _items(flat: Column, kind: str) -> Column:
    pattern, columns = KINDS[kind]
    spans = F.coalesce(F.regexp_extract_all(flat, F.lit(pattern), 0), F.array().cast("array<string>"))
    return F.transform(spans, lambda span: F.struct(*[read(F.regexp_extract(span, pattern, n)).alias(c) for n, (c, read) in enumerate(columns.items(), 1)]))


def find_details(bulletins: DataFrame, text: str = "value") -> DataFrame:
    """``path`` and one array per kind with its details in text order, repeats kept; empty for none or NULL text."""
    flat = bulletins.select("path", flatten(text).alias("flat"))
    return flat.select("path", *[_items(F.col("flat"), kind).alias(kind) for kind in KINDS])


def write_details(details: DataFrame, root: str) -> None:
    """Write the details of each kind as a table of its own, ``<root>/<kind>``, numbered from 1 within a path."""
    for kind, (_, columns) in KINDS.items():
        items = details.select("path", F.posexplode(kind).alias("at", "item"))
        items.select("path", (F.col("at") + 1).alias("item_no"), *[f"item.{c}" for c in columns]).write.parquet(f"{root}/{kind}")


def read_details(spark: SparkSession, root: str) -> DataFrame:
    """The tables of all kinds as one, with NULL in the columns of other kinds."""
    tables = None
    for kind, (_, columns) in KINDS.items():
        own = {"path", "item_no", *columns}
        values = {c: F.col(c) if c in own else F.lit(kind) if c == "kind" else F.lit(None) for c in DETAIL_COLUMNS}
        table = spark.read.parquet(f"{root}/{kind}").select(*[v.cast(DETAIL_COLUMNS[c]).alias(c) for c, v in values.items()])
        tables = table if tables is None else tables.unionByName(table)
    return tables
