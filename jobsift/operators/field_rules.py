"""Learning how a new bulletin layout states its fields, from bulletins whose values are known.

A learned rule is a pattern: some words as a label, then a value of a certain shape; the first match
in a text counts. Labels are taken from the words before known values. Each is then tried on all
examples, and a field gets the few that together read most values right. Rules are plain rows, so they
can be stored, reviewed and applied without the examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.bulletin import AMOUNT, two_digit_year_date
from jobsift.functions.text import first_capture, flatten
from jobsift.operators.grouping import top_k_per_group
from jobsift.plans.tables import stored
from jobsift.schema import POSTING_TYPES

# Shape of a value -> its type, its pattern and how the text is read.
SHAPES = {
    "digits": (T.StringType(), r"\d+", lambda text: text),
    "amount": (T.DoubleType(), AMOUNT, lambda text: F.regexp_replace(text, ",", "").try_cast("double")),
    "written_date": (T.DateType(), r"[A-Z][A-Za-z]+ \d{1,2}, \d{4}", lambda text: F.try_to_date(text, "MMMM d, yyyy")),
    "slashed_date": (T.DateType(), r"\d\d/\d\d/\d{4}", lambda text: F.try_to_date(text, "MM/dd/yyyy")),
    "dashed_date": (T.DateType(), r"\d\d-\d\d-\d\d\b", two_digit_year_date),
}

RULES = "field string, priority int, shape string, pattern string"
LABEL_WORDS = 4
LABEL_CHARS = 80


def _labels(before: Column) -> Column:
    """Patterns for the last one to four words of a stretch; any number, and in half of them any capitalised word, will do."""
    tail = F.right(before, F.lit(LABEL_CHARS))
    patterns = []
    for words in range(1, LABEL_WORDS + 1):
        label = F.regexp_extract(tail, rf"(?:(?<!\S)\S+ *){{{words}}}\z", 0)
        literal = F.regexp_replace(F.regexp_replace(label, r"[\\.\[\]{}()*+?^$|]", r"\\$0"), r"\d+", r"\\d+")
        for pattern in (literal, F.regexp_replace(literal, "[A-Z][a-z]+", "[A-Z][a-z]+")):
            patterns.append(F.regexp_replace(pattern, " +", " +"))
    return F.filter(F.array(*patterns), lambda p: p != "")


def _labels_before(flat: Column, known: Column, shape: str) -> Column:
    """Label patterns before each place where a text states the known value."""
    _, pattern, read = SHAPES[shape]
    places = F.zip_with(F.split(flat, pattern), F.regexp_extract_all(flat, F.lit(pattern), 0), lambda before, text: F.struct(before.alias("before"), text.alias("text")))
    return F.array_distinct(F.flatten(F.transform(F.filter(places, lambda p: read(p["text"]) == known), lambda p: _labels(p["before"]))))


def _read(flat: Column, rule: Row) -> Column:
    return SHAPES[rule.shape][2](first_capture(flat, rule.pattern))


def learn_rules(examples: DataFrame, fields: Sequence[str], text: str = "value", tried: int = 12, most: int = 3) -> DataFrame:
    """Rules for ``fields``, learned from texts with their known values in columns of these names.

    ``tried`` labels per field, those found before the most known values, are tried on every example;
    only these reach the driver. Rules are then chosen one by one, up to ``most`` per field: each time the
    one that reads the most values right, less those it reads wrong, where no chosen rule finds any.
    A known NULL makes any value that a rule finds wrong.
    """
    spark = examples.sparkSession
    texts = stored(examples.select(flatten(text).alias("flat"), *fields))
    shapes = [(field, shape) for field in fields for shape, (dtype, _, _) in SHAPES.items() if dtype == POSTING_TYPES[field]]
    found = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(s).alias("shape"), _labels_before(F.col("flat"), F.col(f), s).alias("labels")) for f, s in shapes])
    labels = texts.select(F.explode(found).alias("f")).select("f.field", "f.shape", F.explode("f.labels").alias("label"))
    counted = labels.groupBy("field", "shape", "label").count()
    best = top_k_per_group(counted, ["field"], [F.desc("count"), F.length("label"), F.col("label"), F.col("shape")], tried, "label")
    candidates = [Row(field=r.field, shape=r.shape, pattern=rf"(?<!\S){r.label}({SHAPES[r.shape][1]})") for r in best.orderBy("field", "rank").collect()]

    chosen: dict[str, list[int]] = {field: [] for field in fields}
    if candidates:
        value = {n: _read(F.col("flat"), rule) for n, rule in enumerate(candidates)}
        outcome = {n: F.when(v.isNull(), 0).when(v.eqNullSafe(F.col(candidates[n].field)), 1).otherwise(-1) for n, v in value.items()}
        outcomes = stored(texts.select(*[o.alias(f"rule_{n}") for n, o in outcome.items()]))
        for _ in range(most):
            open_for = {f: reduce(Column.__and__, [F.col(f"rule_{n}") == 0 for n in ns], F.lit(True)) for f, ns in chosen.items()}
            gains = outcomes.agg(*[F.sum(F.when(open_for[rule.field], F.col(f"rule_{n}")).otherwise(0)) for n, rule in enumerate(candidates)]).first()
            for field, picked in chosen.items():
                gain, first = max(((gains[n], -n) for n, rule in enumerate(candidates) if rule.field == field), default=(0, 0))
                if gain > 0:
                    picked.append(-first)
    rules = [(f, i, candidates[n].shape, candidates[n].pattern) for f, ns in chosen.items() for i, n in enumerate(ns, 1)]
    return spark.createDataFrame(rules, RULES)


def apply_rules(bulletins: DataFrame, rules: DataFrame, fields: Sequence[str], text: str = "value") -> DataFrame:
    """``path`` and the value of each field by the first of its rules that finds one; NULL if none does."""
    by_field: dict[str, list[Row]] = {field: [] for field in fields}
    for rule in rules.orderBy("field", "priority").collect():
        if rule.field in by_field:
            by_field[rule.field].append(rule)
    values = {f: F.coalesce(*[_read(F.col("flat"), r) for r in rs], F.lit(None)).cast(POSTING_TYPES[f]) for f, rs in by_field.items()}
    return bulletins.select("path", flatten(text).alias("flat")).select("path", *[v.alias(f) for f, v in values.items()])


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules as :func:`learn_rules` returned them, from the Parquet folder where they were written."""
    return spark.read.schema(RULES).parquet(folder)
