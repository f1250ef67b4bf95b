"""Rules learned from examples, on a made-up layout and on bulletins of the portal layout."""

from __future__ import annotations

import datetime as dt
import os

from jobsift.operators.field_rules import apply_rules, learn_rules
from jobsift.plans import jobs

FIELDS = ["classcode", "end_date", "salary_end"]
KNOWN = "path string, value string, classcode string, end_date date, salary_end double"


def _card(n: int) -> tuple:
    """An invented layout: the code has one of two labels, and each value stands near others of its shape."""
    label = "Ref (code)" if n % 3 else "Old ref."
    closes = dt.date(2021, 1 + n % 12, 1 + n % 28)
    pay = f"from $3{n % 10},000 up to $5{n % 10},000.50" if n % 5 else "pay to be agreed"
    text = f"Room {n + 7}\r\n{label}  0{n}\nPosted {dt.date(2020, 5, 5):%m/%d/%Y}, closes on {closes:%m/%d/%Y}\n{pay}"
    return str(n), text, f"0{n}", closes, 50000.5 + 1000 * (n % 10) if n % 5 else None


def test_rules_of_a_new_layout_read_other_texts(spark):
    rules = learn_rules(spark.createDataFrame([_card(n) for n in range(40)], KNOWN), FIELDS)
    others = [_card(n) for n in range(40, 90)]
    texts = spark.createDataFrame([*others, ("empty", "", None, None, None), ("null", None, None, None, None)], KNOWN).select("path", "value")
    got = {r.path: tuple(r)[1:] for r in apply_rules(texts, rules, FIELDS).collect()}
    assert got == {**{c[0]: c[2:] for c in others}, "empty": (None,) * 3, "null": (None,) * 3}


def test_no_examples_give_no_rules(spark):
    none = spark.createDataFrame([], KNOWN)
    rules = learn_rules(none, FIELDS)
    assert rules.isEmpty()
    assert [tuple(r) for r in apply_rules(spark.createDataFrame([("a", "Ref 1")], "path string, value string"), rules, FIELDS).collect()] == [("a", None, None, None)]


def test_learned_rules_agree_with_the_written_ones(spark, data_dir):
    where = os.path.join(data_dir, "sf0.1")
    got = jobs.learn_field_rules(spark, where).collect()
    layout = jobs.latest_bulletin_version(spark, where).where("length % 2 = 0").select("path")
    want = {r.path: r for r in jobs.current(spark, where).where("file_name = 'SALARY'").join(layout, "path").collect()}
    assert len(got) == len(want) and {r.path for r in got} == set(want)
    for field in jobs.LEARNED_FIELDS:
        assert sum(r[field] == want[r.path][field] for r in got) >= 0.9 * len(got), field
