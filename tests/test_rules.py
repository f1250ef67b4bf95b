"""Field rules on hand-made bulletin snippets, and properties of the extraction job."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobsift.operators.extract import apply_extractors, extract_postings
from jobsift.plans.tables import load

# Made-up snippets in the shapes bulletins take (not real postings): text -> expected fields.
CASES = [
    (None, {"file_name": None, "selection": None, "application_location": None}),
    (" \n ", {"file_name": None, "selection": None, "application_location": "Mail or In Person"}),
    ("\ufeff\r\n  PARK RANGER \r\nsecond line", {"file_name": "PARK RANGER", "position": "PARK RANGER"}),
    ("DAY/night GUARD\nx", {"file_name": "DAY/night GUARD"}),
    ("Class Code:\n\t0042 Class Code: 7", {"classcode": "0042"}),
    ("Class Code:\xa055", {"classcode": "55"}),
    ("Class Code:55", {"classcode": None}),
    ("$40,000 to $50,000, plus a $2,500 bonus", {"salary_start": 40000.0, "salary_end": 50000.0}),
    ("$40,000 to $50,000 and\n$60,000 to $1,070,000", {"salary_start": 40000.0, "salary_end": 1070000.0}),
    ("$40,000.50 - $50,000.25 Annually", {"salary_start": 40000.5, "salary_end": 50000.25}),
    ("$40,000 flat, or $20 to $30 an hour", {"salary_start": None, "salary_end": None}),
    ("Open Date: 01-02-69", {"start_date": dt.date(1969, 1, 2)}),
    ("Open date: 01-02-68", {"start_date": dt.date(2068, 1, 2)}),
    ("Open Date: 02-29-00", {"start_date": dt.date(2000, 2, 29)}),
    ("Open Date: 02-30-19", {"start_date": None}),
    ("Open Date: 01-02-2019", {"start_date": None}),
    ("MARCH 5, 2021 or APRIL 6, 2021", {"end_date": dt.date(2021, 3, 5)}),
    ("FEBRUARY 30, 2021", {"end_date": None}),
    ("OCTOBER 2021, from March 5, 2021", {"end_date": None}),
    (
        "JOB TYPE\nPART-TIME\n\nJOB NUMBER\n0917 X\n\nOPENING DATE\n03/01/2021",
        {"job_type": "Part-time", "classcode": "0917", "start_date": dt.date(2021, 3, 1)},
    ),
    ("From 9:00 a.m. Monday, March 1, 2021 to 5:00 p.m., Friday, March 12, 2021", {"end_date": dt.date(2021, 3, 12)}),
    ("REQUIREMENT(S)/MINIMUM QUALIFICATION(S)\r\nA licence.\r\nA car.\r\nPROCESS NOTES", {"req": "A licence. A car."}),
    ("REQUIREMENTS/ MINIMUM QUALIFICATIONS\nNo closing heading.", {"req": None}),
    ("NOTE: Night duties apply.\nDUTIES\nPatrols.\nREQUIREMENT", {"notes": "Night duties apply.", "duties": "Patrols."}),
    ("DUTIES\nREQUIREMENTS\nNOTE: skip\nNOTES:\nBring ID.\nNOTICE:", {"duties": None, "notes": "Bring ID."}),
    ("Essay . . 30% Oral Test . . 30% Written Test . . 40%", {"selection": "Essay, Test, Test"}),
    ("Three years of full time work, one year of full-time study", {"experience_length": "Three"}),
    ("six years of full-time work; a gone year of full-time work", {"experience_length": None}),
    ("a four-year college or university", {"education_length": "four", "school_type": "college or university"}),
    ("a collegewide program at a Trade School", {"school_type": "trade school"}),
    ("APPLICATION WILL ONLY BE\nACCEPTED ONLINE", {"application_location": "Online"}),
    ("JOB TYPE FULL TIME", {"job_type": None}),
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value string")
    return {r["i"]: r.asDict() for r in extract_postings(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(extracted, i):
    text, expected = CASES[i]
    got = extracted[i]
    for field, value in expected.items():
        assert got[field] == value, f"{field} of {text!r}"


def test_one_row_per_listing_and_no_failure_on_odd_tables(spark, data_dir):
    import os

    from tests.compare import odd_dir

    tables = odd_dir(data_dir) or os.path.join(data_dir, "sf0.01")
    listings = load(spark, tables, "bulletin_files")
    out = extract_postings(listings)
    assert out.count() == listings.count()
    assert out.where("application_location IS NULL").count() == 0


def test_apply_extractors_adds_one_column_per_rule(spark):
    df = spark.createDataFrame([("JOB TITLE\nClass Code: 12",)], "value string")
    base = apply_extractors(df)
    assert base.columns == [
        "value", "file_name", "position", "salary", "startdate", "enddate", "classcode", "requirement",
        "notes", "duties", "selection", "experience_length", "education_length", "application_loc",
    ]
    from pyspark.sql import functions as F

    from jobsift.functions.bulletin import CLASSIC_EXTRACTORS

    extended = apply_extractors(df, {**CLASSIC_EXTRACTORS, "shout": lambda c: F.upper(c)})
    assert extended.columns == base.columns + ["shout"]
    assert extended.drop("shout").collect() == base.collect()


_piece = st.sampled_from(
    [
        "TITLE", "Class Code:", " 1234", "Open Date: 01-02-19", "$40,000 to $50,000", "NOTES:", "DUTIES",
        "REQUIREMENTS/MINIMUM QUALIFICATIONS", "PROCESS NOTES", "Essay . . 10%", "Two years of full-time",
        "JOB TYPE FULL-TIME", "MARCH 5, 2021", "college", "\t", "\xa0", " ", "x",
    ]
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_piece, max_size=6).map(" ".join), min_size=1, max_size=8))
def test_lf_and_crlf_give_the_same_record(spark, lines):
    df = spark.createDataFrame([("\n".join(lines),), ("\r\n".join(lines),)], "value string")
    a, b = [tuple(r) for r in extract_postings(df).collect()]
    assert a == b


def test_extraction_plan_is_narrow_and_jvm_only(spark, data_dir):
    import os

    listings = load(spark, os.path.join(data_dir, "sf0.01"), "bulletin_files")
    plan = extract_postings(listings)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("regexp_replace(value") == 1, "the flat text must be computed once"
