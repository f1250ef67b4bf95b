"""Repaired feeds by hand-written cases, and record linkage against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from jobsift.operators.linkage import COMPARED, match_incomplete_records
from jobsift.plans import jobs
from jobsift.schema import POSTING_FIELDS
from tests.compare import odd_dir

# Made up for the test.
JSON_BODIES = [
    ({"Position": " Clerk ", "classcode": 1525, "salary-start": "1,234.50", "start_date": "03/15/2019 08:00", "notes": ""}, {"position": "Clerk", "classcode": "1525", "salary_start": 1234.5, "start_date": dt.date(2019, 3, 15)}, 3),
    ({"end_date": "not a date", "End_Date": "2020-02-30", "END DATE": "2020-02-29T10:00", "classcode": None, "ClassCode": "7"}, {"end_date": dt.date(2020, 2, 29), "classcode": "7"}, 2),
    ({"salary_end": True, "Salary_End": [5], "SALARY_END": 7, "position": {"a": 1}, "department": "x"}, {"salary_end": 7.0, "position": '{"a":1}'}, 1),
    ({"start_date": 20190101, "salary_start": 5, "req": "  kept inner  space "}, {"salary_start": 5.0, "req": "kept inner  space"}, 0),
]
CSV_BODY = '﻿Position,classcode,class code,salary_start,Start.Date,x\r\nClerk,,0012," 9,000 ",12/31/2019,1\r\n\r\n"A ""B""",7,8,9.5,2019-13-01\r\n,,,,,,,\r\n'


def filled(row) -> dict:
    return {f: row[f] for f in POSTING_FIELDS if row[f] is not None}


def best_matches(records: list, postings: list) -> dict:
    fold = lambda r: [r["file_name"].strip().lower() if r["file_name"] else None, *(r[c] for c in COMPARED[1:])]
    theirs = [(p["path"], fold(p)) for p in postings]
    out = {}
    for r in records:
        if r["classcode"] is not None and r["start_date"] is not None:
            continue
        mine, found = fold(r), []
        for path, values in theirs:
            both = [a == b for a, b in zip(mine, values) if a is not None and b is not None]
            if sum(both) >= 3 and both.count(False) <= 1:
                found.append((-sum(both), both.count(False), path))
        if found:
            less, differing, path = min(found)
            out[r["source"], r["path"], r["record_no"]] = (path, -less, differing)
    return out


def matched(df) -> dict:
    return {(r.source, r.path, r.record_no): (r.bulletin_path, r.agreeing, r.differing) for r in df.collect()}


def test_linkage_of_few_values_with_many_ties(spark):
    rng = random.Random(4)
    schema = "file_name string, classcode string, start_date date, end_date date, salary_start double, salary_end double"
    day = lambda: rng.choice([None, dt.date(2019, 1, 1), dt.date(2019, 1, 2)])
    values = lambda: (rng.choice([None, "Clerk ", "CLERK", "Aide"]), rng.choice([None, "1", "2"]), day(), day(), rng.choice([None, 1.0, 2.0]), rng.choice([None, 3.0, 4.0]))
    records = spark.createDataFrame([("json", f"f{i}", i % 3, *values()) for i in range(400)], f"source string, path string, record_no int, {schema}")
    postings = spark.createDataFrame([(f"p{i:03}", *values()) for i in range(60)], f"path string, {schema}")
    assert matched(match_incomplete_records(records, postings)) == best_matches(records.collect(), postings.collect())
    assert match_incomplete_records(records, postings.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_linkage_of_the_tables(spark, data_dir, size):
    where = odd_dir(data_dir) if size == "odd" else os.path.join(data_dir, size)
    want = best_matches(jobs.repair_feed_postings(spark, where).collect(), jobs.current(spark, where).collect())
    assert matched(jobs.match_incomplete_feed_records(spark, where)) == want
    assert want
