"""Ordinary faults of intake must neither stop a job nor lose rows."""

from __future__ import annotations

import os

import pytest

from jobsift.plans.keyed import MergeOnReadTable
from jobsift.schema import POSTING_SCHEMA
from jobsift.sources.files import read_text_documents
from jobsift.sources.postings import csv_quarantine, parse_csv_postings

FIELDS = [f.name for f in POSTING_SCHEMA.fields]


def test_compaction_folds_finished_deltas_only(spark, tmp_path):
    table = MergeOnReadTable(str(tmp_path / "t"), ["k"], ["v"])
    batch = lambda k, v: spark.createDataFrame([(k, v)], "k int, v int")
    rows = lambda: sorted(map(tuple, table.read(spark, ["k", "v"]).collect()))
    table.append(batch(1, 1))
    late = table.append(batch(2, 1))
    mark = tmp_path / "t" / "deltas" / late / "_SUCCESS"
    os.rename(mark, tmp_path / "held")  # as if this write were still going on
    table.append(batch(3, 1))
    assert rows() == [(1, 1), (3, 1)]
    table.compact(spark, ["k", "v"])
    assert rows() == [(1, 1), (3, 1)]
    os.rename(tmp_path / "held", mark)
    assert rows() == [(1, 1), (2, 1), (3, 1)]
    table.append(batch(1, 5))
    table.compact(spark, ["k", "v"])
    table.compact(spark, ["k", "v"])
    assert rows() == [(1, 5), (2, 1), (3, 1)]


@pytest.mark.parametrize(
    ("body", "records"),
    [
        (",".join(FIELDS[:-1]) + "\n" + ",".join("x" * (len(FIELDS) - 1)), 1),  # a column is missing
        (",".join(FIELDS) + "\nname only\n", 1),  # short rows only
        ("no,header\n1,2\n", 0),
    ],
)
def test_single_csv_files(spark, body, records):
    files = spark.createDataFrame([("file:/a.csv", body)], "path string, body string")
    assert len(parse_csv_postings(files).collect()) == records
    assert csv_quarantine(files).count() == (not records)


def test_a_file_that_is_not_utf8_gives_a_row(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"CAF\xc9 CLERK\n")
    (tmp_path / "b.txt").write_text("ÉTÉ", encoding="utf-8")
    assert sorted(r.value for r in read_text_documents(spark, str(tmp_path)).collect()) == ["CAF� CLERK\n", "ÉTÉ"]
