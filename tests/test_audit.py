"""Change log, file-name recovery, attachment links, CSV quarantine and search, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from jobsift.operators.audit import posting_change_log, recover_fields_from_file_names
from jobsift.operators.media import link_media_to_postings
from jobsift.plans import jobs
from jobsift.plans.tables import load, new_work_dir
from jobsift.sources.postings import csv_problems, json_problems, parse_json_postings
from tests.compare import odd_dir

LISTING = "path string, modification_time timestamp, length bigint, value string"


def _at(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day, 12)


def _listings(spark, *rows):
    return spark.createDataFrame([(path, _at(day), len(text), text) for path, day, text in rows], LISTING)


def test_change_log_compares_each_version_with_the_one_before(spark):
    first = "CLERK\nClass Code: 0123\nOpen Date: 01-02-20\nANNUAL SALARY\n$40,000 to $50,000"
    rows = [("a", 1, first), ("a", 1, first), ("a", 2, first + " "), ("a", 3, first.replace("$40,000", "$45,000.50")), ("a", 4, "CLERK"), ("b", 1, first)]
    log = {(r.modification_time.day, r.field): (r.previous_time.day, r.old_value, r.new_value) for r in posting_change_log(_listings(spark, *rows)).collect()}
    assert log == {
        (3, "salary_start"): (2, "40000.00", "45000.50"),
        (4, "salary_start"): (3, "45000.50", None),
        (4, "salary_end"): (3, "50000.00", None),
        (4, "classcode"): (3, "0123", None),
        (4, "start_date"): (3, "2020-01-02", None),
    }


def test_fields_recovered_from_file_names(spark):
    rows = [
        ("f:/x/CLERK 0123 010220 7.txt", 1, "CLERK\nClass Code: 0123"),
        ("f:/x/CLERK 0124 023020 7.TXT", 1, "CLERK\nClass Code: 0123\nOpen Date: 01-02-20"),
        ("f:/x/CLERK 0124.txt", 1, "CLERK\nOpen Date: 01-02-20"),
        ("f:/x/NOTE 0125 010299 1.txt", 1, "a memo"),
    ]
    got = {r.path[5:]: tuple(r)[1:] for r in recover_fields_from_file_names(_listings(spark, *rows)).collect()}
    day = dt.date(2020, 1, 2)
    assert got == {
        "CLERK 0123 010220 7.txt": ("0123", "text", day, "name", False),
        "CLERK 0124 023020 7.TXT": ("0123", "text", day, "text", True),
        "CLERK 0124.txt": (None, None, day, "text", False),
    }


def test_attachments_link_to_the_newest_open_posting(spark, data_dir):
    for where in filter(None, [f"{data_dir}/sf0.01", odd_dir(data_dir)]):
        files = load(spark, where, "media_files").select("path", "modification_time")
        postings = jobs.current(spark, where).select("path", "modification_time", "classcode", "start_date")
        latest: dict = {}
        for path, time in files.collect():
            latest[path] = max(time, latest.get(path, time))
        known = postings.collect()
        want = {}
        for path, time in latest.items():
            code = re.search(r"[0-9]+", path.rsplit("/", 1)[-1])
            fits = [p for p in known if code and p.classcode == code[0] and p.start_date and p.start_date <= time.date()]
            best = min(fits, key=lambda p: (-p.start_date.toordinal(), -p.modification_time.timestamp(), p.path), default=None)
            want[path] = (code and code[0], best and best.path, best and (time.date() - best.start_date).days)
        got = link_media_to_postings(files, postings).collect()
        assert len(got) == len(want)
        assert {r.path: (r.classcode, r.posting_path, r.days_after) for r in got} == want


def test_csv_records_that_do_not_fit_their_header(spark):
    text = 'classcode,notes,x\n1,"a\nb",c\n \n1,2\n\n1,2,3,4\n1,"open\n2,3,4\n'
    rows = [("lf", text), ("crlf", text.replace("\n", "\r\n")), ("none", "a,b\n1,2"), ("blank", " \n"), ("null", None)]
    files = spark.createDataFrame([(p, _at(1), b) for p, b in rows], "path string, modification_time timestamp, body string")
    got = sorted((r.path, r.record_no or 0, r.reason, r.cells, r.expected) for r in csv_problems(files).collect())
    ill = [(2, "too_few_cells", 2, 3), (3, "too_many_cells", 4, 3), (4, "too_few_cells", 2, 3)]
    assert got == sorted([*(("lf", *x) for x in ill), *(("crlf", *x) for x in ill), *((p, 0, "no_header", None, None) for p in ("none", "blank", "null"))])


def test_csv_files_and_records_go_to_readers_or_quarantine(spark):
    bodies = {"good": "classcode,notes\n1,a\n2\n3,b,c\n4,d", "none": "5,e\n6,f", "empty": ""}
    tables, out = new_work_dir(spark, "csv-test"), new_work_dir(spark, "csv-test")
    rows = [(path, _at(1), body) for path, body in bodies.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, body string").write.parquet(f"{tables}/csv_posting_files.parquet")

    assert sorted(r.classcode for r in jobs.read_csv_postings(spark, tables, f"{out}/headerless").collect()) == ["1", "2", "3", "4"]
    assert sorted(r.path for r in spark.read.parquet(f"{out}/headerless").collect()) == ["empty", "none"]

    set_aside = jobs.quarantine_csv_records(spark, tables, out).collect()
    assert sorted((r.path, r.record_no or 0) for r in set_aside) == [("empty", 0), ("good", 2), ("good", 3), ("none", 0)]
    assert sorted((r.classcode, r.notes) for r in spark.read.parquet(f"{out}/postings").collect()) == [("1", "a"), ("4", "d")]


def test_json_files_hold_exactly_one_value(spark):
    good = ['{"notes":"a","notes":"b"}', "null", "[]", ' {"notes":"b"} \n', '"text"', "7"]
    bad = ['{"notes":"a"} more', '{"notes":"a"}{"notes":"b"}', '{"notes":"a"},{"notes":"b"}', '{"notes":"a"}],[1', '{"notes":"a"']
    files = spark.createDataFrame([(b, b) for b in good + bad], "path string, body string")
    assert {r.path for r in json_problems(files).collect()} == set(bad)
    notes = {r.path: r.notes for r in parse_json_postings(files).collect()}
    assert [notes[good[0]], notes[good[3]]] == ["b", "b"] and not any(notes[b] for b in bad)


def test_search_ranks_like_a_plain_scan(spark, data_dir):
    where = f"{data_dir}/sf0.01"
    docs = {r.path: Counter(re.findall("[a-z0-9]+", re.sub("[^A-Za-z0-9]", " ", r.value or "").lower())) for r in jobs.latest_bulletin_version(spark, where).collect()}
    mean = sum(c.total() for c in docs.values()) / len(docs)
    want = []
    for request in jobs.SEARCH_REQUESTS:
        scores = Counter()
        for term in request.split():
            n = sum(term in c for c in docs.values())
            for path, c in docs.items():
                if f := c[term]:
                    scores[path] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted((-round(s, 6), p) for p, s in scores.items())[:20]
        want += [(request, i, p, -s) for i, (s, p) in enumerate(best, 1)]
    got = [tuple(r) for r in jobs.search_bulletins(spark, where).orderBy("request", "rank").collect()]
    assert got == sorted(want)
