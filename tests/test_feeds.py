"""Posting feed readers against plain-Python readers of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re


from jobsift.plans import jobs
from jobsift.plans.tables import load
from jobsift.schema import POSTING_SCHEMA
from jobsift.sources.postings import parse_json_postings
from tests.compare import norm, odd_dir

DATE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[^0-9]|$)")
NUMBER = re.compile(r"^[+-]?\d+(?:\.\d+)?$")


def _date(s):
    m = DATE.match(s) if isinstance(s, str) else None
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def _json_value(field, v):
    kind = field.dataType.typeName()
    if v is None:
        return None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "date":
        return _date(v)
    return v if isinstance(v, str) else ("json", v)


def brute_json(rows):
    out = []
    for path, body in rows:
        text = body[1:] if body.startswith("\ufeff") else body
        if not re.search(r"[^ \t\n\x0b\f\r]", text):
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            out.append((path,) + (None,) * len(POSTING_SCHEMA.fields))
            continue
        for obj in doc if isinstance(doc, list) else [doc]:
            if not isinstance(obj, dict):
                out.append((path,) + (None,) * len(POSTING_SCHEMA.fields))
                continue
            out.append((path,) + tuple(_json_value(f, obj.get(f.name)) for f in POSTING_SCHEMA.fields))
    return out


def _canon(row):
    # Non-string JSON values come back as their JSON text: compare them parsed.
    return tuple(("json", json.loads(v)) if isinstance(v, str) and v[:1] in "[{" else v for v in row)


def _tables(data_dir):
    odd = odd_dir(data_dir)
    return [os.path.join(data_dir, "sf0.01")] + ([odd] if odd else [])


def test_json_reader_matches_python_json(spark, data_dir):
    for where in _tables(data_dir):
        files = load(spark, where, "json_posting_files")
        want = brute_json([(r.path, r.body) for r in files.collect()])
        got = [tuple(r) for r in jobs.read_json_postings(spark, where).collect()]
        key = lambda r: repr(tuple(norm(x) for x in r))
        want_c = sorted((_canon_expected(r) for r in want), key=key)
        got_c = sorted((_canon(r) for r in got), key=key)
        assert len(got_c) == len(want_c), where
        assert got_c == want_c, where


def _canon_expected(row):
    return tuple(v if not (isinstance(v, tuple) and v and v[0] == "json") else _json_text(v[1]) for v in row)


def _json_text(v):
    if isinstance(v, (dict, list)):
        return ("json", v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def brute_csv(rows):
    names = [f.name for f in POSTING_SCHEMA.fields]
    out = []
    for path, body in rows:
        text = body[1:] if body.startswith("\ufeff") else body
        lines = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not lines or not any(n in names for n in lines[0]):
            continue
        pos = {}
        for i, n in enumerate(lines[0]):
            if n in names and n not in pos:
                pos[n] = i
        for rec in lines[1:]:
            vals = []
            for f in POSTING_SCHEMA.fields:
                i = pos.get(f.name)
                cell = rec[i] if i is not None and i < len(rec) else None
                cell = None if cell == "" else cell
                kind = f.dataType.typeName()
                if kind == "double":
                    cell = float(cell) if cell is not None and NUMBER.match(cell) else None
                elif kind == "date":
                    cell = _date(cell)
                vals.append(cell)
            out.append((path,) + tuple(vals))
    return out


def test_csv_reader_matches_python_csv(spark, data_dir):
    for where in _tables(data_dir):
        files = load(spark, where, "csv_posting_files")
        want = sorted(brute_csv([(r.path, r.body) for r in files.collect()]), key=repr)
        got = sorted((tuple(r) for r in jobs.read_csv_postings(spark, where).collect()), key=repr)
        assert got == want, where


def test_json_edge_cases(spark):
    # Made-up feed files: an array, a truncated file, a BOM, a wrong-case key, text pay.
    bodies = [
        ("a", '[{"file_name": " X ", "salary_start": 1}, 5, {"Position": "p", "salary_end": "45,000"}]'),
        ("b", '{"file_name": "Y", "start_date": "2020-01-02T10:00:00"'),
        ("c", '\ufeff{"start_date": "2020-02-30", "end_date": "2020-03-01 09:00", "notes": {"k": 1}}'),
        ("d", "  \n"),
        ("e", ""),
    ]
    df = spark.createDataFrame(bodies, "path string, body string")
    rows = {(r.path, i): r for i, r in enumerate(parse_json_postings(df).orderBy("path").collect())}
    got = [r for _, r in sorted(rows.items())]
    assert [r.path for r in got] == ["a", "a", "a", "b", "c"]
    assert got[0].file_name == " X " and got[0].salary_start == 1.0
    assert all(v is None for v in got[1][1:])
    assert got[2].position is None and got[2].salary_end is None
    assert all(v is None for v in got[3][1:])
    assert got[4].start_date is None and got[4].end_date == dt.date(2020, 3, 1)
    assert json.loads(got[4].notes) == {"k": 1}


def test_quarantine_and_header_check(spark, data_dir):
    where = os.path.join(data_dir, "sf0.01")
    bad = jobs.quarantine_corrupt_json(spark, where).collect()
    assert {r.reason for r in bad} <= {"empty", "invalid_json"}
    checks = jobs.csv_header_check(spark, where).collect()
    assert len(checks) == load(spark, where, "csv_posting_files").count()
    for r in checks:
        if not r.has_header:
            assert len(r.missing) == 16 and r.extra == []


def test_json_key_drift_matches_python(spark, data_dir):
    names = [f.name for f in POSTING_SCHEMA.fields]
    for where in _tables(data_dir):
        objects, files = {}, {}
        for r in load(spark, where, "json_posting_files").collect():
            text = r.body[1:] if r.body.startswith("\ufeff") else r.body
            try:
                doc = json.loads(text)
            except ValueError:
                continue
            for obj in doc if isinstance(doc, list) else [doc]:
                if not isinstance(obj, dict):
                    continue
                for key in obj:
                    if key not in names:
                        objects[key] = objects.get(key, 0) + 1
                        files.setdefault(key, set()).add(r.path)
        squash = {n.replace("_", ""): n for n in names}
        want = sorted((k, objects[k], len(files[k]), squash.get(re.sub("[^a-z0-9]", "", k.lower()))) for k in objects)
        got = sorted(tuple(r) for r in jobs.json_key_drift_report(spark, where).collect())
        assert got == want, where


def test_csv_header_check_matches_python(spark, data_dir):
    names = [f.name for f in POSTING_SCHEMA.fields]
    for where in _tables(data_dir):
        want = []
        for r in load(spark, where, "csv_posting_files").collect():
            body = r.body[1:] if r.body.startswith("\ufeff") else r.body
            first = re.split(r"\r|\n", body, maxsplit=1)[0]
            header = [re.sub(r'^[\s"]+|[\s"]+$', "", n) for n in first.split(",")]
            known = [n for n in header if n in names]
            has = bool(known)
            missing = [n for n in names if n not in header] if has else names
            extra = [n for n in header if n not in names] if has else []
            reordered = has and len(known) == len(header) and known != [n for n in names if n in known]
            want.append((r.path, has, missing, extra, reordered))
        got = [(r.path, r.has_header, r.missing, r.extra, r.reordered) for r in jobs.csv_header_check(spark, where).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr), where


def test_numbers_in_text_fields_keep_their_spelling(spark):
    body = '{"classcode": 0.50, "position": 1e3, "notes": "a \\"7.0\\" b", "req": -12, "duties": {"a": [1]}, "salary_start": 2.50}'
    row = parse_json_postings(spark.createDataFrame([("a", body)], "path string, body string")).first()
    assert (row.classcode, row.position, row.notes, row.req, row.duties, row.salary_start) == ("0.50", "1e3", 'a "7.0" b', "-12", '{"a":[1]}', 2.5)
