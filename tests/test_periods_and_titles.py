"""Pay by date, distinct classes by period and misspelt titles against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from jobsift.operators.history import pay_in_force
from jobsift.operators.titles import match_titles
from jobsift.plans import jobs
from tests.compare import odd_dir


@pytest.fixture(params=["sf0.01", "odd"])
def where(request, data_dir):
    return odd_dir(data_dir) if request.param == "odd" else os.path.join(data_dir, request.param)


def in_force(rows: list, dates) -> dict:
    out = {}
    for d in dates:
        latest = {}
        for r in rows:
            if r.modification_time < dt.datetime(d.year, d.month, d.day) and (r.path not in latest or latest[r.path].modification_time < r.modification_time):
                latest[r.path] = r
        for r in sorted(latest.values(), key=lambda r: r.path, reverse=True):
            if r.classcode is not None and r.salary_start is not None and r.start_date is not None and r.start_date <= d:
                old = out.get((d, r.classcode))
                if old is None or (r.start_date, r.modification_time) >= (old.start_date, old.modification_time):
                    out[d, r.classcode] = r
    return {k: (r.path, r.start_date, r.salary_start, r.salary_end) for k, r in out.items()}


def answer(df) -> dict:
    rows = df.collect()
    assert len({(r.as_of, r.classcode) for r in rows}) == len(rows)
    return {(r.as_of, r.classcode): (r.path, r.start_date, r.salary_start, r.salary_end) for r in rows}


def test_pay_in_force_on_the_tables(spark, where):
    assert answer(jobs.pay_in_force(spark, where)) == in_force(jobs.extract_postings(spark, where).collect(), jobs.PAY_DATES)


def test_pay_in_force_with_many_rewrites(spark):
    rng = random.Random(6)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
    rows = {}
    for _ in range(500):
        at = dt.datetime.combine(day(), dt.time(rng.choice([0, 0, 12])))
        path = f"p{rng.randrange(40)}"
        rows[path, at] = (path, at, rng.choice([None, "1", "2", "3"]), rng.choice([None, day(), day()]), rng.choice([None, 5.0, 6.0]), rng.choice([None, 9.0]))
    table = spark.createDataFrame([*rows.values(), *list(rows.values())[:30]], "path string, modification_time timestamp, classcode string, start_date date, salary_start double, salary_end double")
    dates = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(0, 70, 3)]
    assert answer(pay_in_force(table.repartition(3), dates)) == in_force(table.distinct().collect(), dates)


def test_distinct_classes_in_every_span(spark, where):
    months: dict[dt.date, set] = {}
    for r in jobs.current(spark, where).where("classcode is not null and start_date is not null").collect():
        months.setdefault(r.start_date.replace(day=1), set()).add(r.classcode)
    calendar = [dt.date(y, m, 1) for y in range(2015, 2025) for m in range(1, 13)]
    got = {(r.first_month, r.last_month): r.classcodes_est for r in jobs.distinct_classes_in_period(spark, where).collect()}
    want = {}
    for i, first in enumerate(calendar):
        seen: set = set()
        for last in calendar[i:]:
            seen |= months.get(last, set())
            if seen:
                want[first, last] = len(seen)
    assert got.keys() == want.keys()
    assert all(abs(got[span] - n) <= 0.05 * n for span, n in want.items())


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def best_titles(feeds: list, known: list) -> dict:
    fold = lambda names: Counter(t for n in names if n and (t := " ".join(n.upper().split())))
    known, out = fold(known), {}
    for title, records in fold(feeds).items():
        near = [(d, -n, k) for k, n in known.items() if abs(len(k) - len(title)) <= 2 and (d := distance(title, k)) <= 2]
        best = min(near, default=None)
        out[title] = (records, best and best[2], best[0] if best else None)
    return out


def matched(df) -> dict:
    return {r.title: (r.records, r.bulletin_title, r.distance) for r in df.collect()}


def test_titles_of_few_letters(spark):
    rng = random.Random(7)
    names = lambda n: [None, "", " ", *("".join(rng.choices("ab é", k=rng.randint(0, 9))) for _ in range(n))]
    feeds, known = names(300), names(60)
    table = lambda rows: spark.createDataFrame([(r,) for r in rows], "file_name string")
    assert matched(match_titles(table(feeds), table(known))) == best_titles(feeds, known)


def test_titles_on_the_tables(spark, where):
    records = [r.file_name for kind in ("json", "csv") for r in _latest(spark, where, kind)]
    assert matched(jobs.match_misspelt_titles(spark, where)) == best_titles(records, [r.file_name for r in jobs.current(spark, where).select("file_name").collect()])


def _latest(spark, where, kind):
    files = jobs.latest_listing(jobs.load(spark, where, f"{kind}_posting_files"))
    return getattr(jobs.feeds_parser, f"parse_{kind}_postings")(files).select("file_name").collect()
