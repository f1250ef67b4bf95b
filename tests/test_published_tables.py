"""Bulletin details, the monthly gate, reprocessing by new rules and the pay summary, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from jobsift.functions.bulletin import CLASSIC_LAYOUT_RULES
from jobsift.operators.details import find_details, read_details, write_details
from jobsift.plans import jobs
from jobsift.plans.gate import judge_months, publish_sound_months
from jobsift.plans.pay_summary import PaySummary
from jobsift.plans.publish import current_version, read_versioned
from jobsift.plans.reprocess import publish_by_rules, reprocess
from jobsift.plans.tables import new_work_dir
from jobsift.schema import PUBLISHED_COLUMNS
from tests.compare import odd_dir


@pytest.fixture(params=["sf0.01", "odd"])
def where(request, data_dir):
    return odd_dir(data_dir) if request.param == "odd" else os.path.join(data_dir, request.param)


def _month(time: dt.datetime) -> dt.date:
    return time.date().replace(day=1)


# ---------------------------------------------------------------- details


def test_details_are_found_in_text_order(spark):
    text = (
        "$40,000 to $50,000 and $60,000.50-$70,000, bonus $1,000 and $900 to $1,000\r\n"
        "Essay . . . 50% Oral Interview. 5% Test 20% Quiz . .1000% Essay\t. . . 50%\n"
        "From 8:00 a.m. Friday, July 13, 2018 to 11:59 p.m., Thursday, July 26, 2018\n"
        "From 8:00 a.m., Friday, June 31, 2018 to 5:00 p.m. Monday, July 2, 2018"
    )
    rows = spark.createDataFrame([("a", text), ("b", ""), ("c", None)], "path string, value string")
    root = new_work_dir(spark, "details-test")
    write_details(find_details(rows), root)
    got = sorted(tuple(r) for r in read_details(spark, root).fillna({"pay_from": 0, "pay_to": 0, "part": "", "weight": 0}).collect())
    none = (0.0, 0.0, "", 0)
    assert got == [
        ("a", "exam", 1, 0.0, 0.0, "Essay", 50, None, None),
        ("a", "exam", 2, 0.0, 0.0, "Interview", 5, None, None),
        ("a", "exam", 3, 0.0, 0.0, "Essay", 50, None, None),
        ("a", "filing", 1, *none, dt.date(2018, 7, 13), dt.date(2018, 7, 26)),
        ("a", "filing", 2, *none, None, dt.date(2018, 7, 2)),
        ("a", "pay", 1, 40000.0, 50000.0, "", 0, None, None),
        ("a", "pay", 2, 60000.5, 70000.0, "", 0, None, None),
    ]


def test_first_pay_range_is_the_one_of_the_posting(spark, where):
    first = {r.path: r.pay_from for r in jobs.publish_bulletin_details(spark, where).where("kind = 'pay' and item_no = 1").collect()}
    assert first and first == {r.path: r.salary_start for r in jobs.current(spark, where).where("salary_start is not null").collect()}


# ---------------------------------------------------------------- gate


def test_a_month_fails_below_half_of_the_earlier_share():
    months = [dict(batch_month=n, bulletins=b, a=a, z=z) for n, (b, a, z) in enumerate([(3, 3, 0), (2, 1, 0), (9, 3, 9), (5, 2, 0), (7, 0, 0)])]
    assert [(failed, published) for _, _, failed, published in judge_months(months, ["a", "z"])] == [([], True), ([], True), (["a"], False), ([], True), (["a"], False)]
    assert judge_months([], ["a"]) == []


def test_gate_keeps_every_bulletin_on_one_side(spark, where):
    records = jobs.earliest_listing(jobs.posting_records(jobs.bulletins(spark, where)))
    root = new_work_dir(spark, "gate-test")
    judged = {r.batch_month: r for r in publish_sound_months(records, root).collect()}
    by_month = defaultdict(list)
    for r in records.collect():
        by_month[_month(r.modification_time)].append(r)
    assert {m: len(rows) for m, rows in by_month.items()} == {m: r.bulletins for m, r in judged.items()}
    paths = lambda published: sorted(r.path for m, rows in by_month.items() if judged[m].published is published for r in rows)
    for folder, published in (("published", True), ("held", False)):
        assert sorted(r.path for r in spark.read.schema(records.schema).parquet(f"{root}/{folder}").collect()) == paths(published)

    earlier: list = []
    share = lambda rows, c: (sum(r[c] is not None for r in rows), len(rows))
    for month in sorted(by_month):
        failed = []
        for c in PUBLISHED_COLUMNS if earlier else []:
            (now, of), (then, of_then) = share(by_month[month], c), share(earlier, c)
            failed += [c] if 2 * now * of_then < then * of else []
        assert judged[month].failed == failed
        earlier += [] if failed else by_month[month]


# ---------------------------------------------------------------- new rules


def test_reprocessing_reports_changes_once(spark, where):
    root = new_work_dir(spark, "reprocess-test")
    listings = jobs.bulletins(spark, where)
    publish_by_rules(listings, root, CLASSIC_LAYOUT_RULES)
    old = {r.path: r for r in read_versioned(spark, root).collect()}
    report = {r.path: (r.modification_time, r.changed) for r in reprocess(listings, root).collect()}
    new = {r.path: r for r in read_versioned(spark, root).collect()}
    assert new == {r.path: r for r in jobs.upsert_postings_by_path(spark, where).collect()}
    changed = {p: (r.modification_time, [c for c in PUBLISHED_COLUMNS if r[c] != old[p][c]]) for p, r in new.items()}
    assert report and report == {p: c for p, c in changed.items() if c[1]}

    version, folders = current_version(spark, root), sorted(os.listdir(root.removeprefix("file:")))
    assert reprocess(listings, root).isEmpty()
    assert (current_version(spark, root), sorted(os.listdir(root.removeprefix("file:")))) == (version, folders)


# ---------------------------------------------------------------- pay summary


def test_pay_summary_takes_back_what_is_replaced(spark):
    day = lambda m, d: dt.datetime(2020, m, d, 12)
    schema = "path string, modification_time timestamp, classcode string, salary_start double, salary_end double"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    months = [dt.date(2020, m, 1) for m in (1, 2, 3)]
    first = batch(("a", day(1, 1), "1", 10.0, 20.0), ("b", day(1, 2), "1", 30.0, 90.0), ("b", day(1, 1), "2", 1.0, 1.0), ("c", day(1, 1), None, 5.0, 6.0))
    second = batch(("b", day(2, 1), "2", 30.0, 90.0), ("a", day(1, 1), "7", 0.0, 0.0), ("d", day(2, 1), "1", None, None))
    third = batch(("b", day(3, 1), None, None, None), ("a", day(3, 1), "1", 10.0, 20.0))
    want = [
        (months[0], "1", 2, 2, 10.0, 90.0, 20.0),
        (months[1], "1", 2, 1, 10.0, 20.0, 10.0),
        (months[1], "2", 1, 1, 30.0, 90.0, 30.0),
        (months[2], "1", 2, 1, 10.0, 20.0, 10.0),
        (months[2], "2", 0, 0, None, None, None),
    ]
    for deliveries in ([first, second, third], [first, second.union(third)]):
        root = new_work_dir(spark, "pay-test")
        for n, rows in enumerate(deliveries):
            PaySummary(spark, root).apply(rows, str(n))
            PaySummary(spark, root).apply(rows, str(n))
        assert sorted(tuple(r) for r in PaySummary(spark, root).read().collect()) == want
    assert PaySummary(spark, new_work_dir(spark, "pay-test")).read().isEmpty()


def test_pay_summary_equals_a_full_count_after_every_month(spark, where):
    rows = sorted(jobs.posting_records(jobs.bulletins(spark, where)).collect(), key=lambda r: r.modification_time)
    table, want = {}, {}
    for month in sorted({_month(r.modification_time) for r in rows}):
        before = dict(table)
        table.update({r.path: r for r in rows if _month(r.modification_time) == month})
        changed = [p for p in table if before.get(p) != table[p]]
        for code in {state[p].classcode for p in changed for state in (before, table) if p in state} - {None}:
            of_class = [r for r in table.values() if r.classcode == code]
            starts = [r.salary_start for r in of_class if r.salary_start is not None]
            ends = [r.salary_end for r in of_class if r.salary_end is not None]
            mean = round(sum(starts) / len(starts), 6) if starts else None
            want[month, code] = (len(of_class), len(starts), min(starts, default=None), max(ends, default=None), mean)
    got = jobs.pay_summary_from_changes(spark, where).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): (*r[2:6], r[6] and round(r[6], 6)) for r in got} == want
