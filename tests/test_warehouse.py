"""The warehouse load and the versions of the postings table."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from jobsift.plans import jobs
from jobsift.plans.publish import current_version
from jobsift.plans.tables import new_work_dir
from jobsift.plans.versions import VersionedTable
from jobsift.plans.warehouse import KEYS, load_warehouse, query_warehouse, read_warehouse
from tests.compare import odd_dir


@pytest.fixture(params=["sf0.01", "odd"])
def where(request, data_dir):
    return odd_dir(data_dir) if request.param == "odd" else os.path.join(data_dir, request.param)


def test_warehouse_holds_every_fact_once(spark, where):
    facts = jobs.dedupe_postings_across_sources(spark, where).collect()
    by_class = defaultdict(list)
    for f in sorted(facts, key=lambda f: f.start_date):
        by_class[f.classcode].append(f)
    want = Counter(
        (code, f.start_date, rows[-1].file_name, f.start_date.year, (f.start_date.month + 2) // 3, n, f.source, f.end_date, f.salary_start, f.salary_end)
        for code, rows in by_class.items()
        for n, f in enumerate(rows, 1)
    )
    assert Counter(map(tuple, jobs.load_warehouse_tables(spark, where).collect())) == want


FACTS = "classcode string, start_date date, source string, path string, file_name string, end_date date, salary_start double, salary_end double"


def test_second_load_changes_nothing(spark):
    day = dt.date(2020, 1, 31)
    rows = [("7", day, "text", "a", "Clerk", None, 1.0, None), ("7", day.replace(month=3), "json", "b", None, day, None, 2.0), ("07", day, "csv", "c", "Aide", None, None, None)]
    root = new_work_dir(spark, "warehouse-test")
    facts = spark.createDataFrame(rows, FACTS)
    assert load_warehouse(facts, root)
    first = current_version(spark, root)
    assert not load_warehouse(facts.repartition(3), root)
    assert current_version(spark, root) == first
    keys = {r.classcode: r.class_key for r in read_warehouse(spark, root)["job_classes"].collect()}

    assert load_warehouse(spark.createDataFrame(rows[1:], FACTS), root)
    tables = read_warehouse(spark, root)
    assert {r.classcode: r.class_key for r in tables["job_classes"].collect()} == keys
    for name, key in KEYS.items():
        assert tables[name].count() == tables[name].select(key).distinct().count()
        if name != "postings":
            assert tables["postings"].join(tables[name], key, "left_anti").count() == 0
    assert sorted((r.classcode, r.posting_no, r.class_title) for r in query_warehouse(spark, root).collect()) == [("07", 1, "Aide"), ("7", 1, None)]


def test_kept_versions_show_each_month(spark, where):
    rows = jobs.posting_records(jobs.bulletins(spark, where)).select("path", "modification_time", "salary_start").collect()
    month = lambda r: r.modification_time.date().replace(day=1)
    want = []
    for m in sorted({month(r) for r in rows})[-12:]:
        latest = {r.path: r for r in sorted(rows, key=lambda r: r.modification_time) if month(r) <= m}
        want.append((m, len(latest), sum(r.salary_start is not None for r in latest.values()), len({r.path for r in rows if month(r) == m})))
    assert sorted(map(tuple, jobs.expire_published_versions(spark, where).collect())) == want


def test_clean_up_removes_only_what_no_version_needs(spark):
    root = new_work_dir(spark, "versions-test")
    batch = lambda n: spark.createDataFrame([(k, n, f"v{n}") for k in range(n, n + 3)], "key int, time int, value string")
    state = lambda table, version: sorted((r.key, r.value) for r in table.read(version).collect())
    folders = lambda: {f for f in os.listdir(root.removeprefix("file:")) if f.startswith("rows-")}

    earlier = VersionedTable(spark, root, ["key"], "time", most_folders=3)
    earlier.apply(batch(0), "0")
    table = VersionedTable(spark, root, ["key"], "time", most_folders=3)
    old = folders()
    batch(9).write.parquet(f"{root}/rows-unfinished")
    for n in range(1, 9):
        table.apply(batch(n), str(n))
    before = {v: state(table, v) for v in ("7", "8")}
    table.apply(batch(5), "8")
    assert before["8"] == state(table, "8") == sorted([(k, f"v{min(k, 8)}") for k in range(11)])

    gone = table.expire(2)
    assert gone and not set(gone) & folders()
    assert folders() >= old | {"rows-unfinished"}
    assert table.expire(2) == []
    again = VersionedTable(spark, root, ["key"], "time")
    assert list(again.versions) == ["7", "8"]
    assert {v: state(again, v) for v in ("7", "8")} == before
