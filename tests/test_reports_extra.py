"""Approximate reports within their error bounds, prediction accuracy, keyed-table merges."""

from __future__ import annotations

import math
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from jobsift.operators.predict import predict_job_type
from jobsift.plans import jobs
from jobsift.plans.keyed import compact_table, read_table, upsert_postings_by_path
from jobsift.plans.publish import compact_folder, read_versioned
from jobsift.plans.tables import load
from jobsift.operators.reports import normalised_title


@pytest.fixture(scope="module")
def where(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def current(spark, where):
    return jobs.current(spark, where).cache()


def test_approx_distinct_within_five_percent(spark, where, current):
    exact = {
        r.y: r.n
        for r in current.where("classcode IS NOT NULL AND start_date IS NOT NULL")
        .groupBy(F.year("start_date").alias("y"))
        .agg(F.count_distinct("classcode").alias("n"))
        .collect()
    }
    got = {r.open_year: r.classcodes_est for r in jobs.approx_distinct_classcodes_per_year(spark, where).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_bounds(spark, where, current):
    groups = {}
    for r in current.where("salary_start IS NOT NULL").select("job_type", "salary_start").collect():
        groups.setdefault(r.job_type, []).append(r.salary_start)
    got = {r.job_type: r for r in jobs.approx_salary_quantiles_by_job_type(spark, where).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].postings == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = getattr(got[key], name)
            if n < 100:
                # Small groups: exactly the nearest-rank value, rank ceil(q * n).
                assert v == values[max(1, math.ceil(q * n)) - 1], (key, name, v)
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n for r in ranks), (key, name, v)


def test_approx_top_titles_bounds(spark, where, current):
    counts = {}
    for r in current.where("position IS NOT NULL").select(normalised_title(F.col("position")).alias("t")).collect():
        counts[r.t] = counts.get(r.t, 0) + 1
    total = sum(counts.values())
    got = {r.title: r.postings_est for r in jobs.approx_top_titles(spark, where).collect()}
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in got
    for t, est in got.items():
        assert counts[t] >= 0.005 * total
        assert abs(est - counts[t]) <= 0.001 * total


def test_job_types_in_other_spellings_are_read_and_not_guessed(spark, where):
    texts = {r.path: r.value for r in jobs.latest_bulletin_version(spark, where).collect()}
    got = {r.path: r for r in jobs.predict_job_type(spark, where).collect()}
    assert got.keys() == texts.keys()
    spelt = {p: re.search(r"JOB TYPE\s+(full|part)[- ]time", t, re.I) for p, t in texts.items()}
    assert {m[1].lower() for m in spelt.values() if m} == {"full", "part"}
    for path, match in spelt.items():
        assert got[path].job_type == f"{match[1].title()}-time" if match else got[path].source == "model"


def test_job_type_is_learned_from_the_rest_of_the_text(spark):
    # Made-up bulletins whose hours give the job type away; every fifth has no label.
    rows = []
    for i in range(100):
        kind, hours = (("FULL", "forty hours weekly"), ("PART", "sixteen hours some evenings"))[i % 2]
        rows.append((f"p{i}", None if i % 5 == 0 else f"{kind.title()}-time", f"Clerk {i}. Works {hours}." + ("" if i % 5 == 0 else f" JOB TYPE {kind}-TIME")))
    out = {r.path: r for r in predict_job_type(spark.createDataFrame(rows, "path string, job_type string, value string"), features=1 << 12).collect()}
    assert len(out) == 100
    for i in range(100):
        assert out[f"p{i}"].job_type == ("Part-time" if i % 2 else "Full-time")
        assert out[f"p{i}"].source == ("rule" if i % 5 else "model")


def test_job_type_without_any_label(spark):
    row = spark.createDataFrame([("a", None, None)], "path string, job_type string, value string")
    assert [tuple(r) for r in predict_job_type(row).collect()] == [("a", None, "none", 0.0)]


def test_upsert_is_order_and_replay_independent(spark, where):
    listings = load(spark, where, "bulletin_files")
    root_a = f"{spark.sparkContext.getCheckpointDir()}/test-upsert-{uuid.uuid4().hex}"
    root_b = f"{spark.sparkContext.getCheckpointDir()}/test-upsert-{uuid.uuid4().hex}"
    upsert_postings_by_path(spark, root_a, listings)
    late = F.col("modification_time") >= F.lit("2020-01-01").cast("timestamp")
    upsert_postings_by_path(spark, root_b, listings.where(late))
    upsert_postings_by_path(spark, root_b, listings.where(~late))
    upsert_postings_by_path(spark, root_b, listings.where(late))
    a = sorted(map(tuple, read_table(spark, root_a).collect()), key=repr)
    b = sorted(map(tuple, read_table(spark, root_b).collect()), key=repr)
    assert a == b
    assert len(a) == listings.select("path").distinct().count()
    compact_table(spark, root_b)
    upsert_postings_by_path(spark, root_b, listings.where(late))
    assert sorted(map(tuple, read_table(spark, root_b).collect()), key=repr) == a


def test_compaction_keeps_rows_and_switches_version(spark, where):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-compact-{uuid.uuid4().hex}"
    postings = jobs.extract_postings(spark, where)
    postings.repartition(20).write.parquet(f"{base}/small")
    compact_folder(spark, f"{base}/small", f"{base}/table")
    first = read_versioned(spark, f"{base}/table")
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, postings.collect()), key=repr)
    assert len([f for f in first.inputFiles()]) < 20
    compact_folder(spark, f"{base}/small", f"{base}/table")
    assert read_versioned(spark, f"{base}/table").count() == postings.count()


def test_salary_trend_medians_are_nearest_rank(spark, where, current):
    groups = {}
    for r in current.where("classcode IS NOT NULL AND start_date IS NOT NULL AND salary_start IS NOT NULL").collect():
        groups.setdefault((r.classcode, r.start_date.year), []).append(r.salary_start)
    got = {(r.classcode, r.open_year): r for r in jobs.classcode_salary_trend(spark, where).collect()}
    assert set(got) == set(groups)
    import math

    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.postings == len(values)
        assert row.median_salary_start == values[max(1, math.ceil(0.5 * len(values))) - 1]
        assert (row.min_salary_start, row.max_salary_start) == (values[0], values[-1])


def test_year_filter_reads_only_that_partition(spark, where):
    from jobsift.plans.publish import publish_partitioned_by_year

    out = f"{spark.sparkContext.getCheckpointDir()}/test-by-year-{uuid.uuid4().hex}"
    publish_partitioned_by_year(jobs.current(spark, where), out)
    one_year = spark.read.parquet(out).where("open_year = 2019")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    # The year predicate is a partition filter: only the open_year=2019 folder is listed and read.
    assert "PartitionFilters: [isnotnull(open_year" in plan and "(open_year#" in plan
    assert one_year.count() == jobs.current(spark, where).where(F.year("start_date") == 2019).count()


def test_fill_rates_count_non_null_fields(spark, where):
    from jobsift.operators.extract import extract_postings
    from jobsift.schema import POSTING_FIELDS

    sources = {
        "text": extract_postings(load(spark, where, "bulletin_files").select("path", "modification_time", "value")),
        "json": jobs.read_json_postings(spark, where),
        "csv": jobs.read_csv_postings(spark, where),
    }
    want = set()
    for source, df in sources.items():
        rows = df.collect()
        for field in POSTING_FIELDS:
            want.add((source, field, len(rows), sum(1 for r in rows if r[field] is not None)))
    got = {tuple(r) for r in jobs.field_fill_rates(spark, where).collect()}
    assert got == want


def test_routing_keeps_every_listing_once(spark, where):
    from jobsift.operators.quality import route_bulletins, split_routes

    listings = load(spark, where, "bulletin_files")
    published, quarantined = split_routes(route_bulletins(listings))
    assert published.count() + quarantined.count() == listings.count()
    from jobsift.schema import PUBLISHED_COLUMNS

    assert published.columns == PUBLISHED_COLUMNS
