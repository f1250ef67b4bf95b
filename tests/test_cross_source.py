"""Cross-source reconciliation against plain-Python picks over the same candidate records."""

from __future__ import annotations

import os

import pytest

from jobsift.operators import feeds
from jobsift.plans import jobs
from jobsift.plans.tables import load
from tests.compare import norm, odd_dir

RANK = {"text": 0, "json": 1, "csv": 2}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    where = odd_dir(data_dir) if request.param == "odd" else os.path.join(data_dir, request.param)
    if not where:
        pytest.skip("no odd tables")
    b, j, c = (load(spark, where, t) for t in ("bulletin_files", "json_posting_files", "csv_posting_files"))
    cols = ["source", "path", "modification_time", "record_no", "classcode", "start_date", "file_name",
            "end_date", "salary_start", "salary_end", "selection", "job_type", "school_type"]
    cands = {
        name: [r.asDict() for r in df.select(*cols).collect()]
        for name, df in [("text", feeds.text_candidates(b)), ("json", feeds.json_candidates(j)), ("csv", feeds.csv_candidates(c))]
    }
    for rows in cands.values():
        for r in rows:
            r["classcode"] = r["classcode"].strip(" \t\n\x0b\f\r") if r["classcode"] is not None else None
    return where, cands


def _order(r):
    return (RANK[r["source"]], -r["modification_time"].timestamp(), r["path"], r["record_no"])


def _pick(rows):
    best = {}
    for r in rows:
        if r["classcode"] is None or r["start_date"] is None:
            continue
        k = (r["classcode"], r["start_date"])
        if k not in best or _order(r) < _order(best[k]):
            best[k] = r
    return best


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _tuples(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_dedupe_across_sources(spark, setup):
    where, cands = setup
    all_rows = cands["text"] + cands["json"] + cands["csv"]
    best = _pick(all_rows)
    sources = {}
    for r in all_rows:
        if r["classcode"] is not None and r["start_date"] is not None:
            sources.setdefault((r["classcode"], r["start_date"]), set()).add(r["source"])
    want = [
        (k[0], k[1], r["source"], r["path"], r["file_name"], r["end_date"], r["salary_start"], r["salary_end"], len(sources[k]))
        for k, r in best.items()
    ]
    assert _rows(jobs.dedupe_postings_across_sources(spark, where)) == _tuples(want)


def test_cross_source_conflicts(spark, setup):
    where, cands = setup
    t, j = _pick(cands["text"]), _pick(cands["json"])
    want = []
    for k in t.keys() & j.keys():
        a, b = t[k], j[k]
        if any(a[f] != b[f] for f in ("salary_start", "salary_end", "end_date")):
            want.append((k[0], k[1], a["salary_start"], b["salary_start"], a["salary_end"], b["salary_end"], a["end_date"], b["end_date"]))
    assert _rows(jobs.cross_source_conflicts(spark, where)) == _tuples(want)


def test_enrich_from_feeds(spark, setup):
    where, cands = setup
    feed = _pick(cands["json"] + [dict(r, source="csv") for r in cands["csv"]])
    fields = ["end_date", "salary_start", "salary_end", "selection", "job_type", "school_type"]
    want = []
    for r in cands["text"]:
        if r["classcode"] is None or r["start_date"] is None:
            continue
        f = feed.get((r["classcode"], r["start_date"]))
        vals = [r[x] if r[x] is not None or f is None else f[x] for x in fields]
        filled = sum(1 for x in fields if r[x] is None and f is not None and f[x] is not None)
        want.append((r["path"], r["classcode"], r["start_date"], *vals, filled))
    assert _rows(jobs.enrich_text_postings_from_feeds(spark, where)) == _tuples(want)
