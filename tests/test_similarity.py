"""Near-duplicate pairs and families against an all-pairs computation in plain Python."""

from __future__ import annotations

import os
import re

import pytest

from jobsift.operators import similarity
from jobsift.plans import jobs
from jobsift.plans.tables import load


def _shingles(value: str):
    flat = re.sub(r"\r\n|[\r\n\t\f\x0b\xa0]", " ", value).lower()
    words = re.findall(r"\S+", flat)
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def brute(request, spark, data_dir):
    from tests.compare import odd_dir

    where = odd_dir(data_dir) if request.param == "odd" else os.path.join(data_dir, request.param)
    if not where:
        pytest.skip("no odd tables")
    latest = {}
    for r in load(spark, where, "bulletin_files").collect():
        if r.path not in latest or r.modification_time > latest[r.path][0]:
            latest[r.path] = (r.modification_time, r.value)
    sets = {p: s for p, (_, v) in latest.items() if (s := _shingles(v))}
    paths = sorted(sets)
    sims = {}
    for i, a in enumerate(paths):
        for b in paths[i + 1 :]:
            inter = len(sets[a] & sets[b])
            if inter:
                sims[(a, b)] = inter / (len(sets[a]) + len(sets[b]) - inter)
    return where, sims


def test_pairs_cover_all_close_pairs_and_exact_similarity(spark, brute):
    where, sims = brute
    got = {(r.path_a, r.path_b): r.similarity for r in jobs.near_duplicate_bulletins(spark, where).collect()}
    for pair, s in sims.items():
        if s >= 0.9:
            assert pair in got, pair
    for pair, s in got.items():
        assert pair[0] < pair[1]
        assert s >= 0.7
        assert s == pytest.approx(sims[pair], abs=1e-12)


def test_families_are_components_of_close_pairs(spark, brute):
    where, sims = brute
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), s in sims.items():
        if s >= 0.8:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {p: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}
    got = {r.path: (r.family, r.size) for r in jobs.near_duplicate_families(spark, where).collect()}
    assert got == want


def _copies(spark, count: int):
    """Sets of ``count`` copies of each of two close texts, and one text of its own."""
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(f"{kind}{n:03d}", f"{text} {kind}") for kind in "ab" for n in range(count)] + [("c", "one text that has no copy at all")]
    return similarity.shingle_sets(spark.createDataFrame(rows, "path string, value string"))


def test_copies_are_compared_once(spark):
    links = similarity._similar_sets(similarity._fingerprints(_copies(spark, 30), "path"), 0.8).collect()
    assert [r.similarity for r in links] == [pytest.approx(56 / 58)]
    pairs = {(r.path_a, r.path_b): r.similarity for r in similarity.similar_pairs(_copies(spark, 30), 0.8).collect()}
    assert len(pairs) == 60 * 59 // 2
    assert all(a < b and s == pytest.approx(1 if a[0] == b[0] else 56 / 58) for (a, b), s in pairs.items())


def test_copies_join_their_family_without_pairs(spark):
    got = {(r.path, r.family, r.size) for r in similarity.near_duplicate_families(_copies(spark, 30), 0.97).collect()}
    assert got == {(f"{kind}{n:03d}", f"{kind}000", 30) for kind in "ab" for n in range(30)}
