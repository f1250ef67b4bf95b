"""Nearest neighbours against a full comparison in Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from jobsift.llm import vector_search
from jobsift.llm.vector_search import top_matches, whole_numbers


def by_hand(rows, k):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("tile_numbers", [1 << 23, 9])
def test_matches_a_full_comparison(spark, monkeypatch, tile_numbers):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.013, 1.0]) for _ in range(3)]) for i in range(120)]
    rows[5] = (5, None)
    rows[20] = (20, [1.0, None, 0.0])
    rows[21] = (21, [float("nan"), 0.0, 0.0])
    rows[40] = (40, [float("inf"), 0.0, 0.0])
    rows[60] = (60, [9e5, -9e5, 1.0])
    rows[61] = (61, [])
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, score string")
    got = top_matches(table.select("vec_id", whole_numbers("embedding").alias("vector")), F.col("vec_id") % 20 == 0, 20, tile_numbers=tile_numbers)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 20)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id bigint, vector array<double>")
    assert [tuple(r) for r in top_matches(table, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 3, 2)]
    assert top_matches(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_text_ids(spark):
    rng = random.Random(3)
    rows = [(f"page-{i * 7919 % 1000}" + "é" * (i % 5), [float(rng.randint(-2, 2)) for _ in range(4)]) for i in range(90)]
    table = spark.createDataFrame(rows, "url string, vector array<double>").repartition(4)
    got = top_matches(table, F.col("url").endswith("é"), 5, key="url", tile_numbers=40)
    want = []
    for q, v in rows:
        if q.endswith("é"):
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
