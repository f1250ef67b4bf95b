"""Generic operators on small hand-built inputs: skewed top-k, long chains, any-text extraction."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.operators.extract import extract_postings
from jobsift.operators.grouping import top_k_per_group
from jobsift.operators.similarity import connected_components


def test_salted_top_k_equals_plain_window_on_a_hot_key(spark):
    rng = random.Random(3)
    # One key holds most rows; ties in the order column are broken by the id.
    rows = [("hot" if i % 4 else f"k{i % 37}", rng.randint(0, 50), f"id{i:05d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, score int, id string")
    order = [F.col("score").desc(), F.col("id")]
    got = top_k_per_group(df, ["key"], order, 3, salt_from="id").select("key", "id", "rank").collect()
    w = Window.partitionBy("key").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select("key", "id", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_components_of_a_long_chain_and_separate_pairs(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    extra = [("x1", "x2"), ("y9", "y1"), ("y1", "y5")]
    edges = spark.createDataFrame(list(reversed(chain)) + extra, "path_a string, path_b string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(61))
    assert got["x1"] == got["x2"] == "x1"
    assert got["y9"] == got["y1"] == got["y5"] == "y1"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=300), min_size=1, max_size=6))
def test_any_text_gives_one_row_without_error(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = extract_postings(df).collect()
    assert sorted(r.i for r in rows) == list(range(len(texts)))
    assert all(r.application_location in ("Online", "Mail or In Person") for r in rows)
