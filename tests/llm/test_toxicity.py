"""Severity grades: held-out accuracy, order of grades, and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from jobsift.llm.toxicity import fit_severity, grade_severity

#: Invented rude words of growing strength.
STRENGTH = ["", "grumble", "snarl", "blastard"]


def graded(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghi") for _ in range(rng.randrange(2, 5)))
    rows = []
    for i in range(n):
        grade = i % 4
        text = [word() for _ in range(rng.randrange(5, 80))]
        if grade:
            text.insert(rng.randrange(len(text)), STRENGTH[grade])
        rows.append((i, " ".join(text), grade))
    return rows


def test_expected_severity_follows_four_grades(spark):
    train = spark.createDataFrame(graded(800, 1), "doc_id bigint, text string, grade int")
    model = fit_severity(train.drop("grade"), train.select("doc_id", "grade"))
    assert len(model.thresholds) == 3 and np.all(np.diff(model.thresholds) >= 0)
    test = spark.createDataFrame(graded(200, 2), "doc_id bigint, text string, toxic int")
    means = [np.mean([r.severity for r in grade_severity(test, model).collect() if r.doc_id % 4 == g]) for g in range(4)]
    assert means == sorted(means) and means[3] > 2.3 and means[0] < 0.4


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_severity(docs, labels.where(~held).select("doc_id", F.col("toxic").alias("grade")))
    rows = grade_severity(docs, model).join(labels.where(held).select("doc_id", F.col("toxic").alias("truth")), "doc_id").collect()
    caught = [r.toxic for r in rows if r.truth]
    spared = [not r.toxic for r in rows if not r.truth]
    assert np.mean(caught) > 0.92 and np.mean(spared) > 0.99


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None), (1, ""), (2, "!!"), (None, "a b " * 9000)], "doc_id bigint, text string")
    none = table.select("doc_id", F.lit(None).cast("int").alias("grade"))
    got = grade_severity(table, fit_severity(table, none)).collect()
    assert len(got) == 4 and not any(r.toxic for r in got)
    assert grade_severity(table.limit(0), fit_severity(table.limit(0), none)).count() == 0
