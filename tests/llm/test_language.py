"""Language predictions: gradients, accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from jobsift.llm import language
from jobsift.llm.language import _smallest, fit_language, held_out, identify_language, keep_known_languages


def test_gradients_match_finite_differences():
    model = language.train([b"abc", b"xyz"], ["a", "b"], hidden=3, rounds=0)
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, size = language.lay_out([b"ab", b"xyzzy"])
    for way in ("forward", "backward"):
        weight = np.random.default_rng(1).normal(size=(len(x), 2, 2)) * (np.arange(len(x))[:, None] < size)[:, :, None]
        loss = lambda way=way, weight=weight: (language._read(w, x, size, way, keep=False) * weight).sum()
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        language._learn_back(w, language._read(w, x, size, way, keep=True)[1], x, size, weight, way, grad)
        for name, place in ((f"new_{way}", (ord("a"), 1)), (f"reset_own_{way}", (0, 2)), (f"update_own_{way}", (1, 1)), (f"out_{way}", (2, 0))):
            w[name][place] += 1e-2
            up = loss()
            w[name][place] -= 2e-2
            assert np.isclose((up - loss()) / 2e-2, grad[name][place], rtol=0.05, atol=1e-3)
            w[name][place] += 1e-2


def test_held_out_documents_and_odd_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    model = fit_language(docs.where(~held_out()), training_pieces=4000)
    found = identify_language(docs.where(held_out()), model)
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "the " * 30000, "x")], "doc_id bigint, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] in model.languages and 0 < got[4][1] <= 1
    kept = keep_known_languages(odd, model)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [4]
    assert identify_language(odd, fit_language(docs.limit(0))).where("lang_pred = 'und'").count() == 4


def test_sample_is_the_smallest_hashes_at_every_size(spark):
    rows = spark.range(3000).selectExpr("xxhash64(id) order", "'en' lang", "string(id) piece")
    want = rows.orderBy("order").limit(20).collect()
    assert _smallest(rows, 3000, 20) == want
    assert _smallest(rows, 10**9, 20) == want  # far fewer rows than expected
    assert len(_smallest(rows, 3000, 5000)) == 3000
    assert _smallest(rows.limit(0), 0, 20) == []
