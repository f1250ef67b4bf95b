"""All stages in a row: what goes, what stays, and that columns last."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == first.dtypes, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= 0.97 * counts[0] and counts[1] >= counts[2] == counts[3] == counts[4] > 0.7 * counts[0]
    out = corpus_pipeline.run(spark, folder)
    assert out.count() == counts[-1] and out.where("not restored").count() == 0


def test_repeated_passages_of_more_than_50_words_go(spark):
    words = lambda name, n, size: " ".join(f"{name}{i}".ljust(size, "x") for i in range(n))
    passages = {"long": words("p", 51, 5), "few": words("q", 50, 7)}
    docs = [(f"{name}{k}", f"{words(name + 'abc'[k], 30, 9)} {passage} {words('xyz'[k] + name, 30, 9)}") for name, passage in passages.items() for k in range(3)]
    out = corpus_pipeline.no_repeated_strings(spark, spark.createDataFrame(docs, "doc_id string, text string"), "")
    left = {r.doc_id: r.text for r in out.collect()}
    assert all(left[i] == text for i, text in docs if i.startswith("few"))
    assert not any("p25" in left[i] for i, _ in docs if i.startswith("long"))
    assert all(len(left[i]) > 590 for i, _ in docs if i.startswith("long"))
