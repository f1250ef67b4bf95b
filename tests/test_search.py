"""The term index of keyword search."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from jobsift.operators import search
from jobsift.plans.tables import new_work_dir


def test_more_text_gives_more_index_files_with_all_terms(spark, monkeypatch):
    texts = {"a": "Night shift, NIGHT desk: a-b 9", "b": "", "c": None, "d": "--", "e": "desk"} | {f"x{n}": f"word{n} shift " * 5 for n in range(40)}
    monkeypatch.setattr(search, "WORDS_PER_FILE", 50)
    folder = new_work_dir(spark, "index")
    search.write_term_index(spark.createDataFrame(list(texts.items()), "path string, value string"), folder)
    words = {path: re.findall("[a-z0-9]+", (text or "").lower()) for path, text in texts.items()}
    got = {(r.path, r.term): (r.frequency, r.length) for r in spark.read.parquet(f"{folder}/terms").collect()}
    assert got == {(path, term): (n, len(found)) for path, found in words.items() for term, n in Counter(found).items()}
    assert len(list(Path(f"{folder}/terms".removeprefix("file:")).glob("part-*"))) >= 5
