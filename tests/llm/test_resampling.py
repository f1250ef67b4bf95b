"""Importance resampling against a plain computation, and exact ranks against one sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from jobsift.llm.resampling import checksums, documents_like_benchmark, ranked, resample

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def buckets_of(text: str | None) -> list[int]:
    lower = (text or "").encode().lower().decode()
    words = re.findall(WORD, lower)
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def expected(docs: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    found = {i: buckets_of(t) for i, t in docs.items()}
    s = Counter(b for f, _ in found.values() for b in f)
    t = Counter(b for text in target for b in buckets_of(text)[0])
    size_s, size_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size_s + 10_000) / ((s[b] + 1) * (size_t + 10_000))))
    rows = {}
    for i, (f, _) in found.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f)) // len(f) if f else 0
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long_enough = sorted((i for i, (_, n) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: n for n, i in enumerate(long_enough[: len(long_enough) * percent // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def result(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


def test_checksums():
    rng = random.Random(1)
    parts = [rng.randbytes(n) for n in (0, 1, 2, 39, 40, 41, 500, 3, 0, 7)]
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(p) for p in parts]
    before = np.array([zlib.crc32(b"x %d" % i) for i in range(len(parts))], np.uint32)
    assert checksums(data, starts, ends, before).tolist() == [zlib.crc32(b"x %d" % i + p) for i, p in enumerate(parts)]


def test_odd_texts(spark):
    rng = random.Random(2)
    words = ["Wasser", "eau", "WATER", "naïve", "ÉTÉ", "x", "y2k", "0", "l'eau", "very" * 30]
    texts = [None, "", "!?", "one", "a-b c\x00d", "É é A a", "z" * 5000 + " end"] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(90)]
    docs = {i * 3: t for i, t in enumerate(texts)}
    target = [None, "", "water WATER eau", "Wasser x y2k", " ".join(words)]
    rows = spark.createDataFrame([(i, t, i, "kept out") for i, t in docs.items()], "doc_id long, text string, weight long, rank string").repartition(5)
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 40)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert result(got) == expected(docs, target, 40)


def test_empty_tables_and_null_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, 25).count() == 0
    some = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    got = resample(some, none, 100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) == [(0, 0), (1, 1), (1, 2)]


def test_ranks_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(f"page-{i:04}" if i % 50 else None, rng.choice([0, 0, 0, rng.randint(-9, 9)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id string, score long").repartition(7)
    for first in (0, 1, 1700, 5000):
        got = ranked(table, first, range_rows=100).collect()
        order = sorted(got, key=lambda r: (-r.score, r.doc_id is None, r.doc_id or "", r.rank or 0))
        assert [r.rank for r in order if r.doc_id] == [n if n <= first else None for n, r in enumerate(order, 1) if r.doc_id]
        assert sorted(r.rank for r in got if r.rank) == list(range(1, min(first, 3000) + 1))


def test_documents_table(spark, data_dir):
    where = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{where}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{where}/benchmark.parquet").collect()]
    assert result(documents_like_benchmark(spark, where)) == expected(docs, target, 25)
