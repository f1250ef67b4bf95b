"""Repeated byte strings against a window-by-window count."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from jobsift.llm import chunks, repeats
from jobsift.llm.repeats import remove_repeats


def by_hand(docs, size):
    data = [(t or "").encode() for _, t in docs]
    count = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for (i, _), d in zip(docs, data, strict=True):
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if count[d[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        spans = sum(g and not b for b, g in zip(b"\0" + gone, gone, strict=False))
        out.append((i, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize(("size", "texts_in_chunk", "symbols"), [(40, 2000, 1 << 20), (40, 3, 500), (400, 9, 1 << 20)])
def test_removed_bytes_match_a_plain_count(spark, monkeypatch, size, texts_in_chunk, symbols):
    monkeypatch.setattr(chunks, "CHUNK_TEXTS", texts_in_chunk)
    monkeypatch.setattr(repeats, "ARRAY_SYMBOLS", symbols)
    rng = random.Random(size)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [make(n) for n in (size - 12, size, size + 30, 4 * size)]
    docs = [(1, None), (2, ""), (3, "a" * (size + 50)), (4, "xyz" * size), (5, passages[3] * 3), (6, passages[2]), (6, passages[2])]
    for i in range(10, 60):
        text = "".join(make(rng.randrange(size)) + rng.choice(passages)[rng.randrange(5) :] for _ in range(rng.randrange(4)))
        if text and rng.random() < 0.4:
            k = rng.randrange(len(text))
            text = text[:k] + "#" + text[k + 1 :]
        docs.append((i, text))
    table = spark.createDataFrame([(i, t, "kept", "old") for i, t in docs], "doc_id bigint, text string, chunk string, rest string")
    got = remove_repeats(table, repeat_bytes=size)
    assert got.columns == ["doc_id", "text", "chunk", "n_bytes", "n_removed", "n_spans", "rest"]
    rows = got.collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in rows) == by_hand(docs, size)
    assert all((r.text or "") == bytes(r.rest).decode("utf-8", "ignore") for r in rows)


def test_different_surroundings_of_a_common_passage_do_not_meet(spark, monkeypatch):
    rng = random.Random(7)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = make(500)
    docs = [(i, make(600) + passage + make(600)) for i in range(300)]
    search = repeats._repeated_windows

    def bounded(table, size):
        met = Counter()
        for x in table.column("stretches"):
            for stretch in np.frombuffer(x.as_py(), repeats._STRETCH):
                met[stretch["seed"]] += int(stretch["size"])
        if max(met.values(), default=0) > 50_000:
            raise ValueError(f"{max(met.values())} bytes met around one passage")
        return search(table, size)

    monkeypatch.setattr(repeats, "_repeated_windows", bounded)
    monkeypatch.setattr(repeats, "ARRAY_SYMBOLS", 50_000)
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in rows) == by_hand(docs, 400)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
