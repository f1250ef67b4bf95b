"""Passages that an earlier document has, against a window-by-window search."""

from __future__ import annotations

import random
import re

import pytest

from jobsift.llm import chunks
from jobsift.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(docs, size=13):
    first = {}
    for i, t in docs:
        w = WORD.findall(t or "")
        for k in range(len(w) - size + 1):
            x = tuple(w[k : k + size])
            first[x] = min(first.get(x, i), i)
    out = []
    for i, t in docs:
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone |= set(range(k, k + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("texts_in_chunk", [2000, 5])
def test_removed_words_match_a_plain_search(spark, monkeypatch, texts_in_chunk):
    monkeypatch.setattr(chunks, "CHUNK_TEXTS", texts_in_chunk)
    rng = random.Random(1)
    make = lambda n: [rng.choice(["a", "b", "été", "Word", "x-1"]) + str(rng.randrange(9)) for _ in range(n)]
    passages = [make(n) for n in (12, 13, 14, 40, 200)]
    docs = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (9, "a b " * 4000), (8, "b a " * 20)]
    for i in range(10, 60):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            parts += make(rng.randrange(20)) + p[rng.randrange(3) :]
        docs.append((i, rng.choice([" ", "\n", "  "]).join(parts) + " "))
    docs += [docs[20], (docs[20][0], "other text"), (70, docs[20][1])]
    table = spark.createDataFrame([(i, t, "kept", 1) for i, t in docs], "doc_id bigint, text string, chunk string, n_words int")
    got = remove_repeated_passages(table)
    assert got.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == by_hand(docs)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
