"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobsift.llm.spelling import LONGEST, affected_grams, near_words, spelling_variants, variable_grams, word_counts


def edits(word: str, alphabet: str) -> set[str]:
    """All words exactly one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return out - {word}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    alphabet = "".join(set("".join(counts)))
    near = {w: [v for v in edits(w, alphabet) if v in counts] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def result(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_words(seed: int, letters: str, n: int) -> dict[str, int]:
    rng = random.Random(seed)
    words: list[str] = []
    while len(words) < n:
        w = "".join(rng.choices(letters, k=rng.randint(LONGEST + 1, 11))) if len(words) < n // 3 else rng.choice(sorted(edits(rng.choice(words), letters)))
        words += [w] if len(w) > LONGEST else []
    return {w: rng.choice([5, 6, 25, 30, 150, 900, 5000]) for w in words}


@pytest.mark.parametrize(("letters", "n"), [("ab", 400), ("abcdefghé÷", 900)])
def test_all_near_words_are_found(spark, letters, n):
    counts = made_words(n, letters, n)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert result(spelling_variants(words)) == expected(counts)


def test_an_edit_changes_no_more_grams_than_stated():
    frequent = frozenset(a + b for a in "ab" for b in "ab$") | {"aab", "aba", "abab", "bb$", "ab$$"}
    for word in made_words(5, "ab", 80):
        grams = variable_grams(word, frequent)
        for other in edits(word, "abc"):
            common = Counter(grams) & Counter(variable_grams(other, frequent))
            assert len(grams) - common.total() <= affected_grams(grams) <= LONGEST


def test_counts_whole_texts(spark):
    # Made up for the test.
    texts = [None, "", "!?", "Grüße GRÜßE GRüßE", "grüße, grüße-grüße", "don't", "ÉCOLES écoles", "résumé" * 2000, "letters " * 5000 + "1letters2letters"]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[4]]], "text string").repartition(4)
    want = Counter(w for t in [*texts, texts[4]] for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    assert {r.word: r.n for r in word_counts(docs, min_chars=5, min_times=2).collect()} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 2}


def test_chains_and_empty_tables(spark):
    chain = {"letter" + "s" * k: 5 * 6**k for k in range(9)}
    got = result(spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")))
    assert {root for _, root, *_ in got.values()} == {"letter" + "s" * 8}
    none = spark.createDataFrame([], "word string, n long")
    assert near_words(none).count() == 0
    assert spelling_variants(none).count() == 0
