"""Benchmark passages in training texts, against a word-by-word search."""

from __future__ import annotations

import re

from jobsift.llm.decontaminate import decontaminate, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two, THREE four five six seven eight nine ten eleven tête à"
ITEMS = [(1, PASSAGE), (2, "short item"), (3, None), (4, "..."), (5, PASSAGE.lower()), (None, "solo")]
DOCS = [
    (1, "intro words " + PASSAGE + " and more", "a"),
    (2, "one two three four five six seven eight nine", "b"),  # one word short of a window
    (3, "A SHORT--item here, and a short  item", "c"),
    (4, None, None),
    (5, "", "e"),
    (6, "!!! 123 " * 3000 + PASSAGE * 2, "f"),
    (6, "!!! 123 " * 3000 + PASSAGE * 2, "f"),
    (7, "solo", None),
]


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(text: str | None) -> tuple[int, int, list[str]]:
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        theirs = words(passage)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add("" if item is None else str(item))
    return len(own), len(hit), sorted(items)


def tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, hits string")
    return docs, spark.createDataFrame(ITEMS, "item_id bigint, text string")


def test_hits_match_a_plain_search_in_one_pass_or_several(spark):
    docs, items = tables(spark)
    want = sorted((d[0], *by_hand(d[1])) for d in DOCS)
    for most in (1000, 3):
        got = find_contamination(docs, items, broadcast_windows=most).collect()
        assert sorted((r.doc_id, r.n_words, sum(h.last_word - h.first_word + 1 for h in r.hits), r["items"]) for r in got) == want


def test_spans_are_cut_and_other_columns_stay(spark):
    docs, items = tables(spark)
    got = decontaminate(docs, items)
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[1].text == "intro words  and more" and rows[1].hits == "a"
    assert rows[2].text == DOCS[1][1] and rows[4].text is None and rows[5].text == ""
    left = decontaminate(docs, items, remove="documents")
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert find_contamination(docs.limit(0), items).count() == 0
    assert all(not r.hits for r in find_contamination(docs, items.limit(0)).collect())
