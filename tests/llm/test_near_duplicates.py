"""Near-duplicate groups, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from jobsift.llm.near_duplicates import near_duplicate_groups, one_of_each_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_hand(docs, percent):
    sets = [shingles(t) for _, t in docs]
    group = [i for i, _ in docs]
    changed = True
    links = [(x, y) for x in range(len(docs)) for y in range(x) if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])]
    while changed:
        changed = False
        for x, y in links:
            least = min(group[x], group[y])
            changed |= group[x] != group[y]
            group[x] = group[y] = least
    return sorted((i, len(s), g, g == i) for (i, _), s, g in zip(docs, sets, group, strict=True))


def corpus():
    """Groups around a text: copies that change one word each, so two copies are less alike than either and the text."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    docs = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one"), (906, "x y z " * 9000)]
    for group in range(6):
        base = [word() for _ in range(rng.choice([30, 60, 90, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((rng.randrange(10**6) * 7 + group, " ".join(copy)))
    return docs


def test_groups_match_a_comparison_of_all_pairs(spark):
    docs = corpus()
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id bigint, text string, n_shingles int, kept string")
    for percent in (80, 85):
        got = near_duplicate_groups(table, percent=percent).collect()
        assert sorted(map(tuple, got)) == by_hand(docs, percent)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = [(5, "a b c d e f g"), (3, "A b c d e f g"), (3, "A b c d e f g"), (9, None), (8, ""), (None, "q r s")]
    table = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id bigint, text string, gone string")
    got = one_of_each_group(table)
    assert got.columns == table.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect() if r.text) == [(0, "q r s"), (3, "A b c d e f g")] and got.count() == 4


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def template_pages(n, words=60):
    """Pages from one template, each with words of its own; some share where they differ."""
    rng = random.Random(n)
    pages = []
    for i in range(n):
        page = [f"t{k}" for k in range(words)]
        for _ in range(rng.choice([1, 2, 2, 3])):
            page[rng.randrange(words)] = f"own{rng.randrange(10**9)}"
        pages.append((f"https://pages.example/{i * 7919 % 1000}", " ".join(page)))
    return pages


def test_pages_from_one_template_with_text_ids(spark):
    for words, percent in ((60, 85), (200, 88)):
        docs = template_pages(120, words)
        got = near_duplicate_groups(spark.createDataFrame(docs, "url string, text string").repartition(3), key="url", percent=percent).collect()
        assert sorted(map(tuple, got)) == by_hand(docs, percent)
