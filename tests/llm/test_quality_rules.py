"""Quality measurements, rule bits and policies against a plain reading of the rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from jobsift.llm.quality_rules import CURRENT, MEASURES, RULES, Policy, ablations, document_quality, fails, rule_ledger

WORD = r"[^\x20\x09-\x0D]+"
# Made up for the test.
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "a a a a a",
    "red green blue red green blue yellow",
    "a line\n\n a line\na line\r\n \t\na line",
    "naïve café $5 & <b>50%</b> # * |",
    "unbroken" * 3000,
    "word " * 4000,
    "\n".join(f"row {i % 7} of the table" for i in range(90)),
    "no-break space is part of a word\x0bbut a vertical tab is not",
    " ".join(f"word{i}" for i in range(60)),
]


def measured(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate([*TEXTS, TEXTS[5]])]
    return rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, note string, N_WORDS long").repartition(3)).cache()


def test_measurements(ledger):
    assert [c for c in ledger.columns if c.lower() == "n_words"] == ["n_words"]
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in enumerate([*TEXTS, TEXTS[5]]):
        assert {m: got[i][m] for m in MEASURES} == measured(text), i
        assert got[i].note == "kept"


def test_bits_are_the_rules(ledger):
    for r in ledger.collect():
        values = {m: r[m] for m in MEASURES}
        assert r.failed == sum(1 << bit for bit, rule in enumerate(RULES.values()) if eval(rule, {}, values))


def test_ablation_is_what_a_policy_keeps_without_the_rule(ledger):
    policies = [CURRENT, Policy("two", ("few_words", "symbols"))]
    found = {(r.version, r.rule): r for r in ablations(ledger, policies).collect()}
    assert len(found) == len(RULES) + 2
    for policy in policies:
        removed = ledger.where(fails(policy)).count()
        for rule in policy.rules:
            without = Policy("", tuple(r for r in policy.rules if r != rule))
            row = found[policy.version, rule]
            assert (row.documents, row.removed) == (ledger.count(), removed)
            assert row.failing == ledger.where(fails(Policy("", (rule,)))).count()
            assert row.failing_only_this == removed - ledger.where(fails(without)).count()


def test_empty_table(spark):
    ledger = rule_ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert ledger.count() == 0
    assert ablations(ledger, [CURRENT]).count() == 0


def test_documents_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    got = document_quality(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == len(texts)
    for r in got:
        want = measured(texts[r.doc_id])
        assert {m: r[m] for m in MEASURES} == want
        assert r.base_failed == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])
        assert not (r.kept and r.base_failed)
