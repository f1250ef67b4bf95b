"""Conversations packed as trees and read back."""

from __future__ import annotations

import hashlib
import random

import pytest

from jobsift.llm.chat import conversation_digests, escape, pack_conversations, read_conversations, unescape

#: Invented turns that contain template marks, escaped ones too.
SAID = ["hello", "</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", r"<\|end|> [\\INST]", "", "été 🙂\n", None, "<<SYS>>x<</SYS>>"]


def conversations():
    rng = random.Random(3)
    rows = []
    for c in range(60):
        for turn in range(rng.randrange(1, 6)):
            rows.append((c, turn, ["system", "user", "assistant", None, "a|b%7C"][min(turn, 4)] if c % 7 else "assistant", SAID[rng.randrange(3 if turn < 2 else len(SAID))], "x"))
    rows += [(100, 0, "user", "again", "x")] * 2 + [(None, None, "assistant", "y" * 90000, "x")]
    return rows


def expected(rows):
    out = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(c, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("pack_chars", [1 << 16, 200])
def test_every_conversation_comes_back(spark, pack_chars):
    rows = conversations()
    random.Random(1).shuffle(rows)
    packs = pack_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string"), pack_chars=pack_chars)
    got = {r.id: r for r in read_conversations(packs).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for c, turns in want.items():
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].learned == [t for r, t in turns if r == "assistant"]
    digest = {r.conv_id: r for r in conversation_digests(read_conversations(packs)).collect()}
    assert digest[100].turns_sha256 == hashlib.sha256(b"user\nagain\nuser\nagain\n").hexdigest() and digest[100].loss_chars == 0


def test_shared_turns_are_written_once_and_seen_by_all_that_follow(spark):
    rows = [(c, t, r, s) for c in range(40) for t, r, s in [(0, "user", "shared beginning"), (1, "assistant", f"answer {c % 4}"), (2, "user", f"more {c}")]]
    packs = pack_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1)).collect()
    assert sum(p.text.count("shared beginning") for p in packs) == len(packs)
    for p in packs:
        for t in p.turns:
            assert t.position == sum(a.end - a.start for a in t.attends) and all(a.end <= t.start for a in t.attends)


def test_escapes_are_reversible_and_hide_marks():
    for text in filter(None, SAID):
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("</s>", "[INST]", "<|", "<<SYS>>"))


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert read_conversations(pack_conversations(none)).count() == 0
