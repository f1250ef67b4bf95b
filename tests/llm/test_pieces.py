"""SentencePiece encoding: best segmentation by brute force, and exact round trips."""

from __future__ import annotations

import itertools
import random

from jobsift.llm import pieces as module
from jobsift.llm.pieces import SPACE, Encoder, Pieces, decode_texts, default_model, encode_texts, load_pieces

#: Odd texts: white space, the pieces' own space mark, control characters, several scripts.
TEXTS = [None, "", " ", "  a  b ", "Hello world\nnew\n\n line\t", f"{SPACE}x{SPACE}{SPACE} y", "été Ünïcode 漢字 🙂\0\1", "<0x0A></s><unk>", "ab" * 20000, "x\r\n" * 9]


def test_segmentation_has_the_best_score():
    rng = random.Random(5)
    letters = "ab" + SPACE
    for _ in range(30):
        names = {SPACE, "a", *("".join(rng.choice(letters) for _ in range(rng.randrange(1, 4))) for _ in range(8))}
        pieces = Pieces({t: (256 + i, -rng.random() * 9) for i, t in enumerate(sorted(names))}, list(range(256)))
        encoder = Encoder(pieces)
        score = {i: s for i, s in pieces.texts.values()}
        for _ in range(10):
            text = "".join(rng.choice("ab ") for _ in range(rng.randrange(1, 8)))
            full = (" " + text).replace(" ", SPACE)
            best = max(
                sum(pieces.texts[p][1] if p in pieces.texts else encoder.missing * len(p) for p in parts)
                for cuts in itertools.product([0, 1], repeat=len(full) - 1)
                for parts in ["".join(c + "|" * k for c, k in zip(full, (*cuts, 0), strict=True)).split("|")]
                if all(p in pieces.texts or (len(p) == 1 and p != SPACE) for p in parts)
            )
            ids, _ = encoder.encode([text])
            assert abs(sum(score.get(int(i), encoder.missing) for i in ids) - best) < 1e-9


def test_round_trip(spark):
    pieces = load_pieces(default_model())
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, tokens string")
    coded = encode_texts(table, pieces)
    rows = {r.doc_id: r for r in coded.collect()}
    assert [rows[i].restored for i in range(len(TEXTS))] == [None] + [True] * (len(TEXTS) - 1)
    assert rows[0].n_tokens == rows[1].n_tokens == 0 and len(rows[4].tokens) == rows[4].n_tokens < 16
    back = {r.doc_id: r.text for r in decode_texts(coded.drop("text"), pieces).collect()}
    assert [back[i] or "" for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert encode_texts(table.limit(0), pieces).count() == 0


def test_memory_stays_bounded_without_spaces(monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED_CHARS", 5000)
    encoder = Encoder(load_pieces(default_model()))
    for n in range(40):
        text = f"{n}x" * 300
        ids, at = encoder.encode([text, "", text])
        assert at[1] == at[2] == len(ids) // 2
        assert encoder.chars == sum(map(len, encoder.known)) < 5000 + 1300
