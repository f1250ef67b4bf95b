"""Suffix order and common prefixes against plain sorting."""

from __future__ import annotations

import os
import random

import numpy as np

from jobsift.llm.suffix_array import common_prefixes, sort_suffixes


def test_matches_plain_sorting():
    rng = random.Random(7)
    for _ in range(300):
        n, letters = rng.randrange(1, 120), rng.choice([1, 2, 3, 20])
        text = [rng.randrange(1, letters + 1) for _ in range(n)]
        if rng.random() < 0.5:
            text = (text[: rng.randrange(1, 9)] * 200)[: n * 9]
        text.append(0)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        got = sort_suffixes(np.array(text))
        assert got.tolist() == want
        above, length = common_prefixes(np.array(text), got)
        for a, b in zip(want, want[1:], strict=False):
            assert above[b] == a and length[b] == len(os.path.commonprefix([text[a:], text[b:]]))
