"""Pieces whose starts repeat the text before them, against trying every length."""

from __future__ import annotations

import random

import pandas as pd

from promptframe.operators.content import join_overlapping, repeated_length


def test_longest_repeated_start():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("ab") for _ in range(rng.randint(0, n)))
    for _ in range(3000):
        before, piece = word(9), word(9)
        assert repeated_length(before, piece) == max(n for n in range(len(piece) + 1) if before.endswith(piece[:n])), (before, piece)


def test_long_periodic_text_is_joined_in_linear_time():
    pieces = ["ab" * 100_000, "b" + "ab" * 100_000 + "c", "", "bc" + "d" * 100_000]
    assert join_overlapping.func(pd.Series([pieces]))[0] == "ab" * 100_001 + "c" + "d" * 100_000
