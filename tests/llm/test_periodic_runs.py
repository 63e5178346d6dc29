"""Periodic runs against a direct search, on made-up word sequences."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from promptframe.llm import periodic_runs


def _direct(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves at every lag, shortest first."""
    runs: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n and period % q == 0 for s, n, q in runs)
            if length >= max(least, times * period) and not inside:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _sequences(n: int) -> list[list[str]]:
    rng, texts = random.Random(9), [[], ["a"], ["a"] * 23, ["a"] * 24, ["é", "b"] * 12, list("aab") * 50]
    while len(texts) < n:
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            unit = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40]))]
            words += unit * rng.choice([1, 2, 3, 4, 9]) + unit[: rng.randint(0, len(unit))]
            words += [rng.choice("abcdefghijklmnop") for _ in range(rng.choice([0, 1, 5, 60]))]
        texts.append(words)
    return texts


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    return _sequences(400)


def test_runs_of_texts_laid_end_to_end(texts):
    ids = np.array([ord(w) for words in texts for w in words])
    runs, text = periodic_runs.periodic_runs(ids, np.array([len(w) for w in texts]))
    got: list[list] = [[] for _ in texts]
    for run, at in zip(runs.tolist(), text):
        got[at].append(tuple(run))
    want = [_direct(words) for words in texts]
    assert got == want
    assert sum(map(len, want)) > 300


def test_splitting_leaves_only_repeating_segments():
    # Made up so that each round makes another word rare: c, then b, and a stays.
    ids = np.array([0] * 30 + [1, 2, 1, 2, 1] + [3] * 3)
    at, segment = periodic_runs.surviving_segments(ids, np.zeros(len(ids), np.int64))
    assert at.tolist() == list(range(30)) and len(set(segment)) == 1


def test_collapsed_texts(spark, texts):
    rows = [(i, " \n".join(words), "x") for i, words in enumerate(texts)] + [(7, None, "x"), (None, "\t ", "x"), (7, "b " * 100_000, None)]
    docs = spark.createDataFrame(rows, "number long, text string, runs string").repartition(5)
    got = sorted((r.doc_id is None, r.doc_id, r.text, [tuple(run) for run in r.runs], r.strongest and tuple(r.strongest)) for r in periodic_runs.collapse_runs(docs, "number").collect())
    want = []
    for number, text, _ in rows:
        words = (text or "").split()
        runs = _direct(words) if len(words) < 10_000 else [(0, 100_000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        want.append((number is None, number, " ".join(w for i, w in enumerate(words) if i not in gone), runs, best))
    assert got == sorted(want)
    assert periodic_runs.collapse_runs(docs.limit(0), "number").count() == 0
