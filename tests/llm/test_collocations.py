"""Mined phrases against direct counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from promptframe.llm import collocations


def _direct(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inner = {(p[0], *p[i:j]) for p, n in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] == n}
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inner:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, (l, r) = min(((1000 * a * totals[lang] // (l * r), (l, r)) for l, r in cuts), key=lambda c: c[0])
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    found.sort()
    ranks = Counter()
    out = []
    for lang, score, a, phrase, l, r in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def _texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["New", "york", "É", "é", "of", "the", "a", "\x1c", "ß"]
    rows = [(None, None), ("en", ""), ("en", " ,\n.\t"), (None, "the the the the the the"), ("und", "the\x0bthe the"), ("fr", "x" * 9000)]
    for _ in range(400):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", "\t", "\n", "?!"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "fr", None]), text + " new york of the a" * rng.randint(0, 1)))
    return rows


def test_phrases_equal_direct_counts(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    for size in (collocations.INDEX_WORDS, 500):
        monkeypatch.setattr(collocations, "INDEX_WORDS", size)
        got = collocations.mine_collocations(docs, least_count=20, top=150)
        assert sorted(map(tuple, got.collect())) == _direct(rows, 20, 5, 150)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    # Made-up counts: 1000 * a * n passes 2 ** 63.
    a, n, l, r = 987_654_321_987, 9_876_543_210_123, 987_654_321_988, 987_654_321_989
    rows = [("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", n)], "lang string, total long")
    assert collocations.rank_phrases(phrases, totals).collect()[0]["score"] == 1000 * a * n // (l * r)


def test_places_are_sent_once_however_many_phrases_are_frequent():
    # Made-up text: words 1 to 3 in turn, a border, and word 4, which is rare.
    ids = np.array([1, 2, 3] * 50 + [4, 1, 2, 0])
    places = collocations.places_with_words(collocations.previous_words(ids), np.array([0, 7, 8, 9, 0]))
    words = np.stack([places >> 32, places & 0xFFFFFFFF], 1).reshape(6, -1)
    found = {tuple(int(w) for w in own if w): int(n) for *own, n in words.T}
    assert found == {(7, 8, 9, 7, 8): 49, (8, 9, 7, 8, 9): 49, (9, 7, 8, 9, 7): 48, (7, 8, 9): 1, (9, 7, 8, 9): 1, (8, 9): 1, (7, 8): 1}
    assert (collocations.unpack(collocations.pack(places), places.shape[1]) == places).all()
    halves = [places[:, np.lexsort(places[::-1])][:, a:b] for a, b in ((0, 2), (2, None))]
    counts = {tuple(own.tolist()): int(n) for words, n in collocations.count_sorted(halves, 49) for own, n in zip(words.T, n)}
    pairs, longer = {(7, 8): 51, (8, 9): 50, (9, 7): 49}, {(7, 8, 9): 50, (8, 9, 7): 49, (9, 7, 8): 49}
    assert counts == pairs | longer | dict.fromkeys([(7, 8, 9, 7), (8, 9, 7, 8), (9, 7, 8, 9), (7, 8, 9, 7, 8), (8, 9, 7, 8, 9)], 49)
