"""The stages of the corpus pipeline on repeated rows, shared ids and null ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from promptframe.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 60) -> str:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("ka lo mi na ru te so ben dor fin gul".split()) for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def frame(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], SCHEMA).repartition(3)


def _kept(docs) -> Counter:
    return Counter((r.doc_id, r.text) for r in docs.collect())


#: A repeated row; one id on two texts, one of them a copy; copies with and without an id; rows without ids.
ROWS = [
    (1, _text(1), "a"), (1, _text(1), "a"),
    (2, _text(2), "a"), (2, _text(3), "a"), (5, _text(3), "a"), (0, _text(3), "a"),
    (None, _text(4), "b"), (7, _text(4), "b"),
    (None, _text(5), "b"), (None, _text(5), "b"), (None, _text(6), "b"),
]


def test_one_of_equal_texts_stays(spark, frame):
    want = {(1, _text(1)), (2, _text(2)), (5, _text(3)), (7, _text(4)), (None, _text(5)), (None, _text(6))}
    assert _kept(corpus_pipeline.drop_copies(spark, frame(ROWS), "")) == Counter(want)


def test_one_of_near_copies_stays(spark, frame):
    want = {(1, _text(1)), (2, _text(2)), (0, _text(3)), (7, _text(4)), (None, _text(5)), (None, _text(6))}
    assert _kept(corpus_pipeline.drop_near_copies(spark, frame(ROWS), "")) == Counter(want)


def test_mix_takes_every_row_on_its_own(spark, frame):
    # One source, so the mix takes each of its words once.
    rows = [(i, t, "a") for i, t, _ in ROWS]
    taken = corpus_pipeline.mix(spark, frame(rows), "").collect()
    words = lambda pairs: Counter((i, w) for i, t in pairs for w in t.split())
    assert words((r.doc_id, r.text) for r in taken) == words((i, t) for i, t, _ in rows)


def test_harmless_rows_and_pieces_keep_repeats(spark, frame, monkeypatch):
    calm = toxicity.fit_tagger([_text(8), _text(9)], [0, 0])
    monkeypatch.setattr(corpus_pipeline.queries, "learn_toxicity", lambda spark, data_dir: calm)
    docs = frame(ROWS)
    assert _kept(corpus_pipeline.drop_toxic(spark, docs, "")) == Counter((i, t) for i, t, _ in ROWS)
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert Counter(p.doc_id for p in pieces) == Counter(i for i, _, _ in ROWS)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(ROWS)
