"""Long texts go to tokenizers and models in parts, and each is read once."""

from __future__ import annotations

import hashlib
from types import SimpleNamespace

from pyspark.sql import functions as F

from promptframe.operators import inference, tokenize


def _texts(spark):
    """40 texts of 100,000 characters in one partition; one is null."""
    return spark.range(0, 40, 1, 1).select("id", F.when(F.col("id") != 7, F.repeat(F.lit("word "), 20_000)).alias("text"))


def _counting():
    # Defined in here, so that Spark sends the class itself to its workers.
    class Counting:
        """Says for each text how many characters came with it."""

        def encode_batch(self, texts, add_special_tokens=True):
            return [SimpleNamespace(ids=[sum(map(len, texts))]) for _ in texts]

        encode_batch_fast = encode_batch

        def logprobs(self, texts, top=0):
            return [[("all", float(sum(len(t or "") for t in texts)), [])] for _ in texts]

    return Counting()


def test_texts_are_encoded_in_parts(spark, monkeypatch):
    counting = _counting()
    monkeypatch.setattr(tokenize, "_load", lambda path: counting)
    got = {r.id: r.token_ids for r in tokenize.tokenize(_texts(spark)).select("id", "token_ids").collect()}
    assert len(got) == 40 and got.pop(7) is None
    assert all(100_000 <= seen <= 1_000_000 for (seen,) in got.values())


def test_texts_are_scored_in_parts(spark):
    got = {r.id: r.logprob for r in inference.token_logprobs(_texts(spark), _counting(), keep=("id",)).collect()}
    assert len(got) == 40 and max(got.values()) <= 1_000_000


def test_a_text_is_hashed_once_for_all_its_positions(monkeypatch):
    hashed = []
    monkeypatch.setattr(inference, "hashlib", SimpleNamespace(md5=lambda data: hashed.append(len(data)) or hashlib.md5(data)))
    text = "one two " * 500
    (positions,) = inference.HashBackend(seed=3).logprobs([text], top=2)
    assert len(positions) == 1000 and sum(hashed) < 2 * len(text)
    token, logprob, best = positions[9]
    assert (token, logprob) == ("two", -int(hashlib.md5(f"3|{text}|9|two".encode()).hexdigest()[:4], 16) / 65536)
    assert len(best) == 2 and best[0][1] >= best[1][1]
