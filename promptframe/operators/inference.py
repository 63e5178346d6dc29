"""Batch inference through a user-supplied model backend, called on executors.

Spark owns fan-out, batching, joins, ranking and recovery; only the model call
belongs to the backend.  A backend is a picklable object with batch methods:

* ``generate(prompts, params) -> list[dict]`` with keys ``text``,
  ``finish_reason``, ``prompt_tokens``, ``completion_tokens``, ``cached_tokens``;
* ``logprobs(texts, top) -> list[list[(token, logprob, alternatives)]]`` (per-position
  scores, with the ``top`` likeliest (token, logprob) pairs of the position);
* ``embed(texts) -> list[list[float]]``;
* ``score(pairs) -> list[float]`` for (query, document) pairs.

Calls run inside ``mapInArrow`` over Arrow batches of a bounded size.  A failing
batch is retried row by row, and a failing row carries its error instead of
failing the task.  Results are keyed by (rid, sample_idx) so that stored rows are
never computed twice (see ``pending_requests``).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from promptframe.functions.batches import slices
from promptframe.functions.text import whitespace_tokens

#: Text whose positions are scored at once: each position becomes many times larger than its token.
SCORED_BYTES = 250_000

GENERATION_FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
    T.StructField("cached_tokens", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def _output_schema(df: DataFrame, keep: Sequence[str], extra: Sequence[T.StructField]) -> T.StructType:
    """The kept input columns followed by the result fields."""
    return T.StructType([df.schema[c] for c in keep] + list(extra))


# Words the test backend builds replies from.
_WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta", "lambda", "zeta", "eta", "iota"]


class HashBackend:
    """A deterministic test backend: every answer is a pure function of its input.

    Replies are words picked by MD5 of (seed, prompt, sample index), so the same
    request always gets the same reply and SQL can state it.  ``fail_prefix`` makes
    rows whose digest starts with it fail, to exercise error handling.  It says
    nothing about model quality or speed.
    """

    def __init__(self, seed: int = 0, words: int = 8, fail_prefix: str | None = None):
        self.seed = seed
        self.words = words
        self.fail_prefix = fail_prefix

    def _digest(self, *parts) -> str:
        return hashlib.md5("|".join(str(p) for p in (self.seed, *parts)).encode("utf-8")).hexdigest()

    def generate(self, prompts: Sequence[str], params: Sequence[dict]) -> list[dict]:
        out = []
        for prompt, p in zip(prompts, params):
            digest = self._digest(prompt, p.get("sample_idx", 0))
            if self.fail_prefix and digest.startswith(self.fail_prefix):
                raise RuntimeError(f"backend refused request {digest[:8]}")
            n = min(self.words, max(0, int(p.get("max_new_tokens") or self.words)))
            words = [_WORDS[int(digest[i * 2: i * 2 + 2], 16) % len(_WORDS)] for i in range(n)]
            reply = " ".join(words)
            if p.get("json_schema"):
                reply = json.dumps({"answer": words[0] if words else ""})
            elif p.get("regex") == "(yes|no)":
                reply = "yes" if int(digest[0], 16) % 2 else "no"
            elif p.get("regex") == "10|[1-9]":
                reply = str(int(digest[:8], 16) % 10 + 1)
            out.append({
                "text": reply,
                "finish_reason": "length" if n < self.words else "stop",
                "prompt_tokens": len((prompt or "").split()),
                "completion_tokens": n,
                "cached_tokens": 0,
            })
        return out

    def logprobs(self, texts: Sequence[str], top: int = 0) -> list[list[tuple[str, float, list[tuple[str, float]]]]]:
        out = []
        for text in texts:
            # Every score is a digest of the text, a position and a token; the text is read once for all of them.
            read = hashlib.md5(f"{self.seed}|{text}|".encode("utf-8"))
            positions = []
            for i, token in enumerate((text or "").split()):
                at = read.copy()
                at.update(b"%d|" % i)

                def score(word: str) -> float:
                    digest = at.copy()
                    digest.update(word.encode("utf-8"))
                    return -int.from_bytes(digest.digest()[:2]) / 65536.0

                others = sorted((-score(w), w) for w in {token, *_WORDS}) if top else []
                positions.append((token, score(token), [(w, -x) for x, w in others[:top]]))
            out.append(positions)
        return out

    def embed(self, texts: Sequence[str], dim: int = 8) -> list[list[float]]:
        out = []
        for text in texts:
            d = self._digest(text)
            out.append([int(d[i * 4: i * 4 + 4], 16) / 65535.0 - 0.5 for i in range(dim)])
        return out

    def score(self, pairs: Sequence[tuple[str, str]]) -> list[float]:
        return [int(self._digest(q, d)[:6], 16) / float(1 << 24) for q, d in pairs]


def _generate_batches(backend, prompt_col: str, param_cols: Sequence[str], keep: Sequence[str], schema: pa.Schema, batch_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, batch_rows) for whole in batches for at in range(0, whole.num_rows, batch_rows)):
            rows = batch.to_pylist()
            prompts = [r[prompt_col] for r in rows]
            params = [{c: r.get(c) for c in param_cols} for r in rows]
            try:
                results = backend.generate(prompts, params)
            except Exception:
                results = []
                for prompt, p in zip(prompts, params):
                    try:
                        results.extend(backend.generate([prompt], [p]))
                    except Exception as exc:
                        results.append({"error": f"{type(exc).__name__}: {exc}"})
            out = {c: [r[c] for r in rows] for c in keep}
            for field in ("text", "finish_reason", "prompt_tokens", "completion_tokens", "cached_tokens", "error"):
                out[field] = [res.get(field) for res in results]
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def generate(
    df: DataFrame,
    backend,
    prompt: str = "prompt",
    params: Sequence[str] = ("sample_idx", "max_new_tokens", "temperature", "top_p", "top_k", "regex", "json_schema"),
    keep: Sequence[str] = ("rid", "sample_idx"),
    batch_rows: int = 256,
) -> DataFrame:
    """One completion per row; failed rows carry ``error`` and do not fail the batch.

    At most ``batch_rows`` rows are sent to the backend at once.
    """
    param_cols = [c for c in params if c in df.columns]
    keep = [c for c in keep if c in df.columns]
    cols = list(dict.fromkeys([*keep, prompt, *param_cols]))
    schema = _output_schema(df, keep, GENERATION_FIELDS)
    run = _generate_batches(backend, prompt, param_cols, keep, to_arrow_schema(schema), batch_rows)
    return df.select(*cols).mapInArrow(run, schema)


def typed_result(results: DataFrame, kind: str = "kind") -> DataFrame:
    """Type constrained outputs and reject misses.

    ``kind`` names the target per row: ``int``, ``float``, ``bool``, ``json``,
    ``regex`` (with the pattern in ``regex``) or ``string``.  ``value`` holds the
    typed value as text (JSON re-serialised compactly), ``accepted`` whether the
    output meets its constraint.
    """
    text = F.col("text")
    k = F.col(kind)
    parsed_json = F.try_parse_json(text)
    value = (
        F.when(k == "int", text.try_cast("bigint").cast("string"))
        .when(k == "float", text.try_cast("double").cast("string"))
        .when(k == "bool", F.lower(text).try_cast("boolean").cast("string"))
        .when(k == "json", F.when(parsed_json.isNotNull(), F.to_json(parsed_json)))
        .when(k == "regex", F.when(F.regexp_like(text, F.concat(F.lit("^(?:"), F.col("regex"), F.lit(")$"))), text))
        .otherwise(text)
    )
    return results.withColumn("value", value).withColumn("accepted", value.isNotNull() & F.col("error").isNull())


def _logprob_batches(backend, text_col: str, keep: Sequence[str], top: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in slices(batch, text_col, SCORED_BYTES)):
            scores = backend.logprobs(some[text_col].to_pylist(), top)
            text = np.repeat(np.arange(len(scores)), [len(s) for s in scores])
            out = {c: some[c].take(pa.array(text)) for c in keep}
            out["pos"] = [i for s in scores for i in range(len(s))]
            for place, field in enumerate(("token", "logprob", "top")):
                out[field] = [position[place] for s in scores for position in s]
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def token_logprobs(df: DataFrame, backend, text: str = "text", keep: Sequence[str] = ("rid",), top: int = 0) -> DataFrame:
    """Per-position log-probabilities of each text, one row per position.

    ``top`` likeliest alternatives of each position are in the column of that name.
    """
    alternative = T.StructType([T.StructField("token", T.StringType()), T.StructField("logprob", T.DoubleType())])
    schema = _output_schema(df, keep, [
        T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType()), T.StructField("logprob", T.DoubleType()),
        T.StructField("top", T.ArrayType(alternative)),
    ])
    return df.select(*keep, text).mapInArrow(_logprob_batches(backend, text, keep, top, to_arrow_schema(schema)), schema)


def continuation_logprobs(df: DataFrame, backend, prompt: str, continuation: str, keep: Sequence[str], top: int = 0) -> DataFrame:
    """Log-probabilities of a continuation's tokens alone, scored after its prompt.

    Where the continuation begins is the number of white-space separated tokens of the
    prompt; a backend with another tokenizer gets its own count in ``n_prompt``.
    """
    if "n_prompt" not in df.columns:
        df = df.withColumn("n_prompt", whitespace_tokens(prompt))
    texts = df.withColumn("_text", F.concat_ws(" ", prompt, continuation))
    scored = token_logprobs(texts, backend, "_text", keep=(*keep, "n_prompt"), top=top)
    return scored.where(F.col("pos") >= F.col("n_prompt")).withColumn("pos", F.col("pos") - F.col("n_prompt")).drop("n_prompt")


def _embed_batches(backend, text_col: str, keep: Sequence[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            vecs = backend.embed([r[text_col] for r in rows])
            out = {c: [r[c] for r in rows] for c in keep}
            out["embedding"] = vecs
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def embed(df: DataFrame, backend, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One vector per text."""
    schema = _output_schema(df, keep, [T.StructField("embedding", T.ArrayType(T.DoubleType()))])
    return df.select(*keep, text).mapInArrow(_embed_batches(backend, text, keep, to_arrow_schema(schema)), schema)


def _score_batches(backend, q: str, d: str, keep: Sequence[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            scores = backend.score([(r[q], r[d]) for r in rows])
            out = {c: [r[c] for r in rows] for c in keep}
            out["score"] = scores
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def score_pairs(pairs: DataFrame, backend, query: str, document: str, keep: Sequence[str]) -> DataFrame:
    """A backend relevance score per (query, document) row."""
    schema = _output_schema(pairs, keep, [T.StructField("score", T.DoubleType())])
    cols = list(dict.fromkeys([*keep, query, document]))
    run = _score_batches(backend, query, document, keep, to_arrow_schema(schema))
    return pairs.select(*cols).mapInArrow(run, schema)
