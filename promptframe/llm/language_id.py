"""Language of a text by a bidirectional gated recurrent network that reads its bytes.

The network is small and trained here, in numpy, by backpropagation through time.  It
labels every byte from what it has read on both sides.  A text is read in segments of
fixed length, all of them, so that a long one is as many independent rows; a
document's probabilities are the means over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 96
HIDDEN = 8
STEPS = 200
BATCH = 256
#: Bounds of the labelled sample: texts of each language, and characters taken from each.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 400
UNDETERMINED = "und"
#: Segments read side by side.
ROWS = 2048
LETTER = regex.compile(r"\p{L}")


@dataclass
class Direction:
    """One reading direction: input weights of every byte value and recurrent weights."""

    inputs: np.ndarray  # 3 * hidden x 256: reset, update and candidate
    recurrent: np.ndarray  # 3 * hidden x hidden
    output: np.ndarray  # languages x hidden

    def read(self, text: np.ndarray, logits: np.ndarray, order: range) -> None:
        """Add what this direction says about every byte to ``logits`` (place, language, row)."""
        n = self.recurrent.shape[1]
        half = np.repeat(np.float32([0.5, 0.5, 1]), n)[:, None]  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        inputs, recurrent = (self.inputs * half).astype(np.float32), (self.recurrent * half).astype(np.float32)
        output, state = self.output.astype(np.float32), np.zeros((n, text.shape[1]), np.float32)
        for t in order:
            given, kept = np.take(inputs, text[t], axis=1), recurrent @ state
            gates = np.tanh(given[: 2 * n] + kept[: 2 * n])
            gates += 1
            gates *= 0.5
            fresh = np.tanh(given[2 * n :] + gates[:n] * kept[2 * n :])
            state = fresh + gates[n:] * (state - fresh)
            logits[t] += output @ state

    def learn(self, text: np.ndarray, order: range) -> tuple[np.ndarray, list]:
        """Hidden states by place, and what backpropagation needs."""
        n = self.recurrent.shape[1]
        state, states, tape = np.zeros((n, text.shape[1])), np.zeros((len(text), n, text.shape[1])), []
        for t in order:
            given, kept = self.inputs[:, text[t]], self.recurrent @ state
            gates = 1 / (1 + np.exp(-(given[: 2 * n] + kept[: 2 * n])))
            fresh = np.tanh(given[2 * n :] + gates[:n] * kept[2 * n :])
            tape.append((t, state, gates, kept[2 * n :], fresh))
            state = fresh + gates[n:] * (state - fresh)
            states[t] = state
        return states, tape

    def gradients(self, text: np.ndarray, tape: list, blame: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the input and recurrent weights, given those of the hidden states."""
        n = self.recurrent.shape[1]
        recurrent, given = np.zeros_like(self.recurrent), np.zeros((len(text), 3 * n, text.shape[1]))
        carried = np.zeros_like(blame[0])
        for t, state, gates, kept, fresh in reversed(tape):
            reset, update = gates[:n], gates[n:]
            own = blame[t] + carried
            candidate = own * (1 - update) * (1 - fresh**2)
            given[t] = np.concatenate([candidate * kept * reset * (1 - reset), own * (state - fresh) * update * (1 - update), candidate])
            back = np.concatenate([given[t][: 2 * n], candidate * reset])
            recurrent += back @ state.T
            carried = own * update + self.recurrent.T @ back
        flat = text.ravel()
        return np.stack([np.bincount(flat, given[:, k].ravel(), 256) for k in range(3 * n)]), recurrent


@dataclass
class Reader:
    """A trained network; ``probabilities`` applies it to whole texts."""

    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the bytes of every text; zeros for an empty one."""
        sizes = np.array([len(t) for t in texts], np.int64)
        counts = -(-sizes // SEGMENT)
        rows = np.frombuffer(b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8).reshape(-1, SEGMENT)
        owner = np.repeat(np.arange(len(texts)), counts)
        left = np.minimum(SEGMENT, np.repeat(sizes, counts) - SEGMENT * (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)))
        found = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(rows), ROWS):
            own, length = np.ascontiguousarray(rows[first : first + ROWS].T), left[first : first + ROWS]
            logits = np.repeat(self.bias.astype(np.float32)[None, :, None], SEGMENT, 0) + np.zeros((1, 1, own.shape[1]), np.float32)
            self.forward.read(own, logits, range(SEGMENT))
            self.backward.read(own, logits, range(SEGMENT - 1, -1, -1))
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance *= (np.arange(SEGMENT)[:, None] < length)[:, None, :]
            np.add.at(found, owner[first : first + ROWS], chance.sum(0).T)
        return found / np.maximum(sizes, 1)[:, None]


def train_reader(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 5) -> Reader:
    """Train on labelled texts, each language as often as the others (Adam, cross-entropy at every byte).

    Without texts the reader knows no language.
    """
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    by_language = [[t for t, own in zip(texts, labels) if own == name and t] for name in languages]
    n, scale = HIDDEN, 0.3
    new = lambda: [rng.normal(0, scale, (3 * n, 256)), rng.normal(0, scale, (3 * n, n)), rng.normal(0, scale, (len(languages), n))]
    weights = [*new(), *new(), np.zeros(len(languages))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    ways = (range(SEGMENT), range(SEGMENT - 1, -1, -1))
    for step in range(1, steps + 1 if languages else 1):
        wanted = rng.integers(0, len(languages), BATCH)
        rows = []
        for k in wanted:
            text = by_language[k][rng.integers(len(by_language[k]))]
            start = rng.integers(0, max(1, len(text) - SEGMENT + 1))
            rows.append(text[start : start + (SEGMENT if rng.random() < 0.8 else int(rng.integers(1, SEGMENT)))])
        text = np.frombuffer(b"".join(r.ljust(SEGMENT, b"\0") for r in rows), np.uint8).reshape(BATCH, SEGMENT).T
        real = np.arange(SEGMENT)[:, None] < np.array([len(r) for r in rows])
        readers = [Direction(*weights[:3]), Direction(*weights[3:6])]
        passes = [reader.learn(text, way) for reader, way in zip(readers, ways)]
        logits = sum(np.einsum("lh,thb->tlb", reader.output, states) for reader, (states, _) in zip(readers, passes)) + weights[6][:, None]
        miss = np.exp(logits - logits.max(1, keepdims=True))
        miss /= miss.sum(1, keepdims=True)
        miss[:, wanted, np.arange(BATCH)] -= 1
        miss *= real[:, None, :] / real.sum()
        gradients = []
        for reader, (states, tape) in zip(readers, passes):
            gradients += [*reader.gradients(text, tape, np.einsum("lh,tlb->thb", reader.output, miss)), np.einsum("tlb,thb->lh", miss, states)]
        gradients.append(miss.sum((0, 2)))
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Reader(languages, Direction(*weights[:3]), Direction(*weights[3:6]), weights[6])


def learn_reader(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> Reader:
    """Train on a repeatable sample: about ``sample_texts`` different texts of each language, or all it has.

    Copies of a text count once.  Of each text a passage of up to ``SAMPLE_CHARS``
    characters is taken from anywhere in it.  Rows with a null or empty text or a null
    language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text <> '' and lang is not null")
    different = rows.select("lang", F.xxhash64("text").alias("draw")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}  # one row a language
    draw, share = F.xxhash64("text"), F.lit(0)
    for lang, n in sorted(counts.items()):
        share = F.when(F.col("lang") == lang, min(1 << 20, (sample_texts << 20) // n + 1)).otherwise(share)
    start = F.pmod(F.shiftright(draw, 20), F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    passage = F.substring(F.col("text"), start.cast("int"), F.lit(SAMPLE_CHARS))
    sample = rows.where(F.pmod(draw, F.lit(1 << 20)) < share).select("lang", passage.alias("text")).distinct()
    sample = sample.orderBy("lang", "text").toPandas()
    return train_reader([t.encode("utf-8", "surrogatepass") for t in sample["text"]], list(sample["lang"]))


def identify_language(docs: DataFrame, reader: Reader, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document, from its whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, its mean probability over the text's
    bytes.  A null text, or one without a letter, is ``und`` with score 0, and so is every
    text for a reader that knows no language.  Other columns are not carried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t and reader.languages and LETTER.search(t) else "" for t in batch["text"].to_pylist()]
            found = reader.probabilities([t.encode("utf-8", "surrogatepass") for t in texts]) if reader.languages else np.zeros((len(texts), 1))
            best = found.argmax(1)
            names = [reader.languages[k] if t else UNDETERMINED for t, k in zip(texts, best)]
            score = np.clip(found[np.arange(len(texts)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
