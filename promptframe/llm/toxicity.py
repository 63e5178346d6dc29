"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels exist for documents only, so words are labelled first: a word of a toxic
document is toxic when its spelling hardly ever occurs in clean documents.  The field
learns from those labelled words which spellings and which neighbours mark toxic
text.  Forward-backward marginals of every word then give the offending spans, and
their expected number gives the document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.batches import slices

#: Bounds of the labelled sample: documents of each label, and their longest text.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 20_000
#: Log odds of a text in which nothing is known to be toxic; they never reach a score of 0.5.
NO_EVIDENCE = -1.0
#: Toxic documents that must share a spelling before it counts as toxic; copies of one text share many.
MARKED_DOCUMENTS = 4
MARKED_SHARE = 0.02
WINDOW = 12
EPOCHS = 80
#: Words kept in a worker's table of scores before it starts anew.
TABLE_WORDS = 400_000
STRIP = ".,;:!?\"'()[]{}*#$%&|<>-"


def spelling(word: str) -> list[str]:
    """Features of a word: itself and its first 3, 4 and 5 letters."""
    word = word.strip(STRIP).lower()
    return ["=" + word, *(word[:n] for n in (3, 4, 5) if len(word) > n)] if word else []


@dataclass
class Tagger:
    """Weights of a fitted field; ``spans`` and ``score`` apply it."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray  # log potentials from a word's label to the next one's
    slope: float = 1.0
    offset: float = 0.0
    table: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": {}}

    def emissions(self, words: list[str]) -> np.ndarray:
        """How much each word's spelling speaks for the toxic label."""
        table = self.table
        if len(table) > TABLE_WORDS:
            table.clear()
        for word in set(words).difference(table):
            table[word] = self.bias + sum(self.weights.get(f, 0.0) for f in spelling(word))
        return np.fromiter(map(table.__getitem__, words), np.float64, len(words))

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(expected) + self.offset, -30, 30)))


def _message(odds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log odds that reach the next word when this one has the given log odds."""
    return np.logaddexp(odds + steps[1, 1], steps[0, 1]) - np.logaddexp(odds + steps[1, 0], steps[0, 0])


def marginals(emissions: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Chance of the toxic label for every word of several texts laid end to end.

    Two labels need one number a word, the log odds.  Texts advance together, one word
    at a time, from both ends.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    before, after = np.zeros(len(emissions)), np.zeros(len(emissions))
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] if len(sizes) else 0), "left") if len(sizes) else []
    for t, n in enumerate(alive, 1):
        at = starts[:n] + t
        before[at] = _message(before[at - 1] + emissions[at - 1], steps)
        at = starts[:n] + sizes[:n] - 1 - t
        after[at] = _message(after[at + 1] + emissions[at + 1], steps.T)
    return 1 / (1 + np.exp(-np.clip(before + emissions + after, -30, 30)))


def _labelled_words(texts: list[list[str]], toxic: np.ndarray) -> list[np.ndarray]:
    """A label for every word: 1 where a toxic document has a spelling that stands out in such documents."""
    seen = {True: Counter(), False: Counter()}
    for words, label in zip(texts, toxic):
        seen[bool(label)].update({f for w in set(words) for f in spelling(w)})
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    marked = {
        f for f, n in seen[True].items()
        if n >= max(MARKED_DOCUMENTS, MARKED_SHARE * n_toxic) and n / n_toxic > 20 * (seen[False][f] + 0.5) / n_clean
    }
    return [np.array([bool(label) and any(f in marked for f in spelling(w)) for w in words], float) for words, label in zip(texts, toxic)]


def _windows(texts: list[list[str]], labels: list[np.ndarray]) -> tuple[list[list[str]], np.ndarray]:
    """Short runs of words around toxic ones, and as many others; shorter texts end with empty words."""
    rng, runs, tags = np.random.default_rng(3), [], []
    for words, own in zip(texts, labels):
        if not words:
            continue
        missing = max(0, WINDOW - len(words))
        words, own = words + [""] * missing, np.pad(own, (0, missing))
        for at in (*np.flatnonzero(own)[:4], *rng.integers(0, len(words), 2)):
            first = int(np.clip(at - rng.integers(0, WINDOW), 0, len(words) - WINDOW))
            runs.append(words[first : first + WINDOW])
            tags.append(own[first : first + WINDOW])
    return runs, np.array(tags).reshape(-1, WINDOW)


def fit_tagger(texts: list[str], toxic: list[int]) -> Tagger:
    """Fit the field and the document score on labelled texts by gradient ascent."""
    split, toxic_ = [t.split() for t in texts], np.array(toxic, int)
    labels = _labelled_words(split, toxic_)
    runs, tags = _windows(split, labels)
    counts = Counter(f for run in runs for w in run for f in spelling(w))
    names = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3))}
    if not len(runs) or not tags.any():
        return Tagger({}, -8.0, np.zeros((2, 2)), 1.0, NO_EVIDENCE)
    pairs = [(i, names[f]) for i, w in enumerate(w for run in runs for w in run) for f in spelling(w) if f in names]
    word_at, name_at = np.array(pairs).T
    # As penalties shrink them, weights of spellings that say nothing stay near zero.
    theta, steps, bias = np.zeros(len(names)), np.zeros((2, 2)), -2.0
    squares, step_squares, bias_square = np.full(len(names), 1e-6), np.full((2, 2), 1e-6), 1e-6
    lengths = np.full(len(runs), WINDOW)
    both = np.stack([1 - tags, tags], -1)
    wanted = np.einsum("bti,btj->ij", both[:, :-1], both[:, 1:])
    for _ in range(EPOCHS):
        emission = np.bincount(word_at, theta[name_at], tags.size) + bias
        chance = marginals(emission, lengths, steps).reshape(tags.shape)
        miss = (tags - chance).ravel()
        gradient = np.bincount(name_at, miss[word_at], len(names)) - 0.05 * theta
        squares += gradient**2
        theta += 0.5 * gradient / np.sqrt(squares)
        bias_square += miss.sum() ** 2
        bias += 0.5 * miss.sum() / np.sqrt(bias_square)
        step_gradient = wanted - _expected_steps(emission.reshape(tags.shape), steps) - 0.05 * steps
        step_squares += step_gradient**2
        steps += 0.2 * step_gradient / np.sqrt(step_squares)
    tagger = Tagger({f: float(theta[i]) for f, i in names.items() if abs(theta[i]) > 1e-3}, float(bias), steps)
    sizes = np.array([len(w) for w in split])
    emission = tagger.emissions([w for words in split for w in words])
    expected = np.log1p(offending(marginals(emission, sizes, steps), sizes))
    slope, offset = 1.0, 0.0
    for _ in range(500):
        miss = toxic_ - 1 / (1 + np.exp(-np.clip(slope * expected + offset, -30, 30)))
        slope += 4 * ((miss * expected).mean() - 1e-3 * slope)
        offset += 4 * (miss.mean() - 1e-3 * offset)
    tagger.slope, tagger.offset = float(slope), min(float(offset), NO_EVIDENCE)
    return tagger


def _expected_steps(emission: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Expected number of each pair of neighbouring labels in windows of equal length."""
    n, width = emission.shape
    before, after = np.zeros((n, width)), np.zeros((n, width))
    for t in range(1, width):
        before[:, t] = _message(before[:, t - 1] + emission[:, t - 1], steps)
        after[:, -1 - t] = _message(after[:, -t] + emission[:, -t], steps.T)
    left, right = (before + emission)[:, :-1], (after + emission)[:, 1:]
    joint = np.stack([np.zeros_like(left) + steps[0, 0], right + steps[0, 1], left + steps[1, 0], left + right + steps[1, 1]])
    joint = np.exp(joint - joint.max(0))
    return (joint / joint.sum(0)).sum((1, 2)).reshape(2, 2)


def offending(chance: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected number of toxic words of each text, over the words more likely toxic than not."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(owner, np.where(chance >= 0.5, chance, 0), len(lengths))


def learn_tagger(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS,
) -> Tagger:
    """Fit on a repeatable sample of the documents that ``labels`` marks.

    At most ``sample_documents`` of each label are drawn, and texts of up to
    ``sample_chars`` characters are used; null texts and labels are left out.  Where no
    spelling stands out in toxic texts, as without any, nothing is called toxic.
    """
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(sample_documents) for label in (0, 1)]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where(F.char_length("text") <= sample_chars)
    # The sample's size is bounded, so it goes to the documents rather than they to it.
    sample = rows.join(F.broadcast(drawn[0].union(drawn[1])), "_id").select("text", "toxic").toPandas()
    sample = sample.drop_duplicates().sort_values(["text", "toxic"])
    return fit_tagger(list(sample["text"]), list(sample["toxic"]))


def _read(texts: list[str | None], tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words and score of each text, and the chance of every word."""
    split = [(t or "").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    emission = np.concatenate([tagger.emissions(words) for words in split] or [np.zeros(0)])
    chance = marginals(emission, sizes, tagger.steps)
    return sizes, tagger.score(offending(chance, sizes)), chance


def _spans(sizes: np.ndarray, chance: np.ndarray) -> list[list[dict[str, int]]]:
    """Runs of words that are more likely toxic than not, per text."""
    spans: list[list[dict[str, int]]] = [[] for _ in sizes]
    ends = np.cumsum(sizes)
    for at in np.flatnonzero(chance >= 0.5):
        doc = int(np.searchsorted(ends, at, "right"))
        word, own = int(at - ends[doc] + sizes[doc]), spans[doc]
        if own and own[-1]["end"] == word:
            own[-1]["end"] = word + 1
        else:
            own.append({"start": word, "end": word + 1})
    return spans


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every document, from its whole text.

    Returns ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from a score of 0.5) and
    ``spans``: start and end of every run of toxic words, counted in words.  A null or
    blank text has no toxic word and gets the score of none.  Other columns are not
    carried.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text")):
            sizes, score, chance = _read(batch["text"].to_pylist(), tagger)
            columns = [batch["doc_id"], pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32)), pa.array(_spans(sizes, chance), spans_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, spans array<struct<start:int,end:int>>")


def keep_harmless(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores below 0.5, with all their columns.

    The texts are scored where they lie, so nothing is shuffled or joined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, text_col)):
            yield batch.filter(pa.array(_read(batch[text_col].to_pylist(), tagger)[1] < 0.5))

    return docs.mapInArrow(run, docs.schema)
