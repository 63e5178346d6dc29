"""Stretches of text that repeat the same few words over and over, as stuck writers leave them.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q`` apart
are identical) that holds at least three periods and 24 words, and that no neighbouring
word extends.  Every word of a run therefore occurs in it three times or more.  That
splits a text quickly: a word that is rarer in its segment belongs to no run, so the
segment falls apart there, which makes other words rare in what is left, and so on until
nothing changes.  Hardly any ordinary prose survives.  Only the surviving segments are
scanned for lags at which they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.batches import slices
from promptframe.llm.common import Numbering

LEAST_WORDS = 24
LEAST_PERIODS = 3


def surviving_segments(ids: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """Words that may belong to a run, as positions and the number of each one's segment.

    ``owner`` tells the texts apart.  Segments that lose a word are counted again, all of
    them at once; the others are settled.
    """
    at, segment, settled = np.arange(len(ids)), owner, []
    while len(at):
        # A segment ends where a word is missing and where its text ends.
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        long = np.bincount(segment)[segment] >= least_words
        at, segment = at[long], segment[long]
        _, kind, count = np.unique(segment * (ids.max() + 1) + ids[at], return_inverse=True, return_counts=True)
        fits = count[kind] >= times
        changed = np.bincount(segment, ~fits)[segment] > 0
        settled.append(np.stack([at, segment * 0 + len(settled), segment])[:, ~changed])
        at, segment = at[fits & changed], segment[fits & changed]
    at, turn, segment = np.concatenate([*settled, np.zeros((3, 0), np.int64)], axis=1)
    order = np.argsort(at)
    return at[order], np.cumsum((np.diff(turn[order], prepend=-1) != 0) | (np.diff(segment[order], prepend=-1) != 0))


def lag_scan(ids: np.ndarray, segment: np.ndarray, least_words: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> np.ndarray:
    """Runs within segments: rows of start, length and smallest period, in order of start.

    For windows at least as long as the period, the distance to the next equal window is
    the smallest period wherever a run goes on.  So windows of 8, 16, 32, ... words are
    named by doubling, each scale finds the periods up to its width, and a stretch of
    windows with one distance is a run.
    """
    width, runs = 1, [np.zeros((0, 3), np.int64)]
    first_width = 1 << (least_words // times).bit_length() - 1
    key, places = segment * (ids.max(initial=0) + 1) + ids, np.arange(len(ids))
    name = np.full(len(ids), -1)
    while len(places):
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        again = np.zeros(len(order), bool)
        again[1:] |= same
        again[:-1] |= same
        name[:] = -1  # a window that occurs once can't be part of a repeated one
        name[places[order]] = np.where(again, np.cumsum(np.concatenate([[False], ~same])), -1)
        if width >= first_width:
            lag = np.zeros(len(ids) + 1, np.int64)
            lag[places[order[:-1][same]]] = np.diff(places[order])[same]
            lag[(lag > width) | (lag <= (width // 2 if width > first_width else 0))] = 0
            edges = np.flatnonzero(np.diff(lag, prepend=0))
            starts, ends = edges[:-1], edges[1:]
            period = lag[starts]
            length = ends - starts - 1 + width + period
            found = (period > 0) & (length >= np.maximum(least_words, times * period))
            runs.append(np.stack([starts, length, period], 1)[found])
        places = np.flatnonzero((name[:-width] >= 0) & (name[width:] >= 0) & (segment[:-width] == segment[width:]))
        key = name[places] * (len(ids) + 1) + name[places + width]
        width *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts laid end to end, and the number of each run's text."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at, segment = surviving_segments(ids, owner)
    runs = lag_scan(ids[at], segment)
    runs[:, 0] = at[runs[:, 0]]
    text = owner[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(sizes) - sizes)[text]
    return runs, text


def _strength(run: list[int]) -> tuple[int, int, int]:
    """Sorts runs by length over period; 64 binary places tell all such fractions apart."""
    start, length, period = run
    return -((length << 64) // period), start, period


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (structs of start, length and period, counted in words, by
    start and then period), ``strongest`` (the run with most periods; of equal ones the
    first, then the one with the shortest period; null without a run) and ``text`` (the
    words that stay, joined by single spaces).  A word stays unless some run holds it after
    that run's first period.  A null or blank text has no words and an empty result.  Rows
    that repeat an id are treated each on its own; other columns are not carried.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run_type)), ("strongest", run_type), ("text", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                numbers = Numbering()
                words = [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]
                sizes = np.array([len(own) for own in words], np.int64)
                ids = np.fromiter((numbers[word] for own in words for word in own), np.int64, sizes.sum())
                found: list[list[list[int]]] = [[] for _ in words]
                for run, text in zip(*(a.tolist() for a in periodic_runs(ids, sizes))):
                    found[text].append(run)
                for text, runs in enumerate(found):
                    if runs:
                        gone = np.zeros(sizes[text] + 1, np.int64)
                        for start, length, period in runs:
                            gone[start + period] += 1
                            gone[start + length] -= 1
                        words[text] = list(compress(words[text], np.cumsum(gone) == 0))
                named = lambda run: dict(zip(("start", "length", "period"), run))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([[named(run) for run in runs] for runs in found], schema.field("runs").type),
                        pa.array([named(min(runs, key=_strength)) if runs else None for runs in found], run_type),
                        pa.array([b" ".join(own) for own in words], pa.binary()).cast(pa.string()),
                    ],
                    schema=schema,
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    run = "struct<start:long,length:long,period:long>"
    return rows.mapInArrow(work, f"doc_id long, runs array<{run}>, strongest {run}, text string")
