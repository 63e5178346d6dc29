"""Removal of passages that an earlier document already has, found by difference-cover anchors.

Two texts that share 13 words in a row need not share them at the same places, but for
a difference cover such as {0, 1, 3} modulo 7 some shift below 7 brings any two places
onto the cover at once.  So it is enough to hash the 7-word runs that start on the
cover, three in seven, to learn which stretches can repeat at all; only those are then
compared over their full 13 words.

Documents are dealt to blocks by ranges of their ids.  A block sends each hash once,
however many of its documents have it, and gets back the ones that other blocks share.
A passage that a third of all documents repeat thus costs one hash a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 7
COVER = (0, 1, 3)
#: Characters of text that a block should hold.
BLOCK_CHARS = 8_000_000
#: Words whose hashes a worker keeps before it starts anew.
TABLE_WORDS = 400_000


class _WordHashes(dict):
    """Hash of each word, worked out at its first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_TABLE = _WordHashes()


class Block:
    """Words of several documents end to end, in the order of their ids, and hashes of their runs."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("doc_id")
        if len(_TABLE) > TABLE_WORDS:
            _TABLE.clear()
        self.split = [(t or "").encode("utf-8", "surrogatepass").split() for t in self.table["text"].to_pylist()]
        self.lengths = np.array([len(w) for w in self.split], np.int64)
        self.hashes = np.fromiter((_TABLE[w] for words in self.split for w in words), np.uint64, self.lengths.sum())
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, self.lengths)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``width`` words inside one document, and their hashes."""
        n = max(0, len(self.hashes) - width + 1)
        mixed = np.zeros(n, np.uint64)
        for k in range(width):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k : k + n]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        inside = np.flatnonzero(self.place[width - 1 :] >= width - 1)
        return inside, mixed[inside]

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        at, found = self.runs(width)
        on_cover = np.isin(self.place[at] % PERIOD, COVER)
        return at[on_cover], found[on_cover]


def _requests(block: int, hashes: np.ndarray, blocks: int) -> pa.Table:
    """The hashes, sorted, in one row for each bucket that has any."""
    buckets = (hashes >> np.uint64(1)) % np.uint64(blocks)
    order = np.argsort(buckets, kind="stable")
    hashes, buckets = hashes[order], buckets[order]
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.zeros(0, np.int64)
    parts = [hashes[a:b].tobytes() for a, b in zip(first, np.r_[first[1:], len(hashes)])]
    return pa.table({"bucket": pa.array(buckets[first].astype(np.int64)), "block": pa.array(np.full(len(first), block, np.int64)), "hashes": pa.array(parts, pa.binary())})


def _answers(pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Send back to each block those of its hashes that ``pick`` chooses among a bucket's."""

    def run(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint64) for b in bucket["hashes"].to_pylist()]
        hashes, blocks = np.concatenate(parts), np.repeat(bucket["block"].to_numpy(), [len(p) for p in parts])
        order = np.lexsort((blocks, hashes >> np.uint64(1)))
        hashes, blocks = hashes[order], blocks[order]
        chosen = pick(hashes, blocks)
        hashes, blocks = hashes[chosen], blocks[chosen]
        order = np.argsort(blocks, kind="stable")
        owners, first = np.unique(blocks[order], return_index=True)
        split = np.split(hashes[order], first[1:]) if len(owners) else []
        return pa.table({"block": pa.array(owners, pa.int64()), "hashes": pa.array([h.tobytes() for h in split], pa.binary())})

    return run


def _shared(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Anchors found in two documents: by two blocks, or by one that marks them so in the last bit."""
    group = np.cumsum(np.r_[False, (hashes[1:] ^ hashes[:-1]) > 1]) if len(hashes) else np.zeros(0, int)
    return (np.bincount(group, minlength=1) > 1)[group] | (hashes & np.uint64(1)).astype(bool) if len(hashes) else np.zeros(0, bool)


def _repeated(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Runs that an earlier block has too."""
    return np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else np.zeros(0, bool)


def _received(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _even(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(1)


def remove_repeats(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Texts without the passages that a document with a smaller id has too.

    Every run of ``width`` words that also occurs in such a document is removed; what
    repeats within one document stays.  Runs are judged on the texts as given.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    single spaces.  A null text has no words.  Rows that repeat an id count as one
    document when compared and keep a row each; a null id is not allowed.  Other
    columns are not carried.
    """
    anchor = width - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"width must be at least {PERIOD}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(chars // block_chars + 1)
    steps = [k / blocks for k in range(1, blocks)]
    borders = np.array(rows.agg(F.percentile_approx("doc_id", steps, 10 * blocks)).first()[0] or [], np.int64) if steps else np.zeros(0, np.int64)

    @F.pandas_udf("long")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(), "left"))

    dealt = rows.withColumn("block", block_of("doc_id")).groupBy("block")

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = Block(table)
        at, found = block.anchors(anchor)
        ids = block.table["doc_id"].to_numpy()[np.searchsorted(block.starts + block.lengths, at, "right")]
        order = np.argsort(_even(found), kind="stable")
        found, ids = _even(found)[order], ids[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, np.int64)
        last = np.r_[first[1:], len(found)] - 1 if len(found) else first
        return _requests(table["block"][0].as_py(), found[first] | (ids[first] != ids[last]).astype(np.uint64), blocks)

    def ask_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return _requests(0, np.zeros(0, np.uint64), blocks)
        block = Block(table)
        at, found = block.anchors(anchor)
        hits = np.zeros(len(block.hashes) + width + 1, np.int64)
        hits[at[_is_in(_even(found), np.unique(_even(_received(answers))))] + 1] = 1
        hits = np.cumsum(hits)
        at, found = block.runs(width)
        return _requests(table["block"][0].as_py(), np.unique(_even(found[hits[at + PERIOD] > hits[at]])), blocks)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        at, found = block.runs(width)
        found = _even(found)
        ids = block.table["doc_id"].to_numpy()[np.searchsorted(block.starts + block.lengths, at, "right")]
        order = np.argsort(found, kind="stable")  # equal runs stay in the order of their ids
        first = np.r_[True, found[order][1:] != found[order][:-1]] if len(found) else np.zeros(0, bool)
        earliest = np.zeros(len(found), np.int64)
        earliest[order] = ids[order][first][np.cumsum(first) - 1] if len(found) else earliest
        repeated = (earliest < ids) | _is_in(found, _received(answers))
        edge = np.zeros(len(block.hashes) + 1, np.int64)
        np.add.at(edge, at[repeated], 1)
        np.add.at(edge, at[repeated] + width, -1)
        gone = np.cumsum(edge)[:-1] > 0
        texts, removed = [], np.zeros(len(block.split), np.int64)
        for k, (words, start) in enumerate(zip(block.split, block.starts)):
            own = gone[start : start + len(words)]
            removed[k] = own.sum()
            left = [w for w, out in zip(words, own.tolist()) if not out] if removed[k] else words
            texts.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        return pa.table({"doc_id": block.table["doc_id"], "n_words": block.lengths, "n_removed": removed, "text": texts})

    asked, answered = "bucket long, block long, hashes binary", "block long, hashes binary"
    shared = dealt.applyInArrow(ask_anchors, asked).groupBy("bucket").applyInArrow(_answers(_shared), answered)
    runs = dealt.cogroup(shared.groupBy("block")).applyInArrow(ask_runs, asked)
    repeated = runs.groupBy("bucket").applyInArrow(_answers(_repeated), answered)
    return dealt.cogroup(repeated.groupBy("block")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
