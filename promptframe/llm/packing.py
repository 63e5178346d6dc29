"""Best-fit packing of tokenised documents into sequences of a fixed length.

How documents are combined depends only on how many pieces there are of each length,
so the plan is made from that histogram, whatever the number of documents.  Sets that
provably beat every alternative are fixed first (the reduction of Martello and Toth),
then the rest goes best-fit, longest first.  Spark then numbers the pieces of each
length and puts every piece where the plan says.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promptframe.tables import cut_lineage

SEQUENCE_TOKENS = 2048
#: Pieces numbered together; a length that a third of all pieces share is numbered in many groups.
NUMBERED_ROWS = 8192

#: How the byte-level vocabulary cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"

Encoder = Callable[[str], np.ndarray]


@lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def byte_bpe_encoder(rank_file: str, tokenizer_file: str) -> Encoder:
    """Encoder for a byte-level vocabulary; each worker loads it once.

    Both files hold the same vocabulary.  The ranks are the fast way, but their splitting
    gives up on about a million white-space characters in a row; such a text goes through
    the tokenizer.
    """

    def encode(text: str) -> np.ndarray:
        try:
            return _encoding(rank_file).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def piece_lengths(n_tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces; the first one takes what does not fill a sequence."""
    short = n_tokens % capacity
    return [short] * (short > 0) + [capacity] * (n_tokens // capacity)


def cut_pieces(docs: DataFrame, encode: Encoder, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every tokenised document: ``doc_id, piece, start, length, ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                    start += length
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Plan:
    """Sequences opened so far, in runs of equal filling, and where the pieces of each length go."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.counts, self.capacity = dict(counts), capacity
        self.lengths = sorted(n for n, count in counts.items() if count)
        self.used: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        self.sequences = 0

    def take(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.used[length], sequence, offset))
        self.used[length] += n
        self.counts[length] -= n
        if not self.counts[length]:
            self.lengths.remove(length)

    def fix(self, lengths: list[int], n: int) -> None:
        """Close n new sequences that hold pieces of these lengths."""
        offset = 0
        for length in lengths:
            self.take(length, n, self.sequences, offset)
            offset += length
        self.sequences += n

    def smallest(self, n: int) -> list[int]:
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(self.counts[length], n - len(found))
            if len(found) == n:
                break
        return found

    def largest_pair(self, room: int) -> int:
        """Greatest sum of two remaining lengths that fits."""
        best, low, high = 0, 0, len(self.lengths) - 1
        while low <= high:
            total = self.lengths[low] + self.lengths[high]
            if total > room:
                high -= 1
            else:
                if low < high or self.counts[self.lengths[low]] > 1:
                    best = max(best, total)
                low += 1
        return best

    def reduce(self) -> None:
        """Fix the sets that dominate all others with the same longest piece."""
        for length in self.lengths[::-1]:
            while self.counts[length]:
                n, room = self.counts[length], self.capacity - length
                self.counts[length] -= 1  # its partner may have the same length, but is another piece
                fitting = self.lengths[: bisect.bisect_right(self.lengths, room)]
                partner = next((x for x in reversed(fitting) if self.counts[x]), None)
                small = [x for x in self.smallest(3)]
                pair = self.largest_pair(room) if partner and partner < room and sum(small[:2]) <= room and (len(small) < 3 or sum(small) > room) else None
                self.counts[length] += 1
                if partner is None:
                    self.fix([length], n)
                elif partner == room or len(small) < 2 or sum(small[:2]) > room or (pair is not None and pair <= partner):
                    if partner == length:
                        if n // 2:
                            self.fix_twins(length, n // 2)
                        if n % 2:
                            continue
                    else:
                        self.fix([length, partner], min(n, self.counts[partner]))
                else:
                    break

    def fix_twins(self, length: int, n: int) -> None:
        self.take(length, n, self.sequences, 0)
        self.take(length, n, self.sequences, length)
        self.sequences += n

    def best_fit(self) -> None:
        """Put the longest remaining pieces into the fullest sequences that have room."""
        runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of sequences
        rooms: list[int] = []

        def offer(room: int, first: int, n: int) -> None:
            if room:
                if not runs[room]:
                    bisect.insort(rooms, room)
                runs[room].append((first, n))

        for length in self.lengths[::-1]:
            while self.counts[length]:
                n, at = self.counts[length], bisect.bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, free = runs[room].pop()
                    if not runs[room]:
                        rooms.pop(at)
                    if free > n:
                        offer(room, first + n, free - n)
                    self.take(length, min(n, free), first, self.capacity - room)
                    offer(room - length, first, min(n, free))
                else:
                    each = min(n, self.capacity // length)
                    first, opened = self.sequences, n // each
                    self.sequences += opened
                    for k in range(each):
                        self.take(length, opened, first, k * length)
                    offer(self.capacity - each * length, first, opened)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[tuple[int, int, int, int]], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts`` maps a length to its number of pieces.  A row (length, number, sequence,
    offset) says that the piece of this length with this number, and those that follow
    up to the next row of the length, start at ``offset`` of the sequences from
    ``sequence`` on, one each.
    """
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return sorted(plan.rows), plan.sequences


def pack_documents(
    docs: DataFrame, encode: Encoder, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    A document is its ids and ``end_id``; a null text is empty.  Only documents longer
    than a sequence are cut.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Rows that
    repeat an id are packed each on its own; other columns are not carried.
    """
    pieces = cut_lineage(cut_pieces(docs, encode, end_id, capacity, id_col, text_col))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    rows, _ = plan_sequences(counts, capacity)
    lengths, firsts, sequences, offsets = (np.array(c, np.int64) for c in (zip(*rows) if rows else [[]] * 4))
    keys = (lengths << 44) + firsts

    groups = sum(counts.values()) // NUMBERED_ROWS + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("inner", F.row_number().over(within) - 1).join(bases, ["length", "part"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("inner")).alias("number"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = frame.pop("number").to_numpy()
            row = np.searchsorted(keys, (frame["length"].to_numpy() << 44) + number, "right") - 1
            yield frame.assign(sequence_id=sequences[row] + number - firsts[row], offset=offsets[row])

    return numbered.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
