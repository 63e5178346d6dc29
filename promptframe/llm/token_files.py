"""Token-id files compressed by a grammar, for reading documents back at random.

Documents are tokenised in the order of their ids and laid end to end in segments.
Each segment gets a grammar in the manner of Re-Pair: frequent pairs of neighbouring
ids are replaced by new symbols, then pairs of those, until none is frequent.  A segment
stores its rules, the remaining symbols and how many ids each symbol stands for, so a
reader can find and expand any document without decoding what lies before it.

Segments are rows of Parquet files, written by Spark to storage that all executors
share: ``part`` and ``number`` order them, ``doc_ids`` and ``ends`` (the end of each
document in ids) say what they hold, ``rules`` are pairs of symbols, round by round,
``rounds`` how many rules each round added, ``lengths`` how many ids each rule's symbol
stands for, and ``symbols`` the compressed ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.batches import slices

FILE_SCHEMA = "part int, number int, doc_ids array<long>, ends array<long>, base long, rounds array<int>, rules binary, lengths binary, symbols binary"
SEGMENT_TOKENS = 1 << 20
#: A pair of neighbours that occurs so often in a segment becomes a symbol.
LEAST_COUNT = 4
#: Words whose ids a worker keeps before it starts anew, and words tokenised in one call.
TABLE_WORDS = 1_000_000
CALL_WORDS = 100
#: Text that is cut into words at once; the more, the fewer words are looked up again.
CALL_BYTES = 8_000_000
#: Letters beyond ASCII that, like ASCII, are normalised by lower-casing alone.
LETTERS = "\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F"
PLAIN = re.compile(f"[!-~{LETTERS}]+")
#: Where the tokenizer cuts a plain word; parts are tokenised on their own.
PLAIN_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LETTERS}]+|[0-9]|[^a-z0-9{LETTERS}]+")
#: A word of its own for every tokenizer used here; it marks where the ids of the next word begin.
MARK = "\x1f"


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space, so that equal words have equal ids.

    Words are tokenised once and looked up afterwards.  So are the parts of plain words,
    which differ far less than the words do with their capitals and punctuation; a word
    with one of the tokenizer's added tokens in it is left to the tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        # The model reads bytes, each written as a character of its own.
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: written(chr(i))[0][0] for i in range(0xC0, 0x180)}
        self.model = self.tokenizer.model
        self.table: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn_plain(self, words: list[str]) -> None:
        table, parts, tokenize = self.table, self.parts, self.model.tokenize

        def learn_part(part: str) -> bytes:
            read = part if part.isascii() else part.translate(self.letters)
            found = tokenize(read)
            parts[part] = ids = found[0].id.to_bytes(4, "little") if len(found) == 1 else array("I", [t.id for t in found]).tobytes()
            return ids

        for word in words:
            lower = word.lower()
            if lower.isalpha():
                table[word] = parts.get(lower) or learn_part(lower)
            else:
                table[word] = b"".join([parts.get(part) or learn_part(part) for part in PLAIN_PARTS.findall(lower)])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        mark = self._ids([MARK])[0]
        # One look at all words tells whether any can have an added token in it.
        added = self.added.search if self.added.search("\n".join(words)) else lambda word: None
        plain = [w for w in words if PLAIN.fullmatch(w) and not added(w)]
        self._learn_plain(plain)
        if len(plain) == len(words):
            return
        words = [w for w in words if w not in self.table]
        unmarked = [w for w in words if MARK not in w]
        for i in range(0, len(unmarked), CALL_WORDS):
            own = unmarked[i : i + CALL_WORDS]
            ids = self._ids([f" {MARK} ".join(own)])[0]
            borders = np.flatnonzero(ids == mark[0])
            if len(mark) != 1 or len(borders) != len(own) - 1:
                self.table.update((w, x.tobytes()) for w, x in zip(own, self._ids(own)))
                continue
            raw, cuts = ids.tobytes(), (4 * borders).tolist()
            self.table.update((w, raw[a:b]) for w, a, b in zip(own, [0, *(c + 4 for c in cuts)], [*cuts, len(raw)]))
        marked = [w for w in words if MARK in w]
        self.table.update((w, x.tobytes()) for w, x in zip(marked, self._ids(marked)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        split = pc.split_pattern(pa.array([t.replace("\n", " ") for t in texts], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.table) > TABLE_WORDS:
            self.table.clear()
            self.parts.clear()
        self.learn([w for w in words if w not in self.table])
        ids = pa.array(map(self.table.__getitem__, words), pa.large_binary()).take(coded.indices)
        _, places, raw = ids.buffers()
        ends = np.frombuffer(places, np.int64)[split.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def frequent_pairs(pairs: np.ndarray, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur ``least`` times or more, sorted, and for every place the number of its value or -1."""
    ordered = np.sort(pairs)
    often = ordered[least - 1 :][ordered[least - 1 :] == ordered[: max(0, len(ordered) - least + 1)]]
    often = often[np.r_[True, often[1:] != often[:-1]]] if len(often) else often
    if not len(often):
        return often, np.full(len(pairs), -1, np.int32)
    # A table of hashes finds most values at once; only those that share a place in it are searched for.
    slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    owner = np.full(1 << 20, -1, np.int32)
    owner[slot(often)] = np.arange(len(often), dtype=np.int32)
    number = owner[slot(pairs)]
    other = np.flatnonzero((often[number] != pairs) & (number >= 0))
    found = np.minimum(np.searchsorted(often, pairs[other]), len(often) - 1)
    number[other] = np.where(often[found] == pairs[other], found, -1)
    return often, number


def compress(ids: np.ndarray) -> tuple[int, list[int], np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, number of rules by round, the rules, how many ids each stands for, and the remaining symbols.

    Rounds go on until no pair of neighbours occurs ``LEAST_COUNT`` times.
    """
    symbols = ids.astype(np.uint32)
    base = top = int(symbols.max(initial=0)) + 1
    rules, sizes, lengths = [np.zeros((0, 2), np.uint32)], [], np.zeros(0, np.uint32)
    places = np.arange(len(symbols) - 1)
    while True:
        pairs = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
        often, number = frequent_pairs(pairs)
        at, number = places[number >= 0], number[number >= 0]
        if not len(at):
            return base, sizes, np.concatenate(rules), lengths, symbols
        # Of pairs that overlap, every second one is replaced.
        start = np.r_[True, np.diff(at) > 1]
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
        at, number = at[run % 2 == 0], number[run % 2 == 0]
        used = np.zeros(len(often), bool)
        used[number] = True
        new = np.cumsum(used) - 1
        pairs = np.stack([often[used] >> np.uint64(32), often[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        known = np.append(lengths, np.uint32(1))  # the last one is for ids
        lengths = np.append(lengths, known[np.where(pairs >= base, pairs.astype(np.int64) - base, -1)].sum(1, dtype=np.uint32))
        symbols[at] = top + new[number]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        # Pairs of older symbols were rare or are gone, so only those with a new one can be frequent.
        fresh = symbols >= top
        places = np.flatnonzero(fresh[:-1] | fresh[1:])
        rules.append(pairs)
        sizes.append(len(pairs))
        top += len(pairs)


def expand(symbols: np.ndarray, base: int, rounds: list[int], rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    top = len(rules)
    for size in reversed(rounds):
        top -= size
        new = symbols >= base + top
        out = np.empty(len(symbols) + int(new.sum()), np.uint32)
        at = np.cumsum(new) - new + np.arange(len(symbols))
        out[at] = symbols
        pair = rules[symbols[new] - base]
        out[at[new]], out[at[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def read_document(segment: dict, doc_id: int) -> np.ndarray:
    """Ids of one document of a segment; only the symbols that reach into it are expanded."""
    rules, symbols = np.frombuffer(segment["rules"], "<u4").reshape(-1, 2), np.frombuffer(segment["symbols"], "<u4")
    k, base = list(segment["doc_ids"]).index(doc_id), segment["base"]
    start, stop = segment["ends"][k - 1] if k else 0, segment["ends"][k]
    sizes = np.append(np.frombuffer(segment["lengths"], "<u4"), 1).astype(np.int64)[np.where(symbols >= base, symbols.astype(np.int64) - base, -1)]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = int(ends[first] - sizes[first])
    return expand(symbols[first : last + 1], base, list(segment["rounds"]), rules)[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of id.

    A null text has the end id alone.  Rows that repeat an id follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.uint32(end_id).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int] = []

        def segment() -> pa.RecordBatch:
            base, rounds, rules, lengths, symbols = compress(np.frombuffer(b"".join(ids), "<u4"))
            ends = np.cumsum([len(x) // 4 for x in ids])
            columns = [[part], [number], [names], [ends], [base], [rounds], *([x.astype("<u4").tobytes()] for x in (rules, lengths, symbols))]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in FILE_SCHEMA.split(", ")])

        held = 0
        for batch in batches:
            for some in slices(batch, "text", CALL_BYTES):
                for doc_id, raw in zip(some["doc_id"].to_pylist(), encoder.encode([t or "" for t in some["text"].to_pylist()])):
                    names.append(doc_id)
                    ids.append(raw + end)
                    held += len(raw) // 4 + 1
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        ids, names, held, number = [], [], 0, number + 1
        if ids:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILE_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (binary)."""
    files = spark.read.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = expand(np.frombuffer(row["symbols"], "<u4"), row["base"], row["rounds"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2)).tobytes()
                ends = np.array(row["ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                own = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + starts), pa.array(ends - starts), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    # Ids before each part, then before each of its segments; the segments meet their starts while still compressed.
    sizes = files.select("part", "number", F.element_at("ends", -1).alias("size"))
    earlier = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", earlier(Window.orderBy("part")).alias("first"))
    inner = sizes.select("part", "number", earlier(Window.partitionBy("part").orderBy("number")).alias("inner"))
    starts = inner.join(parts, "part").select("part", "number", (F.col("first") + F.col("inner")).alias("before"))
    segments = files.select("part", "number", "doc_ids", "ends", "base", "rounds", "rules", "symbols").join(starts, ["part", "number"])
    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
