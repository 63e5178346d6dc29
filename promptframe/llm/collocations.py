"""Phrases whose words stand together more often than chance, mined from word indexes.

Each task indexes its share of the corpus: an FM-index over word numbers, sorted as deep
as phrases may be long.  Read in its order, an index gives every place with the words
that follow it, equal ones next to each other.  A phrase with a rare word in it is rare
itself, so places are cut before their first rare word.  What is left is sent once, to
the task that counts all phrases with the same first two words, packed with others that go
there; sorted, the places of a phrase of any size are neighbours there.  So the rows sent grow with the corpus alone,
however many of its phrases are frequent, and only frequent phrases are spelled out.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.batches import slices
from promptframe.llm.common import Numbering
from promptframe.tables import cut_lineage, shared_folder

LEAST_COUNT = 100
LONGEST = 5
#: Words of one index; it takes about 100 bytes a word to build.
INDEX_WORDS = 1 << 20
#: Indexes whose places are counted in one task, on average.
TASK_INDEXES = 2
#: What remains of the numbers of five words, two to a column, in a phrase of each size.
KEPT = {2: (-1, 0, 0), 3: (-1, -1 << 32, 0), 4: (-1, -1, 0), 5: (-1, -1, -1 << 32)}

BREAK = b"\xff"  # never part of a UTF-8 text
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
INDEX_SCHEMA = "previous binary, words array<string>, langs array<string>, totals array<struct<lang:string,n:long>>"


def _stretches(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of a text with a mark at every phrase border; a long text comes in several parts, cut at borders."""
    text, first = text.lower().translate(BREAKS), 0  # bytes.lower changes A-Z only
    while first < len(text):
        end = text.find(BREAK, first + size) + 1 or len(text)
        yield [*text[first:end].replace(BREAK, b" \xff ").split(), BREAK]
        first = end


def _dense(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Rank of each pair of numbers among the different pairs."""
    return np.unique(high * (int(low.max()) + 1) + low, return_inverse=True)[1]


def previous_words(ids: np.ndarray, depth: int = LONGEST) -> np.ndarray:
    """The word before each place, places sorted by the ``depth`` words from there on.

    ``ids`` ends with a border (number 0).  Ranks of 1, 2, 4, ... words are paired until
    they reach the depth.
    """
    after = lambda ranks, by: np.concatenate([ranks[by:], np.zeros(min(by, len(ranks)), np.int64)])
    ranks, width = ids, 1
    while width < depth:
        ranks = _dense(ranks, after(ranks, min(width, depth - width)))
        width = min(2 * width, depth)
    return ids[np.argsort(ranks, kind="stable") - 1].astype("<u4")


def places_with_words(previous: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Places of an index by their words, up to ``LONGEST`` of them, for phrases that start there.

    ``numbers`` has the number of each word of the index, 0 for borders and rare words,
    which end a phrase.  The rows are words 1 and 2, words 3 and 4, and word 5 with the
    number of places, each two in one value of 64 bits.  Places without a second word
    are left out.
    """
    order = np.sort((previous.astype(np.int64) << 32) | np.arange(len(previous)))
    # The first word of each row, and the row that starts one word later.
    first, following = numbers[order >> 32], (order & 0xFFFFFFFF).astype(np.int32)
    row = np.flatnonzero((first > 0) & (first[following] > 0))
    words = [first[row]]
    for _ in range(LONGEST - 1):
        row = following[row]
        words.append(np.where(words[-1] > 0, first[row], 0))
    rows = np.array([words[0] << 32 | words[1], words[2] << 32 | words[3], words[4] << 32])
    starts = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)][: len(row)])
    found = rows[:, starts]
    found[2] |= np.diff(starts, append=len(row))
    return found


def pack(places: np.ndarray) -> bytes:
    """Places compressed; bytes of the same rank stand together, so that equal and small numbers take little space."""
    return pa.compress(np.ascontiguousarray(places).view(np.uint8).reshape(3, -1, 8).swapaxes(1, 2).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` places that were packed."""
    ranks = np.frombuffer(pa.decompress(packed, 24 * size, "zstd"), np.uint8).reshape(3, 8, size)
    return np.ascontiguousarray(ranks.swapaxes(1, 2)).view(np.int64).reshape(3, size)


def count_sorted(batches: Iterator[np.ndarray], least_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Frequent phrases of sorted places, as word numbers (a row for each word) and counts.

    Of each size only the last phrase is kept from one batch to the next.
    """

    def frequent(size: int, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        found = found[:, found[3] >= least_count]
        words = np.stack([found[:3] >> 32, found[:3] & 0xFFFFFFFF], 1).reshape(6, -1)[:size]
        whole = words[-1] > 0
        if whole.any():
            yield words[:, whole], found[3, whole]

    last = {size: np.zeros((4, 0), np.int64) for size in KEPT}
    for rows in batches:
        if not rows.shape[1]:
            continue
        for size, kept in KEPT.items():
            found = np.hstack([last[size], np.vstack([rows & np.array(kept)[:, None], rows[2] & 0xFFFFFFFF])])
            starts = np.flatnonzero(np.r_[True, (found[:3, 1:] != found[:3, :-1]).any(0)])
            found = np.vstack([found[:3, starts], np.add.reduceat(found[3], starts)])
            last[size] = found[:, -1:]
            yield from frequent(size, found[:, :-1])
    for size, found in last.items():
        yield from frequent(size, found)


def index_words(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Indexes of about ``INDEX_WORDS`` words, written to the shared folder, each in a row group of its own."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, Numbering] = defaultdict(Numbering)
        texts: list[tuple[str, np.ndarray]] = []

        def index() -> pa.RecordBatch:
            places, words, langs = {}, [BREAK], [""]
            for lang, own in numbers.items():
                places[lang] = np.arange(len(words), len(words) + len(own))
                places[lang][own[BREAK]] = 0
                words += own
                langs += [lang] * len(own)
            ids = np.concatenate([places[lang][own] for lang, own in texts])
            counts = np.bincount(ids, minlength=len(words))
            totals = [{"lang": lang, "n": int(counts[own].sum() - counts[0])} for lang, own in places.items()]
            previous = previous_words(ids)
            words = [b"" if word == BREAK else word for word in words]
            columns = [pa.array([previous.tobytes()]), pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array([langs]), pa.array([totals])]
            numbers.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays(columns, ["previous", "words", "langs", "totals"])

        held = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                    for words in _stretches(text):
                        own = numbers[lang]
                        own[BREAK]
                        texts.append((lang, np.fromiter(map(own.__getitem__, words), np.int64, len(words))))
                        held += len(words)
                        if held >= INDEX_WORDS:
                            yield index()
                            held = 0
        if held:
            yield index()

    path = f"{shared_folder(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows.mapInArrow(build, INDEX_SCHEMA).write.option("parquet.block.row.count.limit", 1).option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _frequent_words(indexes: DataFrame, least_count: int) -> pa.Table:
    """Words with at least ``least_count`` places in their language: ``lang``, ``word`` and ``n``, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, langs = batch["words"][row].values, batch["langs"][row].values
                counts = np.bincount(np.frombuffer(batch["previous"][row].as_buffer(), "<u4"), minlength=len(words))
                for at in range(1, len(words), 100_000):  # the first one is the border
                    yield pa.RecordBatch.from_arrays([langs[at : at + 100_000], words[at : at + 100_000], pa.array(counts[at : at + 100_000])], ["lang", "word", "n"])

    counts = indexes.select("previous", "words", "langs").mapInArrow(count, "lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).toArrow().sort_by([("n", "descending")]).combine_chunks()


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words with at least ``least_count`` places in their language.

    Returns them as ``lang``, ``phrase``, ``size`` (words) and ``n`` (places), and the
    number of words of each language as ``lang`` and ``total``.  The frequent words
    themselves, not the phrases, are known to every task.
    """
    spark, indexes = docs.sparkSession, index_words(docs, lang_col, text_col)
    frequent = _frequent_words(indexes, least_count)
    # A word has no tab in it, so the first one ends it.
    tasks = indexes.count() // TASK_INDEXES + 1
    named = lambda words, langs: pc.binary_join_element_wise(words, langs, "\t")
    texts, langs = (pa.concat_arrays(frequent[name].chunks or [pa.array([], pa.string())]) for name in ("word", "lang"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = named(texts, langs)
        for batch in batches:
            for row in range(batch.num_rows):
                found = pc.index_in(named(batch["words"][row].values, batch["langs"][row].values), known)
                numbers = pc.fill_null(found, -1).to_numpy().astype(np.int64) + 1
                places = places_with_words(np.frombuffer(batch["previous"][row].as_buffer(), "<u4"), numbers)
                task = ((places[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) % tasks
                order = np.argsort(task, kind="stable")
                places, task = places[:, order], task[order]
                starts = np.flatnonzero(np.diff(task, prepend=-1))
                ends = np.append(starts[1:], len(task))[: len(starts)]
                packed = [pack(places[:, a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(task[starts], pa.int32()), pa.array(ends - starts), pa.array(packed, pa.binary())], ["task", "size", "packed"])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch["size"].to_pylist(), batch["packed"]):
                places = unpack(packed.as_buffer(), size)
                for at in range(0, size, 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(own[at : at + 100_000]) for own in places], ["words12", "words34", "word5"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (np.array([column.to_numpy() for column in batch.columns]) for batch in batches)
        for words, counts in count_sorted(rows, least_count):
            phrases = pc.binary_join_element_wise(*(texts.take(pa.array(own - 1)) for own in words), " ")
            size = pa.array(np.full(len(phrases), len(words), np.int32))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(words[0] - 1)), phrases, size, pa.array(counts)], ["lang", "phrase", "size", "n"])

    sent = indexes.select("previous", "words", "langs").mapInArrow(send, "task int, size long, packed binary").repartitionById(tasks, "task")
    places = sent.mapInArrow(receive, "words12 long, words34 long, word5 long").sortWithinPartitions("words12", "words34", "word5")
    phrases = places.mapInArrow(count, "lang string, phrase string, size int, n long")
    words = spark.createDataFrame(frequent).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    return cut_lineage(phrases.unionAll(words)), indexes.select(F.inline("totals")).groupBy("lang").agg(F.sum("n").alias("total"))


def rank_phrases(phrases: DataFrame, totals: DataFrame, top: int = 2000) -> DataFrame:
    """Scores and ranks for frequent phrases, given as ``frequent_phrases`` returns them."""
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")).distinct()
    candidates = phrases.where("size > 1").join(inner, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = lambda name: f"CAST({name} AS DECIMAL(19, 0))"
    score = F.expr(f"{exact('1000 * a')} * {exact('total')} div ({exact('l')} * {exact('r')})")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)  # a row for each language
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def mine_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; phrases have 2
    to ``LONGEST`` words.  A phrase that only ever occurs inside one longer phrase is left
    out.  A phrase is cut in two where its parts explain it best: with ``l`` and ``r``
    places of the parts, ``a`` of the phrase and ``n`` words in the language, its ``score``
    is the least ``floor(1000 * a * n / (l * r))`` over its cuts.  The ``top`` phrases by
    score, then count, then spelling are returned with their ``rank``.  Null texts are
    empty, a null language is ``und``, and repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, lang_col, text_col, least_count)
    return rank_phrases(phrases, totals, top)
