"""Streams of made-up response chunks, cut at awkward places and delivered out of order."""

import datetime as dt
import random
import re

import pytest
from promptframe.streaming import responses

SCHEMA = "rid string, seq int, ts timestamp, text string, finished boolean, mode string"
START = dt.datetime(2024, 5, 1)
CALL = '<tool_call>\n{{"name": "{}", "arguments": {{"q": "{}"}}}}\n</tool_call>'
TEXTS = {
    "plain": "no tags at all <thin",
    "think": " so <think>a b</think>  c ",
    "calls": CALL.format("find", "x") + " and " + CALL.format("unknown", "y") + CALL.format("find", "z") + " end",
    "open_block": CALL.format("find", "1") + "<tool_call>\n{",
    "empty": "",
}


@pytest.fixture()
def stream(spark, scratch_dir):
    """Four micro-batches: pieces of five characters, some early, some repeated, then one row days later."""
    steps = [[], [], []]
    for rid, text in TEXTS.items():
        pieces = [text[i : i + 5] for i in range(0, len(text), 5)] or [""]
        for seq, piece in enumerate(pieces):
            last = seq == len(pieces) - 1 and rid != "open_block"
            row = (rid, seq, START + dt.timedelta(seconds=seq), piece, last, "delta")
            at = min(2, 3 * seq // len(pieces))
            steps[max(0, at - 1) if seq % 4 == 3 else at].append(row)
            if seq % 5 == 0:
                steps[2].append(row)
    steps.append([("~last", 0, START + dt.timedelta(days=3), "", True, "delta")])
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")


ROCKS = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@pytest.fixture(autouse=True)
def map_state(spark):
    before = spark.conf.get(ROCKS[0])
    spark.conf.set(*ROCKS)
    yield
    spark.conf.set(ROCKS[0], before)


def _run(query) -> None:
    query.trigger(availableNow=True).start().awaitTermination()


def _to_files(rows, folder: str):
    return rows.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/state")


class _Pieces:
    """A map state in memory."""

    def __init__(self) -> None:
        self.rows = {}

    def updateValue(self, key: tuple, value: tuple) -> None:
        assert key not in self.rows  # nothing is written twice
        self.rows[key] = value

    def iterator(self):
        return iter(self.rows.items())

    def clear(self) -> None:
        self.rows = {}


def _read_in_cuts(read, text: str, rng: random.Random) -> list[dict]:
    """Rows that a reader tells when ``text`` comes in pieces of any length."""
    notes, pieces, rows, at = {}, _Pieces(), [], 0
    while at <= len(text):
        end = at + rng.randint(1, 9)
        rows += read(text[at:end], end <= len(text), notes, responses.KeptText(pieces, notes))
        at = end
    return rows


def test_responses_wait_from_their_newest_chunk_on(spark, scratch_dir):
    # Made up for the test: "slow" pauses for less than the longest wait, "lost" for more.
    at = lambda ms: dt.datetime(2024, 5, 1) + dt.timedelta(milliseconds=ms)
    steps = [
        [("slow", 0, at(0), "he", False, "delta"), ("lost", 0, at(0), "he", False, "delta"), ("lost", 2, at(0), "o", False, "delta")],
        [("slow", 1, at(900), "l", False, "delta")],
        [("~other", 0, at(1500), "", True, "delta")],
        [("slow", 2, at(1600), "lo", True, "delta"), ("slow", 0, at(1600), "he", False, "delta")],
        [("~other", 1, at(9000), "", True, "delta")],
    ]
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
    chunks = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")
    _run(_to_files(responses.assemble(chunks, "0 seconds", 1000), scratch_dir))
    got = spark.read.parquet(f"{scratch_dir}/out").where("rid <> '~other'").orderBy("rid").collect()
    assert list(map(tuple, got)) == [("lost", "heo", "incomplete", 2), ("slow", "hello", "complete", 3)]


def test_cumulative_texts_may_change_what_was_read(spark, scratch_dir):
    texts = {"grows": ["<thi", "<think>a", "<think>a</think>�", "<think>a</think>é"], "changes": ["<think>ab", "<think>ac", "no"], "breaks_off": ["x", "x�"]}
    for step in range(4):
        rows = [(rid, step, START + dt.timedelta(seconds=step), parts[step], step == len(parts) - 1 and rid != "breaks_off", "cumulative") for rid, parts in texts.items() if step < len(parts)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{step}")
    spark.createDataFrame([("~last", 0, START + dt.timedelta(days=3), "", True, "delta")], SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/9")
    chunks = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")
    _run(_to_files(responses.reasoning_deltas(chunks), f"{scratch_dir}/split"))
    split = responses.join_reasoning(spark.read.parquet(f"{scratch_dir}/split/out"))
    assert {r.rid: (r.reasoning, r.answer) for r in split.collect()} == {"grows": ("a", "é"), "changes": ("", "no"), "breaks_off": ("", "x�"), "~last": ("", "")}
    _run(_to_files(responses.assemble(chunks), f"{scratch_dir}/whole"))
    whole = {r.rid: r.text for r in spark.read.parquet(f"{scratch_dir}/whole/out").collect()}
    assert whole == {rid: parts[-1] for rid, parts in texts.items()} | {"~last": ""}
