"""Model responses read while they stream: whole texts, reasoning and tool calls.

Chunks of a response may repeat and arrive in any order.  One stateful operator puts them in
order and hands each piece of text once to a reader, which tells what is new.  The state
holds what is still open: chunks that came too early and text that the reader needs again,
each piece as an entry of its own.  A micro-batch therefore writes what is new in it, however
long the response has grown.  Like ``overlaps``, this needs Spark's RocksDB state store.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from promptframe.operators.content import repeated_length
from promptframe.operators.extract import THINK_END, THINK_START, split_reasoning_columns, tagged_json_calls
from promptframe.streaming.jobs import newest_millis, upsert_log_sink
from promptframe.streaming.overlaps import LATENESS, WAIT_MS

ASSEMBLED_SCHEMA = "rid string, text string, status string, chunks int"
REASONING_SCHEMA = "rid string, turn int, delta_idx int, before string, after string, opened boolean, ended boolean, status string"
BLOCKS_SCHEMA = "rid string, turn int, block_idx int, block string"
CALL_START, CALL_END = "<tool_call>\n", "\n</tool_call>"


class KeptText:
    """Text that a reader needs again later; adding to it rewrites nothing."""

    def __init__(self, pieces, notes: dict) -> None:
        self.pieces, self.notes = pieces, notes

    def add(self, text: str) -> None:
        if text:
            place = self.notes["pieces"] = self.notes.get("pieces", 0) + 1
            self.pieces.updateValue((place,), (text,))

    def take(self) -> str:
        """All of it, which is then forgotten."""
        if not self.notes.pop("pieces", 0):
            return ""
        text = "".join(text for _, text in sorted((place[0], text[0]) for place, text in self.pieces.iterator()))
        self.pieces.clear()
        return text


#: (new text, whether more may come, small notes kept between calls, kept text) to new rows.
Reader = Callable[[str, bool, dict, KeptText], list[dict]]


def _mark(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


class ResponseFollower(StatefulProcessor):
    """Hands the text of one response to ``read`` in order.

    A response closes when its finished chunk and all before it are in, or when no chunk has
    come for ``wait_ms`` of event time; then gaps are skipped.  A closed response leaves a
    small mark for as long again, so that late repeats do not reopen it.
    """

    FIELDS = {
        "taken": 0, "waiting": 0, "newest": 0, "closed": False, "mode": None,
        # Of a cumulative response: length and hash of the text read, broken characters after it, and how often it began anew.
        "length": 0, "mark": _mark(""), "broken": 0, "turn": 0, "notes": "{}",
    }

    def __init__(self, read: Reader, schema: str, wait_ms: int) -> None:
        self.read, self.wait_ms = read, wait_ms
        self.columns = [field.split()[0] for field in schema.split(", ")]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.early = handle.getMapState("early", "seq int", "text string, finished boolean")
        self.pieces = handle.getMapState("pieces", "place int", "text string")
        self.now = handle.getValueState(
            "now", "taken int, waiting int, newest long, closed boolean, mode string, length int, mark string, broken int, turn int, notes string"
        )

    def _take_early(self, now: dict) -> tuple[str, bool] | None:
        seq = (now["taken"],)
        if not now["waiting"] or not self.early.containsKey(seq):
            return None
        chunk = tuple(self.early.getValue(seq))
        self.early.removeKey(seq)
        now["waiting"] -= 1
        return chunk

    def _new_text(self, now: dict, texts: list[str], more: bool) -> tuple[str, bool]:
        """What ``texts`` add to the response, and whether it begins anew because they change what was read."""
        if now["mode"] != "cumulative":
            return "".join(texts), False
        if not texts:
            return "�" * now["broken"], False
        # The end of a text so far may be half a character, which the next text replaces.
        text = texts[-1].rstrip("�") if more else texts[-1]
        anew = _mark(text[: now["length"]]) != now["mark"]
        new = text if anew else text[now["length"] :]
        now.update(length=len(text), mark=_mark(text), broken=len(texts[-1]) - len(text))
        return new, anew

    def _tell(self, rid: str, now: dict, texts: list[str], status: str) -> Iterator[pd.DataFrame]:
        notes = json.loads(now["notes"])
        kept = KeptText(self.pieces, notes)
        new, anew = self._new_text(now, texts, status == "open")
        if anew:
            kept.take()
            notes.clear()
            now["turn"] += 1
        if new or status != "open":
            rows = self.read(new, status == "open", notes, kept)
            if rows:
                about = {"rid": rid, "status": status, "chunks": now["taken"], "turn": now["turn"]}
                yield pd.DataFrame([about | row for row in rows])[self.columns]
        now["notes"] = json.dumps(notes)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.now.exists()
        now = dict(zip(self.FIELDS, self.now.get())) if known else dict(self.FIELDS)
        arrived: dict[int, tuple[str, bool]] = {}
        for frame in rows:
            now["newest"] = max(now["newest"], newest_millis(frame["ts"]))
            for seq, text, finished, mode in zip(frame["seq"], frame["text"], frame["finished"], frame["mode"]):
                arrived.setdefault(int(seq), (text or "", bool(finished)))
                now["mode"] = now["mode"] or mode
        if now["closed"]:
            return  # late repeats
        texts: list[str] = []
        while not now["closed"] and (chunk := self._take_early(now) or arrived.get(now["taken"])):
            texts.append(chunk[0])
            now["closed"] = chunk[1]
            now["taken"] += 1
        yield from self._tell(key[0], now, texts, "complete" if now["closed"] else "open")
        if now["closed"]:
            now.update(waiting=0, notes="{}")
            self.early.clear()
            self.pieces.clear()
        for seq, chunk in arrived.items():
            if seq >= now["taken"] and not now["closed"] and not self.early.containsKey((seq,)):
                self.early.updateValue((seq,), chunk)
                now["waiting"] += 1
        self.now.update(tuple(now.values()))
        if not known:
            self.handle.registerTimer(max(now["newest"] + self.wait_ms, timerValues.getCurrentWatermarkInMs() + 1))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = dict(zip(self.FIELDS, self.now.get()))
        due = now["newest"] + self.wait_ms * (2 if now["closed"] else 1)
        if due > timerValues.getCurrentWatermarkInMs():
            self.handle.registerTimer(due)  # chunks have come since the timer was set
            return
        if not now["closed"]:
            texts: list[str] = []
            for _, (text, finished) in sorted((seq[0], tuple(chunk)) for seq, chunk in self.early.iterator()):
                if not now["closed"]:
                    texts.append(text)
                    now["closed"] = finished
                    now["taken"] += 1
            yield from self._tell(key[0], now, texts, "complete" if now["closed"] else "incomplete")
        self.early.clear()
        self.pieces.clear()
        self.now.clear()

    def close(self) -> None:
        pass


def _follow(chunks: DataFrame, read: Reader, schema: str, mode: str, lateness: str, wait_ms: int) -> DataFrame:
    rows = chunks.withWatermark("ts", lateness).select("rid", "seq", "ts", "text", "finished", "mode")
    return rows.groupBy("rid").transformWithStateInPandas(
        ResponseFollower(read, schema, wait_ms), outputStructType=schema, outputMode=mode, timeMode="EventTime"
    )


def read_whole(new: str, more: bool, notes: dict, kept: KeptText) -> list[dict]:
    """Tell of a response once, when it closes."""
    if more:
        kept.add(new)
        return []
    return [{"text": kept.take() + new}]


def _settled(text: str, tag: str, more: bool) -> tuple[str, str]:
    """``text`` without an ending that may become ``tag``, and that ending."""
    cut = len(text) - (repeated_length(text, tag) if more else 0)
    return text[:cut], text[cut:]


def read_reasoning(new: str, more: bool, notes: dict, kept: KeptText) -> list[dict]:
    """Tell of new text before and after the first end tag; start tags are left out."""
    *ahead, rest = (notes.get("start", "") + new).split(THINK_START)
    rest, notes["start"] = _settled(rest, THINK_START, more)
    notes["opened"] = notes.get("opened", False) or bool(ahead)
    before, after = "", notes.pop("end", "") + "".join(ahead) + rest
    if not notes.get("ended", False):
        before, tag, after = after.partition(THINK_END)
        notes["ended"] = bool(tag)
        if not tag:
            before, notes["end"] = _settled(before, THINK_END, more)
    if more and not before and not after:
        return []
    told = notes["told"] = notes.get("told", 0) + 1
    return [{"delta_idx": told - 1, "before": before, "after": after, "opened": notes["opened"], "ended": notes["ended"]}]


def read_closed_blocks(new: str, more: bool, notes: dict, kept: KeptText) -> list[dict]:
    """Tell of each tool-call block when it closes."""
    blocks, text = [], notes.get("end", "") + new
    while True:
        inside = notes.get("inside", False)
        tag = CALL_END if inside else CALL_START
        ahead, found, behind = text.partition(tag)
        if not found:
            break
        if inside:
            place = notes["blocks"] = notes.get("blocks", 0) + 1
            blocks.append({"block_idx": place - 1, "block": CALL_START + kept.take() + ahead + CALL_END})
        notes["inside"], text = not inside, behind
    text, notes["end"] = _settled(text, tag, more)
    if inside:
        kept.add(text)
    return blocks


def assemble(chunks: DataFrame, lateness: str = LATENESS, wait_ms: int = WAIT_MS) -> DataFrame:
    """Responses rebuilt from streamed chunks, one row per rid (append mode).

    ``status`` is ``incomplete`` for a response whose finished chunk never came.
    """
    return _follow(chunks, read_whole, ASSEMBLED_SCHEMA, "append", lateness, wait_ms)


def reasoning_deltas(chunks: DataFrame, lateness: str = LATENESS, wait_ms: int = WAIT_MS) -> DataFrame:
    """New text of each response as it arrives, split at the end of its reasoning (append mode).

    ``before`` and ``after`` are the new text before and after the first end tag.  Both belong
    to the answer as long as no start tag has come (``opened``), since most models without
    reasoning write none.  A tag cut by the end of a chunk is held back until the next chunk
    settles it.  ``turn`` rises when a cumulative response changes text told before; only the
    rows of its last turn count.  ``join_reasoning`` gives the texts so far.
    """
    return _follow(chunks, read_reasoning, REASONING_SCHEMA, "append", lateness, wait_ms)


def join_reasoning(deltas: DataFrame) -> DataFrame:
    """Reasoning, answer and status of each response from the deltas told of it so far."""
    told = F.struct("turn", "delta_idx", "before", "after", "opened", "ended", "status")
    rows = deltas.groupBy("rid").agg(F.sort_array(F.collect_list(told)).alias("told")).withColumn("last", F.element_at("told", -1))
    valid = F.filter("told", lambda delta: delta["turn"] == F.col("last.turn"))
    joined = lambda name: F.array_join(F.transform(valid, lambda delta: delta[name]), "")
    tag = F.when(F.col("last.ended"), F.lit(THINK_END)).otherwise("")
    texts = rows.select("rid", "last", F.concat(joined("before"), tag, joined("after")).alias("text"))
    # The start tags are out already, so none is looked for.
    reasoning, answer = split_reasoning_columns("text", start="", forced=True)
    opened = F.col("last.opened")
    return texts.select(
        "rid", F.when(opened, reasoning).otherwise("").alias("reasoning"), F.when(opened, answer).otherwise(F.col("text")).alias("answer"), "last.status"
    )


def tool_call_sink(chunks: DataFrame, tools: DataFrame, path: str, checkpoint: str, lateness: str = LATENESS, wait_ms: int = WAIT_MS):
    """Query that writes each tool call once, in the micro-batch in which its block closes.

    Rows are ``rid, turn, block_idx, name, arguments`` under ``{path}/batch_id=N``; calls of
    undeclared tools are skipped.  ``read_tool_calls`` numbers the calls of each response.
    """

    def new_calls(batch: DataFrame) -> DataFrame:
        return tagged_json_calls(batch, tools, "block").select("rid", "turn", "block_idx", "name", "arguments")

    closed = _follow(chunks, read_closed_blocks, BLOCKS_SCHEMA, "update", lateness, wait_ms)
    return upsert_log_sink(closed, path, checkpoint, prepare=new_calls)


def read_tool_calls(spark: SparkSession, path: str) -> DataFrame:
    """Calls written by ``tool_call_sink`` so far: ``rid, call_idx, name, arguments``."""
    response = Window.partitionBy("rid")
    calls = spark.read.parquet(path).withColumn("newest", F.max("turn").over(response)).where(F.col("turn") == F.col("newest"))
    return calls.select("rid", (F.row_number().over(response.orderBy("block_idx")) - 1).alias("call_idx"), "name", "arguments")
