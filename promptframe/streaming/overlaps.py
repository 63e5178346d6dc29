"""Responses rebuilt from streamed pieces whose starts repeat the text before them.

Each piece is an entry of its own in the response's state, so a micro-batch writes the new
pieces only, however long the response has grown.  The pieces are read and joined once,
when the response closes.  This needs Spark's RocksDB state store, set before the query
starts: ``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from promptframe.operators.content import join_pieces

LATENESS = "2 hours"
WAIT_MS = 3 * 3600 * 1000


class PieceJoiner(StatefulProcessor):
    """Pieces of one response until its finished piece and all before it are in, or none has come for ``wait_ms``."""

    def __init__(self, wait_ms: int) -> None:
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pieces = handle.getMapState("pieces", "seq int", "text string")
        # How many pieces are in, the number of the finished one, the newest time and whether the response is closed.
        self.known = handle.getValueState("known", "n int, last int, newest long, closed boolean")

    def _wait(self, newest: int, now: int) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(newest + self.wait_ms, now + 1))

    def _close(self, rid: str, last: int | None, status: str) -> Iterator[pd.DataFrame]:
        pieces = sorted((seq[0], text[0]) for seq, text in self.pieces.iterator())
        self.pieces.clear()
        yield pd.DataFrame({"rid": [rid], "text": [join_pieces([text for seq, text in pieces if last is None or seq <= last])], "status": [status]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n, last, newest, closed = self.known.get() if self.known.exists() else (0, None, 0, False)
        for frame in rows:
            newest = max(newest, int(frame["ts"].max().timestamp() * 1000))
            if closed:
                continue  # a late repeat
            for seq, text, finished in zip(frame["seq"], frame["text"], frame["finished"]):
                if not self.pieces.containsKey((int(seq),)):
                    self.pieces.updateValue((int(seq),), (text or "",))
                    n += 1
                if finished:
                    last = int(seq) if last is None else min(last, int(seq))
        now = timerValues.getCurrentWatermarkInMs()
        if not closed and last is not None and n > last and all(self.pieces.containsKey((seq,)) for seq in range(last + 1)):
            closed = True
            yield from self._close(key[0], last, "complete")
        self.known.update((n, last, newest, closed))
        self._wait(newest, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        _, last, _, closed = self.known.get()
        self.known.clear()
        if not closed:
            yield from self._close(key[0], last, "incomplete" if last is None else "complete")

    def close(self) -> None:
        pass


def merge_overlapping_stream(pieces: DataFrame, lateness: str = LATENESS, wait_ms: int = WAIT_MS) -> DataFrame:
    """One row per response of a stream of pieces: ``rid``, ``text`` and ``status`` (append mode).

    ``pieces`` has ``rid``, ``seq``, ``ts``, ``text`` and ``finished``.  Pieces may come in any
    order and more than once.  A response is ``complete`` if its finished piece came.  One
    without it, or with a gap, closes when no piece has come for ``wait_ms`` of event time,
    with the text so far.  ``wait_ms`` must be longer than pieces may be late.
    """
    rows = pieces.withWatermark("ts", lateness).select("rid", "seq", "ts", "text", "finished")
    return rows.groupBy("rid").transformWithStateInPandas(
        PieceJoiner(wait_ms), outputStructType="rid string, text string, status string", outputMode="append", timeMode="EventTime"
    )
