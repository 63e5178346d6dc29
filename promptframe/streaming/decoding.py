"""Token streams turned into text while they arrive.

The state of a response is what its text still depends on: the bytes of an unfinished
character, an ending that may become a stop string, and chunks that came too early.  Each
token is decoded once and then forgotten, so a micro-batch costs what is new in it.  Like
``overlaps``, this needs Spark's RocksDB state store.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from promptframe.operators.content import repeated_length
from promptframe.streaming.overlaps import LATENESS, WAIT_MS

#: Bytes of a token id, or None for a mark that ends the response.
TokenBytes = Callable[[int], bytes | None]


def byte_tokens(token: int) -> bytes | None:
    """Ids of a plain byte-level vocabulary: 0 to 255 are bytes, all others marks."""
    return bytes([token]) if 0 <= token < 256 else None


def cut_at_stop(text: str, stops: list[str], keep: bool) -> tuple[str, str, bool]:
    """Text that is settled, the ending that a stop string may still start in, and whether one was found.

    The stop string that ends first counts, of two that end together the longer one.
    """
    found = min(((text.find(stop) + len(stop), -len(stop)) for stop in stops if stop in text), default=None)
    if found:
        end, length = found
        return text[: end if keep else end + length], "", True
    held = max((repeated_length(text, stop) for stop in stops), default=0)
    return text[: len(text) - held], text[len(text) - held :], False


class TokenDecoder(StatefulProcessor):
    """Decodes the chunks of one response in order; a gap is skipped when no chunk has come for ``wait_ms``."""

    def __init__(self, token_bytes: TokenBytes, wait_ms: int) -> None:
        self.token_bytes, self.wait_ms = token_bytes, wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.early = handle.getMapState("early", "seq int", "tokens array<int>, finished boolean")
        # Next chunk, bytes of an unfinished character, held-back text, deltas told, newest time, whether it is closed, stop strings.
        self.now = handle.getValueState("now", "next int, bytes binary, held string, told int, newest long, closed boolean, stops array<string>, keep boolean")

    def _decode(self, state: dict, tokens: list[int], finished: bool) -> str:
        """Settled text of the next chunk; closes the response at its end or at a stop string."""
        known = [self.token_bytes(int(token)) for token in tokens]
        if None in known:
            known, finished = known[: known.index(None)], True
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        text = state["held"] + decoder.decode(state["bytes"] + b"".join(known), finished)
        state["bytes"] = decoder.getstate()[0]
        settled, state["held"], state["closed"] = cut_at_stop(text, state["stops"], state["keep"])
        if finished and not state["closed"]:
            settled, state["held"], state["closed"] = settled + state["held"], "", True
        return settled

    def _tell(self, rid: str, state: dict, delta: str) -> Iterator[pd.DataFrame]:
        if delta or state["closed"]:
            yield pd.DataFrame({"rid": [rid], "delta_idx": [state["told"]], "delta": [delta], "final": [state["closed"]]})
            state["told"] += 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = ("next", "bytes", "held", "told", "newest", "closed", "stops", "keep")
        state = dict(zip(names, self.now.get() if self.now.exists() else (0, b"", "", 0, 0, False, [], False)))
        state["bytes"], state["stops"] = bytes(state["bytes"]), list(state["stops"])
        for frame in rows:
            state["newest"] = max(state["newest"], int(frame["ts"].max().timestamp() * 1000))
            for seq, tokens, finished, stops, keep in zip(frame["seq"], frame["token_ids"], frame["finished"], frame["stop"], frame["keep_stop"]):
                if stops is not None and not state["stops"]:
                    state["stops"], state["keep"] = [s for s in stops if s], bool(keep)
                if seq >= state["next"] and not state["closed"]:
                    self.early.updateValue((int(seq),), ([int(t) for t in tokens], bool(finished)))
        over, delta = state["closed"], ""  # what comes after the end are repeats
        while not state["closed"] and self.early.containsKey((state["next"],)):
            tokens, finished = self.early.getValue((state["next"],))
            self.early.removeKey((state["next"],))
            delta += self._decode(state, tokens, finished)
            state["next"] += 1
        if not over:
            yield from self._tell(key[0], state, delta)
        if state["closed"]:
            self.early.clear()
        self.now.update(tuple(state[name] for name in names))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(state["newest"] + self.wait_ms, timerValues.getCurrentWatermarkInMs() + 1))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        following, raw, held, told, _, closed, stops, keep = self.now.get()
        self.now.clear()
        if closed:
            return
        state = {"bytes": bytes(raw), "held": held, "told": told, "closed": False, "stops": list(stops), "keep": keep}
        delta = ""
        for _, (tokens, finished) in sorted((seq[0], tuple(chunk)) for seq, chunk in self.early.iterator()):
            if not state["closed"]:
                delta += self._decode(state, tokens, finished)
        self.early.clear()
        if not state["closed"]:
            delta += self._decode(state, [], True)
        yield from self._tell(key[0], state, delta)

    def close(self) -> None:
        pass


def decode_tokens(chunks: DataFrame, token_bytes: TokenBytes = byte_tokens, lateness: str = LATENESS, wait_ms: int = WAIT_MS) -> DataFrame:
    """Text deltas of streamed token chunks: ``rid``, ``delta_idx``, ``delta`` and ``final`` (append mode).

    ``chunks`` has ``rid``, ``seq``, ``ts``, ``token_ids``, ``finished``, ``stop`` (stop strings of
    the response) and ``keep_stop`` (whether the one that ends it stays in the text).  Chunks
    may come in any order and more than once.  The deltas of a response, joined, are its
    whole text decoded at once, wherever the chunks and micro-batches were cut.
    """
    rows = chunks.withWatermark("ts", lateness).select("rid", "seq", "ts", "token_ids", "finished", "stop", "keep_stop")
    return rows.groupBy("rid").transformWithStateInPandas(
        TokenDecoder(token_bytes, wait_ms), outputStructType="rid string, delta_idx int, delta string, final boolean", outputMode="append", timeMode="EventTime"
    )
