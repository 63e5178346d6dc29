"""Request sessions tracked as a stateful stream.

A session is a tree of requests: each request names the request it continues
(``parent_rid``) and gets the parent's context and reply followed by its own input.  The
stream keeps one state per ``session_id`` and moves it forward request by
request, in arrival order:

* ``open``: the first request of a session (or the first after it closed);
* ``root``: another request without a parent in an open session;
* ``append``: continues a parent that has no other continuation yet;
* ``branch``: continues a parent that already has one, starting a new branch;
* ``replace``: with a parent, drops the parent's earlier continuations and all
  requests below them; without one, drops the whole session and starts over;
* ``close``: the session saw no request for ``idle``; its state is dropped.

A request is ``aborted`` and adds nothing to the tree if the session does not hold its parent
(never seen, dropped by a replace, or in a closed session), or if the parent has not finished
and is not being replaced.  An offset above 0 cuts the parent's context and reply to that many
characters before the new input is added; 0 or null appends.  A request that the open session
has taken already is a repeated delivery and gives no event.

Sessions are independent, so the state is partitioned by ``session_id`` across the cluster.
Each request is an entry of its own, written once; a replace only notes when it happened, and
what is older counts as dropped.  A request therefore costs its own text and the way up to its
root, however long the session is.  Idle sessions are closed by an event-time timer on the
watermark, and a request that comes after a gap longer than ``idle`` closes the
old session before it opens a new one, so the result does not depend on where
micro-batches begin and end.  Like ``overlaps``, this needs Spark's RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

SESSION_EVENT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("event_idx", T.IntegerType()),
    T.StructField("rid", T.StringType()),
    T.StructField("parent_rid", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("at", T.TimestampType()),
])
REQUEST_SCHEMA = "place int, parent string, text string, output string, cut int, depth int, finished boolean, drop_output boolean"


class Request(NamedTuple):
    """A request that a session holds; ``place`` numbers them, ``cut`` is how much it keeps of what was there."""

    place: int
    parent: str | None
    text: str
    output: str
    cut: int
    depth: int
    finished: bool
    drop_output: bool


class StoredMap:
    """A map state read like a dictionary; what was read or written in one call is not fetched again."""

    def __init__(self, state) -> None:
        self.state, self.known = state, {}

    def get(self, key: str, default=None):
        if key not in self.known:
            self.known[key] = tuple(self.state.getValue((key,))) if self.state.containsKey((key,)) else None
        return default if self.known[key] is None else self.known[key]

    def __setitem__(self, key: str, value: tuple) -> None:
        self.known[key] = value
        self.state.updateValue((key,), tuple(value))

    def clear(self) -> None:
        self.known = {}
        self.state.clear()


class SessionTree:
    """The requests of an open session.

    ``requests`` maps a rid to its ``Request``, ``continued`` the rid of a parent to the place
    from which its continuations count and whether it has one.
    """

    def __init__(self, requests=None, continued=None, size: int = 0) -> None:
        self.requests = {} if requests is None else requests
        self.continued = {} if continued is None else continued
        self.size = size

    def clear(self) -> None:
        self.requests.clear()
        self.continued.clear()
        self.size = 0

    def line(self, rid: str | None) -> list[Request] | None:
        """A request and all above it, from the root down; None if it was never there or is dropped."""
        line: list[Request] = []
        while rid is not None:
            found = self.requests.get(rid)
            if found is None:
                return None
            request = Request(*found)
            if request.parent is not None and request.place < self.continued.get(request.parent, (0, False))[0]:
                return None
            line.append(request)
            rid = request.parent
        return line[::-1]

    @staticmethod
    def context(line: list[Request]) -> str:
        """What the last request of ``line`` sends to the model."""
        context = reply = ""
        for request in line:
            before = context if request.drop_output else context + reply
            context = (before[: request.cut] if request.cut else before) + request.text
            reply = request.output
        return context

    def add(
        self, rid: str, parent: str | None, text: str | None, offset: int | None, replace: bool,
        output: str | None = None, finished: bool = True, drop_output: bool = False,
    ) -> tuple[str, str, str | None, int | None] | None:
        """Apply one request; returns (event, status, context, depth), or None for one taken before."""
        if self.requests.get(rid) is not None:
            return None
        if parent is None and replace:
            self.clear()
        line: list[Request] = []
        if parent is None:
            event = "replace" if replace else "root" if self.size else "open"
        else:
            line = self.line(parent)
            if line is None or not (line[-1].finished or replace):
                return ("replace" if replace else "append"), "aborted", None, None
            since, has_one = self.continued.get(parent, (0, False))
            event = "replace" if replace else "branch" if has_one else "append"
            if replace or not has_one:
                self.continued[parent] = (self.size if replace else since, True)
        cut = offset if line and offset is not None and offset > 0 else 0
        request = Request(self.size, parent, text or "", output or "", cut, len(line), finished, drop_output)
        self.requests[rid] = request
        self.size += 1
        return event, "ok", self.context([*line, request]), len(line)


def _close_row(session_id: str, idx: int, at_ms: int) -> dict:
    return {
        "session_id": session_id, "event_idx": idx, "rid": None, "parent_rid": None, "event": "close",
        "status": "closed", "context": None, "depth": None, "at": pd.Timestamp(at_ms, unit="ms"),
    }


def advance_session(session_id: str, tree: SessionTree, last_seen_ms: int | None, events: int, rows: pd.DataFrame, idle_ms: int):
    """Move one session forward over ``rows`` (sorted in arrival order).

    Returns the emitted event rows and the new (last_seen_ms, events); ``tree`` is changed in place.
    """
    out = []
    for row in rows.itertuples():
        at_ms = int(pd.Timestamp(row.submitted_at).value // 1_000_000)
        if last_seen_ms is not None and tree.size and at_ms - last_seen_ms > idle_ms:
            out.append(_close_row(session_id, events, last_seen_ms + idle_ms))
            events += 1
            tree.clear()
        given = lambda value, kind: None if value is None or pd.isna(value) else kind(value)
        parent = given(row.parent_rid, str)
        added = tree.add(
            str(row.rid), parent, given(row.input, str), given(row.session_offset, int), given(row.replace, bool) or False,
            given(row.output, str), given(row.finished, bool) or False, given(row.drop_output, bool) or False,
        )
        last_seen_ms = at_ms if last_seen_ms is None else max(last_seen_ms, at_ms)
        if added is None:
            continue
        event, status, context, depth = added
        out.append({
            "session_id": session_id, "event_idx": events, "rid": str(row.rid), "parent_rid": parent, "event": event,
            "status": status, "context": context, "depth": depth, "at": pd.Timestamp(at_ms, unit="ms"),
        })
        events += 1
    return out, last_seen_ms, events


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in SESSION_EVENT_SCHEMA.fields])
    frame["event_idx"] = frame["event_idx"].astype("int32")
    frame["depth"] = frame["depth"].astype("Int32")
    return frame


class SessionTracker(StatefulProcessor):
    """Moves the session of one ``session_id`` forward with every micro-batch."""

    def __init__(self, idle_ms: int) -> None:
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.requests = handle.getMapState("requests", "rid string", REQUEST_SCHEMA)
        self.continued = handle.getMapState("continued", "rid string", "since int, has_one boolean")
        self.now = handle.getValueState("now", "size int, last_seen long, events int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.now.exists()
        size, last_seen, events = self.now.get() if known else (0, None, 0)
        tree = SessionTree(StoredMap(self.requests), StoredMap(self.continued), size)
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["submitted_at", "rid"], kind="stable")
        out, last_seen, events = advance_session(key[0], tree, last_seen, events, batch, self.idle_ms)
        self.now.update((tree.size, last_seen, events))
        if not known:
            self.handle.registerTimer(max(last_seen + self.idle_ms, timerValues.getCurrentWatermarkInMs() + 1))
        if out:
            yield _frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        size, last_seen, events = self.now.get()
        if last_seen + self.idle_ms > timerValues.getCurrentWatermarkInMs():
            self.handle.registerTimer(last_seen + self.idle_ms)  # requests have come since the timer was set
            return
        self.requests.clear()
        self.continued.clear()
        self.now.clear()
        if size:
            yield _frame([_close_row(key[0], events, last_seen + self.idle_ms)])

    def close(self) -> None:
        pass


def session_inputs(requests: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """The columns a session needs; token-id inputs become space-joined text.

    ``requests`` has the columns of stored generation requests and may have ``finished`` and
    ``drop_output``; without them every request has finished and no reply is dropped.
    ``replies`` has ``rid`` (once each) and ``output``.
    """
    flag = lambda name, default: F.col(name) if name in requests.columns else F.lit(default).alias(name)
    rows = requests.where(F.col("session_id").isNotNull()).select(
        "session_id", "rid", "parent_rid", "session_offset", "replace", "submitted_at", flag("finished", True), flag("drop_output", False),
        F.coalesce(F.col("text"), F.array_join(F.col("input_ids").cast("array<string>"), " ")).alias("input"),
    )
    return rows.withColumn("output", F.lit(None).cast("string")) if replies is None else rows.join(replies, "rid", "left")


def track_sessions(requests: DataFrame, replies: DataFrame | None = None, idle: str = "7 days", lateness: str = "1 hour") -> DataFrame:
    """Session events from a stream of requests (append mode, one row per request and close).

    ``requests`` and ``replies`` are as in ``session_inputs``; the replies may be a stored table.
    ``idle`` is how long a session stays open without a request; ``lateness`` is the
    watermark delay on ``submitted_at``.
    """
    rows = session_inputs(requests.withWatermark("submitted_at", lateness), replies)
    return rows.groupBy("session_id").transformWithStateInPandas(
        SessionTracker(interval_ms(idle)), outputStructType=SESSION_EVENT_SCHEMA, outputMode="append", timeMode="EventTime"
    )


def interval_ms(interval: str) -> int:
    """Milliseconds in an interval such as ``"7 days"`` or ``"90 minutes"``."""
    units = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000,
             "week": 604_800_000}
    amount, unit = interval.split()
    return int(float(amount) * units[unit.lower().rstrip("s")])
