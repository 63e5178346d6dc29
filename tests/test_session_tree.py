"""Session tree moves on hand-built requests, including odd ones."""

from __future__ import annotations

import pandas as pd

from promptframe.streaming.sessions import SessionTree, advance_session, interval_ms


def test_append_branch_offset_and_replace():
    tree = SessionTree()
    assert tree.add("a", None, "hi ", None, False) == ("open", "ok", "hi ", 0)
    assert tree.add("b", "a", "there", None, False) == ("append", "ok", "hi there", 1)
    assert tree.add("c", "a", "you", 0, False) == ("branch", "ok", "hi you", 1)
    assert tree.add("d", "b", "!", 2, False) == ("append", "ok", "hi!", 2)
    # replace under a drops b, c and d
    assert tree.add("e", "a", "again", None, True) == ("replace", "ok", "hi again", 1)
    assert [rid for rid in "abcde" if tree.line(rid)] == ["a", "e"]
    assert tree.add("f", "d", "x", None, False) == ("append", "aborted", None, None)
    assert tree.add("g", None, None, None, False) == ("root", "ok", "", 0)
    assert tree.add("h", None, "new", None, True) == ("replace", "ok", "new", 0)
    assert [rid for rid in "abcdefgh" if tree.line(rid)] == ["h"]


def test_replies_and_repeats():
    tree = SessionTree()
    tree.add("a", None, "hi ", None, False, output="there ")
    assert tree.add("b", "a", "you", None, False, output="!", finished=False) == ("append", "ok", "hi there you", 1)
    assert tree.add("b", "a", "you", None, False) is None
    assert tree.add("c", "a", "x", None, False, drop_output=True)[2] == "hi x"
    assert tree.add("d", "a", "x", 5, False)[2] == "hi thx"
    # b has not finished, so it can only be replaced.
    assert tree.add("e", "b", "z", None, False) == ("append", "aborted", None, None)
    assert tree.add("f", "b", "z", None, True) == ("replace", "ok", "hi there you!z", 2)


def test_idle_gap_closes_before_the_next_request():
    at = pd.to_datetime(["2026-01-01 00:00", "2026-01-01 01:00", "2026-01-20 00:00"])
    rows = pd.DataFrame({
        "rid": ["a", "b", "c"], "parent_rid": [None, "a", "b"], "input": ["p", "q", None],
        "session_offset": [None, None, None], "replace": [None, False, False], "submitted_at": at,
        "output": None, "finished": True, "drop_output": None,
    })
    tree = SessionTree()
    out, last, events = advance_session("s", tree, None, 0, rows, interval_ms("7 days"))
    assert [(r["event"], r["status"]) for r in out] == [
        ("open", "ok"), ("append", "ok"), ("close", "closed"), ("append", "aborted"),
    ]
    assert out[2]["at"] == pd.Timestamp("2026-01-08 01:00")
    assert events == 4 and tree.size == 0 and tree.requests == {}


def test_interval_units():
    assert interval_ms("90 minutes") == 5_400_000
    assert interval_ms("1 day") == 86_400_000
