"""Chat records of any layout turned into marked-up training text.

Dumps write conversations in many shapes: lists of messages, prompts with completions,
instructions, single logged turns.  Records of one shape have the same nested field
paths, so a hash of the paths tells shapes apart and picks the layout, a plain
description of where roles and texts lie.  Turns are then written between the template's
marks.  Marks inside a text are escaped, so the written text can be read back as it was.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line end inside a role.
LINE = "<|line|>"
#: Characters of one written part; only longer conversations have several, and a turn is never cut.
PART_CHARS = 1 << 20


@dataclass(frozen=True)
class Layout:
    """Where one shape of record keeps its turns.

    With ``turns``, that field lists them, and ``role`` and ``text`` are fields of each; an
    empty ``turns`` means that the record itself is one turn, whose number is in
    ``position``.  Without it, ``fields`` names the role of every text field in order;
    neighbours of one role make one turn, and blank ones may be missing.
    """

    name: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    position: str = "turn"
    fields: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = frozenset()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        """Field paths that a record of this layout has."""
        if self.turns is None:
            return {path for path, _ in self.fields} - self.optional
        before = f"{self.turns}[]." if self.turns else ""
        return {before + self.role, before + self.text}


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout("messages", turns="messages"),
    Layout("speakers", turns="conversations", role="from", text="value", roles=SPEAKERS),
    Layout("logged turn", turns="", text="text"),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=frozenset(["system", "input"])),
    Layout("prompt", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("prompt with response", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("question", fields=(("question", "user"), ("answer", "assistant"))),
)


def field_paths(record: Any) -> list[str]:
    """Paths of all values of a record in order of spelling, with ``[]`` for the items of a list."""
    found, left = set(), [("", record)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            found.update(f"{path}.{name}" for name in value)
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(path + "[]", inner) for inner in value]
    return sorted(path[1:] for path in found)


def _plain(value: Any) -> str:
    """Text of a value: nothing for null, the text parts of a list of parts, else its JSON."""
    if isinstance(value, list):
        return "".join(_plain(part.get("text") if isinstance(part, dict) else part) for part in value)
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def read_record(record: dict, layout: Layout) -> list[tuple[int | None, str, str]]:
    """Position, role and text of every turn of a record."""
    if layout.turns is None:
        turns: list[tuple[str, str]] = []
        for path, role in layout.fields:
            text = _plain(record.get(path))
            if turns and turns[-1][0] == role:
                turns[-1] = (role, "\n\n".join(filter(None, [turns[-1][1], text])))
            elif text or path not in layout.optional:
                turns.append((role, text))
        return [(at, *turn) for at, turn in enumerate(turns)]
    named = lambda turn: (layout.roles.get(role := _plain(turn.get(layout.role)), role), _plain(turn.get(layout.text)))
    if not layout.turns:
        return [(record.get(layout.position), *named(record))]
    return [(at, *named(turn)) for at, turn in enumerate(record[layout.turns]) if isinstance(turn, dict)]


def to_turns(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn of every JSON record, whatever its layout.

    Returns ``conv_id``, ``position``, ``role``, ``text``, ``layout`` and ``fingerprint``.
    Missing roles and texts are empty.  Of several layouts that fit a shape the first
    counts.  A record that fits none, or isn't a JSON object, gives one row with a null
    ``layout`` and the record as its text; its fingerprint helps to describe the new shape.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, Layout | None] = {}
        for batch in batches:
            rows = []
            for conv_id, raw in zip(batch["conv_id"].to_pylist(), batch["record"].to_pylist()):
                try:
                    record = json.loads(raw or "")
                except (ValueError, RecursionError):
                    record = None
                paths = field_paths(record)
                shape = xxhash.xxh3_64_hexdigest("\n".join(paths).encode("utf-8", "surrogatepass"))
                if shape not in shapes:
                    shapes[shape] = next((layout for layout in layouts if layout.paths() <= set(paths)), None) if isinstance(record, dict) else None
                if layout := shapes[shape]:
                    rows += [(conv_id, *turn, layout.name, shape) for turn in read_record(record, layout)]
                else:
                    rows.append((conv_id, None, None, raw, None, shape))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("layout", pa.string()), ("fingerprint", pa.string())])
    rows = records.select(F.col(id_col).cast("long").alias("conv_id"), F.col(record_col).alias("record"))
    return rows.mapInArrow(read, "conv_id long, position long, role string, text string, layout string, fingerprint string")


def escape(text: str) -> str:
    """``text`` without any ``<|``: each one gets a further backslash between its characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def read_chat(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a written part."""
    turns = [turn.removesuffix(END + "\n").partition("\n") for turn in text.split(START)[1:]]
    return [(unescape(role.replace(LINE, "\n")), unescape(said)) for role, _, said in turns]


def format_chats(turns: DataFrame, learnt_role: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """Conversations in the template, with the spans that a model learns from.

    Takes ``conv_id``, ``position``, ``role`` and ``text``; turns go by position, ties by
    role and text, and null roles and texts are empty.  Returns ``conv_id``, ``part``,
    ``text``, ``loss`` (start and end of every text of ``learnt_role``, in characters of
    the part) and ``whole``.  A conversation has several parts, with ascending numbers,
    only where it is long or where two tasks share it; ``whole`` is true where the row is
    known to hold all of it.  So even one that has most of all turns is written in pieces
    by many tasks.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.list_(span)), ("whole", pa.bool_())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows: list[dict] = []
        held = size = 0
        current: int | None = None
        marked: list[str] = []
        loss: list[dict] = []
        opened = False  # whether the current conversation is known to start here

        def close(ended: bool) -> None:
            nonlocal number, marked, loss, size, opened
            rows.append({"conv_id": current, "part": number, "text": "".join(marked), "loss": loss, "whole": opened and ended})
            number, marked, loss, size, opened = number + 1, [], [], 0, ended

        for batch in batches:
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if marked and (conv_id != current or size >= part_chars):
                    close(conv_id != current)
                current = conv_id
                head, said = f"{START}{escape(role).replace(chr(10), LINE)}\n", escape(text)
                if role == learnt_role:
                    loss.append({"start": size + len(head), "end": size + len(head) + len(said)})
                marked += [head, said, END + "\n"]
                size += len(head) + len(said) + len(END) + 1
                held += len(said)
                if held >= part_chars and rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if marked:
            close(False)
        yield pa.RecordBatch.from_pylist(rows, schema)

    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", "position", empty("role"), empty("text")).repartitionByRange("conv_id", "position")
    ordered = rows.sortWithinPartitions("conv_id", "position", "role", "text").drop("position")
    return ordered.mapInArrow(write, "conv_id long, part long, text string, loss array<struct<start:int,end:int>>, whole boolean")
