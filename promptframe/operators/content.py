"""Message content, harmony-style channel transcripts, synthetic corpora and
request stage timings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

IMAGE_PLACEHOLDER = "<image>"


def flatten_content(
    df: DataFrame, text: str = "text", images: str = "image_urls", mode: str = "placeholders",
    placeholder: str = IMAGE_PLACEHOLDER,
) -> DataFrame:
    """Multi-part content (text plus media URLs) flattened for a text-only prompt.

    ``text`` mode keeps the text parts joined by one space.  ``placeholders`` mode
    keeps one placeholder per media part: missing placeholders are prepended, one
    per line, and more placeholders than media parts is an error.  Media URLs
    move to ``media_urls`` in part order.
    """
    urls = F.coalesce(F.col(images), F.array().cast("array<string>"))
    n = F.size(urls)
    body = F.coalesce(F.col(text), F.lit(""))
    if mode == "text":
        return df.withColumn("flat_text", F.trim(body)).withColumn("media_urls", F.array().cast("array<string>")).withColumn(
            "error", F.lit(None).cast("string")
        )
    if mode != "placeholders":
        raise ValueError(f"unknown mode {mode!r}")
    present = F.regexp_count(body, F.lit(placeholder.replace("<", "\\<").replace(">", "\\>")))
    missing = F.greatest(n - present, F.lit(0))
    prefix = F.array_join(F.array_repeat(F.lit(placeholder + "\n"), missing.cast("int")), "")
    return (
        df.withColumn("flat_text", F.concat(prefix, body))
        .withColumn("media_urls", urls)
        .withColumn("error", F.when(present > n, F.lit("more placeholders than media parts")))
    )


# Channel-tagged transcript markers: start, channel, optional recipient, message, end.
CHANNEL_PATTERN = (
    r"(?s)<\|channel\|>(analysis|commentary|final)(?:\s+to=([\w.\-]+))?.*?<\|message\|>(.*?)"
    r"(<\|end\|>|<\|call\|>|<\|return\|>|$)"
)


def split_channels(outputs: DataFrame, text: str = "text") -> DataFrame:
    """Channel-tagged transcripts to ordered events.

    ``analysis`` is reasoning; ``commentary`` and ``final`` are normal text; a
    commentary block addressed ``to=`` a tool and ended by the call marker is a
    tool call (its name without a ``functions.`` prefix, the message as
    arguments).  Text without channel tags is one normal event.
    """
    blocks = F.regexp_extract_all(F.col(text), F.lit(CHANNEL_PATTERN), 0)
    events = F.transform(
        blocks,
        lambda b: F.struct(
            F.regexp_extract(b, CHANNEL_PATTERN, 1).alias("channel"),
            F.nullif(F.regexp_extract(b, CHANNEL_PATTERN, 2), F.lit("")).alias("to"),
            F.regexp_extract(b, CHANNEL_PATTERN, 3).alias("content"),
            F.regexp_extract(b, CHANNEL_PATTERN, 4).alias("end"),
        ),
    )
    plain = F.array(F.struct(
        F.lit("final").alias("channel"), F.lit(None).cast("string").alias("to"), F.col(text).alias("content"),
        F.lit("").alias("end"),
    ))
    chosen = F.when(F.size(blocks) > 0, events).otherwise(plain)
    exploded = outputs.select("*", F.posexplode(chosen).alias("event_idx", "e"))
    is_call = (F.col("e.channel") == "commentary") & F.col("e.to").isNotNull() & (F.col("e.end") == "<|call|>")
    kind = F.when(is_call, F.lit("tool_call")).when(F.col("e.channel") == "analysis", F.lit("reasoning")).otherwise(
        F.lit("text")
    )
    return exploded.select(
        "*", kind.alias("kind"),
        F.when(is_call, F.regexp_replace(F.col("e.to"), r"^functions\.", "")).alias("name"),
        F.col("e.content").alias("content"),
    ).drop("e").withColumn("event_idx", F.col("event_idx").cast("int"))


def _unit_hash(*cols: Column) -> Column:
    """A repeatable number in [0, 1) from the given values."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)


def synthesize_requests(
    keys: DataFrame, key: str = "rid", max_len: int = 256, ratio: float = 0.5, vocab: int = 32000,
    groups: int = 0, system_len: int = 64, seed: int = 0,
) -> DataFrame:
    """A synthetic request per key row: lengths uniform in [max_len * ratio, max_len].

    Token ids are ``(offset + j) mod vocab`` with a per-request offset from a hash
    of (seed, key).  With ``groups`` > 0 each request belongs to a group whose
    ``system_len`` shared ids come first, as when many requests share a system
    prompt.  Everything is a hash of (seed, key), so the corpus is the same on
    every run and any partitioning.
    """
    lo = int(max_len * ratio)
    length = (F.lit(lo) + F.floor(_unit_hash(F.lit(seed), F.col(key), F.lit("len")) * (max_len - lo + 1))).cast("int")
    offset = F.floor(_unit_hash(F.lit(seed), F.col(key), F.lit("off")) * vocab).cast("int")
    body = F.transform(F.sequence(F.lit(0), length - 1), lambda j: F.pmod(offset + j, F.lit(vocab)))
    out = keys.select(F.col(key), length.alias("input_len"), body.alias("input_ids"))
    if groups > 0:
        group = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit("group")), F.lit(groups)).cast("int")
        shared = F.transform(F.sequence(F.lit(0), F.lit(system_len - 1)), lambda j: F.pmod(group * 7919 + j, F.lit(vocab)))
        out = out.withColumn("group", group).withColumn("input_ids", F.concat(shared, F.col("input_ids"))).withColumn(
            "input_len", F.size("input_ids")
        )
    return out


def repeated_length(before: str, piece: str) -> int:
    """Length of the longest start of ``piece`` that ``before`` ends with.

    The borders of ``piece`` (its starts that are also its ends) are found as the text is
    read, so each character is looked at about once, however the pieces repeat.
    """
    if not piece or not before:
        return 0
    borders, matched = [0], 0
    for char in piece[1:]:
        while matched and piece[matched] != char:
            matched = borders[matched - 1]
        matched += piece[matched] == char
        borders.append(matched)
    matched = 0
    for char in before[-len(piece) :]:
        if matched == len(piece):
            matched = borders[-1]
        while matched and piece[matched] != char:
            matched = borders[matched - 1]
        matched += piece[matched] == char
    return matched


def join_pieces(pieces: list[str]) -> str:
    """Text of pieces in order, each without its longest start that repeats the end of the text before it."""
    text: list[str] = []
    for piece in pieces:
        needed, end = len(piece), []
        for part in reversed(text):  # as much of the end as the piece is long
            if needed <= 0:
                break
            end.append(part)
            needed -= len(part)
        text.append(piece[repeated_length("".join(reversed(end)), piece) :])
    return "".join(text)


@F.pandas_udf(StringType())
def join_overlapping(pieces: pd.Series) -> pd.Series:
    """``join_pieces`` for every row's array of pieces."""
    return pieces.map(join_pieces)


def merge_overlapping_chunks(chunks: DataFrame) -> DataFrame:
    """One text per ``rid`` from its pieces (``seq``, ``text``), whose starts may repeat what came before.

    The pieces of one response are joined in one row, so a row is as long as its response.
    """
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return chunks.groupBy("rid").agg(pieces.alias("_pieces")).select("rid", join_overlapping(F.transform("_pieces", lambda p: p["text"])).alias("text"))
