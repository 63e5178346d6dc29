"""Parsing serving text logs and captured server-sent event bodies into tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _field(line: Column, label: str, cast: str) -> Column:
    """The number after ``label: `` in a log line, typed; null when absent."""
    pattern = r"(?:^|[\s,.])" + re.escape(label) + r": ([-0-9.]+)"
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit("")).try_cast(cast)


def parse_server_logs(lines: DataFrame, column: str = "value") -> DataFrame:
    """Scheduler prefill and decode log lines to typed counts.

    Lines look like ``[2026-05-04 10:00:00] Prefill batch. #new-seq: 1, #new-token: 12,
    #cached-token: 0, token usage: 0.01, #running-req: 0, #queue-req: 0,`` or
    ``... Decode batch. #running-req: 3, #token: 812, token usage: 0.02,
    gen throughput (token/s): 41.20, #queue-req: 0,``.  Other lines are dropped.
    """
    line = F.col(column)
    kind = F.when(line.contains("Prefill batch."), F.lit("prefill")).when(
        line.contains("Decode batch."), F.lit("decode")
    )
    ts = F.to_timestamp(F.regexp_extract(line, r"^\[([0-9-]+ [0-9:.]+)\]", 1), "yyyy-MM-dd HH:mm:ss")
    return lines.where(kind.isNotNull()).select(
        ts.alias("ts"),
        kind.alias("kind"),
        _field(line, "#new-seq", "int").alias("new_seq"),
        _field(line, "#new-token", "int").alias("new_tokens"),
        _field(line, "#cached-token", "int").alias("cached_tokens"),
        _field(line, "#running-req", "int").alias("running_req"),
        _field(line, "#queue-req", "int").alias("queue_req"),
        _field(line, "#token", "int").alias("tokens"),
        _field(line, "token usage", "double").alias("token_usage"),
        _field(line, "gen throughput (token/s)", "double").alias("gen_throughput"),
        _field(line, "accept len", "double").alias("accept_len"),
    )


DONE_MARKER = "[DONE]"


def read_stream_captures(bodies: DataFrame, body: str = "body", mode: str = "mode", key: str = "rid") -> DataFrame:
    """Captured server-sent event bodies to ordered chunk rows.

    Each body holds ``data: {json}`` events separated by blank lines; events after
    the first ``data: [DONE]`` are ignored.  The event JSON carries ``text``; with
    cumulative text (mode ``cumulative``) each chunk becomes the delta over the
    previous one.  Output: key, ``seq`` (0-based event order), ``text``.
    """
    events = bodies.select(
        key, mode, F.posexplode(F.split(F.col(body), r"\n\n")).alias("seq", "event")
    ).withColumn("payload", F.regexp_extract("event", r"^data: ?(.*)$", 1)).where(
        F.col("event").startswith("data:")
    )
    done_at = F.min(F.when(F.col("payload") == DONE_MARKER, F.col("seq"))).over(Window.partitionBy(key))
    kept = events.withColumn("_done", done_at).where(
        F.col("_done").isNull() | (F.col("seq") < F.col("_done"))
    )
    text = F.get_json_object("payload", "$.text")
    with_text = kept.withColumn("_text", text)
    prev = F.lag("_text").over(Window.partitionBy(key).orderBy("seq"))
    delta = F.when(
        (F.col(mode) == "cumulative") & prev.isNotNull() & F.col("_text").startswith(prev),
        F.substring(F.col("_text"), F.length(prev) + 1, F.lit(1 << 30)),
    ).otherwise(F.col("_text"))
    ordered = with_text.withColumn("text", delta)
    renumbered = ordered.withColumn("seq", (F.row_number().over(Window.partitionBy(key).orderBy("seq")) - 1).cast("int"))
    return renumbered.select(key, "seq", "text", F.get_json_object("payload", "$.finished").cast("boolean").alias("finished"))
