"""Request sessions resolved in batch: what each request of a session tree really sends to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.tables import cut_lineage


#: The token that starts a sequence; a continued request does not repeat it.
START_TOKEN = 1


def token_requests(requests: DataFrame) -> DataFrame:
    """Recorded requests with ``arrived_at``, ``input_ids`` and ``output_ids``, as ``resolve_sessions`` takes them."""
    starts = F.col("parent_rid").isNotNull() & (F.try_element_at("input_ids", F.lit(1)) == START_TOKEN)
    return requests.select(
        "rid", "session_id", "parent_rid", "session_offset", "replace", "drop_output", F.col("arrived_at").alias("at"),
        F.when(starts, F.slice("input_ids", F.lit(2), F.size("input_ids"))).otherwise(F.col("input_ids")).alias("input"),
        F.col("output_ids").alias("output"), F.col("output_ids").isNotNull().alias("finished"),
    )


def first_replies(outputs: DataFrame) -> DataFrame:
    """``rid`` and ``output`` of each request's first sample, from stored completions."""
    return outputs.where(F.col("sample_idx") == 0).groupBy("rid").agg(F.min("text").alias("output"))


def session_usage(requests: DataFrame) -> DataFrame:
    """Tokens that each session sent and received, from recorded requests of whole sessions.

    Returns ``session_id``, ``requests``, ``aborted`` and, over those that weren't aborted,
    ``context_tokens``, the ``history_tokens`` among them that a parent had already,
    ``output_tokens`` and ``longest_context``.
    """
    asked = token_requests(requests)
    tokens = asked.select("rid", F.coalesce(F.size("input"), F.lit(0)).alias("new"), F.greatest(F.coalesce(F.size("output"), F.lit(0)), F.lit(0)).alias("out"))
    context = F.when(F.col("status") == "ok", F.size("context"))
    total = lambda value: F.coalesce(F.sum(F.when(F.col("status") == "ok", value)), F.lit(0)).cast("long")
    return resolve_sessions(asked).join(tokens, "rid").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "aborted").alias("aborted"),
        total(F.size("context")).alias("context_tokens"), total(F.size("context") - F.greatest("new", F.lit(0))).alias("history_tokens"),
        total(F.col("out")).alias("output_tokens"), F.coalesce(F.max(context), F.lit(0)).cast("long").alias("longest_context"),
    )


def resolve_sessions(requests: DataFrame) -> DataFrame:
    """Full context of each request in its session tree.

    ``requests``: ``rid`` (unique), ``session_id``, ``parent_rid``, ``session_offset``,
    ``replace``, ``at`` (arrival), ``input`` and ``output`` (both text or both token ids),
    ``finished`` and ``drop_output``; nulls in flags count as false, in texts as empty.

    A request without a parent starts from nothing.  Any other continues its parent's
    context and output (without the output if ``drop_output``), cut to the first
    ``session_offset`` places if that is above 0.  A request with ``replace`` first drops
    what was there: all below its parent, or the whole session if it names none.  A request
    is ``aborted``, and changes nothing, if its parent is unknown, in another session, dropped
    or not there yet, or if the parent has not finished and is not being replaced.

    Returns ``rid, session_id, context, depth, status, replace``.  Trees are resolved level
    by level, all sessions at once, so the number of rounds is the depth of the deepest tree.
    """
    is_text = isinstance(requests.schema["input"].dataType, T.StringType)
    nothing = F.lit("") if is_text else F.array().cast(requests.schema["input"].dataType)
    head = F.substring if is_text else F.slice
    rows = requests.select(
        "rid", "session_id", "parent_rid", F.struct("at", "rid").alias("turn"),
        F.coalesce("replace", F.lit(False)).alias("replace"), F.coalesce("drop_output", F.lit(False)).alias("drop_output"),
        F.coalesce("session_offset", F.lit(0)).alias("offset"), F.coalesce("finished", F.lit(False)).alias("finished"),
        F.coalesce("input", nothing).alias("input"), F.coalesce("output", nothing).alias("output"),
    )
    # A request stays until the next one beside it that replaces, or until its parent goes.
    later = Window.partitionBy("session_id", "parent_rid").orderBy(F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = F.min(F.when(F.col("replace"), F.col("turn"))).over(later)
    kept = ["rid", "session_id", "turn", "replace", "finished", "output"]

    roots = rows.where(F.col("parent_rid").isNull())
    level = cut_lineage(roots.select(*kept, F.col("input").alias("context"), F.lit(0).alias("depth"), replaced.alias("gone")))
    resolved = level
    pending = cut_lineage(rows.where(F.col("parent_rid").isNotNull()))
    while not level.isEmpty():
        parents = level.select(
            F.col("rid").alias("parent_rid"), "session_id", F.col("turn").alias("p_turn"), F.col("gone").alias("p_gone"),
            F.col("finished").alias("p_finished"), F.col("context").alias("p_context"), F.col("output").alias("p_output"), F.col("depth").alias("p_depth"),
        )
        there = (F.col("turn") > F.col("p_turn")) & (F.col("p_gone").isNull() | (F.col("turn") < F.col("p_gone")))
        linked = pending.join(parents, ["session_id", "parent_rid"]).where(there & (F.col("p_finished") | F.col("replace")))
        before = F.when(F.col("drop_output"), F.col("p_context")).otherwise(F.concat("p_context", "p_output"))
        before = F.when(F.col("offset") > 0, head(before, F.lit(1), F.greatest("offset", F.lit(0)))).otherwise(before)
        level = cut_lineage(linked.select(
            *kept, F.concat(before, F.col("input")).alias("context"), (F.col("p_depth") + 1).alias("depth"),
            F.least("p_gone", replaced).alias("gone"),
        ))
        resolved = resolved.unionByName(level)
        pending = cut_lineage(pending.join(level.select("rid"), "rid", "left_anti"))
    done = resolved.select("rid", "session_id", "context", "depth", F.lit("ok").alias("status"), "replace")
    aborted = pending.select(
        "rid", "session_id", F.lit(None).cast(requests.schema["input"].dataType).alias("context"),
        F.lit(None).cast("int").alias("depth"), F.lit("aborted").alias("status"), "replace",
    )
    return done.unionByName(aborted)
