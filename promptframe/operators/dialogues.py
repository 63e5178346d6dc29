"""Conversation jobs: validating chat dumps, building benchmark request sets,
turn histories and rendering conversations into prompts.

Conversations stay one row each with their turns as an array, so every step here
is a per-row array expression: no shuffle is needed beyond removing repeated
dump rows, and a very long conversation never meets another one in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.text import strip, whitespace_tokens

# Role spellings in chat dumps and the role each one stands for.
ROLE_NAMES = {
    "human": "user",
    "user": "user",
    "gpt": "assistant",
    "assistant": "assistant",
    "system": "system",
}


def normalized_role(raw: Column) -> Column:
    """Canonical role of a dump role: trimmed, case-insensitive; null when unknown."""
    key = F.lower(strip(raw))
    expr = F.lit(None).cast("string")
    for spelling, role in reversed(list(ROLE_NAMES.items())):
        expr = F.when(key == spelling, F.lit(role)).otherwise(expr)
    return expr


def checked_dialogues(dialogues: DataFrame) -> DataFrame:
    """One row per conversation with ``turns`` (array of turn, role, text) and ``reason``.

    Repeated dump rows (same conv_id) count once.  ``reason`` is null for a usable
    conversation, else ``empty``, ``unknown_role`` or ``null_value``.
    """
    unique = dialogues.dropDuplicates(["conv_id"])
    turns = F.transform(
        F.col("conversations"),
        lambda x, i: F.struct(
            i.cast("int").alias("turn"), normalized_role(x["from"]).alias("role"), x["value"].alias("text")
        ),
    )
    reason = (
        F.when(F.coalesce(F.size("conversations"), F.lit(0)) <= 0, F.lit("empty"))
        .when(F.exists("turns", lambda t: t["role"].isNull()), F.lit("unknown_role"))
        .when(F.exists("turns", lambda t: t["text"].isNull()), F.lit("null_value"))
    )
    return unique.withColumn("turns", turns).withColumn("reason", reason)


def ingest_dialogues(dialogues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(turn table, quarantine) from raw chat dumps.

    The turn table has one row per turn of every usable conversation; the
    quarantine has the conv_id and reason of every conversation that cannot be used.
    """
    checked = checked_dialogues(dialogues)
    good = checked.where(F.col("reason").isNull())
    turns = good.select("conv_id", F.explode("turns").alias("t")).select(
        "conv_id", F.col("t.turn").alias("turn"), F.col("t.role").alias("role"), F.col("t.text").alias("text")
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("conv_id", "source", "reason")
    return turns, quarantine


def usable_conversations(dialogues: DataFrame) -> DataFrame:
    """Usable conversations with ``turns`` (all) and ``chat`` (system turns set aside)."""
    checked = checked_dialogues(dialogues).where(F.col("reason").isNull())
    return checked.withColumn("chat", F.filter("turns", lambda t: t["role"] != "system"))


def first_turn_pairs(conversations: DataFrame, context_len: int | None = None) -> DataFrame:
    """First two non-system turns as (prompt, completion), pruned by token length.

    Pairs with either side under 2 tokens, or a prompt over ``context_len``, are
    dropped.  Tokens are runs of non-white-space characters.
    """
    pairs = conversations.where(F.size("chat") >= 2).select(
        "conv_id",
        F.col("chat")[0]["text"].alias("prompt"),
        F.col("chat")[1]["text"].alias("completion"),
    )
    sized = pairs.withColumn("prompt_len", whitespace_tokens("prompt")).withColumn(
        "output_len", whitespace_tokens("completion")
    )
    keep = (F.col("prompt_len") >= 2) & (F.col("output_len") >= 2)
    if context_len is not None:
        keep = keep & (F.col("prompt_len") <= context_len)
    return sized.where(keep)


def dialogue_pairs(
    conversations: DataFrame,
    min_prompt_len: int = 4,
    min_output_len: int = 4,
    max_prompt_len: int | None = None,
    max_output_len: int | None = None,
) -> DataFrame:
    """Multi-turn (prompt, completion) pairs within token bounds (inclusive).

    Conversations must start with the user and have an even number, at least 2,
    of non-system turns; turns 2i and 2i+1 form pair i.
    """
    eligible = conversations.where(
        (F.size("chat") >= 2) & (F.size("chat") % 2 == 0) & (F.col("chat")[0]["role"] == "user")
    )
    pairs = F.transform(
        F.sequence(F.lit(0), (F.size("chat") / 2).cast("int") - 1),
        lambda i: F.struct(
            i.alias("pair_idx"),
            F.element_at("chat", i * 2 + 1)["text"].alias("prompt"),
            F.element_at("chat", i * 2 + 2)["text"].alias("completion"),
        ),
    )
    rows = eligible.select("conv_id", F.explode(pairs).alias("p")).select("conv_id", "p.*")
    sized = rows.withColumn("prompt_len", whitespace_tokens("prompt")).withColumn(
        "output_len", whitespace_tokens("completion")
    )
    keep = (F.col("prompt_len") >= min_prompt_len) & (F.col("output_len") >= min_output_len)
    if max_prompt_len is not None:
        keep = keep & (F.col("prompt_len") <= max_prompt_len)
    if max_output_len is not None:
        keep = keep & (F.col("output_len") <= max_output_len)
    return sized.where(keep).withColumn("pair_idx", F.col("pair_idx").cast("int"))


def turn_histories(conversations: DataFrame) -> DataFrame:
    """One row per user turn with the conversation up to and including it."""
    history = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    rows = conversations.select("conv_id", history.alias("all"), F.posexplode("turns").alias("pos", "t"))
    users = rows.where(F.col("t.role") == "user")
    return users.select(
        "conv_id",
        F.col("t.turn").alias("turn"),
        F.slice("all", 1, F.col("pos") + 1).alias("history"),
        (F.col("pos") + 1).cast("int").alias("n_turns"),
    )


# A ChatML-style template: per-role prefix and suffix, the default system text
# and the prefix that opens the assistant's reply.
CHATML_TEMPLATE = {
    "roles": {
        "system": ("<|im_start|>system\n", "<|im_end|>\n"),
        "user": ("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": ("<|im_start|>assistant\n", "<|im_end|>\n"),
    },
    "default_system": "You are a helpful assistant.",
    "generation_prefix": "<|im_start|>assistant\n",
}


# Templates of chat models, and the pattern that a model's name must contain, in any
# case; the first that fits is taken, the last one fits all.
MODEL_TEMPLATES = [
    ("vicuna", {
        "roles": {"system": ("", " "), "user": ("USER:", " "), "assistant": ("ASSISTANT:", "</s>")},
        "generation_prefix": "ASSISTANT:",
    }),
    ("mixtral.*instruct", {
        "roles": {"system": ("[SYSTEM_PROMPT] ", " [/SYSTEM_PROMPT]"), "user": ("[INST] ", " [/INST]"), "assistant": ("", " </s><s>")},
        "generation_prefix": "",
    }),
    ("llama-3.*instruct", {
        "roles": {role: (f"<|start_header_id|>{role}<|end_header_id|>\n\n", "<|eot_id|>") for role in ("system", "user", "assistant")},
        "generation_prefix": "<|start_header_id|>assistant<|end_header_id|>\n\n",
    }),
    ("", {
        "roles": {"system": ("SYSTEM:", "\n"), "user": ("USER:", "\n"), "assistant": ("ASSISTANT:", "\n")},
        "generation_prefix": "ASSISTANT:",
    }),
]


def rendered(template: Mapping, continue_final: bool = False) -> Column:
    """The prompt of a conversation's ``turns`` in a role template."""
    roles = template["roles"]

    def part(role: Column, which: int) -> Column:
        expr = F.lit("")
        for name, pair in roles.items():
            expr = F.when(role == name, F.lit(pair[which])).otherwise(expr)
        return expr

    last = F.size("turns") - 1
    pieces = F.transform(
        "turns",
        lambda t, i: F.concat(
            part(t["role"], 0),
            t["text"],
            F.when(
                F.lit(continue_final) & (i == last) & (t["role"] == "assistant"), F.lit("")
            ).otherwise(part(t["role"], 1)),
        ),
    )
    body = F.array_join(pieces, "")
    default = template.get("default_system")
    if default is not None:
        sys_prefix, sys_suffix = roles["system"]
        has_system = F.exists("turns", lambda t: t["role"] == "system")
        body = F.when(has_system, body).otherwise(F.concat(F.lit(sys_prefix + default + sys_suffix), body))
    return body if continue_final else F.concat(body, F.lit(template["generation_prefix"]))


def render_chat(conversations: DataFrame, template: Mapping = CHATML_TEMPLATE, continue_final: bool = False) -> DataFrame:
    """One prompt per conversation from a role template.

    Each turn renders as prefix + text + suffix, in turn order.  Without a system
    turn, the template's default system text (if any) comes first.  Unless
    ``continue_final``, the assistant generation prefix is appended; with it, a
    final assistant turn is left open (its suffix is dropped).
    """
    return conversations.select("conv_id", rendered(template, continue_final).alias("prompt"))


def render_by_model(conversations: DataFrame, templates: Sequence[tuple[str, Mapping]] = MODEL_TEMPLATES) -> DataFrame:
    """One prompt per conversation in the template that the name in ``model`` calls for."""
    prompt = F.coalesce(*[
        F.when(F.regexp_like(F.coalesce("model", F.lit("")), F.lit(f"(?is){pattern}")), rendered(template)) for pattern, template in templates
    ])
    return conversations.select("conv_id", "model", prompt.alias("prompt"))


def transcript(turns: Column) -> Column:
    """Turns written as role in capitals, colon, text and a line feed each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.upper(t["role"]), F.lit(":"), t["text"], F.lit("\n"))), "")


def answer_records(conversations: DataFrame) -> DataFrame:
    """Result record of every conversation that the assistant answered at least once.

    ``answers`` are all its replies, ``output`` the last one and ``prompt`` the transcript
    up to where that one begins; later turns are left out.
    """
    replies = F.filter("turns", lambda t: t["role"] == "assistant")
    answered = conversations.withColumn("_replies", replies).where(F.size("_replies") > 0)
    last = F.element_at("_replies", -1)
    before = F.filter("turns", lambda t: t["turn"] < last["turn"])
    return answered.select(
        F.col("conv_id").alias("question_id"),
        F.transform("_replies", lambda t: t["text"]).alias("answers"),
        F.concat(transcript(before), F.lit("ASSISTANT:")).alias("prompt"),
        last["text"].alias("output"),
    )
