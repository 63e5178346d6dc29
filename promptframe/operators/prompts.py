"""Prompt construction: lettered multiple-choice prompts, few-shot blocks,
option shuffles, fill-in-the-middle prompts and document truncation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.text import whitespace_tokens

# Instruction line of multiple-choice prompts: the reply must end with "Answer: X".
CHOICE_INSTRUCTION = (
    "Answer the following multiple choice question. The last line of your response should be of the following "
    "format: 'Answer: $LETTER' (without quotes) where LETTER is one of ABCD. Think step by step before answering."
)


def option_letter(i: Column) -> Column:
    """Letter of a 0-based option index: A for 0, B for 1, ..."""
    return F.char(F.lit(65) + i)


def render_choice_prompts(items: DataFrame, instruction: str = CHOICE_INSTRUCTION) -> DataFrame:
    """Instruction, blank line, question, blank line, then one ``X) option`` line per option."""
    lines = F.transform("options", lambda o, i: F.concat(option_letter(i), F.lit(") "), o))
    prompt = F.concat_ws("\n", F.lit(instruction), F.lit(""), F.col("question"), F.lit(""), F.array_join(lines, "\n"))
    return items.withColumn("prompt", prompt)


def permute_choices(items: DataFrame, seed: int, trials: int) -> DataFrame:
    """Options shuffled per (item, trial) repeatably, with the gold letter recomputed.

    The order sorts options by a hash of (seed, item_id, trial_index, option
    position), so it depends only on those values, never on partitioning.
    """
    expanded = items.withColumn("trial_index", F.explode(F.sequence(F.lit(0), F.lit(trials - 1)))).withColumn(
        "trial_index", F.col("trial_index").cast("int")
    )
    keyed = F.transform(
        "options",
        lambda o, i: F.struct(
            F.xxhash64(F.lit(seed), F.col("item_id"), F.col("trial_index"), i).alias("h"), i.alias("i"), o.alias("o")
        ),
    )
    shuffled = expanded.withColumn("_s", F.array_sort(keyed))
    gold_idx = F.when(
        (F.length("gold") == 1) & F.col("gold").between("A", "Z"), F.ascii("gold") - 65
    )
    new_pos = F.array_position(F.transform("_s", lambda x: x["i"]), gold_idx)
    gold = F.when(gold_idx.isNotNull() & (gold_idx < F.size("options")) & (new_pos > 0), option_letter(new_pos - 1))
    return shuffled.select(
        "*", F.transform("_s", lambda x: x["o"]).alias("_options"), gold.alias("_gold")
    ).drop("_s", "options", "gold").withColumnRenamed("_options", "options").withColumnRenamed("_gold", "gold")


def attach_few_shot(
    questions: DataFrame, examples: DataFrame, k: int = 5, budget: int = 1536, by: str = "subject"
) -> DataFrame:
    """Prepend worked examples of the question's group, dropping from the end to fit a budget.

    Examples render as ``question``, newline, ``Answer: gold``, blank line.  For
    each group the block is its first j examples in ``item_id`` order, with j the
    largest value <= k whose block has at most ``budget`` whitespace tokens.  The
    blocks are built once per group (a small table) and joined to the questions.
    """
    text = F.concat(F.col("question"), F.lit("\nAnswer: "), F.coalesce(F.col("gold"), F.lit("")), F.lit("\n\n"))
    first_k = examples.withColumn("_r", F.row_number().over(Window.partitionBy(by).orderBy("item_id"))).where(
        F.col("_r") <= k
    )
    shots = first_k.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct("item_id", text.alias("t"), whitespace_tokens(text).alias("n")))).alias("ex")
    )
    running = F.transform("ex", lambda e, i: F.aggregate(F.slice("ex", 1, i + 1), F.lit(0), lambda acc, x: acc + x["n"]))
    j = F.size(F.filter(running, lambda s: s <= budget))
    blocks = shots.select(
        by,
        j.cast("int").alias("n_shots"),
        F.array_join(F.transform(F.slice("ex", 1, j), lambda e: e["t"]), "").alias("block"),
    )
    joined = questions.join(blocks, by, "left")
    return joined.select(
        "*",
        F.concat(F.coalesce(F.col("block"), F.lit("")), F.col("question"), F.lit("\nAnswer:")).alias("prompt"),
    ).withColumn("n_shots", F.coalesce(F.col("n_shots"), F.lit(0)).cast("int")).drop("block")


# Fill-in-the-middle marker strings (prefix, suffix and middle markers).
FIM_MARKERS = {"pre": "<fim_prefix>", "suf": "<fim_suffix>", "mid": "<fim_middle>"}


def render_fim(df: DataFrame, prefix: str, suffix: str, markers: Mapping[str, str] = FIM_MARKERS, order: str = "psm") -> DataFrame:
    """Fill-in-the-middle prompts; an empty suffix passes the prefix through unchanged."""
    pre, suf, mid = F.lit(markers["pre"]), F.lit(markers["suf"]), F.lit(markers["mid"])
    p, s = F.col(prefix), F.col(suffix)
    if order == "psm":
        body = F.concat(pre, p, suf, s, mid)
    elif order == "spm":
        body = F.concat(pre, suf, s, mid, p)
    else:
        raise ValueError(f"unknown order {order!r}")
    return df.withColumn("prompt", F.when(F.coalesce(F.length(s), F.lit(0)) == 0, p).otherwise(body))


def truncate_documents(docs: DataFrame, budget: int, text: str = "text") -> DataFrame:
    """Shorten texts to an approximate token budget by their character-per-token ratio.

    Double newlines become single ones first; then a text of t > budget tokens
    and c characters keeps its first floor(budget / t * c) characters.
    """
    cleaned = F.replace(F.col(text), F.lit("\n\n"), F.lit("\n"))
    t = whitespace_tokens(cleaned)
    c = F.length(cleaned)
    keep = F.floor(F.lit(float(budget)) / t * c).cast("int")
    return docs.withColumn(text, F.when(t <= budget, cleaned).otherwise(F.substring(cleaned, F.lit(1), keep)))


def head_per_group(df: DataFrame, by: str, order: str, n: int) -> DataFrame:
    """First n rows per group by ``order`` with their rank.

    Spark plans ``row_number() <= n`` as a window group limit: each task keeps at
    most n rows per group before the shuffle, so a large group costs little.
    """
    w = Window.partitionBy(by).orderBy(order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


# What stands around a document and its question, and what is asked of a document that
# comes without questions; its target is the document itself.
DOCUMENT_PROMPT_PREFIX = "Document:\n"
DOCUMENT_QUESTION_JOIN = "\n\nTask: "
SUMMARY_QUESTION = "Give a summary of this document."


def expand_document_questions(
    docs: DataFrame, qa: DataFrame | None = None, shared_prefix: bool = False, multiturn: bool = True
) -> DataFrame:
    """Chat turns from long documents and their question / answer pairs.

    ``docs``: ``doc_id``, ``text``.  ``qa``: ``doc_id``, ``q_idx`` (0-based order),
    ``question``, ``answer``; ``None`` means no document has questions.  Output:
    ``doc_id``, ``turn``, ``prompt``, ``target``.

    The document goes before the first question, or before every question with
    ``shared_prefix``; later questions are turns of their own when
    ``multiturn`` (else dropped).  A document without questions (a left anti
    join) gets one summary turn.  Only the turns that carry the document are
    joined with it, so a document with many questions is not copied to each.
    """
    text = docs.select("doc_id", "text")

    def with_document(question: Column) -> Column:
        return F.concat(F.lit(DOCUMENT_PROMPT_PREFIX), F.col("text"), F.lit(DOCUMENT_QUESTION_JOIN), question)

    summaries = text
    parts = []
    if qa is not None:
        pairs = qa.select("doc_id", "q_idx", "question", "answer")
        summaries = text.join(pairs.select("doc_id"), "doc_id", "left_anti")
        carried = pairs if shared_prefix else pairs.where(F.col("q_idx") == 0)
        parts.append(carried.join(text, "doc_id").select(
            "doc_id", F.col("q_idx").cast("int").alias("turn"), with_document(F.col("question")).alias("prompt"),
            F.col("answer").alias("target"),
        ))
        if multiturn and not shared_prefix:
            parts.append(pairs.where(F.col("q_idx") > 0).select(
                "doc_id", F.col("q_idx").cast("int").alias("turn"), F.col("question").alias("prompt"),
                F.col("answer").alias("target"),
            ))
    parts.append(summaries.select(
        "doc_id", F.lit(0).alias("turn"), with_document(F.lit(SUMMARY_QUESTION)).alias("prompt"),
        F.col("text").alias("target"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def render_template(df: DataFrame, template: str, name: str = "prompt") -> DataFrame:
    """Add ``name``: ``template`` with each ``{column}`` replaced by that column's value.

    The template is split once into literal pieces and column references, so the
    row work is a single ``concat`` in generated code.  ``{{`` and ``}}`` stand
    for literal braces; a null value renders as an empty string.
    """
    import re

    pieces = []
    pos = 0
    for m in re.finditer(r"\{\{|\}\}|\{(\w+)\}", template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        if m.group(1) is None:
            pieces.append(F.lit(m.group(0)[0]))
        else:
            if m.group(1) not in df.columns:
                raise ValueError(f"template names unknown column {m.group(1)!r}")
            pieces.append(F.coalesce(F.col(m.group(1)).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return df.withColumn(name, F.concat(*pieces) if pieces else F.lit(""))
