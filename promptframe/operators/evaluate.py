"""Grading and aggregation of evaluation runs.

Every operator takes and returns a DataFrame.  Aggregations are plain
``groupBy().agg()`` so Spark splits them into partial (map-side) and final steps;
joins to the question table are left to the optimizer, which broadcasts it only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.answers import choice_letter, integer_gold, last_integer
from promptframe.functions.text import sha256_hex


def with_prompt_key(runs: DataFrame) -> DataFrame:
    """Add ``prompt_key``: the prompt id in decimal, else the SHA-256 of the prompt text."""
    return runs.withColumn(
        "prompt_key", F.coalesce(F.col("prompt_id").cast("string"), sha256_hex("prompt"))
    )


def normalize_eval_runs(runs: DataFrame) -> DataFrame:
    """One typed layout with a stable prompt key; every input row is kept."""
    return with_prompt_key(runs).select(
        "category", "trial_index", "prompt_key", "prompt", "output", "correct"
    )


def score_column(runs: DataFrame) -> DataFrame:
    """``score`` = 1.0 when correct, 0.0 when not, null when unknown."""
    return runs.withColumn("score", F.col("correct").cast("double"))


def graded_rows(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Grade choice and math rows against the question table.

    Rows without a prompt id or a matching item, and open-ended items, are not
    graded (inner join plus a suite filter).  Choice rows compare the extracted
    letter with gold exactly; math rows compare the last integer of the output
    with the integer gold.  A null extraction or a null gold is wrong.
    """
    gold = items.select("item_id", "suite", "subject", "lang", "gold").where(
        F.col("suite").isin("choice", "math")
    )
    joined = runs.where(F.col("prompt_id").isNotNull()).join(
        gold, runs["prompt_id"] == gold["item_id"], "inner"
    )
    letter = choice_letter("output")
    value = last_integer("output")
    extracted = F.when(F.col("suite") == "choice", letter).otherwise(value.cast("string"))
    correct = F.when(
        F.col("suite") == "choice", F.coalesce(letter == F.col("gold"), F.lit(False))
    ).otherwise(F.coalesce(value == integer_gold("gold"), F.lit(False)))
    return joined.withColumn("extracted", extracted).withColumn("is_correct", correct)


def accuracy_by_subject(graded: DataFrame) -> DataFrame:
    """Graded rows per run, category and subject, repeats counted."""
    return graded.groupBy("run_id", "category", "subject").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_correct").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def accuracy_rollup(graded: DataFrame) -> DataFrame:
    """Accuracy at (lang, subject), (lang) and overall, with micro and macro means.

    Micro accuracy is correct / n of the group; macro is the unweighted mean of the
    group's subject-level accuracies.  The subject-level aggregate is small (one
    row per language and subject), so the rollup runs over it, not over the rows.
    """
    subject = graded.groupBy("lang", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_correct").alias("n_correct")
    ).withColumn("acc", F.col("n_correct") / F.col("n"))
    leaf = subject.select(
        "lang", "subject", "n", F.col("acc").alias("micro"), F.col("acc").alias("macro")
    )
    upper = subject.rollup("lang").agg(
        F.sum("n").alias("n"),
        (F.sum("n_correct") / F.sum("n")).alias("micro"),
        F.avg("acc").alias("macro"),
    ).select("lang", F.lit(None).cast("string").alias("subject"), "n", "micro", "macro")
    return leaf.unionByName(upper).select(
        "lang", "subject", F.col("n").cast("bigint").alias("n"), "micro", "macro"
    )


def metric_summary(scored: DataFrame, by: Sequence[str], metric: str = "score") -> DataFrame:
    """Mean, population standard deviation, min and max of ``metric`` per group.

    Nulls are skipped; a group with only nulls has n 0 and null statistics.
    """
    m = F.col(metric)
    return scored.groupBy(*by).agg(
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_pop(m).alias("std"),
        F.min(m).alias("min"),
        F.max(m).alias("max"),
    )


def pass_at_k(runs: DataFrame, ks: Sequence[int] = (1, 2, 5), task: str = "prompt_key") -> DataFrame:
    """Unbiased pass@k (Chen et al. 2021) per run and k.

    Per task with n samples and c correct: ``1 - C(n-c, k) / C(n, k)``, evaluated as
    ``1 - prod_{i=n-c+1..n} (1 - k / i)`` to avoid large binomials; 1 when
    ``n - c < k``.  Tasks with fewer than k samples are left out of that k's mean.
    """
    tasks = runs.groupBy("run_id", task).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("correct")).alias("c")
    )
    ks_col = F.array(*[F.lit(int(k)) for k in ks])
    per_k = tasks.withColumn("k", F.explode(ks_col))
    n, c, k = F.col("n"), F.col("c"), F.col("k")
    product = F.aggregate(
        F.sequence(n - c + 1, n), F.lit(1.0), lambda acc, i: acc * (1.0 - k / i)
    )
    value = F.when(n - c < k, F.lit(1.0)).when(c == 0, F.lit(0.0)).otherwise(1.0 - product)
    eligible = n >= k
    return per_k.groupBy("run_id", "k").agg(
        F.count_if(eligible).alias("tasks"),
        F.avg(F.when(eligible, value)).alias("pass_at_k"),
    ).select("run_id", F.col("k").cast("int"), "tasks", "pass_at_k")


def trial_standard_error(scored: DataFrame, task: str = "prompt_key") -> DataFrame:
    """Accuracy and mean per-question standard error (sample std / sqrt(trials)) per run."""
    per_task = scored.groupBy("run_id", task).agg(
        F.count("score").alias("t"),
        F.sum("score").alias("s"),
        F.stddev_samp("score").alias("sd"),
    )
    se = F.when(F.col("t") >= 2, F.col("sd") / F.sqrt(F.col("t")))
    return per_task.groupBy("run_id").agg(
        (F.sum("s") / F.sum("t")).alias("accuracy"),
        F.avg(se).alias("std_error"),
    )


def majority_vote(answers: DataFrame, group: Sequence[str], order: str = "trial_index") -> DataFrame:
    """Most frequent ``answer`` per group; ties go to the answer seen first.

    Counting is a two-level aggregate (per answer, then per group), so no group is
    ever collected into a list.  Remaining ties (two answers first seen at the same
    position) go to the smaller answer so the result is repeatable.
    """
    counted = answers.groupBy(*group, "answer").agg(
        F.count(F.lit(1)).alias("votes"), F.min(order).alias("first")
    )
    rank = F.struct((-F.col("votes")).alias("v"), F.col("first").alias("f"), F.col("answer").alias("a"))
    return counted.groupBy(*group).agg(
        F.min_by(F.struct("answer", "votes"), rank).alias("w")
    ).select(*group, F.col("w.answer").alias("answer"), F.col("w.votes").alias("votes"))


def gate_scores(scores: DataFrame, thresholds: DataFrame, key: str = "run_id") -> DataFrame:
    """Pass or fail each score against its threshold; ``no_threshold`` when none is given."""
    joined = scores.join(thresholds, key, "left")
    status = (
        F.when(F.col("threshold").isNull(), F.lit("no_threshold"))
        .when(F.col("score") >= F.col("threshold"), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return joined.select(key, "score", F.col("threshold").cast("double"), status.alias("status"))


def grade_predictions(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Correct / invalid per gold item; a missing prediction is wrong and invalid.

    ``gold``: ``item_id`` and ``accepted`` (array of accepted values).
    ``predictions``: ``item_id`` and ``value`` (one row per item).
    """
    joined = gold.join(predictions, "item_id", "left")
    correct = F.coalesce(F.array_contains(F.col("accepted"), F.col("value")), F.lit(False))
    return joined.select(
        "item_id",
        (F.col("value").isNotNull() & correct).alias("correct"),
        F.col("value").isNull().alias("invalid"),
    )


# Where a math answer is stated, tried in this order; the last occurrence of the
# first pattern that matches is the answer.  A phrase's answer ends with its closing
# dollar sign, or with the sentence.
MATH_ANSWER_PATTERNS = [
    r"(?i)final answer is\s*:?\s*(\$[^$\n]+\$|(?:[^\n.]|\.(?=\d))+)",
    r"\\boxed\{((?:[^{}]|\{[^{}]*\})*)\}",
    r"(?i)the answer is\s*:?\s*(\$[^$\n]+\$|(?:[^\n.]|\.(?=\d))+)",
    r"(?s)```output\n(.*?)```",
]
NUMBER_PATTERN = r"-?[0-9][0-9,]*(?:\.[0-9]+)?"


def _last_match(text: Column, pattern: str) -> Column:
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))


def math_answer(output: Column | str) -> Column:
    """The stated answer of a math output: a final-answer phrase, a boxed value,
    "the answer is", an output fence, else the last number."""
    text = F.col(output) if isinstance(output, str) else output
    found = [_last_match(text, p) for p in MATH_ANSWER_PATTERNS]
    last_number = F.try_element_at(F.regexp_extract_all(text, F.lit(f"({NUMBER_PATTERN})"), 1), F.lit(-1))
    return F.coalesce(*found, last_number)


def normalize_math(answer: Column) -> Column:
    """Canonical text of a math answer: no dollar signs, text wrappers, sizing
    commands, thousands commas, spaces or trailing full stop; fractions unified."""
    s = F.regexp_replace(answer, r"\\text\{([^{}]*)\}", "$1")
    s = F.regexp_replace(s, r"\\?\$|\\!|\\(?:left|right)", "")  # currency and math signs, thin spaces, sizes
    s = F.regexp_replace(s, r"(?:d|t)(?=frac)|\\(?=%)", "")  # display and text fractions, escaped percent signs
    s = F.regexp_replace(s, r"(?<=\d),(?=\d{3}(\D|$))", "")
    s = F.regexp_replace(s, r"\s+", "")
    return F.regexp_replace(s, r"\.+$", "")


def _as_number(s: Column) -> Column:
    return F.regexp_replace(s, "%$", "").try_cast("double")


def _numbers_close(p: Column, g: Column) -> Column:
    """Equal within 1e-3, also when one side is a percentage of the other."""
    return (F.abs(p - g) <= 1e-3) | (F.abs(p - g / 100) <= 1e-3) | (F.abs(p - g * 100) <= 1e-3)


def grade_math(rows: DataFrame, output: str = "output", gold: str = "gold") -> DataFrame:
    """Add ``extracted`` and ``correct`` for math outputs.

    Correct when the normalised strings match, when both are numbers that agree
    within 1e-3 (directly or as a percentage), or when both are tuples ``(a, b)``
    whose elements agree the same way.
    """
    pred = normalize_math(math_answer(output))
    ref = normalize_math(F.col(gold))
    pn, gn = _as_number(pred), _as_number(ref)

    rows = rows.withColumn("extracted", pred).withColumn("_ref", ref)
    pt = F.when(F.col("extracted").startswith("(") & F.col("extracted").endswith(")"),
                F.split(F.regexp_replace(F.col("extracted"), r"^\(|\)$", ""), ","))
    gt = F.when(F.col("_ref").startswith("(") & F.col("_ref").endswith(")"),
                F.split(F.regexp_replace(F.col("_ref"), r"^\(|\)$", ""), ","))
    same_tuple = (F.size(pt) == F.size(gt)) & F.forall(
        F.arrays_zip(pt.alias("p"), gt.alias("g")),
        lambda e: (e["p"] == e["g"]) | F.coalesce(_numbers_close(_as_number(e["p"]), _as_number(e["g"])), F.lit(False)),
    )
    correct = (
        (F.col("extracted") == F.col("_ref"))
        | F.coalesce(_numbers_close(pn, gn), F.lit(False))
        | F.coalesce(same_tuple, F.lit(False))
    )
    return rows.withColumn("correct", F.coalesce(correct, F.lit(False))).drop("_ref")


# Cue words after which open-ended answers state their result.
OPEN_CUES = ["answer is", "answer:", "therefore", "thus", "so", "final answer", "is"]


def grade_open(rows: DataFrame, output: str = "output", golds: str = "golds") -> DataFrame:
    """Add ``candidates`` and ``correct`` for open-ended outputs.

    Candidates are the text after the last occurrence of each cue as words of its own (the
    shortest tails), or the whole output when no cue occurs, lower-cased and
    stripped.  Correct when a candidate contains a gold string that is no number, or a number in a
    candidate, rounded to 2 places, equals a gold number.
    """
    text = F.lower(F.col(output))
    # A tail ends with the text, so what precedes it is as long as the rest.
    pattern = lambda cue: rf"(?sU)^.*(?<!\w){cue}" + (r"(?!\w)" if cue[-1].isalpha() else "")
    tails = [F.when(F.regexp_like(text, F.lit(pattern(cue))), F.regexp_replace(text, pattern(cue), "")) for cue in OPEN_CUES]
    cleaned = F.transform(
        F.filter(F.array(*tails), lambda t: t.isNotNull()),
        lambda t: F.regexp_replace(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""), r"\.$", ""),
    )
    cands = F.array_distinct(F.filter(cleaned, lambda t: F.length(t) > 0))
    cands = F.when(F.size(cands) > 0, cands).otherwise(F.array(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")))
    gold_text = F.transform(F.filter(F.col(golds), lambda g: g.isNotNull()), lambda g: F.lower(F.trim(g)))
    gold_num = F.filter(F.transform(gold_text, lambda g: F.round(g.try_cast("double"), 2)), lambda x: x.isNotNull())
    nums = F.flatten(F.transform(cands, lambda c: F.transform(
        F.regexp_extract_all(F.regexp_replace(c, ",", ""), F.lit(r"(-?[0-9]+(?:\.[0-9]+)?)"), 1),
        lambda n: F.round(n.try_cast("double"), 2),
    )))
    hit_text = F.exists(cands, lambda c: F.exists(gold_text, lambda g: (F.length(g) > 0) & g.try_cast("double").isNull() & c.contains(g)))
    hit_num = F.exists(nums, lambda n: F.array_contains(gold_num, n))
    return rows.withColumn("candidates", cands).withColumn("correct", F.coalesce(hit_text | hit_num, F.lit(False)))
