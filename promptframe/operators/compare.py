"""Comparing two evaluation runs, two output sets or two tensor dumps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.ordering import with_global_position
from promptframe.functions.text import common_prefix_length, sha256_hex


def prompt_text_conflicts(keyed: DataFrame) -> DataFrame:
    """Prompt keys whose prompt text differs within or between the two sides."""
    return (
        keyed.groupBy("prompt_key")
        .agg(F.count_distinct("prompt").alias("texts"))
        .where(F.col("texts") > 1)
        .select("prompt_key", F.lit("prompt text differs").alias("reason"))
    )


def compare_runs(keyed: DataFrame) -> DataFrame:
    """Per prompt key: accuracy per side, delta and the longest common output prefix.

    ``keyed`` has ``category`` (baseline / target), ``prompt_key``, ``prompt``,
    ``output`` and ``correct``.  Only keys present on both sides, and with one
    prompt text, are compared.

    The longest common prefix over all (baseline, target) pairs is found without
    building the pairs: among strings in sorted order the best cross-side pair is
    always adjacent.  The distinct outputs are numbered in (key, output) order by
    range partitioning, which splits a key with very many outputs over several
    tasks, and each row meets its predecessor through a join on position - 1, a
    unique key that spreads evenly however skewed the prompt keys are.
    """
    side = F.col("category")
    acc = keyed.groupBy("prompt_key").agg(
        F.avg(F.when(side == "baseline", F.col("correct").cast("double"))).alias("baseline_acc"),
        F.avg(F.when(side == "target", F.col("correct").cast("double"))).alias("target_acc"),
        F.count_if(side == "baseline").alias("nb"),
        F.count_if(side == "target").alias("nt"),
        F.count_distinct("prompt").alias("texts"),
    ).where((F.col("nb") > 0) & (F.col("nt") > 0) & (F.col("texts") == 1))

    outputs = keyed.where(side.isin("baseline", "target") & F.col("output").isNotNull()).select(
        "prompt_key", F.col("output"), (side == "target").alias("is_target")
    ).distinct()
    numbered = with_global_position(outputs, ["prompt_key", "output", "is_target"], "pos")
    previous = numbered.select(
        (F.col("pos") + 1).alias("pos"), F.col("prompt_key").alias("prev_key"), F.col("output").alias("prev"),
        F.col("is_target").alias("prev_target"),
    )
    lcp = (
        numbered.join(previous, "pos")
        .where((F.col("prev_key") == F.col("prompt_key")) & (F.col("prev_target") != F.col("is_target")))
        .groupBy("prompt_key")
        .agg(F.max(common_prefix_length("prev", "output")).alias("common_prefix"))
    )
    return acc.join(lcp, "prompt_key", "left").select(
        "prompt_key",
        "baseline_acc",
        "target_acc",
        (F.col("target_acc") - F.col("baseline_acc")).alias("delta"),
        F.coalesce(F.col("common_prefix"), F.lit(0)).cast("int").alias("common_prefix"),
    )


def rank_regressions(comparison: DataFrame, n: int) -> DataFrame:
    """The n prompts that got most worse and the n that got most better.

    A per-side top-n: Spark plans it as a window group limit, so each task keeps
    only its n best rows before the final ranking.
    """
    worse_w = Window.orderBy(F.col("delta").asc(), F.col("common_prefix").asc(), F.col("prompt_key").asc())
    better_w = Window.orderBy(F.col("delta").desc(), F.col("common_prefix").asc(), F.col("prompt_key").asc())
    cols = ["prompt_key", "delta", "common_prefix"]
    worse = (
        comparison.where(F.col("delta") < 0)
        .select(*cols)
        .withColumn("rank", F.row_number().over(worse_w))
        .where(F.col("rank") <= n)
        .withColumn("side", F.lit("worse"))
    )
    better = (
        comparison.where(F.col("delta") > 0)
        .select(*cols)
        .withColumn("rank", F.row_number().over(better_w))
        .where(F.col("rank") <= n)
        .withColumn("side", F.lit("better"))
    )
    return worse.unionByName(better).select(
        "side", F.col("rank").cast("int"), "prompt_key", "delta", F.col("common_prefix").cast("int")
    )


def _lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of characters (bit-parallel).

    Hyyro's bit-vector recurrence: one big-integer update per character of ``b``,
    so long outputs cost O(len(a) * len(b) / word size) instead of a full table.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.LongType())
def lcs_length_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised wrapper of the LCS length for the unequal pairs only."""
    return pd.Series([_lcs_length(x or "", y or "") for x, y in zip(a, b)], dtype="int64")


def rouge_l(a: Column, b: Column) -> Column:
    """F1 of the longest common subsequence of characters; 0 if a text is empty, null if one is null.

    With L common characters, precision L / len(a) and recall L / len(b) give 2 L / (len(a) + len(b)).
    """
    common = F.when(a == b, F.length(a)).otherwise(lcs_length_udf(a, b))
    both = F.length(a) + F.length(b)
    return F.when(both > 0, 2.0 * common / both).when(both == 0, 0.0)


def compare_outputs(keyed: DataFrame) -> DataFrame:
    """Character ROUGE-L F1 between the baseline and target output of each (prompt, trial).

    Equal pairs are scored in the JVM; only unequal pairs go to the Python LCS.
    A key with several rows on a side uses its smallest output.
    """
    side = F.col("category")
    per_side = keyed.groupBy("prompt_key", "trial_index").agg(
        F.min(F.when(side == "baseline", F.col("output"))).alias("s1"),
        F.min(F.when(side == "target", F.col("output"))).alias("s2"),
        F.count_if(side == "baseline").alias("nb"),
        F.count_if(side == "target").alias("nt"),
    ).where((F.col("nb") > 0) & (F.col("nt") > 0))
    return per_side.select(
        "prompt_key",
        "trial_index",
        rouge_l(F.col("s1"), F.col("s2")).alias("rouge_l"),
        (F.col("s1") == F.col("s2")).alias("exact"),
    )


def align_datasets(left: DataFrame, right: DataFrame, key: str = "prompt") -> DataFrame:
    """Order ``right`` like ``left`` by prompt hash; the last duplicate on the right wins.

    Positions number the distinct left hashes in hash order.  The winner per hash is
    the right row with the largest trial index (then the larger output), found with
    ``max_by`` so no group is collected.
    """
    lkeys = left.select(sha256_hex(key).alias("prompt_hash")).distinct()
    positioned = with_global_position(lkeys, ["prompt_hash"], "pos")
    winners = (
        right.withColumn("prompt_hash", sha256_hex(key))
        .groupBy("prompt_hash")
        .agg(
            F.max_by(
                F.struct("output", "correct"), F.struct("trial_index", "output")
            ).alias("w")
        )
    )
    return positioned.join(winners, "prompt_hash", "inner").select(
        F.col("pos").cast("int"), "prompt_hash", F.col("w.output").alias("output"), F.col("w.correct").alias("correct")
    )


def compare_tensors(baseline: DataFrame, target: DataFrame, offset: int = 0) -> DataFrame:
    """Match tensor dumps on name and shifted pass id and report their differences.

    Inputs have ``name``, ``forward_pass_id`` and ``data`` (array of numbers).
    Status is ``missing_target``, ``shape_mismatch`` or ``ok``; statistics are
    computed with array functions over the zipped elements, in the JVM.
    """
    b = baseline.select(
        "name", "forward_pass_id", F.col("data").cast("array<double>").alias("x")
    )
    t = target.select(
        F.col("name").alias("t_name"),
        (F.col("forward_pass_id") - F.lit(offset)).alias("t_fp"),
        F.col("data").cast("array<double>").alias("y"),
    )
    joined = b.join(t, (b["name"] == t["t_name"]) & (b["forward_pass_id"] == t["t_fp"]), "left")
    status = (
        F.when(F.col("t_name").isNull(), F.lit("missing_target"))
        .when(F.size("x") != F.size("y"), F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )
    pairs = F.arrays_zip(F.col("x").alias("x"), F.col("y").alias("y"))
    absdiff = F.transform(pairs, lambda e: F.abs(e["x"] - e["y"]))
    sxy = F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + e["x"] * e["y"])
    sq = F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + e["x"] * e["x"] + e["y"] * e["y"])
    total = F.aggregate(absdiff, F.lit(0.0), lambda acc, d: acc + d)
    ok = status == "ok"
    max_abs = F.array_max(absdiff)
    return joined.select(
        "name",
        F.col("forward_pass_id").cast("bigint"),
        status.alias("status"),
        F.when(ok, max_abs).alias("max_abs_diff"),
        F.when(ok, F.try_divide(total, F.size("x"))).alias("mean_abs_diff"),
        F.when(ok, 1.0 - F.try_divide(2.0 * sxy, sq)).alias("rel_diff"),
        F.when(ok, max_abs <= 1e-3).alias("close"),
    )
