"""Whether a new model backend answers like a trusted one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.operators.compare import rouge_l

#: Largest gaps of input and output log-probabilities, and distance of the cosine from 1, that still pass.
PREFILL_GAP, DECODE_GAP, COSINE_GAP = 0.05, 0.06, 1e-5


def _largest_gap(a: Column, b: Column) -> Column:
    """Largest absolute difference of two arrays; null if one is null, empty or of another length."""
    return F.when(F.size(a) == F.size(b), F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y))))


def _cosine(a: Column, b: Column) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    return F.when(F.size(a) == F.size(b), F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))))


def compare_backends(trusted: DataFrame, tested: DataFrame) -> DataFrame:
    """Prompts that either backend answered, with how far the answers lie apart.

    Both frames have ``model``, ``prompt_id``, ``prefill`` and ``decode`` (log-probabilities of
    input and output tokens), ``text`` and ``embedding``.  Returns ``model``, ``prompt_id``,
    ``paired``, ``prefill_gap``, ``decode_gap``, ``cosine``, ``rouge_l`` and ``passed``.  A value
    that can't be compared is null and doesn't pass.
    """
    keys, fields = ["model", "prompt_id"], ["prefill", "decode", "text", "embedding"]
    side = lambda frame, name: frame.select(*keys, F.struct(*fields).alias(name))
    both = side(trusted, "a").join(side(tested, "b"), keys, "full")
    values = both.select(
        *keys, (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("paired"),
        _largest_gap(F.col("a.prefill"), F.col("b.prefill")).alias("prefill_gap"), _largest_gap(F.col("a.decode"), F.col("b.decode")).alias("decode_gap"),
        _cosine(F.col("a.embedding"), F.col("b.embedding")).alias("cosine"), rouge_l(F.col("a.text"), F.col("b.text")).alias("rouge_l"),
    )
    passed = (F.col("prefill_gap") < PREFILL_GAP) & (F.col("decode_gap") < DECODE_GAP) & (F.abs(F.col("cosine") - 1) < COSINE_GAP) & (F.col("rouge_l") == 1)
    return values.withColumn("passed", F.coalesce(passed, F.lit(False)))


def parity_by_model(compared: DataFrame) -> DataFrame:
    """One verdict per model; it passes if it has compared prompts and all of them pass."""
    return compared.groupBy("model").agg(
        F.count_if("paired").alias("n"), F.count_if(~F.col("paired")).alias("n_unpaired"), F.count_if("passed").alias("n_passed"),
        F.max("prefill_gap").alias("max_prefill_gap"), F.max("decode_gap").alias("max_decode_gap"),
        F.min("cosine").alias("min_cosine"), F.min("rouge_l").alias("min_rouge_l"),
    ).withColumn("passed", (F.col("n_passed") == F.col("n")) & (F.col("n") > 0))
