"""Profiler traces: exclusive kernel time, kernel categories and run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kernel-name patterns (regular expressions, first match wins) and their category.
DEFAULT_KERNEL_RULES = [
    ("gemm", "gemm"),
    ("flash|attn|attention", "attention"),
    ("allreduce|all_gather|nccl|custom_ar", "communication"),
    ("moe", "moe"),
    ("memcpy", "memcpy"),
    ("norm", "norm"),
    ("silu|elementwise|rotary|cat_kernel", "elementwise"),
    ("sampling", "sampling"),
]


def kernel_category(name: Column | str, rules: Sequence[tuple[str, str]] = DEFAULT_KERNEL_RULES) -> Column:
    """Category of the first rule whose pattern occurs in the name; null if none."""
    c = F.col(name) if isinstance(name, str) else name
    expr = F.lit(None).cast("string")
    for pattern, category in reversed(list(rules)):
        expr = F.when(F.regexp_like(c, F.lit(pattern)), F.lit(category)).otherwise(expr)
    return expr


def categorize_kernels(trace: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_KERNEL_RULES) -> DataFrame:
    """One row per distinct kernel name with its category.

    Names are deduplicated first, so each name meets the rule list once; the rule
    list is a small ordered parameter compiled into one CASE expression.
    """
    return trace.select("name").distinct().select("name", kernel_category("name", rules).alias("category"))


def exclusive_time(trace: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Exclusive time per interval: overlap goes to the interval that started first.

    Per run, intervals are ordered by (start_ns, event_id) on one timeline;
    ``prev_end`` is the largest end of all earlier intervals and the exclusive time
    is ``max(0, end - max(start, prev_end))`` (the whole duration for the first).

    To keep one long trace from landing in one task, each run's time span is cut
    into start-time ranges of ``range_rows`` rows on average.  A running max inside each bucket and the
    carried max end of all earlier buckets (one summary row per bucket) give the
    same ``prev_end`` as a window over the whole run.
    """
    iv = trace.withColumn("end_ns", F.col("start_ns") + F.col("duration_ns"))
    span = iv.groupBy("run").agg(F.min("start_ns").alias("_lo"), F.max("start_ns").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    ranges = F.ceil(F.col("_n") / F.lit(range_rows))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / ranges)).cast("bigint")
    spans = span.select("run", "_lo", width.alias("_w"))
    bucketed = iv.join(spans, "run").withColumn(
        "_b", F.floor((F.col("start_ns") - F.col("_lo")) / F.col("_w")).cast("int")
    )
    inner = Window.partitionBy("run", "_b").orderBy("start_ns", "event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_inner = bucketed.withColumn("_inner_prev", F.max("end_ns").over(inner))
    summary = bucketed.groupBy("run", "_b").agg(F.max("end_ns").alias("_bmax"))
    carry = summary.withColumn(
        "_carry",
        F.max("_bmax").over(Window.partitionBy("run").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("run", "_b", "_carry")
    joined = with_inner.join(carry, ["run", "_b"])
    prev_end = F.greatest(F.col("_inner_prev"), F.col("_carry"))
    exclusive = F.when(prev_end.isNull(), F.col("duration_ns")).otherwise(
        F.greatest(F.lit(0), F.col("end_ns") - F.greatest(F.col("start_ns"), prev_end))
    )
    return joined.select(
        "run", "event_id", "start_ns", "duration_ns", "end_ns", "device", "name",
        exclusive.cast("bigint").alias("exclusive_ns"),
    )


def profile_kernels(timed: DataFrame) -> DataFrame:
    """Calls, total and exclusive time per run and kernel name."""
    return _kernel_sums(timed).drop("_first", "_last")


def _kernel_sums(timed: DataFrame) -> DataFrame:
    return timed.groupBy("run", "name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ns").alias("total_ns"),
        F.sum("exclusive_ns").alias("exclusive_ns"),
        F.min("start_ns").alias("_first"),
        F.max("end_ns").alias("_last"),
    )


def profile_report(timed: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_KERNEL_RULES) -> DataFrame:
    """Category x run table with a ``total`` row and an ``idle`` remainder row per run.

    ``idle`` is the run's span (largest end - smallest start) minus the total
    exclusive time, floored at 0.  The intervals are read once: they are summed
    per (run, kernel) with partial aggregation, kernel names are categorised on
    those sums, and one ``rollup`` gives both the (run, category) rows and the
    per-run rows the total and idle lines come from.
    """
    sums = _kernel_sums(timed).withColumn("category", F.coalesce(kernel_category("name", rules), F.lit("other")))
    rolled = sums.rollup("run", "category").agg(
        F.sum("calls").alias("calls"),
        F.sum("total_ns").alias("total_ns"),
        F.sum("exclusive_ns").alias("exclusive_ns"),
        (F.max("_last") - F.min("_first")).alias("_span"),
        F.grouping_id().alias("_g"),
    ).where(F.col("_g") < 3)
    def line(category: Column, calls: Column, total_ns: Column, exclusive_ns: Column) -> Column:
        return F.struct(
            category.alias("category"), calls.cast("bigint").alias("calls"),
            total_ns.cast("bigint").alias("total_ns"), exclusive_ns.cast("bigint").alias("exclusive_ns"),
        )

    lines = F.when(
        F.col("_g") == 0, F.array(line(F.col("category"), F.col("calls"), F.col("total_ns"), F.col("exclusive_ns")))
    ).otherwise(F.array(
        line(F.lit("total"), F.col("calls"), F.col("total_ns"), F.col("exclusive_ns")),
        line(F.lit("idle"), F.lit(0), F.lit(None), F.greatest(F.lit(0), F.col("_span") - F.col("exclusive_ns"))),
    ))
    return rolled.select("run", F.explode(lines).alias("_l")).select(
        "run", "_l.category", "_l.calls", "_l.total_ns", "_l.exclusive_ns"
    )
