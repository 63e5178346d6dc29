"""Serving-log analysis: benchmark reports, latency quantiles and histograms,
stragglers, cache and speculation ratios, and token timings from chunks.

All of these are grouped aggregates.  The benchmark report's exact percentiles
rank values within their group across tasks (``exact_quantiles``) instead of
keeping a group's values in one buffer; ``percentile_approx`` (a bounded sketch
with partial aggregation) is the cheaper form where a rank error is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.ordering import exact_quantiles


def _secs(ts: str) -> Column:
    return F.unix_micros(F.col(ts)).cast("double") / 1e6


def _join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on one key column where a null key matches a null key."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")


def serving_report(log: DataFrame, by: str = "run_id") -> DataFrame:
    """Throughput and latency statistics of successful requests per run.

    Latencies are reported in milliseconds; percentiles interpolate linearly
    between ranks.  TPOT is (latency - TTFT) / (tokens - 1) for requests with more
    than one output token; ITL statistics run over every recorded gap.
    """
    ok = log.where(F.col("success") & F.col("latency_s").isNotNull())
    ttft = F.col("ttft_s") * 1000.0
    e2e = F.col("latency_s") * 1000.0
    tpot = F.when(
        F.col("completion_tokens") > 1,
        (F.col("latency_s") - F.col("ttft_s")) / (F.col("completion_tokens") - 1) * 1000.0,
    )
    main = ok.groupBy(by).agg(
        F.count(F.lit(1)).alias("completed"),
        (F.max(_secs("finished_at")) - F.min(_secs("finished_at") - F.col("latency_s"))).alias("dur_s"),
        F.sum("prompt_tokens").alias("_in"),
        F.sum("completion_tokens").alias("_out"),
        F.sum("latency_s").alias("_lat"),
        F.avg(ttft).alias("mean_ttft_ms"),
        F.stddev_pop(ttft).alias("std_ttft_ms"),
        F.avg(tpot).alias("mean_tpot_ms"),
        F.stddev_pop(tpot).alias("std_tpot_ms"),
        F.avg(e2e).alias("mean_e2e_ms"),
        F.stddev_pop(e2e).alias("std_e2e_ms"),
    )
    gaps = ok.select(by, F.explode("itl_s").alias("gap")).withColumn("gap", F.col("gap") * 1000.0)
    itl = gaps.groupBy(by).agg(F.avg("gap").alias("mean_itl_ms"), F.max("gap").alias("max_itl_ms"))
    # Percentiles of all four measures in one ranking pass over a long table.
    measures = ok.select(
        by,
        F.explode(F.array(
            F.struct(F.lit("ttft").alias("m"), ttft.alias("v")),
            F.struct(F.lit("tpot").alias("m"), tpot.alias("v")),
            F.struct(F.lit("e2e").alias("m"), e2e.alias("v")),
        )).alias("_x"),
    ).select(by, F.col("_x.m").alias("m"), F.col("_x.v").alias("v"))
    long = measures.unionByName(gaps.select(by, F.lit("itl").alias("m"), F.col("gap").alias("v")))
    quantiles = exact_quantiles(long, [by, "m"], "v", (0.5, 0.95, 0.99))
    wanted = {
        "median_ttft_ms": ("ttft", 0.5), "p99_ttft_ms": ("ttft", 0.99),
        "median_tpot_ms": ("tpot", 0.5), "p99_tpot_ms": ("tpot", 0.99),
        "median_itl_ms": ("itl", 0.5), "p95_itl_ms": ("itl", 0.95), "p99_itl_ms": ("itl", 0.99),
        "median_e2e_ms": ("e2e", 0.5), "p99_e2e_ms": ("e2e", 0.99),
    }
    percentiles = quantiles.groupBy(by).agg(*[
        F.max(F.when((F.col("m") == m) & (F.col("q") == q), F.col("v"))).alias(col) for col, (m, q) in wanted.items()
    ])
    main = _join_on_key(_join_on_key(main, percentiles, by), itl, by)
    dur = F.col("dur_s")
    return main.select(
        by,
        "completed",
        F.try_divide(F.col("completed"), dur).alias("request_throughput"),
        F.try_divide(F.col("_in"), dur).alias("input_throughput"),
        F.try_divide(F.col("_out"), dur).alias("output_throughput"),
        "mean_ttft_ms", "median_ttft_ms", "std_ttft_ms", "p99_ttft_ms",
        "mean_tpot_ms", "median_tpot_ms", "std_tpot_ms", "p99_tpot_ms",
        "mean_itl_ms", "median_itl_ms", "p95_itl_ms", "p99_itl_ms", "max_itl_ms",
        "mean_e2e_ms", "median_e2e_ms", "std_e2e_ms", "p99_e2e_ms",
        F.try_divide(F.col("_lat"), dur).alias("concurrency"),
    )


def approx_quantiles(df: DataFrame, by: str, value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quantiles per group.

    ``percentile_approx`` keeps a mergeable sketch per group, aggregated partially
    on each task, so a group holding a large share of the rows is never gathered
    in one place; with ``accuracy`` a, the rank error is at most n / a.
    """
    agg = df.groupBy(by).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(value, list(qs), accuracy).alias("_q"),
    )
    return agg.select(by, "n", *[F.col("_q")[i].alias(f"q{int(round(q * 100))}") for i, q in enumerate(qs)])


def histogram_bounds(middle: float, base: float, count: int) -> list[float]:
    """``middle`` and ``middle -/+ base**i`` for i = 1..count/2, floored at 0, sorted, distinct."""
    values = {max(0.0, float(middle))}
    for i in range(1, count // 2 + 1):
        values.add(max(0.0, middle - base**i))
        values.add(max(0.0, middle + base**i))
    return sorted(values)


def latency_histogram(
    df: DataFrame, value: str, bounds: Sequence[float], by: str = "run_id", weight: str | None = None
) -> DataFrame:
    """Weighted counts per bucket: a value goes to the first bound it does not exceed.

    Larger values go to the overflow bucket (bound null).  Every bucket is listed
    for every group, with 0 when empty.  The bounds are a small parameter, so the
    per-bucket counts are computed in one aggregate with one expression per bucket.
    """
    bounds = sorted(set(float(b) for b in bounds))
    v = F.col(value)
    w = F.col(weight) if weight else F.lit(1)
    idx = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < v))
    counted = df.where(v.isNotNull()).withColumn("_idx", idx)
    sums = [
        F.coalesce(F.sum(F.when(F.col("_idx") == i, w)), F.lit(0)).cast("bigint").alias(f"_b{i}")
        for i in range(len(bounds) + 1)
    ]
    agg = counted.groupBy(by).agg(*sums)
    buckets = F.array(*[
        F.struct(F.lit(b if i < len(bounds) else None).cast("double").alias("bound"), F.col(f"_b{i}").alias("count"))
        for i, b in enumerate([*bounds, None])
    ])
    return agg.select(by, F.explode(buckets).alias("_x")).select(by, "_x.bound", "_x.count")


def flag_stragglers(df: DataFrame, value: str, bounds: Sequence[float], by: str = "tenant", min_rows: int = 100) -> DataFrame:
    """Rows at or above their group's 99th-percentile bucket bound.

    Per group with at least ``min_rows`` values, the cut is the first bound whose
    cumulative count of values <= bound exceeds 99% of the rows.  The per-group
    cuts (one row per group) are joined back to the rows.
    """
    bounds = sorted(set(float(b) for b in bounds))
    v = F.col(value)
    counts = [F.count_if(v <= b).alias(f"_c{i}") for i, b in enumerate(bounds)]
    per = df.groupBy(by).agg(F.count(v).alias("_n"), *counts)
    pairs = F.array(*[F.struct(F.lit(b).alias("b"), F.col(f"_c{i}").alias("c")) for i, b in enumerate(bounds)])
    cut = F.filter(pairs, lambda p: p["c"] > F.col("_n") * 0.99)[0]["b"]
    cuts = per.where(F.col("_n") >= min_rows).select(by, cut.alias("cut")).where(F.col("cut").isNotNull())
    return df.join(cuts, by, "inner").where(v >= F.col("cut"))


def efficiency_ratios(log: DataFrame, by: str = "run_id") -> DataFrame:
    """Cache hit rate (cached / prompt tokens) and acceptance length (tokens per verify step)."""
    has_v = F.col("verify_steps").isNotNull()
    agg = log.groupBy(by).agg(
        F.sum("cached_tokens").alias("_cached"),
        F.sum("prompt_tokens").alias("_prompt"),
        F.sum(F.when(has_v, F.col("completion_tokens"))).alias("_out"),
        F.sum(F.when(has_v, F.col("verify_steps"))).alias("_steps"),
    )
    hit = F.when(F.coalesce(F.col("_prompt"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.col("_cached") / F.col("_prompt")
    )
    accept = F.when(F.coalesce(F.col("_steps"), F.lit(0)) == 0, F.lit(1.0)).otherwise(F.col("_out") / F.col("_steps"))
    return agg.select(by, hit.cast("double").alias("cache_hit_rate"), accept.cast("double").alias("accept_length"))


def token_latencies(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Time to first token and per-token gaps rebuilt from streamed chunks.

    Chunks without new tokens are skipped.  Each later chunk's gap to the previous
    kept chunk is divided by its new tokens and repeated once per token.  A
    response's chunks are gathered into one ordered array (its size is bounded by
    the response length), which is also the shape of the output.
    """
    kept = chunks.dropDuplicates(["rid", "seq"]).where(F.size("token_ids") > 0)
    per = kept.groupBy("rid").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.unix_micros("ts").alias("us"), F.size("token_ids").alias("n")))).alias("c")
    )
    start = requests.select("rid", F.unix_micros("submitted_at").alias("start_us"))
    joined = per.join(start, "rid", "inner")
    gaps = F.flatten(
        F.transform(
            F.slice("c", 2, F.lit(1 << 30)),
            lambda x, i: F.array_repeat(
                ((x["us"] - F.col("c")[i]["us"]).cast("double") / 1e6) / x["n"], x["n"]
            ),
        )
    )
    return joined.select(
        "rid",
        ((F.col("c")[0]["us"] - F.col("start_us")).cast("double") / 1e6).alias("ttft_s"),
        gaps.alias("itl_s"),
    )


def sweep_summary(report: DataFrame, concurrency: DataFrame, by: str = "run_id") -> DataFrame:
    """Throughput and median latency per run with throughput per concurrent user."""
    joined = report.join(concurrency, by, "left")
    per_user = F.when(
        F.col("max_concurrency").isNull() | (F.col("max_concurrency") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("output_throughput") / F.col("max_concurrency"))
    return joined.select(
        by, F.col("max_concurrency").cast("int"), "output_throughput", "median_e2e_ms", per_user.alias("per_user_throughput")
    )
