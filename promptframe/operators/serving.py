"""Requests followed across the serving tables, and benchmark runs compared on shared requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each source says about a request id; a source leaves the fields of the others null.
_FACTS = {
    "tenant": "string", "requested": "boolean", "success": "boolean", "success_at": "timestamp",
    "clean": "boolean", "finished": "boolean",
}


def _facts(rows: DataFrame, **known) -> DataFrame:
    return rows.select("rid", *[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _FACTS.items()])


def request_records(requests: DataFrame, log: DataFrame, outputs: DataFrame, chunks: DataFrame) -> DataFrame:
    """What is known of every request id that occurs in any of the four tables.

    The facts are laid under each other and met in one grouping by id, which combines
    them before the shuffle, so a request with very many log rows or chunks costs no
    more than others.  Repeated outputs and chunks count once, log rows always.
    """
    samples = outputs.select("rid", "sample_idx", (F.col("error").isNull() & F.col("text").isNotNull()).alias("clean"))
    pieces = chunks.select("rid", "seq", "finished")
    facts = [
        _facts(requests, tenant=F.col("tenant"), requested=F.lit(True)),
        _facts(log, success=F.coalesce("success", F.lit(False)), success_at=F.when(F.col("success"), F.col("finished_at"))),
        _facts(samples.dropDuplicates(["rid", "sample_idx"]), clean=F.col("clean")),
        _facts(pieces.dropDuplicates(["rid", "seq"]), finished=F.coalesce("finished", F.lit(False))),
    ]
    return reduce(DataFrame.unionAll, facts).groupBy("rid").agg(
        F.max("tenant").alias("tenant"),
        F.coalesce(F.max("requested"), F.lit(False)).alias("requested"),
        F.count("success").alias("attempts"),
        F.count_if("success").alias("successes"),
        F.min("success_at").alias("first_success_at"),
        F.count("clean").alias("samples"),
        F.count_if("clean").alias("clean_samples"),
        F.count("finished").alias("chunks"),
        F.max("finished").alias("stream_finished"),
    )


def trace_requests(records: DataFrame) -> DataFrame:
    """The outcome of every request: served, lost after a success, failed, or untried."""
    outcome = (
        F.when((F.col("successes") > 0) & (F.col("clean_samples") > 0), "served")
        .when(F.col("successes") > 0, "lost")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("untried")
    )
    return records.where("requested").drop("requested").withColumn("outcome", outcome)


def stray_ids(records: DataFrame) -> DataFrame:
    """Ids that belong to no request, once for each table that has them."""
    found = F.array(*[
        F.when(F.col(count) > 0, F.lit(name)) for count, name in (("attempts", "request_log"), ("samples", "gen_outputs"), ("chunks", "output_chunks"))
    ])
    return records.where("not requested").select("rid", F.explode(F.array_compact(found)).alias("found_in"))


def served_once(log: DataFrame) -> DataFrame:
    """One row per run and request that it served: the earliest, then the quickest."""
    served = log.where(F.col("success") & F.col("latency_s").isNotNull() & F.col("ttft_s").isNotNull())
    first = F.min(F.struct("finished_at", "latency_s", "ttft_s", "tenant")).alias("first")
    return served.groupBy("run_id", "rid").agg(first).select("run_id", "rid", "first.latency_s", "first.ttft_s", "first.tenant")


def pair_with_base(served: DataFrame, base: str) -> DataFrame:
    """Requests of all other runs next to the base run's row for the same request, if it has one."""
    own = served.where(F.col("run_id") == base).select(
        "rid", "tenant", F.col("latency_s").alias("base_latency_s"), F.col("ttft_s").alias("base_ttft_s")
    )
    return served.where(F.col("run_id") != base).drop("tenant").join(own, "rid", "left")


def compare_serving_runs(pairs: DataFrame) -> DataFrame:
    """Latency of each run against the base run, by tenant and over all tenants (``tenant`` null)."""
    shared = pairs.where(F.col("base_latency_s").isNotNull())
    means = shared.groupingSets([["run_id", "tenant"], ["run_id"]], "run_id", "tenant").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("base_latency_s").alias("base_latency_s"),
        F.avg("latency_s").alias("latency_s"),
        F.try_divide(F.avg("latency_s"), F.avg("base_latency_s")).alias("latency_ratio"),
        F.try_divide(F.avg("ttft_s"), F.avg("base_ttft_s")).alias("ttft_ratio"),
        F.count_if(F.col("latency_s") > F.col("base_latency_s")).alias("n_slower"),
    )
    return means


def unpaired_requests(pairs: DataFrame) -> DataFrame:
    """How many requests each run served that the base run did not."""
    return pairs.groupBy("run_id").agg(F.count_if(F.col("base_latency_s").isNull()).alias("n_unpaired"))
