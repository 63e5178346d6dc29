"""Where requests spend their time on the way through a serving cluster.

A request runs on one machine (``unified``), or its prompt is read on a ``prefill`` machine
and its reply written on a ``decode`` machine.  The stages that it reached tell which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.ordering import exact_quantiles

#: Stages by kind of request: name, time at which the stage starts, time at which it ends.
SHARED_STAGES = (("queue", "wait_queue_at", "forward_at"), ("forward", "forward_at", "completed_at"))
STAGES = {
    "unified": SHARED_STAGES,
    "prefill": (("bootstrap", "bootstrap_queue_at", "wait_queue_at"), *SHARED_STAGES),
    "decode": (("prealloc", "prealloc_queue_at", "decode_transfer_at"), ("transfer", "decode_transfer_at", "wait_queue_at"), *SHARED_STAGES),
}
TIMES = ("bootstrap_queue_at", "prealloc_queue_at", "decode_transfer_at", "wait_queue_at", "forward_at", "prefill_transfer_at", "completed_at")
HOUR = 3_600_000_000  # microseconds


def request_kind() -> Column:
    """``unified``, ``prefill`` or ``decode``, or ``invalid`` where the stage times fit none."""
    given = lambda *names: F.forall(F.array(*names), lambda t: t.isNotNull())
    split = F.coalesce("bootstrap_queue_at", "prefill_transfer_at", "prealloc_queue_at", "decode_transfer_at").isNotNull()
    return (
        F.when(~split, "unified")
        .when(given("bootstrap_queue_at", "prefill_transfer_at"), "prefill")
        .when(given("prealloc_queue_at", "decode_transfer_at", "wait_queue_at"), "decode")
        .otherwise("invalid")
    )


def _micros(start: Column, end: Column) -> Column:
    """Length of a stage; null if a time is missing or the end lies before the start."""
    length = F.unix_micros(end) - F.unix_micros(start)
    return F.when(length >= 0, length)


def stage_times(requests: DataFrame) -> DataFrame:
    """One row per request and stage of its kind: all columns, ``kind``, ``stage`` and ``micros``.

    ``micros`` is null where the stage can't be measured.  Invalid requests have no stages.
    """
    spans = lambda kind: F.array(*(F.struct(F.lit(name).alias("stage"), _micros(F.col(start), F.col(end)).alias("micros")) for name, start, end in STAGES[kind]))
    own = F.when(F.col("kind") == "unified", spans("unified")).when(F.col("kind") == "prefill", spans("prefill")).when(F.col("kind") == "decode", spans("decode"))
    return requests.withColumn("kind", request_kind()).select("*", F.inline(own))


def stage_durations(requests: DataFrame) -> DataFrame:
    """Kind of every request, the seconds of each stage, and the stages that it should have but lacks.

    Returns ``rid``, ``worker``, ``kind``, a column for every stage and ``missing``.  A stage
    that its kind doesn't have is null and isn't missing.
    """
    kinds = requests.withColumn("kind", request_kind())
    stages = {stage: (stage[0], [kind for kind in STAGES if stage in STAGES[kind]]) for own in STAGES.values() for stage in own}
    seconds = {name: F.when(F.col("kind").isin(*own), _micros(F.col(start), F.col(end)) / 1e6) for (name, start, end), (_, own) in stages.items()}
    missing = F.array_compact(F.array(*(F.when(F.col("kind").isin(*own) & seconds[name].isNull(), name) for name, own in stages.values())))
    return kinds.select("rid", "worker", "kind", *(value.alias(f"{name}_s") for name, value in seconds.items()), missing.alias("missing"))


def stage_bottlenecks(requests: DataFrame) -> DataFrame:
    """Time in each stage by worker and kind of request, and the share that each stage takes.

    ``n`` requests could be measured, ``n_broken`` could not.  ``total_s``, ``mean_s`` and
    ``p99_s`` are exact; a worker with most of all requests is ranked by many tasks.
    """
    keys = ["worker", "kind", "stage"]
    times = stage_times(requests)
    sums = times.groupBy(*keys).agg(
        F.count("micros").alias("n"), F.count_if(F.col("micros").isNull()).alias("n_broken"), F.coalesce(F.sum("micros"), F.lit(0)).alias("total")
    )
    p99 = exact_quantiles(times.select(*keys, F.col("micros").cast("double").alias("micros")), keys, "micros", [0.99])
    of_all = F.sum("total").over(Window.partitionBy("worker", "kind"))
    return sums.join(p99, keys, "left").select(
        *keys, "n", "n_broken", (F.col("total") / 1e6).alias("total_s"), F.try_divide(F.col("total") / 1e6, "n").alias("mean_s"),
        (F.col("micros") / 1e6).alias("p99_s"), F.try_divide("total", of_all).alias("share"),
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose stage times fit no kind, with the times they have."""
    return requests.where(request_kind() == "invalid").select("rid", "worker", *TIMES)


def worker_load(requests: DataFrame) -> DataFrame:
    """Queued and running requests of each worker in every UTC hour.

    A request is queued from ``wait_queue_at`` until ``forward_at`` and runs from there until
    ``completed_at``, each without its end.  A span without a time, or that ends where it
    starts or before, is left out.  Spans are cut at full hours first, so a worker's hours are
    summed apart from each other.
    """
    span = lambda name, start, end: F.struct(F.lit(name).alias("state"), F.unix_micros(start).alias("from"), F.unix_micros(end).alias("to"))
    spans = requests.select("worker", F.inline(F.array(span("queued", "wait_queue_at", "forward_at"), span("running", "forward_at", "completed_at")))).where("from < to")
    hours = spans.select("*", F.explode(F.sequence(F.floor(F.col("from") / HOUR), F.floor((F.col("to") - 1) / HOUR))).alias("hour"))
    cut = hours.select("worker", "hour", "state", F.greatest("from", F.col("hour") * HOUR).alias("from"), F.least("to", (F.col("hour") + 1) * HOUR).alias("to"))
    edges = cut.select("worker", "hour", "state", F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    changes = edges.groupBy("worker", "hour", "state", "e.at").agg(F.sum("e.change").alias("change"))
    order = Window.partitionBy("worker", "hour", "state").orderBy("at")
    levels = changes.select(
        "worker", "hour", "state", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        (F.lead("at").over(order) - F.col("at")).alias("lasts"),  # null after the last end, where nothing is left
    )
    of = lambda state, value: F.when(F.col("state") == state, value)
    return levels.groupBy("worker", "hour").agg(
        F.coalesce(F.max(of("queued", F.col("level"))), F.lit(0)).alias("peak_queued"),
        F.coalesce(F.max(of("running", F.col("level"))), F.lit(0)).alias("peak_running"),
        (F.coalesce(F.sum(of("running", F.col("level") * F.col("lasts"))), F.lit(0)) / HOUR).alias("mean_running"),
        (F.coalesce(F.sum(of("running", F.when(F.col("level") > 0, F.col("lasts")))), F.lit(0)) / HOUR).alias("busy_share"),
    ).withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR))
