"""Expert-routing logs of mixture-of-experts models: shard merging, deduplication,
id encoding, heatmaps, logical counts and device load balance.

The routing table is the largest input (tokens x layers).  Every job here is a
grouped aggregate with map-side partial aggregation, so one very long request
does not gather its rows in one task; results are small (layers x experts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.ordering import with_global_position

ROUTING_COLUMNS = [
    "shard", "line", "rid", "rank", "layer", "token_index", "expert_logical_k0", "expert_logical_k1",
]
SHARD_ORDER = ["shard", "line", "rank"]


def missing_rid(rid: Column | str = "rid") -> Column:
    """True for request ids that mean "no id": null, empty or ``none``."""
    c = F.col(rid) if isinstance(rid, str) else rid
    return c.isNull() | (c == "") | (c == "none")


def typed_routing(routing: DataFrame) -> DataFrame:
    """Typed rows, one per input row: empty and ``none`` request ids become null."""
    return routing.select(
        F.col("shard").cast("string"),
        F.col("line").cast("bigint"),
        F.when(missing_rid("rid"), F.lit(None).cast("string")).otherwise(F.col("rid")).alias("rid"),
        F.col("rank").cast("int"),
        F.col("layer").cast("int"),
        F.col("token_index").cast("int"),
        F.col("expert_logical_k0").cast("int"),
        F.col("expert_logical_k1").cast("int"),
    )


def dedup_first(routing: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first row, in (shard, line, rank) order, of each (rid, layer, token_index).

    Missing request ids (null, empty, ``none``) share one key.  ``min_by`` keeps
    the whole first row per key with partial aggregation, unlike
    ``dropDuplicates``, which would keep an arbitrary row.  ``columns`` limits
    the kept row to the columns a caller needs, which shrinks the shuffle.
    """
    key = F.when(missing_rid("rid"), F.lit(None).cast("string")).otherwise(F.col("rid"))
    keyed = routing.withColumn("_rid_key", key)
    first = keyed.groupBy("_rid_key", "layer", "token_index").agg(
        F.min_by(F.struct(*(columns or ROUTING_COLUMNS)), F.struct(*SHARD_ORDER)).alias("r")
    )
    return first.select("r.*")


def encode_ids(routing: DataFrame) -> DataFrame:
    """Dense integer codes for request ids in order of first appearance.

    The first position of each id is an aggregate; the codes number the distinct
    ids in that order without a single-partition window.  Missing ids keep a
    null code.
    """
    firsts = routing.groupBy("rid").agg(F.min(F.struct(*SHARD_ORDER)).alias("first"))
    present = firsts.where(~missing_rid("rid"))
    coded = with_global_position(present, [F.col("first"), F.col("rid")], "rid_code")
    absent = firsts.where(missing_rid("rid")).select("rid", F.lit(None).cast("bigint").alias("rid_code"))
    return coded.select("rid", "rid_code").unionByName(absent)


def expert_votes(routing: DataFrame, column_k0: str = "expert_logical_k0", column_k1: str = "expert_logical_k1", idle: bool = False) -> DataFrame:
    """(layer, expert) pairs, one per valid (non-null, non-negative) top-2 expert id; with ``idle`` a null one where there is none."""
    experts = F.filter(F.array(F.col(column_k0), F.col(column_k1)), lambda e: e.isNotNull() & (e >= 0))
    return routing.select("layer", (F.explode_outer if idle else F.explode)(experts).alias("expert"))


def expert_heatmap(routing: DataFrame, n_experts: int = 64) -> DataFrame:
    """Token counts and per-layer shares for every layer (0..max) and expert (0..n-1)."""
    # Rows without a valid expert keep their layer (expert null), so the grid's
    # top layer comes from this small aggregate.
    experts = F.filter(F.array("expert_logical_k0", "expert_logical_k1"), lambda e: e.isNotNull() & (e >= 0))
    per_layer_expert = (
        routing.select("layer", F.explode_outer(experts).alias("expert"))
        .groupBy("layer", "expert")
        .agg(F.count(F.lit(1)).alias("tokens"))
    )
    counts = per_layer_expert.where(F.col("expert").isNotNull())
    # The grid comes from the same aggregate in the same plan (not a scalar
    # subquery), so the deduplicating shuffle under it runs once.
    grid = (
        per_layer_expert.agg(F.max("layer").alias("_top"))
        .select(F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_top"), F.lit(-1)))).alias("layer"))
        .where(F.col("layer") >= 0)
        .select(F.col("layer").cast("int"), F.explode(F.sequence(F.lit(0), F.lit(n_experts - 1))).alias("expert"))
    )
    full = grid.join(counts, ["layer", "expert"], "left").withColumn("tokens", F.coalesce("tokens", F.lit(0)).cast("bigint"))
    per_layer = Window.partitionBy("layer")
    total = F.sum("tokens").over(per_layer)
    return full.select(
        "layer",
        F.col("expert").cast("int"),
        "tokens",
        F.when(total > 0, F.col("tokens") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def physical_counts(routing: DataFrame, idle: bool = False) -> DataFrame:
    """Token counts per (layer, physical expert id) over every row, repeats included.

    With ``idle``, a layer also has a row with a null expert and no tokens when some of
    its tokens name no valid expert, so that a layer without any is not lost.
    """
    return expert_votes(routing, idle=idle).groupBy("layer", "expert").agg(F.count("expert").alias("tokens"))


def logical_expert_counts(routing: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replica counts summed into logical experts per layer.

    ``mapping`` has (layer, physical, logical).  Both sides are bounded by
    layers x replicas, and Spark picks the join from their measured sizes
    (a broadcast under ``spark.sql.autoBroadcastJoinThreshold``, else a shuffle).
    """
    counts = physical_counts(routing)
    joined = counts.join(mapping, (counts["layer"] == mapping["layer"]) & (counts["expert"] == mapping["physical"]))
    return joined.groupBy(counts["layer"].alias("layer"), F.col("logical").alias("logical_expert")).agg(
        F.sum("tokens").cast("bigint").alias("tokens")
    )


def layer_balance(counts: DataFrame, devices: int = 8, n_experts: int = 64, by: tuple[str, ...] = ("layer",)) -> DataFrame:
    """(mean + 1e-5) / (max + 1e-5) of device load per group; idle devices count 0.

    ``counts`` has ``expert`` and ``tokens``; expert e lives on device
    e // (n_experts / devices).  The mean divides by the device count, so idle
    devices pull it down without needing rows of their own.
    """
    per_device = counts.withColumn("device", F.floor(F.col("expert") / (n_experts // devices))).groupBy(
        *by, "device"
    ).agg(F.sum("tokens").alias("load"))
    return per_device.groupBy(*by).agg(
        ((F.sum("load") / devices + 1e-5) / (F.max("load") + 1e-5)).alias("balance")
    )


def load_balance(routing: DataFrame, devices: int = 8, n_experts: int = 64) -> DataFrame:
    """Balance per layer, plus a row with layer null holding the mean over layers."""
    per_layer = layer_balance(physical_counts(routing, idle=True), devices, n_experts)
    overall = per_layer.agg(F.avg("balance").alias("balance")).select(F.lit(None).cast("int").alias("layer"), "balance")
    return per_layer.select(F.col("layer").cast("int"), "balance").unionByName(overall)


def moving_balance(
    steps: DataFrame, windows: tuple[int, ...] = (10, 100, 1000), block_rows: int = 1 << 16
) -> DataFrame:
    """Trailing means of per-step balance over the last n present steps.

    ``steps`` has one row per step (``step``, ``balance``).  Steps are numbered
    in order by range partitioning, then cut into blocks of consecutive steps;
    each block also receives the last ``max(windows) - 1`` steps of the block
    before it as context rows, so the trailing window of every step lies inside
    its own block.  The windows run per block in parallel instead of over the
    whole series in one task, and context rows are dropped afterwards.
    ``block_rows`` is the block length (raised to the longest window if shorter).
    """
    span = max(windows) - 1
    block = max(block_rows, span, 1)
    numbered = with_global_position(steps, ["step"], "_i").withColumn("_b", F.floor(F.col("_i") / block))
    context = numbered.where(F.col("_i") % block >= block - span).withColumn("_b", F.col("_b") + 1)
    rows = numbered.withColumn("_ctx", F.lit(False)).unionByName(context.withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy("_b").orderBy("_i")
    out = rows
    for n in windows:
        out = out.withColumn(f"avg_{n}", F.avg("balance").over(w.rowsBetween(1 - n, 0)))
    return out.where(~F.col("_ctx")).drop("_i", "_b", "_ctx")
