"""Global positions without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Instead the rows
are range-partitioned and sorted by Spark, each partition is counted, the counts
(one row per partition, so bounded by the partition count) are turned into
offsets, and every row gets ``offset + position within its partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.tables import cut_lineage


def _sorted_parts(df: DataFrame, cols: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows in ``cols`` order with their partition ``_part`` and place in it, ``_local``.

    A range partitioning samples its input for the borders and may draw others when it
    runs again, so the result is written once and every later step reads that copy.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)
    # monotonically_increasing_id is (partition index << 33) + row index in the partition.
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - part.cast("bigint") * (1 << 33)
    return cut_lineage(ordered.withColumns({"_part": part, "_local": local}))


def with_global_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add a 0-based ``name`` column numbering the rows of ``df`` in ``order``.

    ``order`` must be a total order (break ties with a key) for the numbering to
    be repeatable.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _sorted_parts(df, cols, partitions)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def _ranked_pieces(
    df: DataFrame, keys: list[str], order: Sequence[Column | str], partitions: int | None
) -> tuple[DataFrame, DataFrame]:
    """Range-sorted rows tagged with (``_part``, ``_local``) and the per-(group, partition) pieces.

    Rows are range partitioned on (keys, order), so a hot group spans several
    partitions.  ``pieces`` holds, per group and partition, the row count
    ``_n``, the first local index ``_first`` and ``_before``, the rows of the
    group in earlier partitions; it has at most one row per group and
    partition boundary.  Its key columns are renamed ``_k0``, ``_k1``, ...
    """
    cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _sorted_parts(df, cols, partitions)
    counted = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = counted.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_p"),
        "_n",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    return tagged, pieces


def _same_keys(left: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & left[k].eqNullSafe(F.col(f"_k{i}"))
    return cond


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``name`` column numbering the rows of each ``keys`` group in ``order``.

    The same numbers as ``row_number() - 1`` over a window partitioned by
    ``keys``, but a group is never gathered into one task: each row's number is
    its piece's ``_before`` plus its place in the piece (see ``_ranked_pieces``).
    The join back is on (group, partition), which splits a hot group as finely
    as the range partitioning did.  Null keys form a group.
    """
    keys = list(keys)
    tagged, pieces = _ranked_pieces(df, keys, order, partitions)
    cond = (F.col("_part") == F.col("_p")) & _same_keys(tagged, keys)
    return (
        tagged.join(pieces, cond)
        .withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first")).cast("bigint"))
        .drop("_part", "_local", "_p", "_n", "_first", "_before", *[f"_k{i}" for i in range(len(keys))])
    )


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], name: str = "q",
    partitions: int | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``keys`` group.

    One row per group and quantile: ``keys``, ``name`` (the quantile) and
    ``value`` (null values are skipped; a group with none has no rows).  The
    same numbers as ``percentile``, which keeps every distinct value of a
    group in one aggregation buffer.  Here the values are range-sorted across
    tasks; the small per-(group, partition) piece table says which partition
    and local index hold the two ranks each quantile interpolates between, and
    only those rows are fetched by a join on (partition, local index), a unique
    key that spreads evenly however large a group is.
    """
    keys = list(keys)
    v = values.where(F.col(value).isNotNull()).select(*keys, value)
    tagged, pieces = _ranked_pieces(v, keys, [value], partitions)
    totals = pieces.groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.sum("_n").alias("_total"))
    targets = []
    for q in qs:
        x = F.lit(float(q)) * (F.col("_total") - 1)
        lo = F.floor(x).cast("bigint")
        frac = x - lo
        targets.append(F.struct(F.lit(float(q)).alias("q"), lo.alias("pos"), (F.lit(1.0) - frac).alias("w")))
        targets.append(F.struct(F.lit(float(q)).alias("q"), F.ceil(x).cast("bigint").alias("pos"), frac.alias("w")))
    wanted = totals.select(
        *[F.col(f"_k{i}").alias(f"_t{i}") for i in range(len(keys))], F.explode(F.array(*targets)).alias("_t")
    )
    located = wanted.join(
        pieces,
        [wanted[f"_t{i}"].eqNullSafe(pieces[f"_k{i}"]) for i in range(len(keys))]
        + [F.col("_t.pos") >= F.col("_before"), F.col("_t.pos") < F.col("_before") + F.col("_n")],
    ).select(
        *[F.col(f"_k{i}") for i in range(len(keys))],
        F.col("_p").alias("_tp"),
        (F.col("_first") + F.col("_t.pos") - F.col("_before")).alias("_tl"),
        F.col("_t.q").alias("_q"),
        F.col("_t.w").alias("_w"),
    )
    hit = tagged.join(located, (F.col("_part") == F.col("_tp")) & (F.col("_local") == F.col("_tl")))
    return hit.groupBy(*keys, F.col("_q").alias(name)).agg(F.sum(F.col(value) * F.col("_w")).alias(value))
