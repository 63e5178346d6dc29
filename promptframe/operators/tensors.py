"""Value distributions of tensors that are stored in chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.ordering import exact_quantiles

PERCENTILES = (1, 5, 95, 99)


def tensor_distribution(chunks: DataFrame, by: tuple[str, ...] = ("name", "side"), data: str = "data") -> DataFrame:
    """Distribution of the values of each tensor, over all its chunks.

    ``n`` values are stored, of which ``n_bad`` are null, NaN or infinite and left out of
    ``mean``, ``std`` (of a sample), ``min``, ``max`` and the percentiles ``p1``, ``p5``, ``p95``
    and ``p99``.  These are exact and interpolate between ranks; all are null for a tensor
    without usable values.  The order of the chunks doesn't matter, and a tensor may be
    larger than any task.
    """
    values = F.coalesce(F.col(data).cast("array<double>"), F.array().cast("array<double>"))
    usable = F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    read = chunks.select(*by, F.size(values).alias("_n"), usable.alias("_usable"))
    sizes = read.groupBy(*by).agg(F.sum("_n").alias("n"), F.sum(F.col("_n") - F.size("_usable")).alias("n_bad"))
    elements = read.select(*by, F.explode("_usable").alias("x"))
    moments = elements.groupBy(*by).agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    ranked = exact_quantiles(elements, by, "x", [p / 100 for p in PERCENTILES])
    at = lambda p: F.max(F.when(F.abs(F.col("q") - p / 100) < 1e-9, F.col("x"))).alias(f"p{p}")
    percentiles = ranked.groupBy(*by).agg(*map(at, PERCENTILES))
    return sizes.join(moments, list(by), "left").join(percentiles, list(by), "left")
