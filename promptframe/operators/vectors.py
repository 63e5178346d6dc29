"""Vector jobs: pooling token vectors into sequence vectors and linear heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def l2_normalize(vec: Column) -> Column:
    """Divide each element by the vector's L2 norm; a zero vector stays zero."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(vec, lambda x: x / norm)).otherwise(vec)


def pool_vectors(
    token_vectors: DataFrame, sequence: str, position: str, vector: str, mode: str = "last", normalize: bool = False
) -> DataFrame:
    """First- or last-token vector of each sequence, optionally L2-normalised.

    ``min_by`` / ``max_by`` on the position keep one vector per sequence with
    partial aggregation; no sequence is gathered whole.
    """
    pick = F.min_by if mode == "first" else F.max_by
    pooled = token_vectors.groupBy(sequence).agg(
        pick(F.col(vector).cast("array<double>"), F.col(position)).alias("vector")
    )
    if normalize:
        pooled = pooled.withColumn("vector", l2_normalize(F.col("vector")))
    return pooled


def linear_head(vectors: DataFrame, weights: Sequence[Sequence[float]], bias: Sequence[float], vector: str = "embedding") -> DataFrame:
    """Class scores (dot product with each weight row plus bias) and the arg-max label.

    The head is a small parameter inlined into the expression, so scoring is a
    narrow map over the vectors.  A vector of another length, or with a null
    element, gets null scores and label.
    """
    dim = len(weights[0])
    v = F.col(vector).cast("array<double>")
    scores = F.array(*[
        F.aggregate(
            F.zip_with(v, F.array(*[F.lit(float(w)) for w in row]), lambda x, w: x * w), F.lit(0.0), lambda acc, x: acc + x
        ) + F.lit(float(b))
        for row, b in zip(weights, bias)
    ])
    usable = (F.size(v) == dim) & ~F.exists(v, lambda x: x.isNull())
    scored = vectors.withColumn("scores", F.when(usable, scores))
    best = F.array_max("scores")
    label = F.array_position("scores", best) - 1
    return scored.withColumn("label", F.when(usable, label.cast("int")))
