"""The order of an offline batch that reuses cached prompt starts best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.ordering import with_global_position
from promptframe.tables import cut_lineage

#: Odd factors that mix a token and its place into two independent 64-bit hashes.
FACTORS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _mixed(tokens: np.ndarray, places: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    x = (tokens + np.uint64(1)) * np.uint64(factors[0]) ^ (places + np.uint64(1)) * np.uint64(factors[1])
    for shift in (31, 29):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factors[0])
    return x ^ (x >> np.uint64(32))


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every start of every array: its length, last token and 128-bit hash, the sum of its tokens' hashes."""
    for batch in batches:
        for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
            sizes = np.diff(part["ids"].offsets.to_numpy()).astype(np.int64)
            tokens = part["ids"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = np.arange(len(tokens)) - before
            hashes = []
            for factors in FACTORS:
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(tokens.view(np.uint64), place.view(np.uint64), factors), dtype=np.uint64)])
                hashes.append(pa.array((sums[1:] - sums[before]).view(np.int64)))
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [part["array_id"].take(owner), part["copies"].take(owner), pa.array(place.astype(np.int32)), pa.array(tokens.astype(np.int32)), *hashes]
            yield pa.RecordBatch.from_arrays(columns, ["array_id", "copies", "place", "token", "h1", "h2"])


def plan_batch_order(requests: DataFrame, id_col: str = "rid", ids_col: str = "input_ids") -> DataFrame:
    """Requests in the order of a walk through their prefix tree, the most shared branch first.

    Returns the id, ``position`` from 0, ``new_tokens`` (those after the start shared with the
    request before) and the token ids.  Below a shared start, the next token that more
    requests have comes first, of equal ones the smaller token; a request that ends there
    comes last, and equal ones go by id.  Requests without token ids are left out.

    Equal arrays are counted once with their number.  A start that only one array has needs
    no count of its own, so the sort key of an array ends there.
    """
    rows = requests.where(F.col(ids_col).isNotNull()).select(F.col(id_col), F.col(ids_col).cast("array<int>").alias("ids"))
    arrays = cut_lineage(rows.groupBy("ids").agg(F.min(id_col).alias("array_id"), F.count(F.lit(1)).alias("copies")))
    starts = arrays.mapInArrow(_starts, f"array_id {rows.schema[id_col].dataType.simpleString()}, copies long, place int, token int, h1 long, h2 long")
    shared = starts.groupBy("h1", "h2").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("arrays")).where("arrays > 1").drop("arrays")
    # Steps of the walk to each array: the more requests take a step, the earlier it sorts.
    step = F.struct("place", (-F.col("n")).alias("n"), "token")
    steps = starts.join(shared, ["h1", "h2"]).groupBy("array_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    own = F.coalesce(F.size("steps"), F.lit(0))
    bare = F.coalesce(F.transform("steps", lambda s: F.struct(s["n"].alias("n"), s["token"].alias("token"))), F.array().cast("array<struct<n:bigint,token:int>>"))
    last = F.when(own < F.size("ids"), F.struct((-F.col("copies")).alias("n"), F.get("ids", own).alias("token")))
    end = F.struct(F.lit(1).cast("long").alias("n"), F.lit(0).alias("token"))
    keyed = arrays.join(steps, "array_id", "left").select("ids", F.concat(bare, F.array(F.coalesce(last, end))).alias("walk"))
    placed = cut_lineage(with_global_position(rows.join(keyed, "ids"), ["walk", id_col], "position").drop("walk"))
    before = placed.select((F.col("position") + 1).alias("position"), F.col("ids").alias("before"))
    same = F.zip_with("ids", "before", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    common = F.when(F.col("before").isNull(), 0).when(differs > 0, differs - 1).otherwise(F.size("ids"))
    return placed.join(before, "position", "left").select(id_col, "position", (F.size("ids") - common).cast("int").alias("new_tokens"), F.col("ids").alias(ids_col))
