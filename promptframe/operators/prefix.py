"""Token-prefix analysis: chained block hashes, longest shared prefixes and the
size of a corpus's prefix tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _le32_hex(x: Column) -> Column:
    """Hex of a non-negative int as 4 bytes, little-endian."""

    def byte(k: int) -> Column:
        return F.lpad(F.hex(F.shiftright(x, 8 * k).bitwiseAND(255)), 2, "0")

    return F.concat(byte(0), byte(1), byte(2), byte(3))


def block_hashes(ids: Column, block_size: int) -> Column:
    """Array of chained SHA-256 hex digests, one per complete block of ``ids``.

    Block b hashes the raw 32-byte digest of block b-1 (nothing for b = 0) followed
    by the block's ids as 4-byte little-endian integers, so two sequences share
    the digest of block b exactly when their first (b+1) blocks are equal.
    """
    nblocks = F.floor(F.size(ids) / block_size).cast("int")

    def step(acc, b):
        block = F.slice(ids, b * block_size + 1, block_size)
        payload = F.array_join(F.transform(block, _le32_hex), "")
        prev = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(""))
        digest = F.sha2(F.unhex(F.concat(prev, payload)), 256)
        return F.concat(acc, F.array(digest))

    empty = F.array().cast("array<string>")
    return F.when(
        nblocks > 0, F.aggregate(F.sequence(F.lit(0), nblocks - 1), empty, step)
    ).otherwise(empty)


def prefix_block_hashes(requests: DataFrame, block_size: int, ids: str = "input_ids") -> DataFrame:
    """One row per request and complete block: ``block`` (0-based), ``depth`` and ``block_hash``."""
    exploded = requests.where(F.col(ids).isNotNull()).select(
        "rid", F.posexplode(block_hashes(F.col(ids), block_size)).alias("block", "block_hash")
    )
    return exploded.select(
        "rid", F.col("block").cast("int"), (F.col("block") + 1).cast("int").alias("depth"), "block_hash"
    )


def longest_prefix_join(requests: DataFrame, corpus: DataFrame, block_size: int, ids: str = "input_ids") -> DataFrame:
    """Longest block-aligned prefix each request shares with another corpus entry.

    A block hash identifies a whole prefix, so the join is on hashes: a request's
    depth d matches when some other request (different rid) has the same hash at
    depth d.  Hash counts are aggregated first (one row per hash), so a prefix
    shared by a large fraction of the corpus is one row on the build side.
    """
    req_h = prefix_block_hashes(requests, block_size, ids)
    corpus_h = prefix_block_hashes(corpus, block_size, ids)
    per_hash = corpus_h.groupBy("block_hash").agg(F.min("rid").alias("lo_rid"), F.max("rid").alias("hi_rid"))
    # A hash matches for request r when another rid owns it: two or more owners
    # (smallest and largest owner differ), or one owner that is not r.  Min and
    # max aggregate partially on every task, unlike a distinct owner count,
    # which would gather a popular prefix's owners in one task.
    hit = req_h.join(per_hash, "block_hash").where(
        (F.col("lo_rid") != F.col("hi_rid")) | (F.col("lo_rid") != F.col("rid"))
    )
    best = hit.groupBy("rid").agg(F.max("depth").alias("matched_blocks"))
    base = requests.where(F.col(ids).isNotNull()).select("rid")
    return base.join(best, "rid", "left").select(
        "rid",
        F.coalesce(F.col("matched_blocks"), F.lit(0)).cast("int").alias("matched_blocks"),
        (F.coalesce(F.col("matched_blocks"), F.lit(0)) * block_size).cast("int").alias("matched_tokens"),
    )


def array_common_prefix(a: Column | str, b: Column | str) -> Column:
    """Number of leading elements two arrays share.

    ``zip_with`` pads the shorter array with nulls, which count as a mismatch, so
    the first mismatch (1-based ``array_position``) is at most one past the
    shorter length; with no mismatch the arrays are equal.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_diff = F.array_position(same, False)
    return F.when(first_diff > 0, first_diff - 1).otherwise(F.size(a)).cast("int")


def _lcp(a: np.ndarray, b: np.ndarray) -> int:
    m = min(len(a), len(b))
    if m == 0:
        return 0
    diff = np.nonzero(a[:m] != b[:m])[0]
    return int(diff[0]) if len(diff) else m


def _partition_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sorted partition: arrays, tokens, within-partition shared tokens, first and last array."""
    prev = None
    first = None
    n = total = shared = 0
    part = None
    for batch in batches:
        ids_col = batch.column("ids")
        parts = batch.column("_part").to_numpy()
        offsets = ids_col.offsets.to_numpy()
        values = ids_col.values.to_numpy(zero_copy_only=False)
        for i in range(len(batch)):
            cur = values[offsets[i]: offsets[i + 1]]
            part = int(parts[i])
            if first is None:
                first = cur
            else:
                shared += _lcp(prev, cur)
            n += 1
            total += len(cur)
            prev = cur
    if first is None:
        return
    yield pa.RecordBatch.from_pydict(
        {
            "_part": [part],
            "requests": [n],
            "total_tokens": [total],
            "shared_inside": [shared],
            "first_ids": [first.tolist()],
            "last_ids": [prev.tolist()],
        },
        schema=pa.schema([
            ("_part", pa.int32()), ("requests", pa.int64()), ("total_tokens", pa.int64()),
            ("shared_inside", pa.int64()), ("first_ids", pa.list_(pa.int32())), ("last_ids", pa.list_(pa.int32())),
        ]),
    )


def shared_prefix_stats(requests: DataFrame, ids: str = "input_ids", partitions: int | None = None) -> DataFrame:
    """Total, distinct (prefix-tree size) and shared token counts of a corpus.

    In lexicographic order, the number of distinct non-empty prefixes is the sum of
    lengths minus the sum of each array's common prefix with its predecessor.  Spark
    range-partitions and sorts the arrays; each partition is summarised in one
    pass (Arrow batches, one output row per partition), and the partition
    boundaries are stitched together from those summaries.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrays = requests.where(F.col(ids).isNotNull()).select(F.col(ids).cast("array<int>").alias("ids"))
    ordered = arrays.repartitionByRange(n, "ids").sortWithinPartitions("ids").withColumn(
        "_part", F.spark_partition_id()
    )
    summary = ordered.mapInArrow(
        _partition_summary,
        "_part int, requests long, total_tokens long, shared_inside long, first_ids array<int>, last_ids array<int>",
    )
    stitched = summary.withColumn("prev_last", F.lag("last_ids").over(Window.orderBy("_part")))
    fixed = stitched.withColumn(
        "boundary",
        F.when(F.col("prev_last").isNull(), F.lit(0)).otherwise(array_common_prefix("prev_last", "first_ids")),
    )
    agg = fixed.agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce(F.sum("shared_inside") + F.sum("boundary"), F.lit(0)).cast("bigint").alias("shared_tokens"),
    )
    return agg.select(
        "requests",
        "total_tokens",
        (F.col("total_tokens") - F.col("shared_tokens")).alias("distinct_tokens"),
        "shared_tokens",
    )
