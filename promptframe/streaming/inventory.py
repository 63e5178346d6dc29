"""The table of cache blocks that each worker holds, kept while cache events stream in.

Every micro-batch adds its changes to a log.  After ``snapshot_every`` micro-batches the log
is merged into a new snapshot, and readers go on from there, so reading costs the size of the
inventory and a short log, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.streaming.jobs import held_blocks, latest_block_events

CHANGE_SCHEMA = "worker int, block_hash long, op string, seq long"


def _newest_snapshot(spark: SparkSession, path: str) -> int:
    return spark.read.schema("epoch long").parquet(f"{path}/current").agg(F.max("epoch")).first()[0]


def _changes(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """The latest change of each block since it was last compacted, from a snapshot and the log after it."""
    log = spark.read.schema(CHANGE_SCHEMA).parquet(f"{path}/log").where(F.col("epoch") >= epoch).drop("epoch", "batch_id")
    rows = spark.read.schema(CHANGE_SCHEMA).parquet(f"{path}/snapshots/{epoch}").unionByName(log)
    return rows.groupBy("worker", "block_hash").agg(F.max_by("op", "seq").alias("op"), F.max("seq").alias("seq"))


def _compact(changes: DataFrame) -> DataFrame:
    """Held blocks and each worker's last clear; an event that comes late brings back what it needs of the rest."""
    held = held_blocks(changes).select("worker", "block_hash", F.lit("stored").alias("op"), F.col("held_since").alias("seq"))
    return held.unionByName(changes.where(F.col("block_hash").isNull()))


def inventory_sink(events: DataFrame, path: str, checkpoint: str, snapshot_every: int = 20):
    """Query that merges cache events into the inventory under ``path``.

    Events may repeat and come in any order.  A replayed micro-batch replaces its own part of
    the log.  A snapshot counts only once it is complete: then its number is added to
    ``{path}/current``.  A snapshot that counts is never written again.
    """

    def publish(spark: SparkSession, snapshot: DataFrame, epoch: int) -> None:
        snapshot.write.mode("overwrite").parquet(f"{path}/snapshots/{epoch}")
        spark.range(epoch, epoch + 1, 1, 1).select(F.col("id").alias("epoch")).write.mode("append").parquet(f"{path}/current")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            publish(spark, spark.createDataFrame([], CHANGE_SCHEMA), 0)
        epoch = batch_id // snapshot_every
        batch.write.mode("overwrite").parquet(f"{path}/log/epoch={epoch}/batch_id={batch_id}")
        newest = _newest_snapshot(spark, path)
        if (batch_id + 1) % snapshot_every == 0 and newest <= epoch:
            publish(spark, _compact(_changes(spark, path, newest)), epoch + 1)

    changes = latest_block_events(events)
    return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Blocks held now: ``worker``, ``block_hash`` and ``held_since``."""
    return held_blocks(_changes(spark, path, _newest_snapshot(spark, path)))
