"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors can read.

    It comes from ``spark.checkpoint.dir``; only a session that names none, such as a
    local test, gets a temporary one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="promptframe-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there, so later stages do not recompute it.

    The copy is reliable: it survives the loss of an executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
