"""Expert-routing logs whose files have different columns."""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that hold expert ids, by layout; a file has the first layout whose columns it has.
EXPERT_COLUMNS = {
    "wide": ("expert_logical_k0", "expert_logical_k1"),
    "long": ("expert_logical",),
    "legacy": ("expert_top1_logical",),
}


def header_hashes(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and a 64-bit hash of its first line, ``header``, for every file below ``path``.

    A number for each file is aggregated as lines are read; texts would need all lines sorted by file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where("_metadata.file_block_start = 0")
    hashed = lines.select(F.col("_metadata.file_path").alias("file"), F.xxhash64("value").alias("header"), F.monotonically_increasing_id().alias("line"))
    return hashed.groupBy("file").agg(F.min_by("header", "line").alias("header"))


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files below ``path`` by their first line, which is read from one file of each kind."""
    files = defaultdict(list)
    for row in header_hashes(spark, path).collect():  # a row for each file
        files[row["header"]].append(row["file"])
    return {spark.read.text(min(own)).where("_metadata.file_block_start = 0").first()["value"]: own for own in files.values()}


def read_routing_logs(spark: SparkSession, path: str) -> DataFrame:
    """One row per logged expert id of all files: ``layer``, ``expert`` and ``file``.

    A file's header tells its layout: two experts in a line (``wide``), one expert in a line
    (``long``), or the first one only (``legacy``).  Other columns may be in any place.
    Ids that are no integers of at least 0 are left out.  Raises ``ValueError`` with the name
    of a file whose header fits no layout.
    """
    found = spark.createDataFrame([], "layer int, expert int, file string")
    for header, own in sorted(files_by_header(spark, path).items()):
        (columns,) = csv.reader([header])
        experts = next((names for names in EXPERT_COLUMNS.values() if {"layer", *names} <= set(columns)), None)
        if experts is None:
            raise ValueError(f"{min(own)}: no known layout has the columns {header!r}")
        rows = spark.read.option("header", "true").schema(", ".join(f"`{name}` string" for name in columns)).csv(own)
        ids = rows.select(F.col("layer").cast("int").alias("layer"), F.explode(F.array(*experts)).alias("id"), F.col("_metadata.file_path").alias("file"))
        found = found.union(ids.where(F.col("id").rlike("^[0-9]+$")).select("layer", F.col("id").cast("int"), "file"))
    return found


def expert_shares(ids: DataFrame) -> DataFrame:
    """Load of every expert in every layer, idle ones too, as part of the layer's and of all tokens.

    The grid has a row for each pair of a layer and an expert that occur in ``ids``.
    """
    counts = ids.groupBy("layer", "expert").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.agg(F.collect_set("layer").alias("layers"), F.collect_set("expert").alias("experts"))
    grid = seen.select(F.explode("layers").alias("layer"), "experts").select("layer", F.explode("experts").alias("expert"))
    layers = counts.groupBy("layer").agg(F.sum("n").alias("of_layer"))
    everything = counts.select(F.sum("n")).scalar()
    tokens = F.coalesce("n", F.lit(0))
    return grid.join(counts, ["layer", "expert"], "left").join(layers, "layer").select(
        "layer", "expert", tokens.alias("tokens"), (tokens / F.col("of_layer")).alias("layer_share"), (tokens / everything).alias("global_share")
    )
