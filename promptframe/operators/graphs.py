"""Pointer chains as iterated self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.tables import cut_lineage


def resolve_redirects(links: DataFrame) -> DataFrame:
    """Follow ``target_id`` pointers to a line that points nowhere.

    Pointer doubling: every round each open line jumps to its target's target and adds
    the target's hop count, so a chain of length L ends in about log2(L) rounds.  Lines
    that have ended are not moved again.  Lines still open once every chain of their
    number must have ended reach a cycle and are left out, as are lines that lead to an
    unknown line.

    ``links``: ``line_id``, ``target_id`` (null for none) and ``value`` (may be null).
    Output: ``line_id``, ``final_value`` and ``hops`` (pointers followed + 1).
    """
    lines = cut_lineage(links.select("line_id", "target_id", "value"))
    ended = lines.where("target_id is null").select("line_id", F.col("value").alias("final_value"), F.lit(1).alias("hops"))
    still_open = lines.where("target_id is not null").select("line_id", F.col("target_id").alias("nxt"), F.lit(1).alias("dist"))
    count = still_open.count()
    for _ in range(count.bit_length() + 1):
        if not count:
            break
        targets = ended.select(
            F.col("line_id").alias("nxt"), F.lit(True).alias("end"), "final_value", F.lit(None).cast(lines.schema["target_id"].dataType).alias("further"), F.col("hops").alias("more")
        ).unionByName(still_open.select(
            F.col("line_id").alias("nxt"), F.lit(False).alias("end"), F.lit(None).cast(lines.schema["value"].dataType).alias("final_value"), F.col("nxt").alias("further"), F.col("dist").alias("more")
        ))
        moved = cut_lineage(still_open.join(targets, "nxt"))
        ended = ended.unionByName(moved.where("end").select("line_id", "final_value", (F.col("dist") + F.col("more")).alias("hops")))
        still_open = moved.where("not end").select("line_id", F.col("further").alias("nxt"), (F.col("dist") + F.col("more")).alias("dist"))
        count = still_open.count()
    return ended.select("line_id", "final_value", F.col("hops").cast("int").alias("hops"))
