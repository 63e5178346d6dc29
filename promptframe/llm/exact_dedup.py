"""Exact deduplication of texts in three combining steps, none of which gathers a group.

A text is compared whole in every step; its digest only decides where it is sent.
Each task first folds its own copies into one row.  Those rows meet in as many
places per text as there are salts, and the winners of the salts meet once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import ascii_lower

SALTS = 16


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Which row stays for every document, and how many share its text.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  The row with the largest id stays.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input row;
    other columns of ``docs`` are not carried.  Rows that repeat the winning id are
    all marked kept, and a null id never wins over another.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("body"),
    ).select("doc_id", "body", F.sha2("body", 256).alias("text_sha256"))
    # One salt per map task: its copies fold into a single row before the shuffle.
    salted = (
        texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("text_sha256", "body", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    winners = (
        salted.groupBy("text_sha256", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("text_sha256", "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", "text_sha256")
        .join(winners, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
