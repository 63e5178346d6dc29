"""A corpus made ready for training: filtered, deduplicated, mixed and packed.

``STAGES`` names the steps in their order.  Each takes the documents that the step
before it left and returns the columns of ``documents``, but for the last, which
returns the packed pieces.  Rows are told apart by numbers of their own, so ids may
repeat or be null.  ``run`` writes every step as Parquet and goes on from
the written table, so a lost executor repeats a part of one step at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm import common, exact_dedup, mixing, queries, simhash, toxicity
from promptframe.tables import shared_folder, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the tagger, learnt from the labelled ones, doesn't call toxic."""
    tagger = queries.learn_toxicity(spark, data_dir)
    return toxicity.keep_harmless(docs.select(COLUMNS), tagger)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = common.numbered_rows(docs.select(COLUMNS))
    copies = exact_dedup.group_copies(rows, id_col="row_id").where("group_size > 1")
    groups = copies.select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group"))
    return common.one_of_each(rows, groups, F.max(F.struct("doc_id", "row_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, a null id last."""
    rows = common.numbered_rows(docs.select(COLUMNS))
    groups = simhash.group_near_copies(rows, id_col="row_id").select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    return common.one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the order of its shards."""
    rows = common.numbered_rows(docs.select(COLUMNS))
    taken, _ = mixing.mix_sources(rows, row_col="row_id")
    return mixing.take_texts(rows, taken, row_col="row_id").select(
        "doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in the checkpoint folder."""
    docs, folder = table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
