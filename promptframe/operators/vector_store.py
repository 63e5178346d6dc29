"""Stored vectors of distinct texts, so that each text is embedded once over all deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import sha256_hex
from promptframe.operators import inference


class VectorStore:
    """Vectors by the hash of their text, kept in a folder that only grows.

    Every run adds a folder of its own, so a run that is repeated finds what it stored before.
    Runs follow each other; two at once might compute a text twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], "content_hash string, embedding array<double>").write.mode("append").parquet(f"{folder}/vectors/run=none")

    def vectors(self) -> DataFrame:
        """``content_hash`` and ``embedding`` of every stored text."""
        return self.spark.read.parquet(f"{self.folder}/vectors").drop("run")

    def embed(self, docs: DataFrame, backend, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
        """Vectors of a delivery of documents, and how many of them had to be computed.

        Returns the id and ``embedding`` of each document, read from a copy in the store.
        Texts are the same only if all their characters are; a null text has no vector.
        """
        rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col).alias("text"), sha256_hex(text_col).alias("content_hash"))
        new = rows.select("content_hash", "text").dropDuplicates(["content_hash"]).join(self.vectors(), "content_hash", "left_anti")
        run = uuid.uuid4().hex
        inference.embed(new, backend, "text", keep=("content_hash",)).select("content_hash", F.col("embedding").cast("array<double>")).write.parquet(f"{self.folder}/vectors/run={run}")
        rows.select(id_col, "content_hash").join(self.vectors(), "content_hash").select(id_col, "embedding").write.parquet(f"{self.folder}/documents/{run}")
        return self.spark.read.parquet(f"{self.folder}/documents/{run}"), self.spark.read.parquet(f"{self.folder}/vectors/run={run}").count()
