"""Choosing prompt prefixes to load into the cache before traffic arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.ordering import with_global_position
from promptframe.operators.prefix import block_hashes
from promptframe.tables import cut_lineage


def rank_shared_prefixes(sequences: DataFrame, block_size: int = 16) -> DataFrame:
    """Prefixes that several requests share, by the tokens that caching them would save.

    ``sequences``: ``source``, ``rid`` and ``ids``.  A prefix is made of complete blocks.
    One that always goes on in the same way is left to the longer prefix.  Returns
    ``rank`` (from 1), ``source`` and ``first_rid`` (the smallest rid that has it),
    ``n_tokens``, ``requests`` and ``saved_tokens``.  Prefixes are counted by a hash of
    their content, so a prefix that every request has is still pre-aggregated in each task.
    """
    hashed = sequences.select("source", "rid", block_hashes(F.col("ids"), block_size).alias("hashes"))
    blocks = hashed.select("source", "rid", "hashes", F.posexplode("hashes").alias("block", "prefix"))
    shorter = F.when(F.col("block") > 0, F.try_element_at("hashes", F.col("block")))
    blocks = blocks.select("prefix", shorter.alias("shorter"), F.struct("rid", "source").alias("first"), (F.col("block") + 1).alias("n_blocks"))
    shared = blocks.groupBy("prefix", "shorter", "n_blocks").agg(F.count(F.lit(1)).alias("requests"), F.min("first").alias("first"))
    shared = cut_lineage(shared.where(F.col("requests") > 1))
    longer = shared.where(F.col("shorter").isNotNull()).groupBy(F.col("shorter").alias("prefix")).agg(F.max("requests").alias("go_on"))
    ends = shared.join(longer, "prefix", "left").where(F.col("go_on").isNull() | (F.col("go_on") < F.col("requests")))
    listed = ends.select(
        "first.source", F.col("first.rid").alias("first_rid"), (F.col("n_blocks") * block_size).cast("int").alias("n_tokens"), "requests",
        (F.col("n_blocks") * block_size * (F.col("requests") - 1)).cast("long").alias("saved_tokens"),
    )
    ranked = with_global_position(listed, [F.desc("saved_tokens"), F.col("n_tokens"), F.col("first_rid"), F.col("source")], "place")
    return ranked.select((F.col("place") + 1).cast("long").alias("rank"), "source", "first_rid", "n_tokens", "requests", "saved_tokens")


def write_warmup_requests(ranked: DataFrame, sequences: DataFrame, folder: str) -> None:
    """Write the token ids of each ranked prefix as ``rank, input_ids``, ready to be sent."""
    owners = sequences.select("source", F.col("rid").alias("first_rid"), "ids")
    requests = ranked.join(owners, ["source", "first_rid"]).select("rank", F.slice("ids", F.lit(1), F.col("n_tokens")).alias("input_ids"))
    requests.write.parquet(folder)
