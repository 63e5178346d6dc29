"""Jobs over request sessions: resolved contexts, and prefixes to warm the cache with."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import sessions, warmup
from promptframe.tables import cut_lineage, shared_folder, table


def resolve_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full context of every session request, with the stored reply of its parent in it."""
    replies = sessions.first_replies(table(spark, data_dir, "gen_outputs"))
    requests = table(spark, data_dir, "gen_requests").where(F.col("session_id").isNotNull()).select(
        "rid", "session_id", "parent_rid", "session_offset", "replace", F.col("submitted_at").alias("at"),
        F.coalesce(F.col("text"), F.array_join(F.col("input_ids").cast("array<string>"), " ")).alias("input"),
        F.lit(True).alias("finished"), F.lit(False).alias("drop_output"),
    )
    return sessions.resolve_sessions(requests.join(replies, "rid", "left"))


def session_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts of the recorded session requests in token ids."""
    return sessions.resolve_sessions(sessions.token_requests(table(spark, data_dir, "session_requests")))


def plan_cache_warmup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt prefixes ranked by the tokens that caching them saves; their ids are written as warm-up requests."""
    single = table(spark, data_dir, "gen_requests").where(F.col("input_ids").isNotNull()).select(F.lit(0).alias("source"), "rid", F.col("input_ids").alias("ids"))
    in_sessions = session_tokens(spark, data_dir).where(F.col("status") == "ok").select(F.lit(1).alias("source"), "rid", F.col("context").alias("ids"))
    sequences = single.unionByName(in_sessions)
    ranked = cut_lineage(warmup.rank_shared_prefixes(sequences))
    warmup.write_warmup_requests(ranked, sequences, f"{shared_folder(spark)}/warmup-{uuid.uuid4().hex}")
    return ranked.drop("source")
