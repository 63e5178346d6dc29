"""Chat-dump jobs: ingestion with quarantine, benchmark request sets, histories, prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from promptframe.operators import content
from promptframe.operators import dialogues as dl
from promptframe.sources.files import DIALOGUE_SCHEMA
from promptframe.tables import table


def _dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "dialogues")


def ingest_dialogues_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per turn of every usable conversation of the chat dumps."""
    turns, _ = dl.ingest_dialogues(_dialogues(spark, data_dir))
    return turns


def ingest_dialogues_job(spark: SparkSession, dump_path: str, out_dir: str, dump_format: str = "parquet") -> dict:
    """Read dump files with an explicit schema, then write the turn table and quarantine.

    ``dump_format`` is ``parquet`` or ``json`` (one conversation object per line).
    Returns the counts of turns, quarantined conversations and repeated rows dropped.
    """
    reader = spark.read.schema(DIALOGUE_SCHEMA)
    raw = reader.parquet(dump_path) if dump_format == "parquet" else reader.json(dump_path)
    turns, quarantine = dl.ingest_dialogues(raw)
    turns.write.mode("overwrite").parquet(f"{out_dir}/turns")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rows = raw.count()
    unique = raw.select("conv_id").distinct().count()
    return {
        "turns": spark.read.parquet(f"{out_dir}/turns").count(),
        "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
        "repeated_rows_dropped": rows - unique,
    }


_ROLE_SQL = """case lower(regexp_replace(x['from'], '^\\s+|\\s+$', '', 'g'))
  when 'human' then 'user' when 'user' then 'user' when 'gpt' then 'assistant'
  when 'assistant' then 'assistant' when 'system' then 'system' end"""
USABLE_SQL = f"""
with d as (select distinct on (conv_id) conv_id, conversations from dialogues),
t as (select conv_id, list_transform(conversations, lambda x: {{'role': {_ROLE_SQL}, 'text': x['value']}}) as turns from d)
select conv_id, turns, list_filter(turns, lambda t: t.role <> 'system') as chat from t
where len(turns) > 0 and len(list_filter(turns, lambda t: t.role is null or t.text is null)) = 0
"""

INGEST_DIALOGUES_SQL = f"""
select conv_id, (i - 1)::int as turn, turns[i].role as role, turns[i].text as text
from ({USABLE_SQL}) u, generate_series(1, len(turns)) g(i)
"""


def build_serving_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-turn (prompt, completion) pairs with at least two tokens on each side."""
    convs = dl.usable_conversations(_dialogues(spark, data_dir))
    return dl.first_turn_pairs(convs, context_len=None)


def build_serving_dataset_job(spark: SparkSession, data_dir: str, out_path: str, context_len: int | None = None) -> int:
    """Write the benchmark request table to ``out_path``; returns its row count."""
    convs = dl.usable_conversations(_dialogues(spark, data_dir))
    dl.first_turn_pairs(convs, context_len).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).count()


_TOKENS = "len(regexp_extract_all({x}, '\\S+'))::int"
BUILD_SERVING_DATASET_SQL = f"""
with p as (select conv_id, chat[1].text as prompt, chat[2].text as completion from ({USABLE_SQL}) where len(chat) >= 2)
select conv_id, prompt, completion, {_TOKENS.format(x="prompt")} as prompt_len, {_TOKENS.format(x="completion")} as output_len
from p where {_TOKENS.format(x="prompt")} >= 2 and {_TOKENS.format(x="completion")} >= 2
"""


def build_multiturn_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered multi-turn (prompt, completion) pairs of at least 4 tokens a side."""
    convs = dl.usable_conversations(_dialogues(spark, data_dir))
    return dl.dialogue_pairs(convs, 4, 4, None, None).select(
        "conv_id", "pair_idx", "prompt", "completion", "prompt_len", "output_len"
    )


BUILD_MULTITURN_DATASET_SQL = f"""
with c as (select * from ({USABLE_SQL}) where len(chat) >= 2 and len(chat) % 2 = 0 and chat[1].role = 'user'),
p as (select conv_id, (i - 1)::int as pair_idx, chat[2 * i - 1].text as prompt, chat[2 * i].text as completion
      from c, generate_series(1, len(chat) // 2) g(i))
select conv_id, pair_idx, prompt, completion, {_TOKENS.format(x="prompt")} as prompt_len,
  {_TOKENS.format(x="completion")} as output_len
from p where {_TOKENS.format(x="prompt")} >= 4 and {_TOKENS.format(x="completion")} >= 4
"""


def turn_histories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per user turn holding the conversation so far."""
    convs = dl.usable_conversations(_dialogues(spark, data_dir))
    return dl.turn_histories(convs)


TURN_HISTORIES_SQL = f"""
select conv_id, (i - 1)::int as turn,
  list_transform(turns[1:i], lambda t: {{'role': t.role, 'text': t.text}}) as history, i::int as n_turns
from ({USABLE_SQL}) u, generate_series(1, len(turns)) g(i) where turns[i].role = 'user'
"""


def render_chat_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable conversation rendered with a ChatML-style template, ready for a reply."""
    convs = dl.usable_conversations(_dialogues(spark, data_dir))
    return dl.render_chat(convs, dl.CHATML_TEMPLATE, continue_final=False)


RENDER_CHAT_SQL = f"""
select conv_id,
  case when len(list_filter(turns, lambda t: t.role = 'system')) = 0
       then '<|im_start|>system' || chr(10) || 'You are a helpful assistant.<|im_end|>' || chr(10) else '' end
  || array_to_string(list_transform(turns, lambda t: '<|im_start|>' || t.role || chr(10) || t.text || '<|im_end|>' || chr(10)), '')
  || '<|im_start|>assistant' || chr(10) as prompt
from ({USABLE_SQL})
"""



def flatten_content_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request text with one image placeholder per attached image, and the image URLs apart."""
    reqs = table(spark, data_dir, "gen_requests").where(F.col("text").isNotNull())
    flat = content.flatten_content(reqs, "text", "image_urls", mode="placeholders")
    return flat.select("rid", "flat_text", "media_urls", "error")


def split_channels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored outputs as reasoning, text and tool-call events of channel-tagged transcripts."""
    outs = table(spark, data_dir, "gen_outputs").distinct().where(F.col("text").isNotNull())
    return content.split_channels(outs).select("rid", "sample_idx", "event_idx", "kind", "name", "content")


def synthesize_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic request per stored request, in 8 groups sharing a 64-token system prompt."""
    keys = table(spark, data_dir, "gen_requests").select("rid")
    return content.synthesize_requests(keys, groups=8, system_len=64)


def export_answer_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every finished conversation, with its transcript split into prompt and last output."""
    return dl.answer_records(dl.usable_conversations(_dialogues(spark, data_dir)))


EXPORT_ANSWER_RECORDS_SQL = f"""
with u as (select conv_id, turns, list_filter(list_transform(turns, lambda t, i: case when t.role = 'assistant' then i end), lambda i: i is not null) as a
           from ({USABLE_SQL}))
select conv_id as question_id, list_transform(a, lambda i: turns[i].text) as answers,
  coalesce(array_to_string(list_transform(turns[1:a[-1] - 1], lambda t: upper(t.role) || ':' || t.text || chr(10)), ''), '') || 'ASSISTANT:' as prompt,
  turns[a[-1]].text as output
from u where len(a) > 0
"""


def export_answer_records_job(spark: SparkSession, data_dir: str, out_dir: str, model: str) -> None:
    """Write the records as JSON lines, naming the model that answered, and the transcripts as plain text."""
    records = export_answer_records_query(spark, data_dir)
    records.select("question_id", F.lit(model).alias("model"), "answers").write.json(f"{out_dir}/answers")
    records.select(F.concat("prompt", "output").alias("value")).write.text(f"{out_dir}/transcripts")
