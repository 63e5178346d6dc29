"""Prompt-building jobs over the question and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import prompts as pr
from promptframe.tables import table


def _choice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "eval_items").where(F.col("suite") == "choice")


def render_choice_prompts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lettered multiple-choice prompts of every choice item."""
    return pr.render_choice_prompts(_choice_items(spark, data_dir)).select("item_id", "prompt")


_INSTRUCTION_SQL = pr.CHOICE_INSTRUCTION.replace("'", "''")
RENDER_CHOICE_PROMPTS_SQL = f"""
select item_id, concat_ws(chr(10), '{_INSTRUCTION_SQL}', '', question, '',
  array_to_string(list_transform(options, lambda o, i: chr((64 + i)::int) || ') ' || o), chr(10))) as prompt
from eval_items where suite = 'choice'
"""

PERMUTE_SEED = 17
PERMUTE_TRIALS = 3


def permute_choices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three repeatable option shuffles per choice item, with the gold letter moved along."""
    items = _choice_items(spark, data_dir).select("item_id", "options", "gold")
    return pr.permute_choices(items, PERMUTE_SEED, PERMUTE_TRIALS).select("item_id", "trial_index", "options", "gold")


TRUNCATE_BUDGET = 256


def truncate_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut to about 256 whitespace tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pr.truncate_documents(docs, TRUNCATE_BUDGET)


TRUNCATE_DOCUMENTS_SQL = f"""
with d as (select doc_id, replace(text, chr(10) || chr(10), chr(10)) as t from documents),
n as (select doc_id, t, len(regexp_extract_all(t, '\\S+')) as k, length(t) as c from d)
select doc_id, case when t is null then null when k <= {TRUNCATE_BUDGET} then t
  else substr(t, 1, floor({TRUNCATE_BUDGET}::double / k * c)::int) end as text from n
"""

HEAD_N = 5


def head_per_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five questions per language."""
    items = table(spark, data_dir, "eval_items").select("lang", "item_id", "question")
    return pr.head_per_group(items, "lang", "item_id", HEAD_N).select("lang", "rank", "item_id", "question")


HEAD_PER_GROUP_SQL = f"""
select lang, rank::int as rank, item_id, question from
  (select *, row_number() over (partition by lang order by item_id) as rank from eval_items) where rank <= {HEAD_N}
"""


def document_prompts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary turn per document (the document table carries no questions)."""
    return pr.expand_document_questions(table(spark, data_dir, "documents"))


DOCUMENT_PROMPTS_SQL = f"""
select doc_id, 0 as turn,
  '{pr.DOCUMENT_PROMPT_PREFIX}' || text || '{pr.DOCUMENT_QUESTION_JOIN}{pr.SUMMARY_QUESTION}' as prompt,
  text as target
from documents
"""


# Question / answer layout for free-form items (math and open questions).
QA_TEMPLATE = "Question: {question}\nAnswer:"


def render_qa_prompts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question / answer prompts of every math and open item."""
    items = table(spark, data_dir, "eval_items").where(F.col("suite").isin("math", "open"))
    return pr.render_template(items, QA_TEMPLATE).select("item_id", "prompt")


RENDER_QA_PROMPTS_SQL = """
select item_id, 'Question: ' || coalesce(question, '') || chr(10) || 'Answer:' as prompt
from eval_items where suite in ('math', 'open')
"""
