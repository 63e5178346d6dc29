"""Model-backed jobs: batch inference, typed generation, scoring, embedding,
reranking, multi-step programs and per-content deduplication.

Every job takes the backend as a parameter; the registered queries use the
deterministic ``HashBackend`` so their dataflow can be checked without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.ordering import with_group_position
from promptframe.functions.text import sha256_hex, whitespace_tokens
from promptframe.operators import dialogues as dl
from promptframe.operators import evaluate, extract, inference, programs, requests as rq
from promptframe.operators import tokenize as tk
from promptframe.operators.logprobs import choose_mean_logprob
from promptframe.tables import cut_lineage, table

BACKEND = inference.HashBackend(seed=0, words=8, fail_prefix="000")


def _prompt_of_request() -> F.Column:
    """Request text, else its token ids written out (a stand-in prompt for id-only requests)."""
    return F.coalesce(F.col("text"), F.array_join(F.col("input_ids").cast("array<string>"), " "))


def pending_samples(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Valid request samples without a stored result, laid out so shared prefixes are adjacent."""
    checked = rq.validate_requests(table(spark, data_dir, "gen_requests")).where("valid")
    samples = rq.expand_samples(checked)
    done = stored if stored is not None else table(spark, data_dir, "gen_outputs")
    todo = rq.pending_requests(samples, done)
    return todo.withColumn("prompt", _prompt_of_request())


def run_batch_inference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results for every valid request sample not yet stored, from the test backend."""
    todo = pending_samples(spark, data_dir)
    return inference.generate(todo, BACKEND)


def run_batch_inference_job(spark: SparkSession, data_dir: str, out_path: str, backend=BACKEND, partitions: int = 8) -> int:
    """Generate every missing (rid, sample_idx) and append it to ``out_path``.

    Restartable: samples already in ``out_path`` (or in the stored outputs table)
    are skipped, so a stopped run resumes without repeating stored rows.  Returns
    the number of rows written by this run.
    """
    stored = table(spark, data_dir, "gen_outputs").select("rid", "sample_idx")
    try:
        stored = stored.unionByName(spark.read.parquet(out_path).select("rid", "sample_idx"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    todo = pending_samples(spark, data_dir, stored)
    laid = todo.repartitionByRange(partitions, F.col("prompt")).sortWithinPartitions("prompt")
    written = Observation()
    inference.generate(laid, backend).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(out_path)
    return written.get["rows"]


def generate_typed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex- and schema-constrained requests generated and typed; misses are flagged."""
    eff = rq.with_effective_params(table(spark, data_dir, "gen_requests"))
    constrained = eff.where(F.col("regex").isNotNull() | F.col("json_schema").isNotNull()).withColumn(
        "sample_idx", F.lit(0)
    ).withColumn("prompt", _prompt_of_request())
    out = inference.generate(constrained, BACKEND, keep=("rid", "sample_idx", "regex", "json_schema"))
    kind = F.when(F.col("json_schema").isNotNull(), F.lit("json")).otherwise(F.lit("regex"))
    return inference.typed_result(out.withColumn("kind", kind)).select("rid", "kind", "text", "value", "accepted", "error")


# Alternatives reported for each scored position.
TOP_ALTERNATIVES = 3


def score_token_logprobs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities and top alternatives of the tokens of every request text and of its reply."""
    reqs = table(spark, data_dir, "gen_requests").where(F.col("text").isNotNull()).select("rid", F.lit(0).alias("sample_idx"), F.col("text").alias("prompt"))
    replies = inference.generate(reqs, BACKEND, keep=("rid", "prompt"))
    texts = replies.select("rid", whitespace_tokens("prompt").alias("n_prompt"), F.concat_ws(" ", "prompt", "text").alias("text"))
    scored = inference.token_logprobs(texts, BACKEND, "text", keep=("rid", "n_prompt"), top=TOP_ALTERNATIVES)
    return scored.withColumn("is_output", F.col("pos") >= F.col("n_prompt")).drop("n_prompt")


def _choice_options(spark: SparkSession, data_dir: str) -> DataFrame:
    items = table(spark, data_dir, "eval_items").where(F.col("suite") == "choice")
    return items.select("item_id", "question", F.posexplode("options").alias("option_idx", "option"))


def select_choice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each option scored after its question; the option with the best mean log-probability wins."""
    options = _choice_options(spark, data_dir).withColumn("rid", F.col("item_id").cast("string"))
    return choose_mean_logprob(inference.continuation_logprobs(options, BACKEND, "question", "option", keep=("rid", "option_idx")))


# Verdicts on whether an option answers its question.
LABELS = ["yes", "no"]


def score_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each label right after a question and an option: raw, and as a share of all labels."""
    asked = _choice_options(spark, data_dir).select(
        "item_id", "option_idx", F.concat_ws(" ", "question", "option").alias("prompt"), F.explode(F.array(*map(F.lit, LABELS))).alias("label")
    )
    keep = ("item_id", "option_idx", "label")
    first = inference.continuation_logprobs(asked, BACKEND, "prompt", "label", keep=keep).where(F.col("pos") == 0)
    probs = first.select(*keep, F.exp("logprob").alias("prob"))
    return probs.withColumn("share", F.col("prob") / F.sum("prob").over(Window.partitionBy("item_id", "option_idx")))


def embed_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per document."""
    return inference.embed(table(spark, data_dir, "documents"), BACKEND, "text", keep=("doc_id",))


def rerank_documents(queries: DataFrame, documents: DataFrame, candidates: DataFrame, backend=BACKEND) -> DataFrame:
    """Candidate documents of each query ordered by backend score (ties by document id).

    ``candidates`` (``query_id``, ``doc_id``) says which pairs to score, as a search
    would; ``queries`` has ``query_id`` and ``query``, ``documents`` ``doc_id`` and ``document``.
    Pairs with a blank side are left out.
    """
    asked = queries.where(F.length(F.trim("query")) > 0)
    given = documents.where(F.length(F.trim("document")) > 0)
    pairs = candidates.select("query_id", "doc_id").join(asked, "query_id").join(given, "doc_id")
    scored = inference.score_pairs(pairs, backend, "query", "document", keep=("query_id", "doc_id"))
    # The scores are checkpointed once, so ranking (which samples its input for
    # the range partitioning) does not call the backend a second time.
    ranked = with_group_position(cut_lineage(scored), ["query_id"], [F.col("score").desc(), F.col("doc_id")], "_pos")
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def answer_over_documents(queries: DataFrame, documents: DataFrame, candidates: DataFrame, passages: int = 3, backend=BACKEND) -> DataFrame:
    """Each question answered from its first ``passages`` candidates, concatenated in order.

    ``candidates`` has ``query_id``, ``doc_id`` and ``place``, the order in which a search gave
    them; ties go by id.  The passages are chosen before any text is joined to them.
    """
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("place", "doc_id"))
    first = candidates.select("query_id", "doc_id", "place").withColumn("_place", place).where(F.col("_place") <= passages)
    texts = F.array_sort(F.collect_list(F.struct("_place", "document")))
    context = first.join(documents, "doc_id").groupBy("query_id").agg(F.array_join(F.transform(texts, lambda x: x["document"]), "\n\n").alias("context"))
    prompts = context.join(queries, "query_id").select(
        F.col("query_id").cast("string").alias("rid"), F.lit(0).alias("sample_idx"),
        F.concat(F.col("context"), F.lit("\n\nQuestion: "), F.col("query"), F.lit("\nAnswer:")).alias("prompt"),
    )
    return inference.generate(prompts, backend)


def chat_completion_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations rendered, answered, split into reasoning and answer, with tool calls and usage."""
    convs = dl.usable_conversations(table(spark, data_dir, "dialogues"))
    prompts = dl.render_chat(convs).select(
        F.col("conv_id").cast("string").alias("rid"), F.lit(0).alias("sample_idx"), "prompt"
    )
    replies = cut_lineage(inference.generate(prompts, BACKEND))  # read twice below, asked for once
    split = extract.split_reasoning(replies)
    calls = extract.tagged_json_calls(split.where(F.col("text").isNotNull()), table(spark, data_dir, "tool_specs"))
    n_calls = calls.groupBy("rid", "sample_idx").agg(F.count(F.lit(1)).alias("tool_calls"))
    out = split.join(n_calls, ["rid", "sample_idx"], "left")
    finish = F.when(F.coalesce(F.col("tool_calls"), F.lit(0)) > 0, F.lit("tool_calls")).otherwise(F.col("finish_reason"))
    return out.select(
        "rid", "reasoning", "answer", F.coalesce("tool_calls", F.lit(0)).alias("tool_calls"), finish.alias("finish_reason"),
        "prompt_tokens", "completion_tokens", (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens"),
        "error",
    )


def chain_steps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step prompting per question: a plan, then an answer that sees the plan."""
    items = table(spark, data_dir, "eval_items").select(
        F.col("item_id").cast("string").alias("rid"), F.lit(0).alias("sample_idx"), "question"
    )

    def plan(df: DataFrame) -> DataFrame:
        asked = df.withColumn("prompt", F.concat(F.col("question"), F.lit("\nPlan:")))
        out = inference.generate(asked, BACKEND).select("rid", "sample_idx", F.col("text").alias("plan"))
        return df.join(out, ["rid", "sample_idx"])

    def answer(df: DataFrame) -> DataFrame:
        asked = df.withColumn("prompt", F.concat(F.col("question"), F.lit("\nPlan: "), F.col("plan"), F.lit("\nAnswer:")))
        out = inference.generate(asked, BACKEND).select("rid", "sample_idx", F.col("text").alias("answer"))
        return df.join(out, ["rid", "sample_idx"])

    return programs.chain(items, [plan, answer])


# Rubric dimensions each document is judged on.
RUBRIC = ["clarity", "accuracy", "completeness"]


def judge_documents(docs: DataFrame, backend=BACKEND) -> DataFrame:
    """One judgement per document and rubric dimension, then an overall score from 1 to 10.

    The backend gives the score after reading the judgements; ``overall`` is null where
    it answers anything else.
    """
    forked = programs.fork(docs.select("doc_id", F.col("text").alias("state")), [f"\nJudge the {d} of this text." for d in RUBRIC])
    asked = forked.select("doc_id", "branch", F.col("branch").alias("sample_idx"), F.col("state").alias("prompt"))
    judged = inference.generate(asked, backend, keep=("doc_id", "branch"))
    gathered = programs.gather(judged, ["doc_id"], "text", "branch")
    prompt = F.concat(F.array_join("values", "\n", ""), F.lit("\nOverall score from 1 to 10:"))
    scoring = gathered.withColumns({"prompt": prompt, "regex": F.lit("10|[1-9]"), "sample_idx": F.lit(0)})
    scored = inference.generate(scoring, backend, keep=("doc_id", "values", "regex")).withColumn("kind", F.lit("regex"))
    return inference.typed_result(scored).select("doc_id", "values", F.col("value").cast("int").alias("overall"), "error")


def judge_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged on each dimension and scored overall."""
    return judge_documents(table(spark, data_dir, "documents"))


# What is asked at each stage of a branching search.
SEARCH_STAGES = ["Plan", "Solve", "Reflect", "Answer"]


def branch_search(items: DataFrame, width: int = 2, backend=BACKEND) -> DataFrame:
    """Plan, solve, reflect and answer in ``width`` branches at every stage, then vote over the last replies.

    ``items``: ``item_id`` and ``state``.  Each branch sees all replies on its way, so a
    solution reads its plan.  A failed or empty reply counts as ``invalid``.
    """
    states = items.select("item_id", "state")
    for stage in SEARCH_STAGES:
        branches = programs.fork(states, [f"\n{stage} {i + 1}:" for i in range(width)])
        asked = branches.withColumns({"prompt": F.col("state"), "sample_idx": F.col("branch")})
        replies = inference.generate(asked, backend, keep=("item_id", "state", "branch_path"))
        states = replies.select("item_id", "branch_path", F.concat_ws(" ", "state", "text").alias("state"), F.col("text").alias("reply"))
    leaf = F.aggregate("branch_path", F.lit(0), lambda path, branch: path * width + branch)
    answer = F.coalesce(F.nullif(F.split("reply", " ")[0], F.lit("")), F.lit("invalid"))
    return evaluate.majority_vote(states.select("item_id", leaf.alias("leaf"), answer.alias("answer")), ["item_id"], order="leaf")


def branch_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer that most branches reach for every evaluation question."""
    return branch_search(table(spark, data_dir, "eval_items").select("item_id", F.col("question").alias("state")))


def replay_agent_steps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next thought at every step of recorded conversations, each seeing the recording so far."""
    turns = table(spark, data_dir, "conversations")
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    steps = turns.withColumn("history", F.array_join(F.collect_list(F.concat_ws(": ", "role", "text")).over(w), "\n"))
    asked = steps.select(
        F.concat_ws(":", F.col("conv_id").cast("string"), F.col("turn").cast("string")).alias("rid"),
        F.lit(0).alias("sample_idx"), F.concat(F.col("history"), F.lit("\nThought:")).alias("prompt"),
    )
    return inference.generate(asked, BACKEND)


def compute_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media embeddings computed once per distinct image and shared with every request using it."""
    reqs = table(spark, data_dir, "gen_requests").select("rid", F.posexplode("image_urls").alias("image_idx", "url"))
    keyed = reqs.withColumn("content_hash", sha256_hex("url"))
    distinct = keyed.select("content_hash", "url").dropDuplicates(["content_hash"])
    vectors = inference.embed(distinct, BACKEND, "url", keep=("content_hash",))
    return keyed.join(vectors, "content_hash").select("rid", "image_idx", "content_hash", "embedding")


def tokenize_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids and counts of every document with the byte-level BPE tokenizer."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return tk.tokenize(docs).select("doc_id", "n_tokens", "token_ids", whitespace_tokens("text").alias("n_words"))


def detokenize_outputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunk token ids turned back into text."""
    chunks = table(spark, data_dir, "output_chunks").dropDuplicates(["rid", "seq"]).select("rid", "seq", "token_ids")
    return tk.detokenize(chunks).select("rid", "seq", "decoded")
