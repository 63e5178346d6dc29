"""Request-table jobs: parameters, validation, limits, samples, layout and prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import prefix, requests as rq
from promptframe.tables import table

# Effective parameters in SQL: row value, else default, then the greedy rule.
_T = "coalesce(params.temperature, 1.0)"
_GREEDY = f"({_T} >= 0 and {_T} < 1e-6)"
EFFECTIVE_PARAMS_SQL = f"""
select rid, text, input_ids, submitted_at,
  coalesce(params.max_new_tokens, 128) as max_new_tokens,
  coalesce(params.min_new_tokens, 0) as min_new_tokens,
  coalesce(params.n, 1) as n,
  case when {_GREEDY} then 1.0 else {_T} end as temperature,
  coalesce(params.top_p, 1.0) as top_p,
  case when {_GREEDY} then 1 else coalesce(params.top_k, -1) end as top_k,
  coalesce(params.min_p, 0.0) as min_p,
  coalesce(params.frequency_penalty, 0.0) as frequency_penalty,
  coalesce(params.presence_penalty, 0.0) as presence_penalty,
  coalesce(params.repetition_penalty, 1.0) as repetition_penalty,
  coalesce(params.stop, []::varchar[]) as stop,
  coalesce(params.ignore_eos, false) as ignore_eos,
  params.regex as regex, params.json_schema as json_schema
from gen_requests
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "gen_requests")


def normalize_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's effective sampling parameters."""
    return rq.normalize_requests(_requests(spark, data_dir))


NORMALIZE_REQUESTS_SQL = f"""
select rid, max_new_tokens, min_new_tokens, n, temperature, top_p, top_k, min_p, frequency_penalty,
  presence_penalty, repetition_penalty, stop, ignore_eos, regex, json_schema
from ({EFFECTIVE_PARAMS_SQL})
"""


def validate_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flag and the first broken rule of every request."""
    return rq.validate_requests(_requests(spark, data_dir)).select("rid", "valid", "reason")


def validate_requests_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Split requests into ``{out_dir}/valid`` and ``{out_dir}/rejected`` (with reason)."""
    checked = rq.validate_requests(_requests(spark, data_dir))
    checked.where("valid").drop("valid", "reason").write.mode("overwrite").parquet(f"{out_dir}/valid")
    checked.where("not valid").drop("valid").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return {
        "valid": spark.read.parquet(f"{out_dir}/valid").count(),
        "rejected": spark.read.parquet(f"{out_dir}/rejected").count(),
    }


VALIDATE_REQUESTS_SQL = f"""
with e as ({EFFECTIVE_PARAMS_SQL}),
r as (select rid, case
  when (text is not null) = (input_ids is not null) then 'input'
  when not (temperature >= 0) then 'temperature'
  when not (top_p > 0 and top_p <= 1) then 'top_p'
  when not (min_p between 0 and 1) then 'min_p'
  when not (top_k = -1 or top_k >= 1) then 'top_k'
  when not (frequency_penalty between -2 and 2) then 'frequency_penalty'
  when not (presence_penalty between -2 and 2) then 'presence_penalty'
  when not (repetition_penalty between 0 and 2) then 'repetition_penalty'
  when not (max_new_tokens >= 0) then 'max_new_tokens'
  when not (min_new_tokens >= 0 and min_new_tokens <= max_new_tokens) then 'min_new_tokens'
  when regex is not null and json_schema is not null then 'grammar'
  end as reason from e)
select rid, reason is null as valid, reason from r
"""

CONTEXT_LIMIT = 512


def enforce_context_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose input, or input plus new tokens, reaches a 512-token context are rejected."""
    eff = rq.with_effective_params(_requests(spark, data_dir)).where(F.col("input_ids").isNotNull())
    return rq.enforce_context(eff, CONTEXT_LIMIT, truncate=False).drop("input_ids")


ENFORCE_CONTEXT_SQL = f"""
select rid, len(input_ids)::int as input_len, max_new_tokens,
  case when len(input_ids) >= {CONTEXT_LIMIT} or len(input_ids) + max_new_tokens >= {CONTEXT_LIMIT}
       then 'rejected' else 'ok' end as status
from ({EFFECTIVE_PARAMS_SQL}) where input_ids is not null
"""


def expand_samples_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request and sample index."""
    eff = rq.with_effective_params(_requests(spark, data_dir))
    return rq.expand_samples(eff).select("rid", "sample_idx")


EXPAND_SAMPLES_SQL = f"""
select rid, unnest(range(0, n))::int as sample_idx from ({EFFECTIVE_PARAMS_SQL}) where n >= 1
"""

FIT_TARGET = 128


def fit_token_length_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token array cut or repeated to exactly 128 ids."""
    reqs = _requests(spark, data_dir).where(F.col("input_ids").isNotNull())
    return rq.fit_token_length(reqs, FIT_TARGET).select("rid", "input_ids")


FIT_TOKEN_LENGTH_SQL = f"""
select rid, flatten(list_transform(range(0, ceil({FIT_TARGET} / len(input_ids))::int), lambda x: input_ids))[1:{FIT_TARGET}]
  as input_ids
from gen_requests where input_ids is not null and len(input_ids) > 0
"""


def pending_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request samples that have no stored result yet."""
    eff = rq.with_effective_params(_requests(spark, data_dir))
    samples = rq.expand_samples(eff).select("rid", "sample_idx")
    return rq.pending_requests(samples, table(spark, data_dir, "gen_outputs"))


PENDING_REQUESTS_SQL = f"""
with s as (select rid, unnest(range(0, n))::int as sample_idx from ({EFFECTIVE_PARAMS_SQL}) where n >= 1)
select rid, sample_idx from s
where not exists (select 1 from gen_outputs o where o.rid = s.rid and o.sample_idx = s.sample_idx)
"""

SAMPLE_N = 100
SAMPLE_SEED = 7


def sample_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 100 requests."""
    reqs = _requests(spark, data_dir).select("rid", "submitted_at", "tenant", "model", "text")
    return rq.sample_rows(reqs, SAMPLE_N, SAMPLE_SEED)


CLUSTER_PARTITIONS = 8


def cluster_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests laid out over 8 partitions so that shared prompt prefixes are adjacent."""
    laid = rq.cluster_requests(_requests(spark, data_dir), "prefix", CLUSTER_PARTITIONS)
    return laid.select("rid", "partition", "ord")


def rebase_trace_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay offset of every request from the first arrival."""
    return rq.rebase_trace(_requests(spark, data_dir), 1.0).select("rid", "offset_s")


REBASE_TRACE_SQL = """
select rid, (epoch_us(submitted_at) - (select min(epoch_us(submitted_at)) from gen_requests)) / 1e6 as offset_s
from gen_requests
"""


def filter_schema_tasks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured-output requests whose schema has a type and uses no email format."""
    tasks = _requests(spark, data_dir).where(F.col("params.json_schema").isNotNull()).select(
        "rid", F.col("params.json_schema").alias("json_schema")
    )
    return rq.filter_schema_tasks(tasks, banned=("email",))


BLOCK_SIZE = 16


def prefix_block_hashes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained SHA-256 of every complete 16-token block of every request."""
    return prefix.prefix_block_hashes(_requests(spark, data_dir), BLOCK_SIZE)


def longest_prefix_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest 16-token-aligned prefix each request shares with another request."""
    reqs = _requests(spark, data_dir)
    return prefix.longest_prefix_join(reqs, reqs, BLOCK_SIZE)


LONGEST_PREFIX_JOIN_SQL = f"""
with r as (select rid, input_ids, len(input_ids) // {BLOCK_SIZE} as nb from gen_requests where input_ids is not null),
m as (select a.rid, max(d) as d from r a join r b on a.rid <> b.rid,
        range(1, least(a.nb, b.nb) + 1) t(d)
      where a.input_ids[1:d * {BLOCK_SIZE}] = b.input_ids[1:d * {BLOCK_SIZE}] group by 1)
select r.rid, coalesce(m.d, 0)::int as matched_blocks, (coalesce(m.d, 0) * {BLOCK_SIZE})::int as matched_tokens
from r left join m using (rid)
"""


def shared_prefix_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct and shared prefix tokens of the request corpus."""
    return prefix.shared_prefix_stats(_requests(spark, data_dir))


SHARED_PREFIX_STATS_SQL = """
with r as (select input_ids from gen_requests where input_ids is not null),
p as (select distinct input_ids[1:k] as pre from r, range(1, len(input_ids) + 1) t(k))
select (select count(*) from r) as requests, (select sum(len(input_ids)) from r)::bigint as total_tokens,
  (select count(*) from p) as distinct_tokens,
  (select sum(len(input_ids)) from r)::bigint - (select count(*) from p) as shared_tokens
"""
