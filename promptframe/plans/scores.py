"""Jobs over stored token log-probabilities and stored vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import logprobs as lp
from promptframe.operators import vectors
from promptframe.tables import table


def _options(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "token_logprobs").where(F.col("option_idx").isNotNull())


def choose_mean_logprob_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option with the highest mean log-probability per scored prompt."""
    return lp.choose_mean_logprob(_options(spark, data_dir))


CHOOSE_MEAN_LOGPROB_SQL = """
with o as (select rid, option_idx, avg(logprob) as score from token_logprobs where option_idx is not null
           group by all having avg(logprob) is not null)
select rid, arg_max(option_idx, (round(score, 9), -option_idx)) as option_idx,
  arg_max(score, (round(score, 9), -option_idx)) as score from o group by rid
"""


def choose_greedy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option that wins a position-by-position log-probability comparison."""
    return lp.choose_greedy(_options(spark, data_dir))


CHOOSE_GREEDY_SQL = """
with o as (select rid, option_idx, list(logprob order by pos) as lps, avg(logprob) as m
           from token_logprobs where option_idx is not null and logprob is not null group by all),
p as (select *, lps || list_transform(range(max(len(lps)) over (partition by rid) - len(lps)), lambda x: m) as padded from o)
select rid, arg_max(option_idx, (padded, -option_idx)) as option_idx from p group by rid
"""


def choose_calibrated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option with the highest mean conditional minus unconditional log-probability."""
    return lp.choose_calibrated(_options(spark, data_dir))


CHOOSE_CALIBRATED_SQL = """
with t as (select *, min(pos) over (partition by rid, option_idx) as first from token_logprobs where option_idx is not null),
o as (select rid, option_idx,
        avg(logprob - case when uncond_logprob is null and pos = first then 0.0 else uncond_logprob end) as score
      from t group by all having score is not null)
select rid, arg_max(option_idx, (round(score, 9), -option_idx)) as option_idx,
  arg_max(score, (round(score, 9), -option_idx)) as score from o group by rid
"""


def path_confidence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top-two probability gap along every decoding path."""
    plain = table(spark, data_dir, "token_logprobs").where(F.col("option_idx").isNull())
    return lp.path_confidence(plain)


PATH_CONFIDENCE_SQL = """
with t as (select rid, list_sort(list_transform(list_filter(top, lambda x: x.logprob is not null), lambda x: x.logprob), 'DESC') as l
           from token_logprobs where option_idx is null)
select rid, avg(case when len(l) >= 2 then exp(l[1]) - exp(l[2]) end) as confidence,
  count(case when len(l) >= 2 then 1 end) as positions from t group by rid
"""

TOP_K = 3


def top_logprobs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best alternatives at every stored position."""
    return lp.top_logprobs(table(spark, data_dir, "token_logprobs"), k=TOP_K)


TOP_LOGPROBS_SQL = f"""
with u as (select distinct on (rid, option_idx, pos) rid, option_idx, pos, top from token_logprobs),
e as (select rid, option_idx, pos, unnest(top) as a from u),
r as (select rid, option_idx, pos, a.token_id as token_id, a.logprob as logprob,
        row_number() over (partition by rid, option_idx, pos order by a.logprob desc nulls last, a.token_id) as rank from e)
select rid, option_idx, pos, rank::int as rank, token_id, logprob from r where rank <= {TOP_K}
"""

# Pruning parameters of the stored distributions.
PRUNE_TOP_K = 4
PRUNE_TOP_P = 0.8
PRUNE_MIN_P = 0.05


def truncate_distributions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored distributions pruned by top-k 4, top-p 0.8 and min-p 0.05, renormalised."""
    return lp.truncate_distributions(table(spark, data_dir, "token_logprobs"), PRUNE_TOP_K, PRUNE_TOP_P, PRUNE_MIN_P)


TRUNCATE_DISTRIBUTIONS_SQL = f"""
with u as (select distinct on (rid, option_idx, pos) rid, option_idx, pos, top from token_logprobs),
e as (select rid, option_idx, pos, a.token_id as token_id, exp(a.logprob) as p
      from (select rid, option_idx, pos, unnest(top) as a from u) where a.logprob is not null),
r as (select *, row_number() over w as rank,
        coalesce(sum(p) over (w rows between unbounded preceding and 1 preceding), 0) as before,
        max(p) over (partition by rid, option_idx, pos) as pmax
      from e window w as (partition by rid, option_idx, pos order by p desc, token_id)),
k as (select * from r where rank <= {PRUNE_TOP_K} and before <= {PRUNE_TOP_P} and p >= {PRUNE_MIN_P} * pmax)
select rid, option_idx, pos, token_id, p / sum(p) over (partition by rid, option_idx, pos) as prob from k
"""


def pool_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-token pooled, L2-normalised vector per label (vectors in vec_id order)."""
    emb = table(spark, data_dir, "embeddings")
    return vectors.pool_vectors(emb, "label", "vec_id", "embedding", mode="last", normalize=True)


POOL_VECTORS_SQL = """
with p as (select label, arg_max(embedding, vec_id)::double[] as v from embeddings group by label),
n as (select label, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) as norm from p)
select label, case when norm > 0 then list_transform(v, lambda x: x / norm) else v end as vector from n
"""

HEAD_CLASSES = 10
HEAD_DIM = 64


def demo_head(classes: int = HEAD_CLASSES, dim: int = HEAD_DIM) -> tuple[list[list[float]], list[float]]:
    """A fixed linear head: weight (c, i) = sin((c + 1) * (i + 1)) / 8, bias c / 100."""
    weights = [[math.sin((c + 1) * (i + 1)) / 8.0 for i in range(dim)] for c in range(classes)]
    bias = [c / 100.0 for c in range(classes)]
    return weights, bias


def classify_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class scores and label of every stored vector under a fixed 10-class head."""
    weights, bias = demo_head()
    emb = table(spark, data_dir, "embeddings")
    return vectors.linear_head(emb, weights, bias).select("vec_id", "scores", "label")
