"""Jobs that join the serving tables: what became of each request, and which runs got slower."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import serving
from promptframe.tables import table

BASE_RUN = "run-00"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.request_records(*(table(spark, data_dir, name) for name in ("gen_requests", "request_log", "gen_outputs", "output_chunks")))


def trace_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, stored outputs, streamed chunks and outcome of every request."""
    return serving.trace_requests(_records(spark, data_dir)).drop("tenant")


TRACE_REQUESTS_SQL = """
with l as (select rid, count(*) as attempts, count(*) filter (where success) as successes,
             min(finished_at) filter (where success) as first_success_at from request_log group by rid),
o as (select rid, count(*) as samples, count(*) filter (where error is null and text is not null) as clean_samples
      from (select distinct on (rid, sample_idx) * from gen_outputs) group by rid),
c as (select rid, count(*) as chunks, bool_or(finished) as stream_finished
      from (select distinct on (rid, seq) * from output_chunks) group by rid)
select rid, coalesce(attempts, 0) as attempts, coalesce(successes, 0) as successes, first_success_at,
  coalesce(samples, 0) as samples, coalesce(clean_samples, 0) as clean_samples, coalesce(chunks, 0) as chunks, stream_finished,
  case when successes > 0 and clean_samples > 0 then 'served' when successes > 0 then 'lost'
       when attempts > 0 then 'failed' else 'untried' end as outcome
from gen_requests left join l using (rid) left join o using (rid) left join c using (rid)
"""


def trace_requests_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the traced requests, the ids without a request, and requests per outcome and tenant."""
    _records(spark, data_dir).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    traced = serving.trace_requests(records)
    traced.write.parquet(f"{out_dir}/requests")
    serving.stray_ids(records).write.parquet(f"{out_dir}/stray_ids")
    traced.groupBy("outcome", "tenant").agg(F.count(F.lit(1)).alias("requests")).write.parquet(f"{out_dir}/outcomes")


def _pairs(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    return serving.pair_with_base(serving.served_once(table(spark, data_dir, "request_log")), base)


def compare_serving_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of every benchmark run against the base run on the requests both served."""
    return serving.compare_serving_runs(_pairs(spark, data_dir, BASE_RUN))


COMPARE_SERVING_RUNS_SQL = f"""
with s as (select distinct on (run_id, rid) * from request_log where success and latency_s is not null and ttft_s is not null
           order by run_id, rid, finished_at, latency_s, ttft_s, tenant),
p as (select s.run_id, b.tenant, s.latency_s, s.ttft_s, b.latency_s as bl, b.ttft_s as bt
      from s join s b on b.rid = s.rid and b.run_id = '{BASE_RUN}' where s.run_id <> '{BASE_RUN}')
select run_id, tenant, count(*) as n, avg(bl) as base_latency_s, avg(latency_s) as latency_s, avg(latency_s) / nullif(avg(bl), 0) as latency_ratio,
  avg(ttft_s) / nullif(avg(bt), 0) as ttft_ratio, count(*) filter (where latency_s > bl) as n_slower
from p group by grouping sets ((run_id, tenant), (run_id))
"""


def compare_serving_runs_job(spark: SparkSession, data_dir: str, out_dir: str, base: str = BASE_RUN) -> None:
    """Write the comparison with ``base`` and how many requests of each run had no partner there."""
    pairs = _pairs(spark, data_dir, base)
    serving.compare_serving_runs(pairs).write.parquet(f"{out_dir}/comparison")
    serving.unpaired_requests(pairs).write.parquet(f"{out_dir}/unpaired")
