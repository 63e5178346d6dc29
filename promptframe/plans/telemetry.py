"""Serving-log jobs over the request log and streamed chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators import telemetry as tm
from promptframe.tables import table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "request_log")


def serving_benchmark_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: throughput and TTFT, TPOT, ITL and end-to-end latency statistics."""
    return tm.serving_report(_log(spark, data_dir))


SERVING_BENCHMARK_REPORT_SQL = """
with ok as (select *, epoch_us(finished_at) / 1e6 as fin from request_log where success and latency_s is not null),
m as (select run_id, count(*) as completed, max(fin) - min(fin - latency_s) as dur_s,
        sum(prompt_tokens) as i, sum(completion_tokens) as o, sum(latency_s) as lat,
        avg(ttft_s * 1000) as mean_ttft_ms, quantile_cont(ttft_s * 1000, 0.5) as median_ttft_ms,
        stddev_pop(ttft_s * 1000) as std_ttft_ms, quantile_cont(ttft_s * 1000, 0.99) as p99_ttft_ms,
        avg(t) as mean_tpot_ms, quantile_cont(t, 0.5) as median_tpot_ms, stddev_pop(t) as std_tpot_ms,
        quantile_cont(t, 0.99) as p99_tpot_ms,
        avg(latency_s * 1000) as mean_e2e_ms, quantile_cont(latency_s * 1000, 0.5) as median_e2e_ms,
        stddev_pop(latency_s * 1000) as std_e2e_ms, quantile_cont(latency_s * 1000, 0.99) as p99_e2e_ms
      from (select *, case when completion_tokens > 1 then (latency_s - ttft_s) / (completion_tokens - 1) * 1000 end as t
            from ok) group by run_id),
g as (select run_id, avg(x) as mean_itl_ms, quantile_cont(x, 0.5) as median_itl_ms, quantile_cont(x, 0.95) as p95_itl_ms,
        quantile_cont(x, 0.99) as p99_itl_ms, max(x) as max_itl_ms
      from (select run_id, unnest(itl_s) * 1000 as x from ok) group by run_id)
select m.run_id, completed, completed / dur_s as request_throughput, i / dur_s as input_throughput,
  o / dur_s as output_throughput, mean_ttft_ms, median_ttft_ms, std_ttft_ms, p99_ttft_ms,
  mean_tpot_ms, median_tpot_ms, std_tpot_ms, p99_tpot_ms, mean_itl_ms, median_itl_ms, p95_itl_ms, p99_itl_ms,
  max_itl_ms, mean_e2e_ms, median_e2e_ms, std_e2e_ms, p99_e2e_ms, lat / dur_s as concurrency
from m left join g using (run_id)
"""


def tenant_latency_quantiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles (rank error under 1%) per tenant."""
    ok = _log(spark, data_dir).where(F.col("success") & F.col("latency_s").isNotNull())
    return tm.approx_quantiles(ok, "tenant", "latency_s", [0.5, 0.9, 0.99])


# Bucket bounds in seconds for time-to-first-token histograms.
TTFT_BOUNDS = [0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0]


def latency_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of successful requests' TTFT per bucket and run."""
    ok = _log(spark, data_dir).where(F.col("success"))
    return tm.latency_histogram(ok, "ttft_s", TTFT_BOUNDS, by="run_id")


_B = ", ".join(str(b) for b in TTFT_BOUNDS)
LATENCY_HISTOGRAM_SQL = f"""
with b as (select unnest([{_B}]) as bound, generate_subscripts([{_B}], 1) - 1 as idx
           union all select null, {len(TTFT_BOUNDS)}),
v as (select run_id, len(list_filter([{_B}], lambda x: x < ttft_s)) as idx from request_log
      where success and ttft_s is not null),
r as (select distinct run_id from v)
select r.run_id, b.bound::double as bound, (select count(*) from v where v.run_id = r.run_id and v.idx = b.idx) as count
from r, b
"""


def efficiency_ratios_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache hit rate and speculative acceptance length per run."""
    return tm.efficiency_ratios(_log(spark, data_dir))


EFFICIENCY_RATIOS_SQL = """
select run_id,
  case when coalesce(sum(prompt_tokens), 0) = 0 then 0.0 else sum(cached_tokens) / sum(prompt_tokens) end as cache_hit_rate,
  case when coalesce(sum(verify_steps), 0) = 0 then 1.0
       else sum(completion_tokens) filter (where verify_steps is not null) / sum(verify_steps) end as accept_length
from request_log group by run_id
"""

# Latency bucket bounds in seconds for straggler detection.
STRAGGLER_BOUNDS = [0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0, 256.0]


def flag_stragglers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests at or above their tenant's 99th-percentile latency bucket."""
    ok = _log(spark, data_dir).where(F.col("success") & F.col("latency_s").isNotNull())
    return tm.flag_stragglers(ok, "latency_s", STRAGGLER_BOUNDS, by="tenant").select(
        "rid", "run_id", "tenant", "latency_s", "cut"
    )


_SB = ", ".join(str(b) for b in STRAGGLER_BOUNDS)
FLAG_STRAGGLERS_SQL = f"""
with ok as (select * from request_log where success and latency_s is not null),
t as (select tenant, count(*) as n from ok group by 1 having count(*) >= 100),
c as (select t.tenant, min(b) as cut from t, unnest([{_SB}]) u(b)
      where (select count(*) from ok where ok.tenant = t.tenant and ok.latency_s <= b) > 0.99 * t.n group by 1)
select ok.rid, ok.run_id, ok.tenant, ok.latency_s, c.cut from ok join c using (tenant) where ok.latency_s >= c.cut
"""


def token_latencies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """TTFT and inter-token gaps of every streamed response with a known request."""
    return tm.token_latencies(table(spark, data_dir, "output_chunks"), table(spark, data_dir, "gen_requests"))


TOKEN_LATENCIES_SQL = """
with c as (select distinct on (rid, seq) * from output_chunks),
k as (select rid, seq, epoch_us(ts) as us, len(token_ids) as n from c where len(token_ids) > 0),
l as (select k.*, lag(us) over (partition by rid order by seq) as prev, row_number() over (partition by rid order by seq) as rn from k),
g as (select rid, min(us) filter (where rn = 1) as first_us,
        flatten(list(list_transform(range(n), lambda x: ((us - prev) / 1e6) / n) order by seq) filter (where rn > 1)) as itl
      from l group by rid)
select g.rid, (first_us - epoch_us(r.submitted_at)) / 1e6 as ttft_s, coalesce(itl, []::double[]) as itl_s
from g join gen_requests r using (rid)
"""
