"""Jobs that tell where a serving cluster spends its time, from the stage times of requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators import stages
from promptframe.tables import shared_folder, table


def stage_durations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and stage times of every request."""
    return stages.stage_durations(table(spark, data_dir, "session_requests"))


def find_stage_bottlenecks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time by worker, kind of request and stage; requests with impossible times are written apart."""
    requests = table(spark, data_dir, "session_requests")
    stages.invalid_requests(requests).write.parquet(f"{shared_folder(spark)}/invalid-requests-{uuid.uuid4().hex}")
    return stages.stage_bottlenecks(requests)


KINDS_SQL = """
select *, case when coalesce(bootstrap_queue_at, prefill_transfer_at, prealloc_queue_at, decode_transfer_at) is null then 'unified'
    when bootstrap_queue_at is not null and prefill_transfer_at is not null then 'prefill'
    when prealloc_queue_at is not null and decode_transfer_at is not null and wait_queue_at is not null then 'decode'
    else 'invalid' end as kind
from session_requests
"""

FIND_STAGE_BOTTLENECKS_SQL = f"""
with k as ({KINDS_SQL}),
s as (select worker, kind, 'queue' as stage, wait_queue_at as a, forward_at as b from k where kind <> 'invalid'
      union all select worker, kind, 'forward', forward_at, completed_at from k where kind <> 'invalid'
      union all select worker, kind, 'bootstrap', bootstrap_queue_at, wait_queue_at from k where kind = 'prefill'
      union all select worker, kind, 'prealloc', prealloc_queue_at, decode_transfer_at from k where kind = 'decode'
      union all select worker, kind, 'transfer', decode_transfer_at, wait_queue_at from k where kind = 'decode'),
t as (select worker, kind, stage, case when b >= a then epoch_us(b) - epoch_us(a) end as s from s),
g as (select worker, kind, stage, count(s) as n, count(*) - count(s) as n_broken, coalesce(sum(s), 0) / 1e6 as total_s, sum(s) / 1e6 / count(s) as mean_s,
        quantile_cont(s::double, 0.99) / 1e6 as p99_s from t group by all)
select *, total_s / nullif(sum(total_s) over (partition by worker, kind), 0) as share from g
"""


def worker_load_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued and running requests of every worker by hour."""
    return stages.worker_load(table(spark, data_dir, "session_requests"))


WORKER_LOAD_TIMELINE_SQL = """
with s as (select worker, 'queued' as state, epoch_us(wait_queue_at) as a, epoch_us(forward_at) as b from session_requests
           union all select worker, 'running', epoch_us(forward_at), epoch_us(completed_at) from session_requests),
h as (select *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) as hour from s where a < b),
c as (select worker, state, hour, greatest(a, hour * 3600000000) as a, least(b, (hour + 1) * 3600000000) as b from h),
e as (select worker, state, hour, a as t, 1 as d from c union all select worker, state, hour, b, -1 from c),
l as (select *, sum(d) over (partition by worker, state, hour order by t range unbounded preceding) as level from e),
u as (select distinct worker, state, hour, t, level from l),
d as (select *, lead(t) over (partition by worker, state, hour order by t) - t as lasts from u)
select worker, make_timestamp(hour * 3600000000) as hour,
  coalesce(max(level) filter (where state = 'queued'), 0)::bigint as peak_queued, coalesce(max(level) filter (where state = 'running'), 0)::bigint as peak_running,
  coalesce(sum(level * lasts) filter (where state = 'running'), 0) / 3.6e9 as mean_running,
  coalesce(sum(lasts) filter (where state = 'running' and level > 0), 0) / 3.6e9 as busy_share
from d group by worker, hour
"""
