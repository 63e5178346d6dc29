"""Routing-log and profiler-trace jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators import profiler, routing
from promptframe.sources.files import export_csv, read_shards
from promptframe.tables import table


def _routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "expert_routing")


def dedup_routing_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first routing row per request, layer and token, in shard order."""
    return routing.dedup_first(_routing(spark, data_dir))


_RID_KEY = "case when rid is null or rid = '' or rid = 'none' then null else rid end"
DEDUP_ROUTING_ROWS_SQL = f"""
select unnest(arg_min(r, (shard, line, rank)))
from (select {_RID_KEY} as k, layer, token_index,
        {{'shard': shard, 'line': line, 'rid': rid, 'rank': rank, 'layer': layer, 'token_index': token_index,
          'expert_logical_k0': expert_logical_k0, 'expert_logical_k1': expert_logical_k1}} as r, shard, line, rank
      from expert_routing) group by k, layer, token_index
"""


def encode_request_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for request ids in order of first appearance."""
    return routing.encode_ids(_routing(spark, data_dir))


ENCODE_REQUEST_IDS_SQL = """
with f as (select rid, min((shard, line, rank)) as first from expert_routing group by rid)
select rid, case when rid = '' or rid = 'none' then null
  else row_number() over (partition by rid = '' or rid = 'none' order by first, rid) - 1 end as rid_code
from f
"""


def export_routing_typed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing rows with empty and none request ids as null."""
    return routing.typed_routing(_routing(spark, data_dir))


EXPORT_ROUTING_TYPED_SQL = f"""
select shard, line, {_RID_KEY.replace("rid is null or ", "")} as rid, rank, layer, token_index,
  expert_logical_k0, expert_logical_k1 from expert_routing
"""


def export_routing_typed_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed routing table as Parquet and as gzip CSV with a header."""
    typed = routing.typed_routing(_routing(spark, data_dir))
    typed.write.mode("overwrite").parquet(f"{out_dir}/parquet")
    export_csv(typed, f"{out_dir}/csv", compression="gzip")


def expert_routing_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expert load per layer after removing repeated token records."""
    kept = routing.dedup_first(_routing(spark, data_dir), ("layer", "expert_logical_k0", "expert_logical_k1"))
    return routing.expert_heatmap(kept)


EXPERT_ROUTING_REPORT_SQL = f"""
with d as ({DEDUP_ROUTING_ROWS_SQL}),
v as (select layer, e as expert from d, unnest([expert_logical_k0, expert_logical_k1]) u(e) where e is not null and e >= 0),
c as (select layer, expert, count(*) as tokens from v group by all),
g as (select l::int as layer, e::int as expert from range(0, (select max(layer) + 1 from expert_routing)) a(l), range(0, 64) b(e)),
f as (select g.layer, g.expert, coalesce(c.tokens, 0)::bigint as tokens from g left join c using (layer, expert))
select layer, expert, tokens,
  case when sum(tokens) over (partition by layer) > 0 then tokens / sum(tokens) over (partition by layer) else 0.0 end as share
from f
"""


def expert_routing_report_job(spark: SparkSession, shards_path: str, out_dir: str) -> int:
    """Merge CSV routing shards end to end.

    Shards are read with a header check against the routing schema and ordered by
    shard name; the typed, deduplicated table and the heatmap are written to
    ``{out_dir}/routing`` and ``{out_dir}/heatmap``.  Returns the kept row count.
    """
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("shard", T.StringType()), T.StructField("line", T.LongType()),
        T.StructField("rid", T.StringType()), T.StructField("rank", T.IntegerType()),
        T.StructField("layer", T.IntegerType()), T.StructField("token_index", T.IntegerType()),
        T.StructField("expert_logical_k0", T.IntegerType()), T.StructField("expert_logical_k1", T.IntegerType()),
    ])
    raw = read_shards(spark, shards_path, schema).drop("_file")
    kept = routing.typed_routing(routing.dedup_first(raw))
    kept.write.mode("overwrite").parquet(f"{out_dir}/routing")
    stored = spark.read.parquet(f"{out_dir}/routing")
    routing.expert_heatmap(stored).write.mode("overwrite").parquet(f"{out_dir}/heatmap")
    return stored.count()


def load_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device load balance per layer over 8 devices, and its mean over layers."""
    return routing.load_balance(_routing(spark, data_dir), devices=8)


LOAD_BALANCE_SQL = """
with v as (select layer, e as expert from expert_routing, unnest([expert_logical_k0, expert_logical_k1]) u(e)
           where e is not null and e >= 0),
d as (select layer, expert // 8 as device, count(*) as load from v group by all),
l as (select layer, (sum(load) / 8 + 1e-5) / (max(load) + 1e-5) as balance from d group by layer)
select layer::int as layer, balance from l union all select null, avg(balance) from l
"""


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "trace_intervals")


def exclusive_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive nanoseconds of every profiler interval."""
    return profiler.exclusive_time(_trace(spark, data_dir)).select("run", "event_id", "exclusive_ns")


EXCLUSIVE_TIME_SQL = """
with p as (select run, event_id, start_ns, duration_ns, start_ns + duration_ns as e,
             max(start_ns + duration_ns) over (partition by run order by start_ns, event_id
                                              rows between unbounded preceding and 1 preceding) as prev
           from trace_intervals)
select run, event_id, case when prev is null then duration_ns
  else greatest(0, e - greatest(start_ns, prev)) end::bigint as exclusive_ns from p
"""


def categorize_kernels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every distinct kernel name by the default rule list."""
    return profiler.categorize_kernels(_trace(spark, data_dir))


def _category_sql() -> str:
    cases = " ".join(
        f"when regexp_matches(name, '{p}') then '{c}'" for p, c in profiler.DEFAULT_KERNEL_RULES
    )
    return f"case {cases} end"


CATEGORIZE_KERNELS_SQL = f"""
select name, {_category_sql()} as category from (select distinct name from trace_intervals)
"""


def profile_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, total and exclusive time per run and category, with total and idle rows."""
    timed = profiler.exclusive_time(_trace(spark, data_dir))
    return profiler.profile_report(timed)


def profile_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the per-kernel table and the category by run table."""
    timed = profiler.exclusive_time(_trace(spark, data_dir))
    profiler.profile_kernels(timed).write.mode("overwrite").parquet(f"{out_dir}/kernels")
    profiler.profile_report(timed).write.mode("overwrite").parquet(f"{out_dir}/categories")


PROFILE_REPORT_SQL = f"""
with x as ({EXCLUSIVE_TIME_SQL}),
t as (select i.*, x.exclusive_ns, i.start_ns + i.duration_ns as e,
        coalesce({_category_sql().replace('name', 'i.name')}, 'other') as category
      from trace_intervals i join x using (run, event_id)),
r as (select run, count(*) as calls, sum(duration_ns) as total_ns, sum(exclusive_ns) as ex, max(e) - min(start_ns) as span
      from t group by run)
select run, category, count(*)::bigint as calls, sum(duration_ns)::bigint as total_ns, sum(exclusive_ns)::bigint as exclusive_ns
from t group by all
union all select run, 'total', calls, total_ns::bigint, ex::bigint from r
union all select run, 'idle', 0, null, greatest(0, span - ex)::bigint from r
"""

