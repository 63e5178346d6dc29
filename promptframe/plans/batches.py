"""Jobs that prepare offline batches of requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators.batch_order import plan_batch_order
from promptframe.tables import shared_folder, table


def plan_batch_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every request in the batch; the requests are also written in this order, ready to be sent."""
    path = f"{shared_folder(spark)}/batch-{uuid.uuid4().hex}"
    plan_batch_order(table(spark, data_dir, "gen_requests")).orderBy("position").write.parquet(path)
    return spark.read.parquet(path).select("rid", "position", "new_tokens")


PLAN_BATCH_ORDER_SQL = """
with r as (select rid, input_ids as ids from gen_requests where input_ids is not null),
p as (select rid, i, ids[1:i] as p from (select rid, ids, unnest(range(1, len(ids) + 1)) as i from r)),
c as (select p, count(*) as n from p group by p),
k as (select rid, list({'n': -n, 't': p[-1]} order by i) as k from p join c using (p) group by rid),
o as (select rid, ids, row_number() over (order by list_concat(coalesce(k, []), [{'n': 1, 't': 0}]), rid) - 1 as position from r left join k using (rid)),
b as (select *, lag(ids) over (order by position) as b from o)
select rid, position, (len(ids) - case when b is null then 0 else coalesce(
  list_position(list_transform(range(1, least(len(ids), len(b)) + 1), lambda i: ids[i] = b[i]), false) - 1, least(len(ids), len(b))) end)::int as new_tokens
from b
"""
