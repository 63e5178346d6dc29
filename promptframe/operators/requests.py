"""Request tables: effective sampling parameters, validation, context limits,
sample expansion, resumption and layout before inference."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults applied when a request leaves a sampling parameter unset.
SAMPLING_DEFAULTS = {
    "max_new_tokens": 128,
    "min_new_tokens": 0,
    "n": 1,
    "temperature": 1.0,
    "top_p": 1.0,
    "top_k": -1,
    "min_p": 0.0,
    "frequency_penalty": 0.0,
    "presence_penalty": 0.0,
    "repetition_penalty": 1.0,
    "ignore_eos": False,
}

# Temperatures in [0, GREEDY_BELOW) mean greedy decoding: temperature 1 with top_k 1.
GREEDY_BELOW = 1e-6

PARAM_TYPES = {
    "max_new_tokens": "int",
    "min_new_tokens": "int",
    "n": "int",
    "temperature": "double",
    "top_p": "double",
    "top_k": "int",
    "min_p": "double",
    "frequency_penalty": "double",
    "presence_penalty": "double",
    "repetition_penalty": "double",
    "ignore_eos": "boolean",
}


def effective_param(name: str, params: str = "params") -> Column:
    """Row value of a sampling parameter, else its default (before the greedy rule)."""
    return F.coalesce(F.col(params)[name], F.lit(SAMPLING_DEFAULTS[name])).cast(PARAM_TYPES[name])


def with_effective_params(requests: DataFrame, params: str = "params") -> DataFrame:
    """Add one column per effective sampling parameter.

    A non-null row value wins over the default; then a temperature in [0, 1e-6)
    becomes 1.0 with top_k 1.  Out-of-range values are kept (see ``validate``).
    """
    df = requests
    for name in SAMPLING_DEFAULTS:
        df = df.withColumn(f"_eff_{name}", effective_param(name, params))
    greedy = (F.col("_eff_temperature") >= 0) & (F.col("_eff_temperature") < GREEDY_BELOW)
    df = df.withColumn("_eff_top_k", F.when(greedy, F.lit(1)).otherwise(F.col("_eff_top_k")))
    df = df.withColumn("_eff_temperature", F.when(greedy, F.lit(1.0)).otherwise(F.col("_eff_temperature")))
    df = df.withColumn("_eff_stop", F.coalesce(F.col(params)["stop"], F.array().cast("array<string>")))
    df = df.withColumn("_eff_regex", F.col(params)["regex"])
    df = df.withColumn("_eff_json_schema", F.col(params)["json_schema"])
    for name in [*SAMPLING_DEFAULTS, "stop", "regex", "json_schema"]:
        df = df.drop(name) if name in requests.columns else df
        df = df.withColumnRenamed(f"_eff_{name}", name)
    return df


NORMALIZED_COLUMNS = [
    "rid", "max_new_tokens", "min_new_tokens", "n", "temperature", "top_p", "top_k", "min_p",
    "frequency_penalty", "presence_penalty", "repetition_penalty", "stop", "ignore_eos", "regex", "json_schema",
]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per request with its effective sampling parameters."""
    return with_effective_params(requests).select(*NORMALIZED_COLUMNS)


def _between(c: Column, lo: float, hi: float) -> Column:
    return (c >= lo) & (c <= hi)


# Validation rules in the order they are checked; the first failing rule names
# the rejection.  Each entry is (reason, condition that must hold).
def validation_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("input", c("text").isNotNull() != c("input_ids").isNotNull()),
        ("temperature", c("temperature") >= 0),
        ("top_p", (c("top_p") > 0) & (c("top_p") <= 1)),
        ("min_p", _between(c("min_p"), 0, 1)),
        ("top_k", (c("top_k") == -1) | (c("top_k") >= 1)),
        ("frequency_penalty", _between(c("frequency_penalty"), -2, 2)),
        ("presence_penalty", _between(c("presence_penalty"), -2, 2)),
        ("repetition_penalty", _between(c("repetition_penalty"), 0, 2)),
        ("max_new_tokens", c("max_new_tokens") >= 0),
        ("min_new_tokens", (c("min_new_tokens") >= 0) & (c("min_new_tokens") <= c("max_new_tokens"))),
        ("grammar", ~(c("regex").isNotNull() & c("json_schema").isNotNull())),
    ]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` (the first rule the request breaks, else null)."""
    eff = with_effective_params(requests)
    reason = F.lit(None).cast("string")
    for name, ok in reversed(validation_rules()):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return eff.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def enforce_context(requests: DataFrame, limit: int, truncate: bool = False) -> DataFrame:
    """Reject, or truncate, requests whose input or input plus new tokens reaches ``limit``.

    Expects ``input_ids`` and the effective ``max_new_tokens``.
    """
    n = F.size("input_ids")
    mnt = F.col("max_new_tokens")
    if not truncate:
        rejected = (n >= limit) | (n + mnt >= limit)
        return requests.select(
            "rid",
            n.alias("input_len"),
            mnt.alias("max_new_tokens"),
            F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
            "input_ids",
        )
    cut = F.when(n >= limit, F.slice("input_ids", 1, limit)).otherwise(F.col("input_ids"))
    df = requests.withColumn("_ids", cut)
    new_len = F.size("_ids")
    new_mnt = F.greatest(F.lit(0), F.least(mnt, F.lit(limit) - new_len))
    changed = (new_len != n) | (new_mnt != mnt)
    return df.select(
        "rid",
        new_len.alias("input_len"),
        new_mnt.alias("max_new_tokens"),
        F.when(changed, F.lit("truncated")).otherwise(F.lit("ok")).alias("status"),
        F.col("_ids").alias("input_ids"),
    )


def expand_samples(requests: DataFrame, n: Column | str = "n") -> DataFrame:
    """One row per request and sample index 0..n-1; n < 1 gives no rows.

    The expansion happens where the rows already are (no shuffle), so the samples
    of one request stay next to each other.
    """
    count = F.col(n) if isinstance(n, str) else n
    idx = F.when(count >= 1, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return requests.withColumn("sample_idx", F.explode(idx)).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def fit_token_length(requests: DataFrame, target: int, column: str = "input_ids") -> DataFrame:
    """Cut or repeat each token array to exactly ``target`` ids; empty arrays are skipped."""
    ids = F.col(column)
    times = F.ceil(F.lit(target) / F.size(ids)).cast("int")
    fitted = F.slice(F.flatten(F.array_repeat(ids, times)), 1, target)
    return requests.where(F.size(ids) > 0).withColumn(column, fitted)


def pending_requests(samples: DataFrame, results: DataFrame, keys: Sequence[str] = ("rid", "sample_idx")) -> DataFrame:
    """Samples with no stored result (text or error): a left-anti join on the keys."""
    done = results.select(*keys).distinct()
    return samples.join(done, list(keys), "left_anti")


def sample_rows(df: DataFrame, n: int, seed: int, key: str = "rid", task_rows: int = 100_000) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows without replacement.

    Rows are ranked by an MD5 of (seed, key) and the first n are taken, so the
    choice does not depend on partitioning, and a larger n returns a superset.
    Up to ``task_rows`` rows are picked by Spark's distributed top-n.  For more, counts by
    the start of the hash are narrowed down until few rows share the start of the n-th one;
    all rows below it are in, and only those few are ranked, so no task holds the sample.
    """
    rows = df.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))))
    start, left, open_rows = "", n, n + 1
    while n > task_rows and open_rows > task_rows and len(start) < 30:
        following = F.substring("_h", len(start) + 1, 3)
        counts = rows.where(F.col("_h").startswith(start)).groupBy(following.alias("part")).count().orderBy("part").collect()  # at most 4,096
        if not start and sum(r["count"] for r in counts) <= left:
            return df
        for r in counts:
            if r["count"] >= left:
                start, open_rows = start + r["part"], r["count"]
                break
            left -= r["count"]
    ranked = rows.where(F.col("_h").startswith(start)).orderBy("_h", key).limit(left)
    return (rows.where(F.col("_h") < start).unionAll(ranked) if start else ranked).drop("_h")


def cluster_requests(requests: DataFrame, policy: str, partitions: int) -> DataFrame:
    """Lay out requests over ``partitions`` partitions for inference.

    * ``prefix``: range-partitioned on the first 16 ids, so requests sharing that
      prefix land in one partition, and sorted by the whole id array (nulls last),
      so requests sharing longer prefixes are adjacent.
    * ``arrival``: by submission time, then rid.
    * ``longest_output``: by descending effective max_new_tokens, then rid.

    Adds ``partition`` and ``ord`` (0-based position within the partition).
    """
    if policy == "prefix":
        no_ids = F.when(F.col("input_ids").isNull(), F.xxhash64("rid"))
        part_key = [F.slice("input_ids", 1, 16).asc_nulls_last(), no_ids.asc_nulls_first()]
        order = [F.col("input_ids").asc_nulls_last(), F.col("rid")]
    elif policy == "arrival":
        part_key = order = [F.col("submitted_at").asc(), F.col("rid").asc()]
    elif policy == "longest_output":
        mnt = effective_param("max_new_tokens")
        part_key = order = [mnt.desc(), F.col("rid").asc()]
    else:
        raise ValueError(f"unknown policy {policy!r}")
    laid = requests.repartitionByRange(partitions, *part_key).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    return laid.withColumn("partition", pid).withColumn(
        "ord", F.monotonically_increasing_id() - pid.cast("bigint") * (1 << 33)
    )


def rebase_trace(requests: DataFrame, slowdown: float = 1.0, ts: str = "submitted_at") -> DataFrame:
    """Replay offsets in seconds from the first arrival, scaled by ``slowdown``.

    The earliest time is a scalar subquery, evaluated once and shipped to the tasks.
    """
    first = requests.select(F.min(F.unix_micros(ts))).scalar()
    return requests.withColumn(
        "offset_s", (F.unix_micros(ts) - first).cast("double") / 1e6 * F.lit(float(slowdown))
    )


def _schema_has_format(schema: dict, banned: frozenset) -> bool:
    left = [schema]
    while left:
        node = left.pop()
        if isinstance(node, dict):
            if isinstance(node.get("format"), str) and node["format"] in banned:
                return True
            left += node.values()
        elif isinstance(node, list):
            left += node
    return False


def _keep_schema(text: str | None, banned: frozenset) -> bool:
    if text is None:
        return False
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):  # nested too deeply to be read
        return False
    if not isinstance(obj, dict) or "type" not in obj:
        return False
    return not _schema_has_format(obj, banned)


def filter_schema_tasks(tasks: DataFrame, banned: Iterable[str] = ("email",), column: str = "json_schema") -> DataFrame:
    """Keep tasks whose schema has a top-level type and no banned ``format`` at any depth.

    The recursive walk runs in a vectorised Python UDF over the distinct schema
    texts only; the verdicts are joined back to the tasks.
    """
    banned_set = frozenset(banned)

    @F.pandas_udf(T.BooleanType())
    def keep(schemas: pd.Series) -> pd.Series:
        return schemas.map(lambda s: _keep_schema(s, banned_set)).astype(bool)

    verdicts = tasks.select(column).distinct().withColumn("_keep", keep(F.col(column))).where("_keep")
    return tasks.join(verdicts.select(column), column, "left_semi")
