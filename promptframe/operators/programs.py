"""Multi-step prompt programs as DataFrame steps: fork, gather and chained steps.

A program state is a row; a step is a DataFrame -> DataFrame function, so a
program runs one step for every row at a time, and branches are rows that carry
their ``branch_path``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.tables import cut_lineage


def fork(states: DataFrame, suffixes: Sequence[str], state: str = "state") -> DataFrame:
    """Copy each state into ``len(suffixes)`` branches, each with its own suffix appended.

    ``branch`` is the branch number and ``branch_path`` the list of branch numbers
    from the root (extended when the input is already a branch).
    """
    options = F.array(*[F.lit(s) for s in suffixes])
    expanded = states.select("*", F.posexplode(options).alias("branch", "_suffix"))
    path = F.array(F.col("branch").cast("int"))
    if "branch_path" in states.columns:
        path = F.concat(F.col("branch_path"), path)
    return (
        expanded.withColumn(state, F.concat(F.col(state), F.col("_suffix")))
        .withColumn("branch", F.col("branch").cast("int"))
        .withColumn("branch_path", path)
        .drop("_suffix")
    )


def gather(branches: DataFrame, key: Sequence[str], value: str = "value", branch: str = "branch") -> DataFrame:
    """Collect branch values back into one row per state, in branch order.

    ``values`` keeps nulls; ``joined`` concatenates the values with nulls as empty
    text.  A state's branches are a bounded fan-out, so they are gathered as one
    small ordered array.
    """
    agg = branches.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(branch).alias("b"), F.col(value).alias("v")))).alias("_bv")
    )
    values = F.transform("_bv", lambda x: x["v"])
    joined = F.array_join(F.transform("_bv", lambda x: F.coalesce(x["v"], F.lit(""))), "")
    return agg.select(*key, values.alias("values"), joined.alias("joined"))


def chain(states: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Run steps in order; each step sees the columns (transcript and results) so far.

    A step's result is written before the next one reads it, however often that one
    does, so a step that asks a model asks once.
    """
    for step in steps:
        states = cut_lineage(step(states))
    return states
