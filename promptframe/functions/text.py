"""String Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, like Python's ``str.strip``.

    Spark's ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def whitespace_tokens(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters (a whitespace tokenizer)."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(_col(c), 256)


def common_prefix_length(a: Column | str, b: Column | str) -> Column:
    """Length in characters of the longest common prefix of two strings.

    A binary search over prefix lengths inside one ``aggregate`` expression:
    each step compares two substrings, so the cost is O(n log n) per pair and no
    Python is involved.  Null when either side is null.
    """
    a, b = _col(a), _col(b)

    def mid(acc):
        return F.floor((acc["lo"] + acc["hi"] + 1) / 2).cast("int")

    def step(acc, _i):
        m = mid(acc)
        return F.when(acc["lo"] >= acc["hi"], acc).otherwise(
            F.when(
                F.substring(a, 1, m) == F.substring(b, 1, m),
                F.struct(m.alias("lo"), acc["hi"].alias("hi")),
            ).otherwise(F.struct(acc["lo"].alias("lo"), (m - 1).alias("hi")))
        )

    start = F.struct(F.lit(0).alias("lo"), F.least(F.length(a), F.length(b)).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(32)), start, step, lambda acc: acc["lo"])
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("int")).otherwise(found)
