"""Column expressions and the removal by id that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.tables import cut_lineage, shared_folder

#: A run of the six ASCII white-space characters; words are what lies between.
SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` alone would also change accented letters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


class Numbering(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


#: Ids that a session may send to every executor at once.
BROADCAST_IDS = 1_000_000


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids``.

    A short list goes to the documents; a long one is joined by a shuffle.
    """
    listed = cut_lineage(ids.select(id_col).distinct())
    return docs.join(F.broadcast(listed) if listed.count() <= BROADCAST_IDS else listed, id_col, "left_anti")


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``, a value that no two rows share and that every later read finds again.

    A row of a stored table is known by its file (a 64-bit hash of the path) and its place
    in it, so nothing is copied.  Other rows are written to the shared folder with numbers.
    """
    try:
        return docs.withColumn("row_id", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        pass  # not read from files
    path = f"{shared_folder(docs.sparkSession)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def one_of_each(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Numbered rows without all but one row of each group.

    ``groups`` has ``row_id`` and ``group``; rows that it does not list stay.  ``best``
    aggregates a group's ``doc_id`` and ``row_id`` to a struct with the ``row_id`` that
    stays.
    """
    members = cut_lineage(groups.join(rows.select("row_id", "doc_id"), "row_id"))
    chosen = members.groupBy("group").agg(best.alias("best")).select("best.row_id")
    return without_ids(rows, members.join(chosen, "row_id", "left_anti"), "row_id").drop("row_id")
