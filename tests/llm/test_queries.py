"""Queries over a stored table with repeated rows, shared ids and rows without an id."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from promptframe.llm import common, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(50))
    rows = [(1, text(1), "en", "a", 0)] * 3 + [(None, text(k), "en", "b", 0) for k in range(4)] + [(2, text(k), None, None, 0) for k in (7, 8)] + [(3, None, "en", "a", 0)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_stored_rows_are_numbered_in_place(spark, folder):
    rows = common.numbered_rows(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    assert rows.select("row_id").distinct().count() == 10
    assert {(r.row_id, r.text) for r in rows.collect()} == {(r.row_id, r.text) for r in rows.repartition(2).collect()}


def test_mix_counts_every_row_on_its_own(spark, folder):
    found = queries.mixing_query(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == {1: 3, None: 4, 2: 2, 3: 1}
    assert all(r.taken <= 3 * r.size for r in found)
    taken, targets = defaultdict(int), {}
    for r in found:
        taken[r.source_size, r.target] += r.taken
        targets[r.source_size, r.target] = r.target
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items()) and len(targets) == 3
