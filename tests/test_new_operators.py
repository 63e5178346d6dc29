"""Batch order, routing files, stored vectors, tensors and backend parity against direct computation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from promptframe.operators import parity, tensors
from promptframe.operators.batch_order import plan_batch_order
from promptframe.operators.vector_store import VectorStore
from promptframe.plans import batches
from promptframe.sources import routing_logs
from rowcheck import SF, assert_same_rows, duckdb_for, rows_of_spark, rows_of_sql


def _walk(rows: list[tuple[str, list[int]]], depth: int = 0) -> list[str]:
    """Request ids of a subtree, heaviest branch first."""
    branches: dict[int, list] = {}
    for rid, ids in rows:
        branches.setdefault(ids[depth] if depth < len(ids) else None, []).append((rid, ids))
    ends = sorted(rid for rid, _ in branches.pop(None, []))
    return [rid for token in sorted(branches, key=lambda t: (-len(branches[t]), t)) for rid in _walk(branches[token], depth + 1)] + ends


def test_batch_order_equals_a_recursive_walk(spark):
    rng = random.Random(6)
    rows = [("a", [7]), ("b", [1, 2]), ("c", [1, 3]), ("d", [1, 3, 4]), ("e", []), ("f", None)]
    rows += [(f"r{i:03}", [rng.randint(-1, 2) for _ in range(rng.randint(0, 7))]) for i in range(300)]
    for some in (rows[:4], rows):
        got = plan_batch_order(spark.createDataFrame(some, "rid string, input_ids array<int>").repartition(4)).orderBy("position").collect()
        ids = {rid: tokens for rid, tokens in some if tokens is not None}
        assert [r.rid for r in got] == _walk(list(ids.items())) and [r.position for r in got] == list(range(len(ids)))
        shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        before = [[], *(ids[r.rid] for r in got[:-1])]
        assert [r.new_tokens for r in got] == [len(ids[r.rid]) - shared(ids[r.rid], b) for r, b in zip(got, before)]


def test_batch_order_matches_sql(spark):
    assert_same_rows(rows_of_spark(batches.plan_batch_order_query(spark, SF)), rows_of_sql(duckdb_for(SF), batches.PLAN_BATCH_ORDER_SQL))


def test_routing_files_of_all_layouts(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rid,layer,expert_logical_k0,expert_logical_k1\nx,0,1,2\nx,1,-1,\n")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "b.csv").write_text("expert_logical,k_slot,layer\n2,0,0\nnone,1,0\n")
    (tmp_path / "c.csv").write_text('layer,"note, long",expert_top1_logical\n3,"1,2",5\n')
    ids = routing_logs.read_routing_logs(spark, str(tmp_path))
    assert sorted((r.layer, r.expert, r.file.rsplit("/")[-1]) for r in ids.collect()) == [(0, 1, "a.csv"), (0, 2, "a.csv"), (0, 2, "b.csv"), (3, 5, "c.csv")]
    shares = {(r.layer, r.expert): (r.tokens, r.layer_share, r.global_share) for r in routing_logs.expert_shares(ids).collect()}
    assert len(shares) == 6 and shares[0, 2] == (2, 2 / 3, 0.5) and shares[3, 1] == (0, 0.0, 0.0)
    (tmp_path / "d.csv").write_text("layer,expert\n1,1\n")
    with pytest.raises(ValueError, match="d.csv"):
        routing_logs.read_routing_logs(spark, str(tmp_path))


def test_headers_are_found_without_sorting_lines(spark, tmp_path, capsys):
    for name, header in (("a", "layer,x"), ("b", "layer,x"), ("c", "y,layer")):
        (tmp_path / f"{name}.csv").write_text(f"{header}\n" + "1,2\n" * 50)
    found = {header: sorted(file[-5:] for file in files) for header, files in routing_logs.files_by_header(spark, str(tmp_path)).items()}
    assert found == {"layer,x": ["a.csv", "b.csv"], "y,layer": ["c.csv"]}
    routing_logs.header_hashes(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_stored_vectors_are_reused(spark, tmp_path):
    class Counting:
        """A backend that refuses to embed a text twice in one call."""

        def embed(self, texts):
            assert max(Counter(texts).values(), default=0) <= 1
            return [[float(len(t))] for t in texts]

    store = VectorStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "A"), (4, None), (5, "")], "doc_id long, text string")
    later = spark.createDataFrame([(6, "a"), (7, "a "), (8, "é"), (9, "é")], "doc_id long, text string")
    runs = [(first, 3, {1: 1, 2: 1, 3: 1, 5: 0}), (later, 3, {6: 1, 7: 2, 8: 2, 9: 1}), (first, 0, {1: 1, 2: 1, 3: 1, 5: 0})]
    for docs, computed, want in runs:
        vectors, n = store.embed(docs, Counting())
        assert n == computed and {r.doc_id: r.embedding[0] for r in vectors.collect()} == want


def test_distribution_over_chunks(spark):
    rng = np.random.default_rng(1)
    chunks = [rng.normal(size=n).tolist() for n in (1, 400, 0, 77)] + [None, [None, float("nan"), float("inf")]]
    rows = [("a", "x", c) for c in chunks] + [("b", "x", None), ("c", "x", [2.0])]
    got = {r.name: r for r in tensors.tensor_distribution(spark.createDataFrame(rows, "name string, side string, data array<double>")).collect()}
    values = np.concatenate(chunks[:4])
    want = [values.mean(), values.std(ddof=1), values.min(), values.max(), *np.percentile(values, [1, 5, 95, 99])]
    assert (got["a"].n, got["a"].n_bad) == (481, 3) and np.allclose(got["a"][4:], want)
    assert tuple(got["b"])[2:] == (0, 0, *[None] * 8) and tuple(got["c"])[2:] == (1, 0, 2.0, None, *[2.0] * 6)


def test_backends_are_told_apart(spark):
    schema = "model string, prompt_id int, prefill array<double>, decode array<double>, text string, embedding array<double>"
    same = ([-1.0], [-2.0], "abcd", [1.0, 0.0])
    trusted = [("m", 1, *same), ("m", 2, *same), ("n", 1, *same), ("n", 2, *same), ("n", 3, *same), ("o", 1, *same)]
    tested = [("m", 1, *same), ("m", 2, [-1.04], [-2.05], "abcd", [1.0, 0.001]), ("n", 1, [-1.0, -1.0], [-2.1], "acd", [0.0, 0.0]), ("n", 2, *same), ("p", 1, *same)]
    compared = parity.compare_backends(spark.createDataFrame(trusted, schema), spark.createDataFrame(tested, schema))
    got = {r.model: tuple(r)[1:] for r in parity.parity_by_model(compared).collect()}
    assert got["m"][:3] == (2, 0, 2) and got["m"][-1]
    assert got["n"][:3] == (2, 1, 1) and not got["n"][-1] and abs(got["n"][6] - 6 / 7) < 1e-12
    assert got["o"][:3] == got["p"][:3] == (0, 1, 0) and not got["o"][-1]
