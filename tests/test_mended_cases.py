"""Hand-computed cases for inputs that are easy to get wrong."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from promptframe.functions.ordering import with_global_position
from promptframe.operators import evaluate, graphs, requests, routing


def test_global_positions_have_no_gap_on_sampled_input(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_global_position(rows, ["k"], "pos").drop("other").agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1_000_000, 0, 999_999)


def test_redirects_keep_null_values_and_leave_out_cycles(spark):
    links = spark.createDataFrame(
        [(1, 2, "a"), (2, 3, "b"), (3, None, None), (4, 5, "d"), (5, 4, "e"), (6, 6, "f"), (7, None, "g"), (8, 99, "h"), (9, 1, "i")],
        "line_id long, target_id long, value string",
    )
    got = {r.line_id: (r.final_value, r.hops) for r in graphs.resolve_redirects(links).collect()}
    assert got == {1: (None, 3), 2: (None, 2), 3: (None, 1), 7: ("g", 1), 9: (None, 4)}


def test_requests_without_ids_are_spread(spark):
    rows = spark.range(4000).select(
        F.md5(F.col("id").cast("string")).alias("rid"), F.when(F.col("id") % 4 == 0, F.array(F.col("id").cast("int"))).alias("input_ids")
    )
    sizes = [r["count"] for r in requests.cluster_requests(rows, "prefix", 8).groupBy("partition").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_layer_without_valid_expert_is_balanced(spark):
    rows = spark.createDataFrame([(0, 0, 8), (1, None, -1)], "layer int, expert_logical_k0 int, expert_logical_k1 int")
    got = {r.layer: r.balance for r in routing.load_balance(rows).collect()}
    assert got[1] == 1.0 and abs(got[0] - 0.25) < 1e-4 and abs(got[None] - 0.625) < 1e-4


def test_schema_with_a_property_named_format(spark):
    schemas = [
        {"type": "object", "properties": {"format": {"type": "string"}}},
        {"type": "object", "properties": {"x": {"format": "email"}}},
        {"type": None},
        {"properties": {}},
    ]
    rows = spark.createDataFrame([(i, json.dumps(s)) for i, s in enumerate(schemas)], "i int, json_schema string")
    assert {r.i for r in requests.filter_schema_tasks(rows).collect()} == {0, 2}


def test_open_grading_compares_numbers_as_numbers(spark):
    rows = spark.createDataFrame([(1, "The answer is 15", ["5"]), (2, "The answer is 5.00", ["5"]), (3, "The answer is the Nile.", ["nile"])], "i int, output string, golds array<string>")
    assert {r.i: r.correct for r in evaluate.grade_open(rows).collect()} == {1: False, 2: True, 3: True}


def test_math_phrase_ends_with_its_sentence(spark):
    rows = spark.createDataFrame(
        [(1, "The final answer is $5$. I hope it is correct.", "5"), (2, "The answer is 3.5. Done.", "3.5"), (3, "the final answer is 7", "8")], "i int, output string, gold string"
    )
    assert {r.i: r.correct for r in evaluate.grade_math(rows).collect()} == {1: True, 2: True, 3: False}
