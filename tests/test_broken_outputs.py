"""Model outputs that are broken, endless or oddly worded; all are made up for the tests."""

from __future__ import annotations

import json

import pytest

from promptframe.operators import evaluate, media, requests

DEEP = "[" * 200_000


def test_cues_are_whole_words(spark):
    rows = [("It is tennis shoes.", "tennis", True), ("Answer:42", "42", True), ("This island. Also basil", "basil", True), ("So it is is\nParis.", "paris", True), ("It is Rome, so Paris", "london", False)]
    graded = evaluate.grade_open(spark.createDataFrame([(o, [g], w) for o, g, w in rows], "output string, golds array<string>, want boolean")).collect()
    assert [r.correct for r in graded] == [r.want for r in graded]
    assert graded[0].candidates == ["tennis shoes"] and graded[2].candidates == ["this island. also basil"]


def test_unknown_image_sides_have_no_target(spark):
    planned = media.plan_image_sizes(spark.createDataFrame([(70, 98), (None, 98), (70, None)], "height int, width int")).collect()
    assert [(r.target_height, r.target_width) for r in planned] == [(56, 112), (None, None), (None, None)]


def test_math_marks_are_dropped(spark):
    forms = {r"\left( \dfrac{1}{2} \right)": r"(\frac{1}{2})", r"\$1,234\!.": "1234", r"\text{about} 5\%": "about5%", r"$\tfrac12$": r"\frac12"}
    rows = spark.createDataFrame(list(forms.items()), "a string, want string")
    assert all(r.got == r.want for r in rows.select("want", evaluate.normalize_math(rows["a"]).alias("got")).collect())
