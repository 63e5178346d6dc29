"""Free replies read by hand-written rules, against hand-computed cases and plain Python over a whole table."""

from __future__ import annotations

from rowcheck import SF

from promptframe.operators import content, dialogues
from promptframe.plans import answers

OPTIONS = ["red fox", None, "", "blue fox"]


def _letters(spark, outputs):
    rows = spark.createDataFrame([(i, "choice", OPTIONS, t) for i, t in enumerate(outputs)], "answer_id int, suite string, options array<string>, output string")
    return [r.letter for r in answers.read_choices(rows).orderBy("answer_id").collect()]


def test_chosen_letter(spark):
    # Replies made up for the test.
    got = _letters(spark, [
        "Not (A) but (C).", "B", "It is D, I think", "It is D ,", "(Z) or A", "(E)", "a",
        "I would say it is the Red FOX", "the Red FOX", "first red fox and then the blue fox, yes", None, "", ",.!", "'B'!.",
    ])
    assert got == ["C", "B", None, "D", "A", None, None, "A", None, "D", None, None, None, "B"]


def _plain_letter(output, options):
    if output is None:
        return None
    for mark in [",", ".", "!", "?", ";", ":", "'"]:
        output = output.strip(mark)
    text = f" {output} "
    letters = [chr(65 + i) for i in range(len(options or []))]
    for wanted, where in (
        ([f"({x})" for x in letters], text),
        ([f" {x} " for x in letters], text),
        ([(o or "").lower() for o in options or []] if len(text.split()) > 5 else [], text.lower()),
    ):
        at = [(where.rfind(w), -i) for i, w in enumerate(wanted) if w and w in where]
        if at:
            return letters[-max(at)[1]]
    return None


def test_chosen_letters_of_a_table(spark):
    rows = spark.read.parquet(f"{SF}/eval_answers.parquet").where("suite = 'choice'").collect()
    got = {r.answer_id: r.letter for r in answers.extract_choice_cascade_query(spark, SF).collect()}
    assert got == {r.answer_id: _plain_letter(r.output, r.options) for r in rows}
    assert len(set(got.values())) > 4


def test_word_problems(spark):
    # Replies made up for the test.
    rows = [
        ("de", "Antwort: 1,234.00.", ["1234"]), ("de", "Answer: 7", ["7"]), ("en", "Answer: 3. Answer: -12.50 km", ["12.5"]),
        ("ja", "答え: 70.", ["70"]), ("fr", "Réponse 100.0", ["1,00"]), ("en", "answer 5", ["5"]), ("xx", "Answer 5", ["5"]),
        ("en", None, ["5"]), ("en", "Answer: 5", None), ("en", "Answer: none", ["5"]), ("es", "Respuesta: 1.2.3", ["3"]),
    ]
    frame = spark.createDataFrame([(i, "word_problem", *r) for i, r in enumerate(rows)], "answer_id int, suite string, lang string, output string, gold array<string>")
    got = [(r.number, r.correct) for r in answers.grade_word_problems(frame).orderBy("answer_id").collect()]
    assert got == [
        ("1234", True), (None, False), ("12.5", True), ("70", True), ("100", True), (None, False), (None, False),
        (None, False), ("5", False), (None, False), ("3", True),
    ]


def test_answer_log_counts_every_reply(spark, scratch_dir):
    rows = spark.read.parquet(f"{SF}/eval_answers.parquet").collect()
    left_out = answers.grade_answer_log_job(spark, SF, scratch_dir)
    report = spark.read.parquet(f"{scratch_dir}/report").collect()
    for level in ("is null", "is not null"):
        assert sum(r.n for r in report if (r.lang is None) == (level == "is null")) == len(rows) - left_out
    words = sum(r.n_correct for r in report if r.suite == "word_problem" and r.lang is None)
    assert words == answers.grade_word_problems_query(spark, SF).where("correct").count() > 0


def test_overlapping_pieces(spark):
    rows = [("a", 1, "bac"), ("a", 0, "aba"), ("b", 0, ""), ("b", 1, None), ("c", 0, "Ab"), ("c", 1, "abab"), ("d", 0, "xx"), ("d", 1, "xxx")]
    got = content.merge_overlapping_chunks(spark.createDataFrame(rows, "rid string, seq int, text string")).collect()
    assert {r.rid: r.text for r in got} == {"a": "abac", "b": "", "c": "Ababab", "d": "xxx"}


def test_template_follows_the_model_name(spark):
    turns = [(0, "system", "S"), (1, "user", "Q"), (2, "assistant", "A"), (3, "user", "R")]
    rows = [(i, m, turns) for i, m in enumerate(["my-VICUNA", "Mixtral-8x7B-Instruct", "Llama-3-8B-Instruct", "Llama-3-8B", None])]
    frame = spark.createDataFrame(rows, "conv_id int, model string, turns array<struct<turn: int, role: string, text: string>>")
    got = [r.prompt for r in dialogues.render_by_model(frame).orderBy("conv_id").collect()]
    head = lambda role: f"<|start_header_id|>{role}<|end_header_id|>\n\n"
    plain = "SYSTEM:S\nUSER:Q\nASSISTANT:A\nUSER:R\nASSISTANT:"
    assert got == [
        "S USER:Q ASSISTANT:A</s>USER:R ASSISTANT:",
        "[SYSTEM_PROMPT] S [/SYSTEM_PROMPT][INST] Q [/INST]A </s><s>[INST] R [/INST]",
        "".join(head(r) + t + "<|eot_id|>" for _, r, t in turns) + head("assistant"),
        plain, plain,
    ]
