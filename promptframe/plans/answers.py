"""Logged replies to benchmark questions, read and graded by the rule of their suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.answers import bare_reply, mentioned_choice, number_after_answer_word
from promptframe.operators import evaluate
from promptframe.tables import table

GRADED_SUITES = ("choice", "math", "open", "word_problem")


def _suite(answers: DataFrame, name: str) -> DataFrame:
    return answers.where(F.col("suite") == name)


def read_choices(answers: DataFrame) -> DataFrame:
    """Choice replies with ``letter``, the option they name."""
    bare = _suite(answers, "choice").withColumn("_reply", bare_reply("output"))
    return bare.withColumn("letter", mentioned_choice(F.col("_reply"), "options")).drop("_reply")


def grade_word_problems(answers: DataFrame) -> DataFrame:
    """Replies to word problems with ``number``, the answer read, and ``correct``."""
    read = _suite(answers, "word_problem").withColumn("number", number_after_answer_word("output", "lang"))
    gold = F.replace(F.try_element_at("gold", F.lit(1)), F.lit(","), F.lit(""))
    return read.withColumn("correct", F.coalesce(F.col("number") == gold, F.lit(False)))


def grade_answers(answers: DataFrame) -> DataFrame:
    """Every reply of a known suite with ``answer`` (null if none could be read) and ``correct``."""
    first_gold = F.try_element_at("gold", F.lit(1))
    kept = ["answer_id", "run_id", "suite", "lang", "gold", "output"]
    choices = read_choices(answers).select(*kept, F.col("letter").alias("answer"), (F.col("letter") == first_gold).alias("correct"))
    words = grade_word_problems(answers).select(*kept, F.col("number").alias("answer"), "correct")
    maths = evaluate.grade_math(_suite(answers, "math").withColumn("_gold", first_gold), gold="_gold")
    opens = evaluate.grade_open(_suite(answers, "open"), golds="gold")
    parts = [
        choices,
        words,
        maths.select(*kept, F.col("extracted").alias("answer"), "correct"),
        opens.select(*kept, F.when(F.col("output").isNotNull(), F.array_join("candidates", "\n")).alias("answer"), "correct"),
    ]
    graded = parts[0]
    for part in parts[1:]:
        graded = graded.unionByName(part)
    return graded.withColumn("correct", F.coalesce("correct", F.lit(False)) & F.col("output").isNotNull() & F.col("gold").isNotNull())


def accuracy_by_suite(graded: DataFrame) -> DataFrame:
    """Accuracy per run, suite and language, and per run and suite over all languages (``lang`` null)."""
    sums = graded.groupingSets([["run_id", "suite", "lang"], ["run_id", "suite"]], "run_id", "suite", "lang").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("correct").alias("n_correct"),
        F.count_if(F.col("answer").isNull()).alias("n_unread"),
    )
    return sums.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def extract_choice_cascade_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option that each free reply to a multiple-choice question settles on."""
    return read_choices(table(spark, data_dir, "eval_answers")).select("answer_id", "letter")


def grade_word_problems_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word problems in several languages, graded by the number after the answer word."""
    return grade_word_problems(table(spark, data_dir, "eval_answers")).select("answer_id", "number", "correct")


def grade_answer_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a mixed log of replies, each graded by the rule of its suite."""
    return accuracy_by_suite(grade_answers(table(spark, data_dir, "eval_answers")))


def grade_answer_log_job(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write every graded reply and the report; returns how many replies belong to no known suite."""
    answers = table(spark, data_dir, "eval_answers")
    grade_answers(answers).write.parquet(f"{out_dir}/graded")
    accuracy_by_suite(spark.read.parquet(f"{out_dir}/graded")).write.parquet(f"{out_dir}/report")
    return answers.where(~F.coalesce(F.col("suite").isin(*GRADED_SUITES), F.lit(False))).count()
