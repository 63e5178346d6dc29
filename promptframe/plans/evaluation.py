"""Evaluation jobs: grade stored runs, summarise them and compare two runs.

Each ``*_query(spark, data_dir)`` reads the tables it needs from ``data_dir`` and
returns a DataFrame.  The ``*_SQL`` constants state the same result in plain SQL
over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.answers import choice_letter, integer_gold, last_integer
from promptframe.operators import compare, evaluate
from promptframe.tables import table

# The SQL forms of the two extraction rules, shared by several oracle queries.
_LETTER_SQL = r"nullif(regexp_extract(output, '(?i)Answer\s*:\s*([A-D])', 1), '')"
_VALUE_SQL = r"""(case when len(regexp_extract_all(replace(output, ',', ''), '[0-9]+')) = 0 then null
      when length(regexp_extract_all(replace(output, ',', ''), '[0-9]+')[-1]) > 1
       and starts_with(regexp_extract_all(replace(output, ',', ''), '[0-9]+')[-1], '0') then null
      else try_cast(regexp_extract_all(replace(output, ',', ''), '[0-9]+')[-1] as bigint) end)"""
_KEY_SQL = "coalesce(cast(prompt_id as varchar), sha256(prompt))"


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.graded_rows(table(spark, data_dir, "eval_runs"), table(spark, data_dir, "eval_items"))


def extract_choice_letter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option letter chosen by each stored output (null when none is stated)."""
    runs = table(spark, data_dir, "eval_runs")
    return runs.select("run_id", "category", "trial_index", "prompt", choice_letter("output").alias("letter"))


EXTRACT_CHOICE_LETTER_SQL = f"""
select run_id, category, trial_index, prompt, {_LETTER_SQL} as letter from eval_runs
"""


def extract_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final integer answer of each stored output by the last-digit-run rule."""
    runs = table(spark, data_dir, "eval_runs")
    return runs.select("run_id", "category", "trial_index", "prompt", last_integer("output").alias("value"))


EXTRACT_NUMBER_SQL = f"""
select run_id, category, trial_index, prompt, {_VALUE_SQL} as value from eval_runs
"""


def grade_eval_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per run, category and subject over the gradable (choice and math) rows."""
    return evaluate.accuracy_by_subject(_graded(spark, data_dir))


GRADE_EVAL_RUN_SQL = f"""
with g as (
  select r.run_id, r.category, i.subject,
    case when i.suite = 'choice' then coalesce({_LETTER_SQL} = i.gold, false)
         else coalesce({_VALUE_SQL} = try_cast(replace(i.gold, ',', '') as bigint), false) end as ok
  from eval_runs r join eval_items i on r.prompt_id = i.item_id
  where i.suite in ('choice', 'math'))
select run_id, category, subject, count(*) as n, count(*) filter (where ok) as n_correct,
  count(*) filter (where ok) / count(*) as accuracy
from g group by all
"""


def grade_eval_run_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Grade a run end to end and store the results.

    Writes the graded rows with their extracted answer to ``{out_dir}/graded``,
    partitioned by ``run_id``, and the per-subject accuracy to
    ``{out_dir}/accuracy``.  Returns the number of graded and ungraded rows.
    """
    runs = table(spark, data_dir, "eval_runs")
    graded = _graded(spark, data_dir)
    (
        graded.select(
            "run_id", "category", "trial_index", "prompt_id", "subject", "suite",
            "output", "gold", "extracted", F.col("is_correct").alias("correct"),
        )
        .write.mode("overwrite")
        .partitionBy("run_id")
        .parquet(f"{out_dir}/graded")
    )
    stored = spark.read.parquet(f"{out_dir}/graded")
    summary = evaluate.accuracy_by_subject(stored.withColumnRenamed("correct", "is_correct"))
    summary.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    n_graded = stored.count()
    n_total = runs.count()
    return {"graded": n_graded, "ungraded": n_total - n_graded}


def grade_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and invalid flags for every math item from the baseline's first trial."""
    items = table(spark, data_dir, "eval_items").where(F.col("suite") == "math")
    gold = items.select("item_id", F.array(integer_gold("gold")).alias("accepted"))
    runs = table(spark, data_dir, "eval_runs").where(
        (F.col("category") == "baseline") & (F.col("trial_index") == 0) & F.col("prompt_id").isNotNull()
    )
    preds = runs.groupBy(F.col("prompt_id").alias("item_id")).agg(F.min(last_integer("output")).alias("value"))
    return evaluate.grade_predictions(gold, preds)


GRADE_PREDICTIONS_SQL = f"""
with p as (
  select prompt_id as item_id, min({_VALUE_SQL}) as value from eval_runs
  where category = 'baseline' and trial_index = 0 and prompt_id is not null group by 1)
select i.item_id,
  coalesce(p.value is not null and p.value = try_cast(replace(i.gold, ',', '') as bigint), false) as correct,
  p.value is null as invalid
from eval_items i left join p on i.item_id = p.item_id where i.suite = 'math'
"""


def normalize_eval_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results in one layout with a stable prompt key."""
    return evaluate.normalize_eval_runs(table(spark, data_dir, "eval_runs"))


NORMALIZE_EVAL_RUNS_SQL = f"""
select category, trial_index, {_KEY_SQL} as prompt_key, prompt, output, correct from eval_runs
"""


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.with_prompt_key(table(spark, data_dir, "eval_runs"))


def metric_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std, min and max of the correctness score per run and category."""
    scored = evaluate.score_column(table(spark, data_dir, "eval_runs"))
    return evaluate.metric_summary(scored, ["run_id", "category"])


METRIC_SUMMARY_SQL = """
select run_id, category, count(s) as n, avg(s) as mean, stddev_pop(s) as std, min(s) as min, max(s) as max
from (select run_id, category, cast(correct as double) as s from eval_runs) group by all
"""


def accuracy_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-run accuracy by (language, subject), by language and overall."""
    graded = _graded(spark, data_dir).where(F.col("category") == "target")
    return evaluate.accuracy_rollup(graded)


ACCURACY_ROLLUP_SQL = f"""
with g as (
  select i.lang, i.subject,
    case when i.suite = 'choice' then coalesce({_LETTER_SQL} = i.gold, false)
         else coalesce({_VALUE_SQL} = try_cast(replace(i.gold, ',', '') as bigint), false) end as ok
  from eval_runs r join eval_items i on r.prompt_id = i.item_id
  where i.suite in ('choice', 'math') and r.category = 'target'),
s as (select lang, subject, count(*) as n, count(*) filter (where ok) as c,
        count(*) filter (where ok) / count(*) as acc from g group by all)
select lang, subject, n, acc as micro, acc as macro from s
union all
select lang, null, sum(n), sum(c) / sum(n), avg(acc) from s group by lang
union all
select null, null, sum(n), sum(c) / sum(n), avg(acc) from s
"""


def pass_at_k_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbiased pass@1, pass@2 and pass@5 per run over prompts with enough trials."""
    return evaluate.pass_at_k(_keyed(spark, data_dir), ks=(1, 2, 5))


PASS_AT_K_SQL = f"""
with t as (select run_id, {_KEY_SQL} as task, count(*) as n, count(*) filter (where correct) as c
           from eval_runs group by all),
k as (select unnest([1, 2, 5]) as k),
v as (select run_id, k, n,
        case when n - c < k then 1.0 when c = 0 then 0.0
             else 1.0 - (select product(1.0 - k / i) from range(n - c + 1, n + 1) r(i)) end as p
      from t, k)
select run_id, k::int as k, count(*) filter (where n >= k) as tasks, avg(p) filter (where n >= k) as pass_at_k
from v group by all
"""


def trial_standard_error_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean per-question standard error across repeated trials per run."""
    return evaluate.trial_standard_error(evaluate.score_column(_keyed(spark, data_dir)))


TRIAL_STANDARD_ERROR_SQL = f"""
with t as (select run_id, {_KEY_SQL} as task, count(s) as t, sum(s) as s, stddev_samp(s) as sd
           from (select *, cast(correct as double) as s from eval_runs) group by all)
select run_id, sum(s) / sum(t) as accuracy, avg(case when t >= 2 then sd / sqrt(t) end) as std_error
from t group by all
"""


def majority_vote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent extracted integer answer per run and prompt across trials."""
    keyed = _keyed(spark, data_dir).withColumn(
        "answer", F.coalesce(last_integer("output").cast("string"), F.lit("invalid"))
    )
    return evaluate.majority_vote(keyed, ["run_id", "prompt_key"])


MAJORITY_VOTE_SQL = f"""
with a as (select run_id, {_KEY_SQL} as prompt_key, coalesce(cast({_VALUE_SQL} as varchar), 'invalid') as answer,
             trial_index from eval_runs),
c as (select run_id, prompt_key, answer, count(*) as votes, min(trial_index) as first from a group by all)
select run_id, prompt_key, arg_min(answer, (-votes, first, answer)) as answer, max(votes) as votes
from c group by all
"""


def compare_eval_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prompt: baseline and target accuracy, their delta and common output prefix."""
    return compare.compare_runs(_keyed(spark, data_dir))


def compare_eval_runs_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The comparison and the report of prompt keys excluded for differing prompt text."""
    keyed = _keyed(spark, data_dir)
    return compare.compare_runs(keyed), compare.prompt_text_conflicts(keyed)


COMPARE_EVAL_RUNS_SQL = f"""
with k as (select {_KEY_SQL} as prompt_key, * from eval_runs),
a as (select prompt_key,
        avg(cast(correct as double)) filter (where category = 'baseline') as baseline_acc,
        avg(cast(correct as double)) filter (where category = 'target') as target_acc
      from k group by 1
      having count(*) filter (where category = 'baseline') > 0
         and count(*) filter (where category = 'target') > 0
         and count(distinct prompt) = 1),
p as (select b.prompt_key, max((select coalesce(min(i) - 1, least(length(b.output), length(t.output)))
          from range(1, least(length(b.output), length(t.output)) + 1) r(i)
          where substr(b.output, i::int, 1) <> substr(t.output, i::int, 1))) as lcp
      from (select distinct prompt_key, output from k where category = 'baseline') b
      join (select distinct prompt_key, output from k where category = 'target') t using (prompt_key)
      group by 1)
select a.prompt_key, baseline_acc, target_acc, target_acc - baseline_acc as delta,
  cast(coalesce(p.lcp, 0) as int) as common_prefix
from a left join p using (prompt_key)
"""


def rank_regressions_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten prompts where the target run got most worse, and the ten most better."""
    return compare.rank_regressions(compare_eval_runs_query(spark, data_dir), n)


RANK_REGRESSIONS_SQL = f"""
with c as ({COMPARE_EVAL_RUNS_SQL}),
w as (select 'worse' as side, row_number() over (order by delta, common_prefix, prompt_key) as rank, *
      from c where delta < 0),
b as (select 'better' as side, row_number() over (order by delta desc, common_prefix, prompt_key) as rank, *
      from c where delta > 0)
select side, rank::int as rank, prompt_key, delta, common_prefix from w where rank <= 10
union all
select side, rank::int as rank, prompt_key, delta, common_prefix from b where rank <= 10
"""


def compare_outputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character ROUGE-L between the baseline and target output of each prompt and trial."""
    return compare.compare_outputs(_keyed(spark, data_dir))


def align_datasets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target results reordered like the baseline's first trial, by prompt hash."""
    runs = table(spark, data_dir, "eval_runs")
    left = runs.where((F.col("category") == "baseline") & (F.col("trial_index") == 0))
    right = runs.where(F.col("category") == "target")
    return compare.align_datasets(left, right)


ALIGN_DATASETS_SQL = """
with l as (select distinct sha256(prompt) as prompt_hash from eval_runs where category = 'baseline' and trial_index = 0),
lp as (select (row_number() over (order by prompt_hash) - 1)::int as pos, prompt_hash from l),
r as (select sha256(prompt) as prompt_hash,
        arg_max(output, (trial_index, output)) as output, arg_max(correct, (trial_index, output)) as correct
      from eval_runs where category = 'target' group by 1)
select pos, prompt_hash, output, correct from lp join r using (prompt_hash)
"""


def grade_math_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math outputs graded by stated answer, numeric tolerance, percentages and tuples."""
    items = table(spark, data_dir, "eval_items").where(F.col("suite") == "math").select("item_id", "gold")
    runs = table(spark, data_dir, "eval_runs").join(items, F.col("prompt_id") == F.col("item_id"))
    graded = evaluate.grade_math(runs)
    return graded.select("run_id", "category", "trial_index", "prompt_id", "extracted", "gold", "correct")


def grade_open_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ended outputs graded against gold strings and numbers by cue-word tails."""
    items = table(spark, data_dir, "eval_items").where(F.col("suite") == "open").select(
        "item_id", F.array_union(F.array("gold"), F.coalesce("gold_alternatives", F.array().cast("array<string>"))).alias("golds")
    )
    runs = table(spark, data_dir, "eval_runs").join(items, F.col("prompt_id") == F.col("item_id"))
    graded = evaluate.grade_open(runs)
    return graded.select("run_id", "category", "trial_index", "prompt_id", "candidates", "correct")
