"""Token log-probability jobs: choice methods, decoding-path confidence,
top-k alternatives and pruned next-token distributions.

Per-position alternatives are small arrays, so they are sorted and filtered with
array functions inside each row; only the choice methods aggregate across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so values that differ
# only by floating-point noise tie and the lower option index wins.
SCORE_DECIMALS = 9


def choose_mean_logprob(tokens: DataFrame) -> DataFrame:
    """Option with the highest mean token log-probability per rid (nulls skipped).

    Options whose log-probabilities are all null are out; ties (after rounding)
    go to the lowest option index.
    """
    per_option = tokens.groupBy("rid", "option_idx").agg(F.avg("logprob").alias("score")).where(
        F.col("score").isNotNull()
    )
    rank = F.struct(F.round("score", SCORE_DECIMALS).alias("s"), (-F.col("option_idx")).alias("o"))
    return per_option.groupBy("rid").agg(F.max_by(F.struct("option_idx", "score"), rank).alias("w")).select(
        "rid", "w.option_idx", "w.score"
    )


def choose_greedy(tokens: DataFrame) -> DataFrame:
    """Option whose log-probabilities, compared position by position, are largest.

    Each option's list (in position order, nulls dropped) is padded to the
    longest option's length with its own mean; arrays compare lexicographically.
    """
    kept = tokens.where(F.col("logprob").isNotNull())
    per_option = kept.groupBy("rid", "option_idx").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "logprob"))), lambda x: x["logprob"]).alias("lps"),
        F.avg("logprob").alias("mean"),
    )
    longest = F.max(F.size("lps")).over(Window.partitionBy("rid"))
    padded = per_option.withColumn(
        "padded", F.concat("lps", F.array_repeat(F.col("mean"), longest - F.size("lps")))
    )
    return padded.groupBy("rid").agg(
        F.max_by("option_idx", F.struct(F.col("padded").alias("p"), (-F.col("option_idx")).alias("o"))).alias(
            "option_idx"
        )
    )


def choose_calibrated(tokens: DataFrame) -> DataFrame:
    """Option with the highest mean of conditional minus unconditional log-probability.

    A null unconditional value at the option's first position counts as 0; other
    positions with a null are skipped.
    """
    first = F.min("pos").over(Window.partitionBy("rid", "option_idx"))
    unc = F.when(F.col("uncond_logprob").isNull() & (F.col("pos") == first), F.lit(0.0)).otherwise(
        F.col("uncond_logprob")
    )
    gaps = tokens.withColumn("gap", F.col("logprob") - unc)
    per_option = gaps.groupBy("rid", "option_idx").agg(F.avg("gap").alias("score")).where(F.col("score").isNotNull())
    rank = F.struct(F.round("score", SCORE_DECIMALS).alias("s"), (-F.col("option_idx")).alias("o"))
    return per_option.groupBy("rid").agg(F.max_by(F.struct("option_idx", "score"), rank).alias("w")).select(
        "rid", "w.option_idx", "w.score"
    )


def _by_logprob_desc(left: Column, right: Column) -> Column:
    """Comparator: higher logprob first, nulls last, then lower token id."""
    lp_l, lp_r = left["logprob"], right["logprob"]
    return (
        F.when(lp_l.isNull() & lp_r.isNull(), F.lit(0))
        .when(lp_l.isNull(), F.lit(1))
        .when(lp_r.isNull(), F.lit(-1))
        .when(lp_l > lp_r, F.lit(-1))
        .when(lp_l < lp_r, F.lit(1))
        .when(left["token_id"] < right["token_id"], F.lit(-1))
        .when(left["token_id"] > right["token_id"], F.lit(1))
        .otherwise(F.lit(0))
    )


def sorted_alternatives(top: Column | str = "top") -> Column:
    """Alternatives ordered by log-probability (descending, nulls last), then token id."""
    c = F.col(top) if isinstance(top, str) else top
    return F.array_sort(c, _by_logprob_desc)


def path_confidence(tokens: DataFrame) -> DataFrame:
    """Mean gap between the two most likely alternatives' probabilities, per rid."""
    best = F.slice(sorted_alternatives(F.filter("top", lambda t: t["logprob"].isNotNull())), 1, 2)
    gap = F.when(F.size(best) >= 2, F.exp(best[0]["logprob"]) - F.exp(best[1]["logprob"]))
    return tokens.withColumn("_gap", gap).groupBy("rid").agg(
        F.avg("_gap").alias("confidence"), F.count("_gap").alias("positions")
    )


def top_logprobs(tokens: DataFrame, k: int | None = None, token_ids: list[int] | None = None) -> DataFrame:
    """The k best alternatives per position with their rank, or only requested token ids."""
    keys = ["rid", "option_idx", "pos"]
    unique = tokens.dropDuplicates(keys)
    if token_ids is not None:
        wanted = F.array(*[F.lit(int(t)) for t in token_ids])
        picked = F.transform(
            F.filter("top", lambda t: F.array_contains(wanted, t["token_id"])),
            lambda t: F.struct(F.lit(None).cast("int").alias("rank"), t["token_id"].alias("token_id"), t["logprob"].alias("logprob")),
        )
    else:
        picked = F.transform(
            F.slice(sorted_alternatives("top"), 1, int(k)),
            lambda t, i: F.struct((i + 1).cast("int").alias("rank"), t["token_id"].alias("token_id"), t["logprob"].alias("logprob")),
        )
    return unique.select(*keys, F.explode(picked).alias("a")).select(*keys, "a.rank", "a.token_id", "a.logprob")


def truncate_distributions(tokens: DataFrame, top_k: int = -1, top_p: float = 1.0, min_p: float = 0.0) -> DataFrame:
    """Prune each stored candidate distribution by top-k, top-p and min-p, then renormalise.

    All three tests use the original probabilities: rank <= top_k, the mass of all
    higher-ranked candidates <= top_p, and p >= min_p * max p.
    """
    keys = ["rid", "option_idx", "pos"]
    unique = tokens.dropDuplicates(keys)
    cands = sorted_alternatives(F.filter("top", lambda t: t["logprob"].isNotNull()))
    probs = F.transform(cands, lambda t: F.struct(t["token_id"].alias("token_id"), F.exp(t["logprob"]).alias("p")))
    with_p = unique.select(*keys, probs.alias("c"))

    def keep(t: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(F.col("c"), 1, i), F.lit(0.0), lambda acc, x: acc + x["p"])
        rank_ok = F.lit(True) if top_k < 0 else (i + 1 <= top_k)
        return rank_ok & (before <= top_p) & (t["p"] >= F.lit(min_p) * F.col("c")[0]["p"])

    kept = with_p.withColumn("k", F.filter("c", keep))
    total = F.aggregate("k", F.lit(0.0), lambda acc, x: acc + x["p"])
    return kept.select(*keys, total.alias("_t"), F.explode("k").alias("x")).select(
        *keys, "x.token_id", (F.col("x.p") / F.col("_t")).alias("prob")
    )


def label_probabilities(tokens: DataFrame, labels: list[int], label: str = "label") -> DataFrame:
    """Probability of each label right after the prompt, raw and relative to the labels alone.

    ``tokens``: ``rid`` and ``top``, the alternatives of the first position, whose field
    ``label`` says what each one stands for.  The likeliest alternative of a label
    counts.  A label that is not among them has ``prob`` 0; without any, ``share`` is null.
    """
    def best(k: int) -> Column:
        return F.max(F.array_max(F.transform(F.filter("top", lambda t: t[label] == k), lambda t: t["logprob"])))

    found = tokens.groupBy("rid").agg(*[best(k).alias(f"_{i}") for i, k in enumerate(labels)])
    probs = [F.coalesce(F.exp(f"_{i}"), F.lit(0.0)) for i in range(len(labels))]
    total = sum(probs[1:], probs[0])
    rows = F.array(*[F.struct(F.lit(k).alias("label"), p.alias("prob"), F.try_divide(p, total).alias("share")) for k, p in zip(labels, probs)])
    return found.select("rid", F.inline(rows))
