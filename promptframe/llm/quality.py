"""Quality rules: repetition limits, and how far a text strays from its language.

A document is compared with what is usual in its language twice: by the classes of its
characters and by its share of the language's commonest words.  Both distances are
Jensen-Shannon distances (0: same distribution, 1: nothing in common).  The common words
and the usual distributions are those of the corpus itself.  Documents without a language,
or in one too rare to have common words, are compared with all languages together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.common import SPACES, let, words
from promptframe.tables import cut_lineage

#: Words compared of each language, and how often each must occur; a language with fewer such words is rare.
COMMON_WORDS = 16
LEAST_COUNT = 20
#: Common words are short.
MAX_WORD_CHARS = 20
#: Languages with words of their own (the largest), and those whose words count for texts without a language.
LANGUAGES = 1000
POOLED_LANGUAGES = 16
#: Character classes; no character is in two, nor among the symbols, and what is left over forms one more.
CHARACTER_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"\p{N}+", SPACES, r"[.,;:?'\"()-]+"]
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Shorter texts are not compared: their shares say little.
MIN_COMPARED_CHARS = 400
MIN_COMPARED_WORDS = 60
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.32


def repeated_words(own: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the same text."""
    # Each word is hashed once; a window's hash is made from those of its words.
    starts = lambda h: F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0)))
    window = lambda h: F.transform(starts(h), lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, width))))
    hashes = let(F.transform(own, lambda w: F.xxhash64(w)), window)

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda o, i, s: F.coalesce(F.get(o, i)["h"] == s["h"], F.lit(False))
        twice = let(ordered, lambda o: F.filter(o, lambda s, i: same(o, i - 1, s) | same(o, i + 1, s)))
        places = F.array_sort(F.transform(twice, lambda s: s["i"]))
        steps = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - at, F.lit(width)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def js_distance(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda n, x: n + x)
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    terms = F.zip_with(counts, usual, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Commonest words of each language: ``lang``, ``listed`` and ``total``, their occurrences.

    Texts without a language form one of their own.  At most ``LANGUAGES`` rows, the largest.
    """
    own = docs.select(F.col(lang_col).alias("lang"), F.explode(words(F.lower(F.col(text_col)))).alias("word"))
    counted = own.where(F.char_length("word") <= MAX_WORD_CHARS).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    lists = top.groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("listed"), F.sum("n").alias("total"))
    return cut_lineage(lists.where(F.size("listed") == COMMON_WORDS).orderBy(F.desc("total"), "lang").limit(LANGUAGES))


def text_measures(docs: DataFrame, common: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every document: the rule's, and the two histograms.

    ``lang`` is null for a rare language.  ``common`` counts each listed word of the language, or
    for a null language all common words of the largest languages at once, and last the other words.
    """
    text = F.col("text")
    largest = common.orderBy(F.desc("total"), "lang").limit(POOLED_LANGUAGES).collect()  # a few short words each
    pooled = sorted({w for r in largest for w in r["listed"]})
    # Lower case has no \E, so each word stands for itself in the pattern.
    pattern = F.concat(F.lit(rf"{SPACES[:-1]}(\Q"), F.array_join("listed", r"\E|\Q"), F.lit(r"\E)(?![^\x20\x09-\x0D])"))
    lists = common.where("lang is not null").select("lang", "listed", pattern.alias("pattern"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("own_lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most LANGUAGES rows of short words, so their size is known.
    rows = rows.join(F.broadcast(lists), F.col("own_lang") == F.col("lang"), "left")
    rows = rows.select(
        "*",
        words(text).alias("own"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.char_length(text).alias("n"),
        F.regexp_extract_all(F.concat(F.lit(" "), F.lower(text)), F.col("pattern"), F.lit(1)).alias("found"),
    )
    # Each class is looked for in what the ones before it left; words come without the white space.
    rows = rows.withColumn("left0", F.array_join("own", ""))
    order = [SPACES, *(c for c in CHARACTER_CLASSES if c != SPACES), SYMBOLS]
    for i, characters in enumerate(order[1:]):
        rows = rows.withColumn(f"left{i + 1}", F.regexp_replace(f"left{i}", characters, ""))
    lengths = [F.col("n"), *(F.char_length(f"left{i}") for i in range(len(order)))]
    removed = {characters: lengths[i] - lengths[i + 1] for i, characters in enumerate(order)}
    by_word = F.concat(
        F.transform("listed", lambda w: F.size("found") - F.size(F.array_remove("found", w))), F.array(F.size("own") - F.size("found"))
    )
    at_once = let(F.size(F.filter(F.transform("own", F.lower), lambda w: w.isin(pooled))), lambda n: F.array(n, F.size("own") - n))
    return rows.select(
        "doc_id",
        "lang",
        F.size("own").cast("long").alias("n_words"),
        F.array(*(removed[c] for c in CHARACTER_CLASSES), lengths[-2]).alias("classes"),
        F.col("n").alias("n_chars"),
        lengths[1].cast("long").alias("word_chars"),
        removed[SYMBOLS].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("own")).alias("n_repeat_words"),
        F.when(F.col("lang").isNotNull(), by_word).otherwise(at_once).alias("common"),
    )


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0).cast("long"), lambda n, x: n + x), lambda n: F.transform(counts, lambda x: x / F.greatest(n, F.lit(1))))


def usual_shares(plain: DataFrame) -> DataFrame:
    """What is usual in each language, and for a null ``lang`` in all of them together: two arrays of shares."""
    sums = cut_lineage(
        plain.groupBy("lang").agg(
            *(F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CHARACTER_CLASSES) + 1)),
            *(F.sum(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(COMMON_WORDS + 1)),
            F.sum(F.element_at("common", -1)).alias("others"),
            F.sum("n_words").alias("all"),
        )
    )
    classes = [f"c{i}" for i in range(len(CHARACTER_CLASSES) + 1)]
    own = sums.where("lang is not null").select("lang", F.array(*classes).alias("classes"), F.array(*(f"w{i}" for i in range(COMMON_WORDS + 1))).alias("words"))
    together = sums.groupBy().agg(F.array(*map(F.sum, classes)).alias("classes"), F.array(F.sum(F.col("all") - F.col("others")), F.sum("others")).alias("words"))
    both = own.unionByName(together.withColumn("lang", F.lit(None).cast("string")))
    return both.select(F.col("lang").alias("usual_lang"), _shares(F.col("classes")).alias("usual_classes"), _shares(F.col("words")).alias("usual_words"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every document.

    ``base_failed``: under 10 words, or over a fifth of them in repeated five-word
    windows.  ``kept``: not so, and neither distance above its limit.  A distance is
    null, and not held against the document, when the text is too short for it or the
    corpus has no plain text to compare it with.  A null text has no words.  Rows that
    repeat an id are judged each on its own; other columns are not carried.
    """
    measured = cut_lineage(
        text_measures(docs, common_words(docs, text_col, lang_col), id_col, text_col, lang_col).withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        )
    )
    usual = usual_shares(measured.where(~F.col("base_failed") & (F.col("n_symbols") * 20 < F.col("n_words"))))
    return (
        measured.join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
        .withColumn("character_distance", F.when(F.col("n_chars") >= MIN_COMPARED_CHARS, js_distance(_shares(F.col("classes")), F.col("usual_classes"))))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_COMPARED_WORDS, js_distance(_shares(F.col("common")), F.col("usual_words"))))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (
                ~F.col("base_failed")
                & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
                & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
            ).alias("kept"),
            "character_distance", "word_distance",
        )
    )
