"""Answer extraction from model outputs as Column expressions.

These are the rules the evaluation jobs grade by. They are built-in regular
expression functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "Answer: X" with any case for the word, optional white space around the colon,
# and one of A-D in either case.  The letter keeps its case, so a lower-case reply
# later grades as wrong against an upper-case gold letter.
CHOICE_ANSWER_PATTERN = r"(?i)Answer\s*:\s*([A-D])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def choice_letter(output: Column | str, pattern: str = CHOICE_ANSWER_PATTERN) -> Column:
    """Captured letter of the first match of ``pattern``; null when nothing matches."""
    out = _col(output)
    return F.nullif(F.regexp_extract(out, pattern, 1), F.lit(""))


def last_integer(output: Column | str) -> Column:
    """Final integer answer by the last-digit-run rule.

    Commas are removed first, then the last maximal run of ASCII digits is taken;
    sign and decimal point are ignored (``-3.5`` gives 5).  A run with a leading zero
    and more than one digit is invalid (``007`` gives null); no run, or a run beyond
    the bigint range, gives null.
    """
    cleaned = F.regexp_replace(_col(output), ",", "")
    run = F.try_element_at(F.regexp_extract_all(cleaned, F.lit("[0-9]+"), 0), F.lit(-1))
    valid = ~run.startswith("0") | (F.length(run) == 1)
    return F.when(valid, run.try_cast("bigint"))


def integer_gold(gold: Column | str) -> Column:
    """Gold answer with thousands commas removed, read as an integer (null if not one)."""
    return F.regexp_replace(_col(gold), ",", "").try_cast("bigint")


def _last_start(text: Column, wanted: Column) -> Column:
    """Where the last occurrence of ``wanted`` starts; null when there is none or nothing to look for."""
    after = F.call_function("substring_index", text, wanted, F.lit(-1))
    found = text.contains(wanted) & (F.length(wanted) > 0)
    return F.when(found, F.length(text) - F.length(after) - F.length(wanted))


# Marks taken off both ends of a reply, one kind after the other.
OUTER_MARKS = ",.!?;:'"
# Option texts are looked for only in replies of more words than this.
SHORT_REPLY_WORDS = 5


def bare_reply(output: Column | str) -> Column:
    """A reply without its outer punctuation, between two spaces so that a letter at an end stands free too."""
    reply = _col(output)
    for mark in OUTER_MARKS:
        reply = F.btrim(reply, F.lit(mark))
    return F.concat(F.lit(" "), reply, F.lit(" "))


def mentioned_choice(reply: Column, options: Column | str) -> Column:
    """Letter of the option that a free reply names last.

    ``reply`` comes from ``bare_reply``.  Letters in brackets count first, then letters
    that stand free, then, in longer replies, the option texts in any case.  Null when
    nothing is named; null and empty options have a letter, but no text to find.
    """
    lowered = F.lower(reply)

    def last_named(wanted) -> Column:
        places = F.transform(_col(options), lambda option, i: F.struct(wanted(option, F.char(i + 65)).alias("at"), (-i).alias("i")))
        return F.array_max(F.filter(places, lambda p: p["at"].isNotNull()))["i"]

    in_brackets = last_named(lambda _, letter: _last_start(reply, F.concat(F.lit("("), letter, F.lit(")"))))
    free = last_named(lambda _, letter: _last_start(reply, F.concat(F.lit(" "), letter, F.lit(" "))))
    by_text = last_named(lambda option, _: _last_start(lowered, F.lower(option)))
    long_reply = F.regexp_count(reply, F.lit(r"(?U)\S+")) > SHORT_REPLY_WORDS
    found = F.coalesce(in_brackets, free, F.when(long_reply, by_text))
    return F.when(found.isNotNull(), F.char(F.lit(65) - found))


# The word that opens the answer to a word problem, by language.
ANSWER_WORDS = {"en": "Answer", "de": "Antwort", "fr": "Réponse", "ja": "答え", "sw": "Jibu", "es": "Respuesta"}


def number_after_answer_word(output: Column | str, lang: Column | str) -> Column:
    """The last number after the language's answer word, as text without commas or idle zeros.

    A sign is not read.  Null without the word, a number or a known language.
    """
    word = F.create_map(*[F.lit(x) for pair in ANSWER_WORDS.items() for x in pair])[_col(lang)]
    tail = F.when(_col(output).contains(word), F.call_function("substring_index", _col(output), word, F.lit(-1)))
    numbers = F.regexp_extract_all(F.replace(tail, F.lit(","), F.lit("")), F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0)
    last = F.try_element_at(numbers, F.lit(-1))
    return F.when(last.contains("."), F.regexp_replace(last, r"\.?0*$", "")).otherwise(last)
