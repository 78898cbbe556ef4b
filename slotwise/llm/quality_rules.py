"""Keep or reject documents by a table of thresholds on simple text ratios.

The table is compiled into one Spark projection, so a document is judged
where it is read: nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import bind, words_of

MIN_WORDS = 50


class Rule(NamedTuple):
    """A ratio of two measures and the range in which a document is kept."""

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", None, 0.6),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "are", "by", "at", "as", "on", "it", "be",
    "der", "die", "das", "und", "den", "dem", "ein", "eine", "von", "mit", "im", "ist", "nicht", "auf", "für",
    "le", "la", "les", "de", "des", "un", "une", "et", "que", "dans", "est", "pour", "sur", "avec", "par",
    "el", "los", "las", "y", "en", "con", "del", "una", "por", "para", "se", "no",
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more."""
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            def has_twin(x: Column, k: Column) -> Column:
                same = lambda other: F.coalesce(F.get(ordered, other)["h"] == x["h"], F.lit(False))
                return same(k - 1) | same(k + 1)

            starts = F.filter(ordered, has_twin)
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        # Most texts repeat no window, which a set tells without sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(placed, repeated))

    return bind(windows, covered)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all are 0 for null or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return bind(
            lines,
            lambda kept: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
                _repeat_words(words).cast("long").alias("n_repeat_words"),
                F.size(kept).cast("long").alias("n_lines"),
                F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            ),
        )

    return bind(words_of(text), of_words)


def compile_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of the names of the rules that the measures break."""
    broken = []
    for rule in rules:
        ratio = measures[rule.part] / F.greatest(measures[rule.whole], F.lit(1))
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (ratio < rule.least)
        if rule.most is not None:
            outside = outside | (ratio > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with a struct column `quality`: the counts, `base_failed`, `broken_rules` and `kept`.

    A document fails the base test with fewer than 50 words, or when over
    half its words lie in repeated 3-word windows.  It is kept when it passes
    the base test and breaks no rule.  Null, empty and white-space texts have
    no words and so fail.  Repeated rows are judged alike; a column named
    `quality` in the input is replaced.
    """
    def verdict(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
        broken = compile_rules(q, rules)
        return F.struct(
            *[q[name].alias(name) for name in MEASURES],
            failed.alias("base_failed"),
            broken.alias("broken_rules"),
            (~failed & (F.size(broken) == 0)).alias("kept"),
        )

    return docs.withColumn("quality", bind(text_measures(F.col(text)), verdict))
