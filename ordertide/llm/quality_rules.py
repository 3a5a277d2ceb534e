"""Quality rules: a table of thresholds compiled into one projection of text measures.

Everything is a built-in column expression. Texts are cut into words (runs without
blanks, tabs and line breaks) and lines (at line feeds).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ordertide.llm.words import free_name

BLANK = r"[\x20\x09-\x0D]"

#: Frequent function words of the four languages that the corpus is written in.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be at this have from or by not but what all were when we "
    "de la le les et des en un du une que est pour qui dans par sur plus pas au avec son ce il sont "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden "
    "el los del las por con para su al lo como más pero sus o si ya entre cuando muy sin y se no"
).split()


class Rule(NamedTuple):
    """A measure has to lie within the bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


#: A text is kept if every rule holds.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_chars", 2, 12),
    Rule("symbol_ratio", None, 0.2),
    Rule("stop_word_ratio", 0.04, None),
    Rule("dup_line_ratio", None, 0.5),
)


def measure_texts(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> tuple[DataFrame, str]:
    """Add one struct column with the measures of ``text``; also returns the column's name.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_repeat_words`` (words in three-word windows that occur at least
    twice), ``n_stop_words``. A null or empty text has zeros everywhere.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    name = free_name(docs, "measures")
    parts = {p: free_name(docs, f"_{p}") for p in ("words", "lines", "windows", "again", "starts")}
    words, lines, windows, again, starts = (F.col(f"`{c}`") for c in parts.values())
    text = F.coalesce("text", F.lit(""))

    def window(_: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("code"),
                        i.alias("start"))

    def twin(w: Column, i: Column) -> Column:
        return ((F.get(windows, i + 1)["code"] == w["code"]) | (F.get(windows, i - 1)["code"] == w["code"]))

    def covered(start: Column, i: Column) -> Column:
        return F.coalesce(F.least(F.lit(3), F.get(starts, i + 1) - start), F.lit(3))

    total = F.aggregate(F.transform(starts, covered), F.lit(0).cast("long"), lambda a, x: a + x)
    full = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return (docs
            .select(*own, F.array_remove(F.split(text, BLANK + "+"), "").alias(parts["words"]),
                    F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias(parts["lines"]))
            .select(*own, words, lines, F.sort_array(F.transform(full, window)).alias(parts["windows"]))
            .select(*own, words, lines, F.coalesce(F.filter(windows, twin), F.array()).alias(parts["again"]))
            .select(*own, words, lines, F.sort_array(F.transform(again, lambda w: w["start"])).alias(parts["starts"]))
            .select(*own, F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                total.alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
            ).alias(name))), name


def verdict(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether all rules hold for a struct of measures; ratios over nothing are 0."""
    words = F.greatest(measures["n_words"], F.lit(1))
    ratios = {
        "mean_word_chars": measures["word_chars"] / words,
        "symbol_ratio": measures["n_symbols"] / words,
        "stop_word_ratio": measures["n_stop_words"] / words,
        "repeat_word_ratio": measures["n_repeat_words"] / words,
        "dup_line_ratio": measures["n_dup_lines"] / F.greatest(measures["n_lines"], F.lit(1)),
    }

    def holds(rule: Rule) -> Column:
        value = ratios.get(rule.measure, measures[rule.measure] if rule.measure not in ratios else None)
        at_least = F.lit(True) if rule.least is None else value >= rule.least
        return at_least if rule.most is None else at_least & (value <= rule.most)

    return reduce(lambda a, b: a & b, map(holds, rules), F.lit(True))
