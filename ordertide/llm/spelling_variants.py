"""Spelling variants: frequent forms of rare words that differ from them by one letter.

Asymmetric chunks find the pairs. The longer word of a pair (either, if they are equally long) is cut into
disjoint chunks, and one edit leaves all but one of them as they are. The other word contributes
the parts that such chunks can match: edits shift a letter by one place at most, so only positions within
one are tried. With two chunks, all words with a common ending would meet. The half that holds the edit
is therefore cut once more, and words meet on the other half and the quarter that stays.
Pairs are then verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ordertide.llm.words import pieces
from ordertide.session import scratch_path, ship_package

#: Words are maximal runs of these letters; only A-Z are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Different words that a task counts before it passes them on.
HELD_WORDS = 300_000


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word, n``. A null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(LETTERS).findall, Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for piece in pieces(batch):
                for text in piece.column("text").to_pylist():
                    counts.update(find((text or "").encode().lower().decode()))  # of bytes, lower() changes A-Z only
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(length: Column, i: int) -> Column:
    """Where quarter ``i`` of a word starts."""
    half = F.floor(length / 2)
    return [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length][i].cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, each once: ``word, n, other, other_n``.

    ``words`` has different words of four letters or more (``word, n``).
    """
    size = F.length("word")

    def parts(length: Column, i: int) -> Column:
        # What stays when the edit lies in quarter i of a word of ``length`` letters.
        head = F.substring(F.col("word"), F.lit(1), _cut(length, i))
        tail = F.right(F.col("word"), length - _cut(length, i + 1))
        return F.struct(F.lit(i).alias("quarter"), length.alias("length"), head.alias("head"), tail.alias("tail"))

    chunks = words.select("word", "n", F.explode(F.array(*[parts(size, i) for i in range(4)])).alias("part"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(
        *[parts(length, i) for length in (size, size + 1) for i in range(4)])).alias("part"))
    # Where several quarters could hold the edit, the one in which the words first differ counts.
    upto = F.when(F.col("part.quarter") == 3, F.col("part.length"))
    for i in range(3):
        upto = F.when(F.col("part.quarter") == i, _cut(F.col("part.length"), i + 1)).otherwise(upto)
    differ = F.substring(F.col("word"), F.lit(1), upto) != F.substring(F.col("other"), F.lit(1), upto)
    once = (F.length("word") > F.length("other")) | (F.col("word") < F.col("other"))
    return (chunks.join(grams, "part").filter(once & differ & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with the form that it is probably a variant of: ``word, n, n_near, form, form_n, root``.

    ``n_near`` counts the words one letter apart. The most frequent of them (of equals, the first in
    code-point order) is the form, if it occurs at least ``ratio`` times as often as the word; otherwise
    ``form`` and ``form_n`` are null. ``root`` is where forms of forms end, or the word itself. Rows whose word
    is null or shorter than four letters are left out; repeated words are added up.
    """
    spark = words.sparkSession
    words = words.filter(F.length("word") >= 4).groupBy("word").agg(F.sum("n").alias("n"))
    path = scratch_path(spark, "words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    ends = F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    best = (near_words(words).select(ends.alias("end")).select("end.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n"))
    path = scratch_path(spark, "word-forms")
    forms.write.parquet(path)
    forms = spark.read.parquet(path)
    # Counts grow along a chain of forms, so it has no more links than the largest count has factors of ``ratio``.
    most = forms.agg(F.max("n")).first()[0] or 1
    links = 0
    while ratio ** links <= most and ratio > 1:
        links += 1
    step = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(links - 1, 0).bit_length()):
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = step.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(step, "word", "left").withColumn("root", F.coalesce("root", "word"))
