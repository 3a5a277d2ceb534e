"""Prepares a document table for language-model training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, judges all rows it is given and returns the rows that
stay, with the columns of ``docs``; the last one adds token ids. ``run`` stores each
stage's result under the session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from ordertide.llm.words import free_name
from ordertide.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly toxic go."""
    index = toxicity.fit_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, index, score).filter(F.col(score)["score"] < 0.5).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents hold stay in one of them; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays.

    Rows that repeat that document in full stay with it; members without an id go. Documents without
    words belong to no group and stay, as do groups in which no document has an id.
    """
    report = free_name(docs, "near_duplicates")
    linked = near_duplicates.link_near_duplicates(docs, report=report)
    lead = F.col(report)["component_id"]
    return linked.filter(lead.isNull() | (lead == F.col("doc_id"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item go."""
    items = free_name(docs, "benchmark_items")
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output=items)
    return found.filter(F.size(items) == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text and their number."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the tokenized documents that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
