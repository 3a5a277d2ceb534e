"""Jobs of this package: each takes ``(spark, table_folder)`` and returns one row per document or conversation.

Texts stay out of the results; digests (lowercase hex SHA-256 of the UTF-8 bytes) stand
for them, so results of two runs or two systems are compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ordertide.llm import (bpe, chat_format, conversation_repair, decontamination, language_model, line_dedup,
                           near_duplicates, personal_data, quality_rules, spelling_variants, substring_dedup,
                           suffix_dedup, toxicity)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents keep, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures per document and whether the quality rules keep it."""
    measured, name = quality_rules.measure_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    m = F.col(name)
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return measured.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & quality_rules.verdict(m)).alias("kept"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document, with digests of the ids and of the text decoded from them."""
    docs = bpe.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return (bpe.decode_ids(docs)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _digest(ids).alias("ids_sha256"),
                    _digest(F.col("decoded")).alias("decoded_sha256")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (``conv_id, turn, role, text``) and reads turns and loss texts back from the output.

    Every row is a message of its own; rows of one turn follow by role and text.
    """
    order = F.struct("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    events = conversations.select(
        "conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy(order)).alias("message"),
        F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    chats = chat_format.format_conversations(chat_format.fold_messages(events))
    turns = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                         chat_format.loss_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(lines).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), _digest(F.col("loss")).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out to measure it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    index = toxicity.fit_examples(docs, _table(spark, sf_dir, "labels").filter(~held_out))
    score = F.col("toxicity.score")
    return (toxicity.score_toxicity(docs, index)
            .select("doc_id", held_out.alias("held_out"), score.alias("score"),
                    F.when(score >= 0.5, 1).otherwise(0).alias("predicted"), "toxicity.evidence"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the benchmark items that it contains and how much of them."""
    found = decontamination.find_contamination(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                               _table(spark, sf_dir, "benchmark"))
    items = F.col("benchmark_items")
    return found.select("doc_id", (F.size(items) > 0).alias("contaminated"),
                        F.coalesce(F.array_max(F.transform(items, lambda m: m["coverage"])), F.lit(0.0)).alias("coverage"),
                        F.array_sort(F.transform(items, lambda m: m["item_id"])).alias("item_ids"))


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the certain spans, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long")

    certain = F.filter("spans", lambda s: s["certain"])
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, _digest(listed(certain)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingles per document and the smallest document that links of near duplicates lead to."""
    found = near_duplicates.link_near_duplicates(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "near_duplicates.n_shingles", "near_duplicates.component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words per document, how many of them stand in passages that occur elsewhere, and a digest of the others."""
    kept = substring_dedup.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "substring_dedup.n_words", "substring_dedup.n_removed",
                       _digest(F.col("text")).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes per document, how many of them stand in long strings that occur elsewhere, and a digest of the others."""
    found = suffix_dedup.find_repeated_bytes(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    part = F.col("suffix_dedup")
    return found.select("doc_id", part["n_bytes"].alias("n_bytes"), part["n_removed"].alias("n_removed"),
                        part["n_spans"].alias("n_spans"), _digest(part["kept"]).alias("kept_sha256"))


def spelling_forms(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Words of a corpus with the frequent form that each is probably a variant of."""
    words = spelling_variants.count_words(docs).filter((F.length("word") >= min_chars) & (F.col("n") >= min_count))
    return spelling_variants.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conversations`` (``conv_id``), also of those without turns."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = (conversation_repair.repair_conversations(turns)
                .select(F.col("conv_id").alias("_id"), *counts, "audit", _digest(lines).alias("repaired_sha256")))
    listed = conversations.select("conv_id").distinct()
    return listed.join(repaired, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", _digest(F.lit(""))).alias("repaired_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of them; the rest is held out to measure it."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model, counts = language_model.fit_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
