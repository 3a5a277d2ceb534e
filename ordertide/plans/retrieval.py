"""Retrieval jobs: knowledge base, chunk index, vector search and the offline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.operators import gold, retrieval
from ordertide.operators.guardrails import redact_pii_text, redact_terms_text, sanitize_text
from ordertide.operators.positions import row_positions
from ordertide.plans.governance import append_audit, model_interactions
from ordertide.plans.orders import stored_silver
from ordertide.session import scratch_path
from ordertide.sources import tables

EVAL_K = 5


def kb_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "kb_documents")


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.product_documents(gold.top_products(stored_silver(spark, data_dir)))


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.customer_documents(gold.customer_ltv(stored_silver(spark, data_dir)))


def knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library documents plus product and customer documents derived from gold."""
    silver = stored_silver(spark, data_dir)
    return retrieval.build_knowledge_base(
        kb_documents(spark, data_dir),
        retrieval.product_documents(gold.top_products(silver)),
        retrieval.customer_documents(gold.customer_ltv(silver)))


def knowledge_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return knowledge_base(spark, data_dir)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.chunk_documents(knowledge_base(spark, data_dir))


def write_chunk_index(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Chunk and embed the knowledge base and replace the chunk table at ``path``.

    Returns the path of the snapshot written.
    """
    path = path or scratch_path(spark, "document_chunks")
    chunks = retrieval.chunk_documents(knowledge_base(spark, data_dir))
    return tables.overwrite_table(retrieval.embed_text(chunks, "content"), path)


def rag_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored chunk table: every chunk with its embedding."""
    return spark.read.parquet(write_chunk_index(spark, data_dir))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library documents with a hashing embedding of their content."""
    return retrieval.embed_text(retrieval.library_documents(kb_documents(spark, data_dir)), "content")


def retrieve_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Exact cosine top-k over the stored vectors: ids below 5 are the queries."""
    vectors = tables.load(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") < 5).select(F.col("vec_id").alias("query_id"), "embedding")
    corpus = vectors.where(~(F.col("vec_id") < 5))
    return retrieval.retrieve_top_k(corpus, queries, k)


def eval_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "rag_eval_cases")


def retrieval_hits(spark: SparkSession, chunks: DataFrame, cases: DataFrame, k: int = EVAL_K) -> DataFrame:
    """Top-k chunks per evaluation question, with chunk title and content joined back."""
    keyed = row_positions(chunks, ["doc_id", "chunk_index"]).withColumnRenamed("_position", "chunk_key")
    corpus = keyed.select(F.col("chunk_key").alias("vec_id"), "embedding")
    questions = retrieval.embed_text(cases.select(F.col("case_id").alias("query_id"), "query"), "query")
    hits = retrieval.retrieve_top_k(corpus, questions, k).withColumnRenamed("vec_id", "chunk_key")
    return hits.join(keyed.select("chunk_key", "title", "content"), "chunk_key")


def _evaluation(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Index, retrieve, prompt, answer and score; answers are computed once and stored."""
    chunk_path = write_chunk_index(spark, data_dir)
    chunks = spark.read.parquet(chunk_path)
    cases = eval_cases(spark, data_dir)
    hits_path = scratch_path(spark, "rag_hits")
    retrieval_hits(spark, chunks, cases).write.parquet(hits_path)
    hits = spark.read.parquet(hits_path)
    prompts = retrieval.build_rag_prompts(hits.select("query_id", "rank", "chunk_key"),
                                          hits.select("chunk_key", "title", "content").distinct(),
                                          cases)
    answers_path = scratch_path(spark, "rag_answers")
    retrieval.batch_generate(prompts).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    scores = retrieval.score_rag_answers(cases, hits, answers.select("query_id", "response"))
    return {"hits": hits, "prompts": prompts, "answers": answers, "scores": scores}


def build_rag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir)["prompts"]


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir)["answers"]


def score_rag_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir)["scores"]


def rag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.rag_summary(_evaluation(spark, data_dir)["scores"])


def rag_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole evaluation, scores exported as JSON records; returns the records read back.

    The summary is computed from the exported records, so nothing upstream runs twice.
    """
    run = _evaluation(spark, data_dir)
    export = scratch_path(spark, "rag_eval_results")
    back = tables.json_records(run["scores"], export)
    retrieval.rag_summary(back).write.json(export + "_summary")
    return back


def answer_questions(interactions: DataFrame, chunks: DataFrame, k: int = 3, model_fn=None) -> DataFrame:
    """Every interaction with its sanitized ``question``, ``context_titles``, ``prompt`` and guarded ``answer``.

    Equal questions are searched and answered once. ``chunks`` is a stored chunk index; ties between chunks go
    to the smaller document id, then chunk index. A blank question gets the first chunks in that order.
    """
    spark = interactions.sparkSession
    asked = interactions.withColumn("question", sanitize_text(F.col("input_prompt")))
    path = scratch_path(spark, "questions")
    asked.select("question").distinct().withColumn("case_id", F.monotonically_increasing_id()).write.parquet(path)
    cases = spark.read.parquet(path).withColumnRenamed("question", "query")
    path = scratch_path(spark, "answer-hits")
    retrieval_hits(spark, chunks, cases, k).write.parquet(path)
    hits = spark.read.parquet(path)
    prompts = retrieval.build_rag_prompts(hits.select("query_id", "rank", "chunk_key"),
                                          hits.select("chunk_key", "title", "content").distinct(), cases, hit_format="answer")
    answers = retrieval.batch_generate(prompts, model_fn).select(
        "query", F.col("retrieved_titles").alias("context_titles"), "prompt",
        redact_terms_text(redact_pii_text(F.col("response"))).alias("answer"))
    return asked.join(answers, F.col("question").eqNullSafe(F.col("query")), "left").drop("query")


def assistant_answer_run(spark: SparkSession, data_dir: str, k: int = 3, model_fn=None,
                         audit_path: str | None = None) -> DataFrame:
    """Answer every logged question from the knowledge base, guard the answers and append both to the audit log."""
    chunks = spark.read.parquet(write_chunk_index(spark, data_dir))
    path = scratch_path(spark, "assistant-answers")
    answer_questions(model_interactions(spark, data_dir), chunks, k, model_fn).write.parquet(path)
    answered = spark.read.parquet(path)
    logged = answered.withColumns({"input_prompt": F.col("question"), "output": F.col("answer")})
    append_audit(spark, logged, audit_path or scratch_path(spark, "model_audit_log"))
    return answered.select("interaction_id", "question", "context_titles", "prompt", "answer")
