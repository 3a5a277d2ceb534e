"""Governance jobs over the model interaction log: guardrails and the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import guardrails
from ordertide.session import scratch_path
from ordertide.sources import fs, tables


def model_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "model_interactions")


def detect_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.detect_injection(model_interactions(spark, data_dir))


def sanitize_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.sanitize_prompts(model_interactions(spark, data_dir))


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.redact_pii(model_interactions(spark, data_dir))


def redact_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.redact_terms(model_interactions(spark, data_dir))


def response_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.response_guardrails(model_interactions(spark, data_dir))


def append_audit(spark: SparkSession, interactions: DataFrame, audit_path: str) -> DataFrame:
    """Append audit rows of interactions not yet in the audit table; return the new rows.

    Interactions already audited (same ``interaction_id``) are skipped, so a
    rerun appends nothing twice.
    """
    audit = guardrails.build_audit_log(interactions)
    existing = tables.read_table(spark, audit_path) if fs.exists(spark, audit_path) else None
    new_rows = audit if existing is None else audit.join(
        existing.select("interaction_id"), "interaction_id", "left_anti")
    staged = scratch_path(spark, "audit-staged")
    new_rows.write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(audit_path)
    return appended


def audit_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit log of all interactions to a fresh audit table and return it."""
    audit_path = scratch_path(spark, "model_audit_log")
    append_audit(spark, model_interactions(spark, data_dir), audit_path)
    return spark.read.schema(guardrails.AUDIT_SCHEMA).parquet(audit_path)


def audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.audit_metrics(guardrails.build_audit_log(model_interactions(spark, data_dir)))


def guardrail_audit_run(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Audit every interaction, append to the audit table, report figures of this run's rows."""
    audit_path = audit_path or scratch_path(spark, "model_audit_log")
    appended = append_audit(spark, model_interactions(spark, data_dir), audit_path)
    return guardrails.audit_metrics(appended)
