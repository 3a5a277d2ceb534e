"""Data-quality jobs over silver: statistics, checks, score, reports, profiles, drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.functions.timestamps import utc_date
from ordertide.operators import quality, serving
from ordertide.operators.retrieval import batch_generate
from ordertide.plans.orders import bronze_from_landing, landed_orders, silver_orders, stored_silver
from ordertide.session import scratch_path
from ordertide.sources import tables

# A fixed run time keeps report ids repeatable when no time is given.
DEFAULT_RUN_AT = datetime(2025, 1, 1, 0, 0, 0)


def order_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    return quality.sample_rows(silver_orders(spark, data_dir), n, seed)


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_stats(silver_orders(spark, data_dir))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = stored_silver(spark, data_dir)
    return quality.detect_anomalies(silver, quality.order_stats(silver))


def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_checks(silver_orders(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_check(silver_orders(spark, data_dir))


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_consistency_check(silver_orders(spark, data_dir))


def region_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.domain_check(silver_orders(spark, data_dir))


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_score(quality.standard_checks(stored_silver(spark, data_dir)))


def append_dq_report(silver: DataFrame, reports_path: str, table_name: str = "silver.orders",
                     run_at: datetime | None = None) -> None:
    """Compute one report and append it to the report table at ``reports_path``."""
    quality.dq_report(silver, table_name, run_at).write.mode("append").parquet(reports_path)


def dq_report(spark: SparkSession, data_dir: str, run_at: datetime | None = None) -> DataFrame:
    """Append one quality report of silver to a report table; return this run's report."""
    reports_path = scratch_path(spark, "dq_reports")
    run_at = run_at or DEFAULT_RUN_AT
    append_dq_report(stored_silver(spark, data_dir), reports_path, run_at=run_at)
    report_id = "dq_report_" + run_at.strftime("%Y%m%d_%H%M%S")
    return spark.read.parquet(reports_path).where(F.col("report_id") == report_id)


def dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over a report table that holds this run's report."""
    reports_path = scratch_path(spark, "dq_reports")
    append_dq_report(stored_silver(spark, data_dir), reports_path, run_at=DEFAULT_RUN_AT)
    return quality.dq_alerts(spark.read.parquet(reports_path))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_table(silver_orders(spark, data_dir))


def detect_drift(spark: SparkSession, data_dir: str, split_date: str = "2024-07-01") -> DataFrame:
    silver = stored_silver(spark, data_dir)
    base, current = quality.split_by_date(silver, split_date)
    return quality.detect_drift(base, current)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(silver_orders(spark, data_dir))


def serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "serving_requests")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latency_summary(serving_requests(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latency_percentiles(serving_requests(spark, data_dir))


def llm_anomaly_review(spark: SparkSession, data_dir: str, model_fn=None, n: int = 1000,
                       seed: int = 42, run_at: datetime | None = None) -> DataFrame:
    """Send a sample of silver orders to a review model and append its findings to the reports.

    ``model_fn`` maps one prompt to one answer; the default is the rule-based
    reviewer, so the job runs offline. Findings go to the review table next to
    the quality reports, keyed by the run's report id.
    """
    silver = stored_silver(spark, data_dir)
    stats = quality.order_stats(silver)
    prompts = quality.anomaly_review_prompts(quality.sample_rows(silver, n, seed), stats)
    answers = batch_generate(prompts, model_fn or quality.rule_reviewer)
    report_id = "dq_report_" + (run_at or DEFAULT_RUN_AT).strftime("%Y%m%d_%H%M%S")
    path = scratch_path(spark, "dq_llm_reviews")
    quality.review_findings(answers, report_id).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def serving_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and tokens per minute of each model endpoint against its rate limits."""
    return serving.serving_rate_report(serving_requests(spark, data_dir), tables.load(spark, data_dir, "model_interactions"))


def incoming_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on the raw orders of each landing day, before cleaning hides their faults."""
    return quality.daily_checks(bronze_from_landing(landed_orders(spark, data_dir)), utc_date(F.col("ingestion_timestamp")))
