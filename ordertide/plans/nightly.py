"""The scheduled end-to-end run over one table root.

Stages run in order and each reads what the previous one stored, so a failed
stage raises and nothing that depends on it runs. All tables live under
``run_root``; a rerun over the same input leaves every table's rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.operators import enrich, quality, upkeep
from ordertide.plans.orders import (bronze_from_landing, counts_frame, landed_orders, log_silver_run,
                                    refresh_silver, write_gold)
from ordertide.session import scratch_path
from ordertide.sources import fs, tables


def run_nightly(spark: SparkSession, data_dir: str, run_root: str) -> list[tuple[str, int]]:
    """Bronze, silver, gold and enrichment, quality report, compaction and expiry.

    Returns (table name, rows written) for the layer tables of this run.
    """
    bronze = spark.read.parquet(tables.overwrite_table(bronze_from_landing(landed_orders(spark, data_dir)),
                                                       f"{run_root}/bronze"))

    run = refresh_silver(spark, bronze, f"{run_root}/silver")
    log_silver_run(spark, run, f"{run_root}/silver_runs")
    silver = spark.read.parquet(run["path"])
    counts = {"bronze": run["silver_before_dedup"], "silver_before_dedup": run["silver_before_dedup"],
              "silver": run["silver"], "invalid_prices": run["invalid_prices"]}

    counts.update(write_gold(silver, f"{run_root}/gold"))

    customers = tables.load(spark, data_dir, "customer_accounts")
    enriched_path = tables.overwrite_table(enrich.enrich_orders(silver, customers), f"{run_root}/enriched_orders")
    tables.overwrite_table(enrich.enrichment_metrics(spark.read.parquet(enriched_path)),
                           f"{run_root}/enrichment_metrics")

    run_at = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    report = quality.dq_report(silver, "silver.orders", run_at)
    reports_path = f"{run_root}/dq_reports"
    if fs.exists(spark, reports_path):
        report = report.join(spark.read.parquet(reports_path).select("report_id"), "report_id", "left_anti")
    report.write.mode("append").parquet(reports_path)

    compacted = scratch_path(spark, "silver-compacted")
    upkeep.compact_table(spark, run["path"], compacted)
    history = upkeep.batch_history(bronze, replaced=True).sortWithinPartitions("_version")
    stored = spark.read.parquet(tables.write_parquet(history, scratch_path(spark, "silver-history")))
    now = stored.agg(F.max("_committed_at")).first()[0]
    if now is not None:
        tables.write_parquet(upkeep.expire_versions(stored, now), scratch_path(spark, "silver-history-expired"))
    return [(name, int(n)) for name, n in counts.items()]


def nightly_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job into a fresh run folder; rows per layer table."""
    return counts_frame(spark, dict(run_nightly(spark, data_dir, scratch_path(spark, "nightly"))))
