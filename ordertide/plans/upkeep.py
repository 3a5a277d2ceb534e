"""Upkeep jobs: version history of silver, time travel, guarded appends and rewrites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.functions.timestamps import utc_date
from ordertide.operators import gold, upkeep
from ordertide.operators.quality import order_constraints
from ordertide.operators.silver import build_silver
from ordertide.plans.orders import (bronze_from_landing, landed_orders, silver_orders,
                                    stored_silver)
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import scratch_path
from ordertide.sources import tables


def write_history(spark: SparkSession, data_dir: str, replaced: bool = False) -> str:
    """Apply every landing day as one batch and store the resulting history table.

    Returns the history path. The silver table after the last batch is the
    latest snapshot of this history. With ``replaced`` rows also tell when their
    next version was committed.
    """
    bronze = bronze_from_landing(landed_orders(spark, data_dir))
    path = scratch_path(spark, "silver_history")
    upkeep.batch_history(bronze, replaced=replaced).write.parquet(path)
    return path


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(write_history(spark, data_dir))


def order_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only history of silver, one row per order id per landing-day batch."""
    return order_history(spark, data_dir)


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int | None = None,
                   timestamp: datetime | None = None) -> DataFrame:
    return upkeep.snapshot_as_of(order_history(spark, data_dir), version=version, timestamp=timestamp)


def table_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return upkeep.table_history(order_history(spark, data_dir), n)


def latest_commit(history: DataFrame) -> datetime:
    """Commit time of the newest version (one aggregate row)."""
    return history.agg(F.max("_committed_at")).first()[0]


def expire_versions(spark: SparkSession, data_dir: str, now: datetime | None = None,
                    retain_hours: int = 168) -> DataFrame:
    """Rewrite the history without versions no snapshot in the retention period needs.

    ``now`` defaults to the newest commit, so the retention window is anchored
    in the data rather than in the wall clock.
    """
    history = spark.read.parquet(write_history(spark, data_dir, replaced=True))
    now = now or latest_commit(history)
    dst = scratch_path(spark, "silver_history_expired")
    upkeep.expire_versions(history, now, retain_hours).write.parquet(dst)
    return spark.read.parquet(dst)


def guarded_order_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing-day batch: rows, rule violations and whether it was appended.

    Accepted batches are appended to the guarded table in one write; rejected
    batches add nothing.
    """
    bronze = bronze_from_landing(landed_orders(spark, data_dir))
    tagged = bronze.withColumn("batch_date", utc_date(F.col("ingestion_timestamp")))
    cleaned = build_silver(tagged, keys=["batch_date", "order_id"])
    staged_path = scratch_path(spark, "guarded-staged")
    cleaned.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    report = upkeep.constraint_report(staged, "batch_date", order_constraints())
    report_path = scratch_path(spark, "guarded-report")
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    accepted = staged.join(report.where("accepted").select("batch_date"), "batch_date", "left_semi")
    accepted.select(*ORDER_COLUMNS).write.mode("append").parquet(scratch_path(spark, "guarded_orders"))
    return report.select("batch_date", "row_count", "positive_price_violations",
                         "positive_quantity_violations", "accepted")


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and bytes of the stored silver table."""
    path = scratch_path(spark, "silver")
    stored_silver(spark, data_dir).write.parquet(path)
    return upkeep.file_stats(spark, path)


def zorder_layout(spark: SparkSession, data_dir: str, n_files: int = 8) -> DataFrame:
    """Silver rewritten to a new folder clustered on region and event date."""
    dst = scratch_path(spark, "silver_zorder")
    upkeep.write_zordered(stored_silver(spark, data_dir), dst, ("region", "event_date"), n_files)
    return spark.read.parquet(dst)


def partitioned_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written with one folder per event date and read back."""
    dst = scratch_path(spark, "silver_by_date")
    tables.write_partitioned(stored_silver(spark, data_dir), dst, "event_date")
    return spark.read.parquet(dst).select(*ORDER_COLUMNS)


def gold_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue exported as JSON records and read back with an inferred schema.

    Dates come back as text; other columns keep their type, also where no row has a value.
    """
    daily = gold.daily_revenue(silver_orders(spark, data_dir))
    back = tables.json_records(daily, scratch_path(spark, "daily_revenue_json"))
    return back.select(*[F.col(c).cast("string" if kind == "date" else kind).alias(c) for c, kind in daily.dtypes])
