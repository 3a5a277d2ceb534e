"""Sales analysis jobs: retention, products bought together, revenue changes, forecasts, regions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import buying, changes, forecast, gold, regions
from ordertide.plans.orders import bronze_from_landing, landed_orders, silver_orders
from ordertide.session import scratch_path
from ordertide.sources import tables


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in a month buy again in each later month, and for how much."""
    return buying.customer_retention(silver_orders(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str, n: int = 10, min_shared: int = 5) -> DataFrame:
    """Recommendations: for each product those most often bought by the same customers."""
    return buying.bought_together(silver_orders(spark, data_dir), n, min_shared)


def revenue_change_drivers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The products behind each region's change of revenue against the month before."""
    return changes.revenue_change_drivers(silver_orders(spark, data_dir), n)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's first report was off once late orders and corrections had arrived."""
    return changes.revenue_restatements(bronze_from_landing(landed_orders(spark, data_dir)))


def order_forecast(spark: SparkSession, data_dir: str, first_day: date = date(2024, 11, 1), days: int = 28) -> DataFrame:
    """Expected orders per region and day, to plan stock and staff."""
    return forecast.order_forecast(silver_orders(spark, data_dir), first_day, days)


def region_correction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store silver with corrected region names, and the regional reports computed from it.

    Under ``root`` (default: a new folder) lie ``silver``, ``daily_revenue``, ``regional_performance`` and
    ``region_corrections``, the list of changed spellings. Returns the corrected silver.
    """
    root = root or scratch_path(spark, "corrected-regions")
    corrected = regions.correct_regions(silver_orders(spark, data_dir))
    silver = spark.read.parquet(tables.overwrite_table(corrected, f"{root}/silver"))
    tables.overwrite_table(gold.daily_revenue(silver), f"{root}/daily_revenue")
    tables.overwrite_table(gold.regional_performance(silver), f"{root}/regional_performance")
    tables.overwrite_table(regions.region_corrections(silver), f"{root}/region_corrections")
    return silver
