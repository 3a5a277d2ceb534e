"""Dashboard listings and top-k reports over the gold tables.

Each top-k carries a full tie-break so that results are repeatable; Spark plans
``orderBy().limit()`` as a per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordertide.functions.money import cents


def regional_leaderboard(regional: DataFrame) -> DataFrame:
    """Regions by revenue, highest first, with orders, customers, units and order value."""
    return (regional.select("region", "total_revenue", "total_orders", "unique_customers",
                            "total_units_sold", "avg_order_value")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last()))


def daily_revenue_listing(daily: DataFrame, newest_first: bool = True) -> DataFrame:
    """Daily revenue per region by date (newest first by default, NULL dates last), then region."""
    date_order = (F.col("event_date").desc_nulls_last() if newest_first
                  else F.col("event_date").asc_nulls_last())
    return (daily.select("event_date", "region", "revenue", "order_count",
                         "total_units_sold", "avg_order_value")
            .orderBy(date_order, F.col("region").asc_nulls_last()))


def best_product_days(top: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-revenue product-days; ties to the earlier day, then product id and name."""
    return (top.orderBy(cents(F.col("revenue")).desc_nulls_last(),
                        F.col("event_date").asc_nulls_last(),
                        F.col("product_id").asc_nulls_last(),
                        F.col("product_name").asc_nulls_last())
            .limit(k)
            .select("product_id", "product_name", "revenue", "units_sold", "order_count"))


def top_customers(ltv: DataFrame, k: int = 20) -> DataFrame:
    """The k customer-region rows with the highest lifetime value; ties to id, then region."""
    return (ltv.orderBy(cents(F.col("lifetime_value")).desc_nulls_last(),
                        F.col("customer_id").asc_nulls_last(),
                        F.col("region").asc_nulls_last())
            .limit(k)
            .select("customer_id", "lifetime_value", "total_orders",
                    "total_units_purchased", "avg_order_value"))


def recent_daily_revenue(daily: DataFrame, region: str | None = None, days: int = 30) -> DataFrame:
    """The newest ``days`` rows of daily revenue, optionally for one region (exact text).

    ``days`` limits rows, not dates. The region is passed as a literal, never
    pasted into SQL text.
    """
    rows = daily if region is None else daily.where(F.col("region") == F.lit(region))
    return (rows.orderBy(F.col("event_date").desc_nulls_last(), F.col("region").asc_nulls_last())
            .limit(days)
            .select("region", "event_date", "revenue", "order_count"))


def recent_top_products(top: DataFrame, days: int = 30, per_day: int = 10) -> DataFrame:
    """The first ``days * per_day`` top-product rows, newest day first, then revenue."""
    return (top.orderBy(F.col("event_date").desc_nulls_last(),
                        cents(F.col("revenue")).desc_nulls_last(),
                        F.col("product_id").asc_nulls_last(),
                        F.col("product_name").asc_nulls_last())
            .limit(days * per_day)
            .select("product_name", "revenue", "units_sold", "order_count", "event_date"))
