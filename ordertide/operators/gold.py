"""Gold aggregates of silver orders and the dashboard figures derived from them.

Every aggregate is a single ``groupBy().agg()`` so that Spark combines rows on
the map side before the shuffle; a hot customer, product or region therefore
costs one partial row per task, not a skewed reducer. Nothing here sorts a whole
table before a write: ordering belongs to the listing operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordertide.functions.money import cents


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, order count, units and order-value statistics per region and day."""
    return silver.groupBy("region", "event_date").agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_units_sold"),
        F.avg("total_price").alias("avg_order_value"),
        F.max("total_price").alias("max_order_value"),
        F.min("total_price").alias("min_order_value"),
    )


def region_day_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and order count per region and day, newest day first, then region."""
    return (silver.groupBy("region", "event_date")
            .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("event_date").desc_nulls_last(), F.col("region").asc_nulls_last()))


def product_daily_sales(silver: DataFrame) -> DataFrame:
    """Revenue, units, orders and unweighted mean unit price per product, name and day."""
    return silver.groupBy("product_id", "product_name", "event_date").agg(
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """Product-days with a dense revenue rank within their day (at cents), rank <= n kept.

    The window is partitioned by day over product-day rows, so a group is at most
    the number of products sold that day; the rank filter becomes a group limit.
    """
    daily = product_daily_sales(silver)
    window = Window.partitionBy("event_date").orderBy(cents(F.col("revenue")).desc())
    return (daily.withColumn("daily_rank", F.dense_rank().over(window))
            .where(F.col("daily_rank") <= n))


def customer_ltv(silver: DataFrame) -> DataFrame:
    """Lifetime value, orders, units and tenure per customer and region."""
    agg = silver.groupBy("customer_id", "region").agg(
        F.sum("total_price").alias("lifetime_value"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_units_purchased"),
        F.avg("total_price").alias("avg_order_value"),
        F.min("event_date").alias("first_order_date"),
        F.max("event_date").alias("last_order_date"),
    )
    days = F.datediff("last_order_date", "first_order_date")
    return agg.withColumns({
        "days_as_customer": days,
        "orders_per_month": F.col("total_orders") / (days / F.lit(30.0) + F.lit(1.0)),
    })


def regional_performance(silver: DataFrame) -> DataFrame:
    """Revenue, orders, customers, units and order-value figures per region.

    ``unique_customers`` is a plain count of non-null ids, so it equals the order
    count; ``distinct_customers`` is the true number of different customers.
    """
    agg = silver.groupBy("region").agg(
        F.sum("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        F.avg("total_price").alias("avg_order_value"),
        F.max("total_price").alias("max_single_order"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )
    return agg.select(
        "region", "total_revenue", "total_orders", "unique_customers", "total_units_sold",
        "avg_order_value", "max_single_order",
        F.try_divide(F.col("total_orders").cast("double"), F.col("unique_customers"))
        .alias("avg_orders_per_customer"),
        "distinct_customers",
        F.try_divide(F.col("total_orders").cast("double"), F.col("distinct_customers"))
        .alias("orders_per_distinct_customer"),
    )


def kpi_totals(regional: DataFrame) -> DataFrame:
    """One row of headline sums over the regional table (NULL when it is empty)."""
    return regional.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Revenue summed over regions per day, oldest first."""
    return (daily.groupBy("event_date").agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.col("event_date").asc_nulls_last()))


def revenue_share(regional: DataFrame) -> DataFrame:
    """Each region's percentage of all revenue; NULL when the total is zero.

    The total is a one-row aggregate, broadcast to the per-region rows.
    """
    total = regional.agg(F.sum("total_revenue").alias("_all"))
    return (regional.select("region", "total_revenue")
            .crossJoin(F.broadcast(total))
            .select("region", "total_revenue",
                    F.try_divide(F.col("total_revenue") * F.lit(100.0), F.col("_all"))
                    .alias("revenue_pct")))


def aggregate_from_spec(silver: DataFrame, dimensions: list[str], metrics: dict[str, str],
                        top_n: int | None = None, tie_break: list[str] | None = None) -> DataFrame:
    """A configured gold table: group by ``dimensions`` and compute SQL ``metrics``.

    With ``top_n`` only the groups with the largest first metric (at cents) are
    kept, ties broken by ``tie_break`` (default the dimensions) ascending; Spark
    plans this as a top-k without a full sort.
    """
    aggs = [F.expr(expression).alias(name) for name, expression in metrics.items()]
    out = silver.groupBy(*dimensions).agg(*aggs)
    if top_n is not None:
        first = next(iter(metrics))
        keys = tie_break or dimensions
        out = out.orderBy(cents(F.col(first)).desc_nulls_last(),
                          *[F.col(k).asc_nulls_last() for k in keys]).limit(top_n)
    return out


def alltime_top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n products (id and name) with the highest all-time revenue."""
    return aggregate_from_spec(
        silver, ["product_id", "product_name"],
        {"revenue": "sum(total_price)", "units_sold": "sum(quantity)"}, top_n=n)


def customer_value_summary(silver: DataFrame) -> DataFrame:
    """All-time value and order count per customer over all regions."""
    return aggregate_from_spec(
        silver, ["customer_id"],
        {"lifetime_value": "sum(total_price)", "order_count": "count(1)"})


def rolling_customer_value(silver: DataFrame, days: int = 90, rows: bool = False) -> DataFrame:
    """Trailing revenue and order count per customer on each day the customer ordered.

    Orders are first summed per customer and day, so a window partition holds
    at most one row per calendar day however busy the customer is. The default
    frame covers dates d - days .. d; ``rows=True`` uses the last ``days + 1``
    order days instead.
    """
    daily = (silver.where(F.col("event_date").isNotNull())
             .groupBy("customer_id", "event_date")
             .agg(F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    base = Window.partitionBy("customer_id")
    if rows:
        frame = base.orderBy("event_date").rowsBetween(-days, 0)
    else:
        frame = base.orderBy(F.unix_date("event_date")).rangeBetween(-days, 0)
    return daily.select(
        "customer_id", "event_date",
        F.sum("_rev").over(frame).alias("revenue_90d"),
        F.sum("_n").over(frame).alias("orders_90d"),
    )


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Approximate distinct customers per region, exact where the count is small.

    The sketch pass is one map-side-combined aggregate. Regions whose estimate
    is below ``exact_below`` are recounted exactly; their distinct keys are few
    by definition, so that recount shuffles at most that many rows per task
    after the map-side combine.
    """
    approx = silver.groupBy("region").agg(
        F.approx_count_distinct("customer_id", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select("region")
    exact = (silver.select("region", "customer_id")
             .join(small, "region", "left_semi")
             .groupBy("region").agg(F.count_distinct("customer_id").alias("_exact")))
    return (approx.join(exact, "region", "left")
            .select("region", F.coalesce("_exact", "_approx").cast("long").alias("approx_customers")))


def gold_reconciliation(silver: DataFrame, tables: dict[str, tuple[DataFrame, str, str]],
                        tolerance: float = 0.01) -> DataFrame:
    """Revenue and order totals of each gold table against silver, with an agreement flag.

    ``tables`` maps a table name to (frame, revenue column, order-count column).
    """
    base = silver.agg(F.sum("total_price").alias("silver_revenue"),
                      F.count(F.lit(1)).alias("silver_orders"))
    parts = [
        frame.agg(F.sum(rev).cast("double").alias("table_revenue"),
                  F.sum(cnt).cast("long").alias("table_orders"))
        .select(F.lit(name).alias("table_name"), "table_revenue", "table_orders")
        for name, (frame, rev, cnt) in tables.items()
    ]
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    return (sums.crossJoin(F.broadcast(base))
            .select("table_name", "table_revenue", "table_orders", "silver_revenue",
                    "silver_orders",
                    ((F.coalesce(F.col("table_orders"), F.lit(0)) == F.col("silver_orders"))
                     & (F.abs(F.coalesce(F.col("table_revenue"), F.lit(0.0))
                              - F.coalesce(F.col("silver_revenue"), F.lit(0.0))) <= tolerance))
                    .alias("agrees")))
