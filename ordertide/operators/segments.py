"""Sales by quarter, customer and segment: growth, new customers, the customer lookup and top products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.functions.money import cents
from ordertide.operators.enrich import CUSTOMER_DEFAULTS
from ordertide.operators.silver import dedup_latest
from ordertide.schemas import CUSTOMER_ATTRIBUTES

#: Which of several rows of one account is current: the latest, then greater values, nulls last.
CURRENT_ACCOUNT = ["updated_at", "customer_name", "email", "loyalty_tier", "registration_date", "country", "city"]


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per customer id with the attributes as stored; rows without an id are left out."""
    known = accounts.where(F.col("customer_id").isNotNull())
    return dedup_latest(known, ["customer_id"], CURRENT_ACCOUNT).select("customer_id", *CUSTOMER_ATTRIBUTES)


def customer_lookup(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per customer found in either table: account details and buying history.

    Orders are first summed per customer and product, which also tells each customer's best product, and
    accounts are cut to one row each, so the full join never multiplies orders.
    """
    best = F.min(F.struct((-cents(F.col("_revenue"))).alias("rank"), "product_id"))["product_id"]
    bought = (silver.groupBy("customer_id", "product_id")
              .agg(F.sum("total_price").alias("_revenue"), F.count(F.lit(1)).alias("_orders"), F.max("event_date").alias("_last"))
              .groupBy("customer_id").agg(F.sum("_revenue").alias("lifetime_value"), F.sum("_orders").alias("total_orders"),
                                          F.max("_last").alias("last_order_date"), best.alias("top_product_id")))
    listed = current_accounts(accounts).withColumn("has_account", F.lit(True))
    return (listed.join(bought, "customer_id", "full")
            .fillna(CUSTOMER_DEFAULTS | {"has_account": False, "lifetime_value": 0.0, "total_orders": 0})
            .select("customer_id", "has_account", "customer_name", "email", "loyalty_tier", "registration_date", "country",
                    "city", "lifetime_value", "total_orders", "last_order_date", "top_product_id"))


def segment_top_products(silver: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue per region and loyalty tier, ranked from 1.

    Orders are summed per customer before the tiers are joined, so a busy account is a few rows.
    """
    keys = ["region", "loyalty_tier", "product_id", "product_name"]
    bought = silver.groupBy("customer_id", "region", "product_id", "product_name").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units_sold"), F.count(F.lit(1)).alias("order_count"))
    tiers = current_accounts(accounts).select("customer_id", "loyalty_tier")
    sold = (bought.join(tiers, "customer_id", "left").fillna({"loyalty_tier": CUSTOMER_DEFAULTS["loyalty_tier"]})
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("revenue", "units_sold", "order_count")]))
    segment = Window.partitionBy("region", "loyalty_tier").orderBy(cents(F.col("revenue")).desc(), "product_id", "product_name")
    return sold.withColumn("segment_rank", F.row_number().over(segment)).where(F.col("segment_rank") <= n)


def quarterly_sales(silver: DataFrame) -> DataFrame:
    """Revenue, growth and new customers per region and quarter, and per quarter over all regions (region null).

    Growth compares with the same quarter a year earlier and with the calendar quarter before; it is null
    where that quarter has no orders or next to no revenue. A customer is new in the quarter of their first order,
    counted within the region, or over all regions in the total rows. Orders without a date are left out.
    """
    dated = silver.where(F.col("event_date").isNotNull()).withColumn("quarter_start", F.trunc("event_date", "quarter"))
    sales = (dated.groupBy("region", "quarter_start").agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
             .groupingSets([["region", "quarter_start"], ["quarter_start"]], "region", "quarter_start")
             .agg(F.sum("revenue").alias("revenue"), F.sum("order_count").alias("order_count")))
    first = (dated.groupBy("region", "customer_id").agg(F.min("quarter_start").alias("quarter_start"))
             .groupingSets([["region", "customer_id"], ["customer_id"]], "region", "customer_id")
             .agg(F.min("quarter_start").alias("quarter_start")))
    new = first.groupBy("region", "quarter_start").agg(F.count(F.lit(1)).alias("new_customers"))
    new = new.select(F.col("region").alias("_region"), F.col("quarter_start").alias("_quarter"), "new_customers")
    month = F.year("quarter_start") * 12 + F.month("quarter_start")

    def growth(months: int) -> Column:
        base = F.max("revenue").over(Window.partitionBy("region").orderBy("_month").rangeBetween(-months, -months))
        return F.when(base >= 0.01, 100.0 * (F.col("revenue") / base - 1))

    return (sales.join(new, F.col("region").eqNullSafe(F.col("_region")) & (F.col("quarter_start") == F.col("_quarter")), "left")
            .withColumn("_month", month)
            .select("region", "quarter_start", "revenue", "order_count", (F.col("revenue") / F.col("order_count")).alias("avg_order_value"),
                    F.coalesce("new_customers", F.lit(0)).alias("new_customers"), growth(12).alias("growth_yoy_pct"),
                    growth(3).alias("growth_qoq_pct")))
