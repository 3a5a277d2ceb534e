"""What moved revenue: products behind a month's change, and reports that later records restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordertide.functions.money import cents
from ordertide.functions.timestamps import utc_date
from ordertide.operators.silver import build_silver


def revenue_change_drivers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that moved each region's revenue most against the month before, up or down.

    Only months are compared in which the region has orders, as in the month before. Each month's sales count
    once as their own and once as the next month's base, so no join of months is needed.
    """
    sold = (silver.where(F.col("event_date").isNotNull())
            .groupBy("region", F.trunc("event_date", "month").alias("month"), "product_id")
            .agg(F.sum("total_price").alias("sold")))
    nothing = F.lit(None).cast("double")
    own = F.struct("month", F.col("sold").alias("revenue"), nothing.alias("previous_revenue"))
    base = F.struct(F.add_months("month", 1).alias("month"), nothing.alias("revenue"), F.col("sold").alias("previous_revenue"))
    moved = (sold.select("region", "product_id", F.explode(F.array(own, base)).alias("side"))
             .groupBy("region", "side.month", "product_id")
             .agg(F.sum("side.revenue").alias("revenue"), F.sum("side.previous_revenue").alias("previous_revenue")))
    # Sums are null where neither month has sales, so the difference exists only with orders in both.
    regions = (moved.groupBy("region", "month")
               .agg((F.sum("revenue") - F.sum("previous_revenue")).alias("region_change"))
               .where(F.col("region_change").isNotNull()))
    size = F.abs(cents(F.col("change")))
    largest = Window.partitionBy("region", "month").orderBy(size.desc(), "product_id")
    return (moved.fillna(0.0, ["revenue", "previous_revenue"])
            .withColumn("change", F.col("revenue") - F.col("previous_revenue")).where(size > 0)
            .withColumn("driver_rank", F.row_number().over(largest)).where(F.col("driver_rank") <= n)
            .join(regions, ["region", "month"])
            .select("region", "month", "driver_rank", "product_id", "revenue", "previous_revenue", "change", "region_change"))


def revenue_restatements(bronze: DataFrame) -> DataFrame:
    """Each day's revenue and orders per region as first reported at its end, and as they are known now.

    A version of an order stands from the day it landed until the day on which the next one lands. It
    counts in the first report of its own date if it stood at the end of that day, and in the final report if
    nothing replaced it. Only the last version of each landing day is kept, so records without an order id,
    which all count as one order, stay few.
    """
    landed = bronze.withColumn("_landed", utc_date(F.col("ingestion_timestamp")))
    versions = build_silver(landed, keys=["_landed", "order_id"])
    replaced = F.lead("_landed").over(Window.partitionBy("order_id").orderBy(F.col("_landed").asc_nulls_first()))
    day = F.col("event_date")
    reports = (versions.withColumn("_replaced", replaced).where(day.isNotNull())
               .withColumn("_final", F.col("_replaced").isNull())
               .withColumn("_first", F.coalesce((F.col("_landed") <= day) & (F.col("_final") | (F.col("_replaced") > day)), F.lit(False)))
               .where("_first or _final")
               .groupBy("region", "event_date")
               .agg(*[figure for name in ("first", "final") for figure in (
                   F.coalesce(F.sum(F.when(F.col(f"_{name}"), F.col("total_price"))), F.lit(0.0)).alias(f"{name}_revenue"),
                   F.count_if(F.col(f"_{name}")).alias(f"{name}_order_count"))]))
    first, final = F.col("first_revenue"), F.col("final_revenue")
    return reports.withColumns({
        "first_share_pct": F.when(final >= 0.01, 100.0 * first / final),
        "restated": (F.col("first_order_count") != F.col("final_order_count")) | (F.abs(first - final) > 0.005)})
