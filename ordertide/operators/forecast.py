"""Expected daily orders per region, from recent weeks and their weekdays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

#: Days before the forecast that it learns from; whole weeks, so each weekday counts alike.
HISTORY_DAYS = 84
#: Orders added to each weekday, so that regions with few orders get an almost even week.
EVEN_ORDERS = 20


def order_forecast(silver: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Expected orders for each region with an earlier order, for ``days`` days from ``first_day``.

    The mean of the last twelve weeks, or since the region's first order if that is later, times
    the weekday's share. Orders dated from ``first_day`` on are never read.
    """
    start = F.lit(first_day)
    recent = F.col("event_date") >= F.date_sub(start, HISTORY_DAYS)
    weekdays = [F.count_if(recent & (F.weekday("event_date") == day)) for day in range(7)]
    seen = (silver.where(F.col("event_date") < start).groupBy("region")
            .agg(F.count_if(recent).alias("_orders"), F.array(*weekdays).alias("_weekdays"),
                 F.least(F.lit(HISTORY_DAYS), F.datediff(start, F.min("event_date"))).alias("_days")))
    ahead = seen.withColumn("event_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    share = (F.get("_weekdays", F.weekday("event_date")) + EVEN_ORDERS) / (F.col("_orders") + 7 * EVEN_ORDERS)
    return ahead.select("region", "event_date", (F.col("_orders") / F.col("_days") * 7 * share).alias("forecast_orders"))
