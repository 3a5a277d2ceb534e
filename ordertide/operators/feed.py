"""Diagnostics of the landed order feed: corrections, replays and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordertide.functions.timestamps import parse_iso_timestamp, utc_date


def order_corrections(landing: DataFrame) -> DataFrame:
    """Orders landed in more than one version, with replays told apart from corrections.

    A version is one feed record (``record_no``); replayed copies repeat a record.
    Per order id (exact text, NULL ids left out): versions, replayed copies,
    first and last landing time, and the total of the first and of the last
    version (ties by record number), with the change between them.
    """
    version_order = F.struct(F.col("landed_at"), F.col("record_no"))
    agg = (landing.where(F.col("order_id").isNotNull())
           .groupBy("order_id")
           .agg(F.count_distinct("record_no").alias("versions"),
                F.count(F.lit(1)).alias("_rows"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
                F.min_by(F.col("total_price"), version_order).alias("first_total"),
                F.max_by(F.col("total_price"), version_order).alias("last_total")))
    return (agg.where(F.col("versions") > 1)
            .select("order_id", "versions", (F.col("_rows") - F.col("versions")).alias("replayed_copies"),
                    "first_landed_at", "last_landed_at", "first_total", "last_total",
                    (F.col("last_total") - F.col("first_total")).alias("total_change")))


def late_arrivals(landing: DataFrame, late_minutes: float = 5.0, accuracy: int = 10000) -> DataFrame:
    """Per UTC landing day: records, unreadable order times, clock skew and lateness.

    ``late_minutes`` matches the stream lag alert. Delay percentiles are
    approximate (bounded sketches per task), the counts exact.
    """
    ordered_at = parse_iso_timestamp(F.col("order_timestamp"))
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(ordered_at)) / F.lit(60_000_000.0)
    rows = landing.select(utc_date(F.col("landed_at")).alias("landing_date"), delay.alias("_delay"),
                          ordered_at.isNull().alias("_unparsed"))
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_unparsed")).alias("unparsed_order_times"),
        F.count_if(F.col("_delay") < 0).alias("landed_before_order"),
        F.count_if(F.col("_delay") > F.lit(late_minutes)).alias("late_records"),
        F.count_if(F.col("_delay") > F.lit(24 * 60.0)).alias("over_a_day_late"),
        F.percentile_approx("_delay", [0.5, 0.95], accuracy).alias("_p"),
    ).select("landing_date", "records", "unparsed_order_times", "landed_before_order", "late_records",
             "over_a_day_late", F.col("_p")[0].alias("p50_delay_minutes"),
             F.col("_p")[1].alias("p95_delay_minutes"))
