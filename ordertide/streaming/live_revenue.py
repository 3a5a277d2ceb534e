"""Daily revenue kept current from the message stream, with corrections taken back out.

The latest version of each order is kept as a silver table. When a newer one arrives, the old
version counts -1 and the new one +1. Changes are stored per region, day and order value as whole
numbers, so old values cancel exactly, and a group that lost its largest or smallest order still
knows the next one. Each micro-batch then recomputes only the groups that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.timestamps import utc_date
from ordertide.sources import tables
from ordertide.streaming.silver_stream import NEWER_BY, stored_orders, upsert_batch

# Stands for a missing order time.
_MISSING = -(1 << 63)
_GROUP = ["region", "event_date"]


def revenue_changes(spark: SparkSession, orders_root: str, version: int) -> DataFrame:
    """Orders that entered (n = 1) and left (n = -1) the latest state of all orders with snapshot ``version``."""
    order = F.struct(*NEWER_BY)
    rows = spark.read.parquet(tables.version_path(spark, orders_root, version)).select("order_id", order.alias("new"))
    before = stored_orders(spark, orders_root, before=version)
    if before is None:
        changes = rows.select("new", F.lit(1).alias("n"))
    else:
        known = before.select("order_id", order.alias("old"))
        entered, left = (F.struct(F.col(c).alias("new"), F.lit(n).alias("n")) for c, n in (("new", 1), ("old", -1)))
        changes = (rows.join(known, "order_id", "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
                   .select(F.explode(F.array(entered, left)).alias("change")).select("change.*").where(F.col("new").isNotNull()))
    return changes.select("new.region", F.coalesce(F.unix_micros("new.order_timestamp"), F.lit(_MISSING)).alias("ordered"),
                          F.coalesce("new.quantity", F.lit(0)).alias("quantity"), "new.unit_price", "n")


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    done = tables.versions(spark, root)
    return spark.read.parquet(*[tables.version_path(spark, root, v) for v in done]) if done else None


def apply_changes(spark: SparkSession, root: str, changes: DataFrame, batch_id: int) -> None:
    """Store the changes of one micro-batch and the new rows of the groups that they touch.

    Both are written beside those of earlier batches, and a step that is complete is skipped, so a batch can be
    replayed at any point. A group that lost all orders gets a row with ``order_count`` 0.
    """
    version, log, revenue = batch_id + 1, f"{root}/changes", f"{root}/revenue"
    if not tables.version_path(spark, log, version):
        ordered = F.when(F.col("ordered") != _MISSING, F.timestamp_micros("ordered"))
        total = F.col("quantity").cast("double") * F.col("unit_price")
        (changes.select("region", utc_date(ordered).alias("event_date"), total.alias("total_price"), "quantity", "n")
         .groupBy(*_GROUP, "total_price").agg(F.sum("n").alias("orders"), F.sum(F.col("n") * F.col("quantity")).alias("units"))
         .write.parquet(tables.fresh_version_path(spark, log, version)))
    if tables.version_path(spark, revenue, version):
        return
    touched = spark.read.parquet(tables.version_path(spark, log, version)).select(
        *[F.col(c).alias(f"_{c}") for c in _GROUP]).distinct()
    same_group = F.col("region").eqNullSafe(F.col("_region")) & F.col("event_date").eqNullSafe(F.col("_event_date"))
    values = (_stored(spark, log).join(touched, same_group, "left_semi")
              .groupBy(*_GROUP, "total_price").agg(F.sum("orders").alias("orders"), F.sum("units").alias("units")))
    present = F.when(F.col("orders") > 0, F.col("total_price"))
    (values.groupBy(*_GROUP).agg(
        F.sum(present * F.col("orders")).alias("revenue"), F.sum("orders").alias("order_count"),
        F.sum("units").alias("total_units_sold"), F.max(present).alias("max_order_value"), F.min(present).alias("min_order_value"))
     .withColumn("version", F.lit(version)).write.parquet(tables.fresh_version_path(spark, revenue, version)))


def read_live_revenue(spark: SparkSession, root: str) -> DataFrame | None:
    """The revenue table as of the last complete batch, with the columns of ``daily_revenue``; None before the first."""
    rows = _stored(spark, f"{root}/revenue")
    if rows is None:
        return None
    newest = Window.partitionBy(*_GROUP).orderBy(F.desc("version"))
    return (rows.withColumn("age", F.row_number().over(newest)).filter("age = 1 and order_count > 0")
            .select(*_GROUP, "revenue", "order_count", "total_units_sold",
                    (F.col("revenue") / F.col("order_count")).alias("avg_order_value"), "max_order_value", "min_order_value"))


def stream_to_revenue(messages: DataFrame, root: str, checkpoint: str, processing_time: str = "2 minutes",
                      available_now: bool = False) -> StreamingQuery:
    """Keep the revenue table under ``root`` current from a stream of topic messages; safe to stop and restart."""
    spark, orders = messages.sparkSession, f"{root}/orders"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, orders, batch, batch_id)
        apply_changes(spark, root, revenue_changes(spark, orders, batch_id + 1), batch_id)

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
