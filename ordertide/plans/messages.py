"""Jobs over the order topic as delivered: decoding, quarantine and schema-merging appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.plans.orders import bronze_from_landing, landed_orders, refresh_silver, write_gold
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import scratch_path
from ordertide.sources import tables
from ordertide.sources.messages import (MESSAGE_KEYS, decode_order_messages, extra_payload_fields,
                                        quarantined_messages)


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "order_messages")


def order_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages; undecodable ones are written to a quarantine table."""
    messages = order_messages(spark, data_dir)
    quarantined_messages(messages).write.parquet(scratch_path(spark, "order_message_quarantine"))
    return decode_order_messages(messages)


def message_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded messages, with their extra payload fields as new columns, to bronze.

    Bronze first holds the landed records; the appended message rows bring new
    columns, which the landed rows read as NULL. Returns the appended rows as
    read back from the merged table.
    """
    messages = order_messages(spark, data_dir)
    bronze_path = scratch_path(spark, "bronze")
    bronze_from_landing(landed_orders(spark, data_dir)).write.parquet(bronze_path)
    extras = extra_payload_fields(messages)
    decoded = decode_order_messages(messages, extras)
    decoded.write.mode("append").parquet(bronze_path)
    quarantined_messages(messages).write.parquet(scratch_path(spark, "order_message_quarantine"))
    merged = spark.read.option("mergeSchema", "true").parquet(bronze_path)
    return merged.where(F.col("topic").isNotNull()).select(*MESSAGE_KEYS, *ORDER_COLUMNS, *extras)


def unified_order_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring landed files and topic messages into one bronze table, and refresh silver and gold from it.

    The tables lie under ``root`` (default: a new folder); silver is upserted, so another run on the same
    records changes nothing. Messages that can't be decoded go to the quarantine table. Returns silver.
    """
    root = root or scratch_path(spark, "unified")
    messages = order_messages(spark, data_dir)
    tables.overwrite_table(quarantined_messages(messages), f"{root}/quarantine")
    both = (bronze_from_landing(landed_orders(spark, data_dir))
            .unionByName(decode_order_messages(messages).select(*ORDER_COLUMNS)))
    bronze = spark.read.parquet(tables.overwrite_table(both, f"{root}/bronze"))
    silver = spark.read.parquet(refresh_silver(spark, bronze, f"{root}/silver")["path"])
    write_gold(silver, f"{root}/gold")
    return silver
