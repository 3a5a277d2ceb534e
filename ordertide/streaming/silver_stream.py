"""Silver from the order stream: upserted per micro-batch, or derived from an append-only history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.silver import (DEDUP_TIE_BREAK, cast_order_types, dedup_latest, fill_defaults, flag_price_mismatch,
                                        repair_total_price)
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources import tables
from ordertide.sources.messages import MESSAGE_KEYS, decode_order_messages, quarantined_messages

#: Which version of an order is newer: as in batch silver, with the total as it was before its repair.
NEWER_BY = ["ingestion_timestamp"] + ["received_total" if c == "total_price" else c for c in DEDUP_TIE_BREAK]


def order_versions(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Every decoded message as a clean order version, its keys in front and ``received_total`` at the end.

    ``distinct`` takes redelivered copies once.

    ``received_total`` is the total before repair. It decides ties between versions, so these end alike
    whether the versions meet in one batch or in several.
    """
    filled = decode_order_messages(messages, distinct=distinct).transform(fill_defaults).transform(cast_order_types)
    return (filled.withColumn("received_total", F.col("total_price"))
            .transform(flag_price_mismatch).transform(repair_total_price)
            .select(*MESSAGE_KEYS, *ORDER_COLUMNS, "received_total"))


def _is_full(version: int) -> bool:
    """Snapshots 1, 2, 4, 8, ... hold all orders; those between hold the orders of their own batch."""
    return version & (version - 1) == 0


def _stored_parts(spark: SparkSession, silver_root: str, before: int | None = None) -> dict[int, str]:
    """Paths of the last full snapshot, if there is one, and of the batches since, by version."""
    done = [v for v in tables.versions(spark, silver_root) if before is None or v < before]
    full = max(filter(_is_full, done), default=0)
    return {v: tables.version_path(spark, silver_root, v) for v in done if v >= full}


def stored_orders(spark: SparkSession, silver_root: str, before: int | None = None) -> DataFrame | None:
    """Silver with ``received_total``: the last full snapshot with the later batches merged in.

    ``before`` leaves out that snapshot and newer ones. None without any snapshot.
    """
    parts = _stored_parts(spark, silver_root, before)
    if not parts:
        return None
    rows = spark.read.parquet(*parts.values())
    return rows if len(parts) == 1 and _is_full(min(parts)) else dedup_latest(rows, ["order_id"], NEWER_BY)


def upsert_batch(spark: SparkSession, silver_root: str, batch: DataFrame, batch_id: int) -> bool:
    """Clean one batch of messages and merge it into silver as snapshot ``batch_id + 1``.

    Most batches store only their own orders, which readers merge in. Each time the number of batches has
    doubled, all orders are written again, so the cost of a batch doesn't grow with the table.

    A row is only replaced by a newer version (ingestion time, then the silver
    tie-break), so the result does not depend on batch boundaries. A batch whose
    snapshot is already complete is skipped, which makes replays after a
    restart harmless. Returns whether the batch was applied.
    """
    version = batch_id + 1
    if tables.version_path(spark, silver_root, version):
        return False
    # Copies of a message are the same version of its order, so they need no removal of their own.
    rows = order_versions(batch, distinct=False).drop(*MESSAGE_KEYS)
    parts = _stored_parts(spark, silver_root, before=version) if _is_full(version) else {}
    if parts:  # the newest versions are chosen once, from the snapshot and all batches together
        rows = rows.unionByName(spark.read.parquet(*parts.values()))
    rows = dedup_latest(rows, ["order_id"], NEWER_BY)
    rows.write.mode("errorifexists").parquet(tables.fresh_version_path(spark, silver_root, version))
    return True


def stream_to_silver(messages: DataFrame, silver_root: str, checkpoint: str,
                     processing_time: str | None = "2 minutes", available_now: bool = False
                     ) -> StreamingQuery:
    """Keep silver current from a stream of topic messages, one upsert per micro-batch.

    Each batch also reports its newest broker time and row count as observed
    metrics, which ``stream_health`` turns into lag figures.
    """
    spark = messages.sparkSession
    observed = messages.observe("order_stream_health",
                                F.max("broker_time").alias("max_event_time"),
                                F.count(F.lit(1)).alias("rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, silver_root, batch, batch_id)

    writer = (observed.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame | None:
    silver = stored_orders(spark, silver_root)
    return None if silver is None else silver.select(*ORDER_COLUMNS)


def append_batch_history(spark: SparkSession, history_root: str, batch: DataFrame, batch_id: int) -> bool:
    """Append the order versions of one micro-batch to the history as a folder of their own.

    Each batch costs a write of its own rows only. Messages that can't be decoded go to ``quarantine``
    under the history. A batch that is already complete is skipped. Returns whether it was written.
    """
    version = batch_id + 1
    if tables.version_path(spark, history_root, version):
        return False
    for rows, root in ((quarantined_messages(batch), f"{history_root}/quarantine"), (order_versions(batch), history_root)):
        if not tables.version_path(spark, root, version):
            rows.write.mode("errorifexists").parquet(tables.fresh_version_path(spark, root, version))
    return True


def stream_to_history(messages: DataFrame, history_root: str, checkpoint: str,
                      processing_time: str | None = "2 minutes", available_now: bool = False
                      ) -> StreamingQuery:
    """Keep an append-only history of every order version; silver is derived from it.

    This is the large-table form of ``stream_to_silver``: a batch never rewrites
    earlier data, and ``silver_from_history`` yields the same rows as upserting
    every batch in turn.
    """
    spark = messages.sparkSession
    observed = messages.observe("order_stream_health",
                                F.max("broker_time").alias("max_event_time"),
                                F.count(F.lit(1)).alias("rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch_history(spark, history_root, batch, batch_id)

    writer = observed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def _stored_versions(spark: SparkSession, history_root: str) -> DataFrame:
    return spark.read.parquet(*[tables.version_path(spark, history_root, v) for v in tables.versions(spark, history_root)])


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Every order version once, also if its message was delivered again in a later batch."""
    return _stored_versions(spark, history_root).dropDuplicates(MESSAGE_KEYS)


def silver_from_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Silver as the newest version of every order in the history."""
    return dedup_latest(_stored_versions(spark, history_root), ["order_id"], NEWER_BY).select(*ORDER_COLUMNS)
