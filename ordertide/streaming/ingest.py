"""Order files arriving in a folder, appended to bronze exactly once per file."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.timestamps import parse_iso_timestamp, utc_date
from ordertide.schemas import ORDER_COLUMNS, RAW_ORDER_FIELDS
from ordertide.sources import tables
from ordertide.sources.orders_files import LANDED_AT_FIELD, order_file_schema, with_arrival


#: Files are inspected again if they changed up to an hour before the last inspection, as clocks differ.
OVERLAP = timedelta(hours=1)


def discover_schema(spark: SparkSession, path: str, memory: str | None = None) -> T.StructType:
    """The declared order fields plus any further fields found in the files so far.

    A running stream keeps its schema; restarting with the schema discovered
    here lets columns added to later files flow into bronze. With a ``memory`` folder the fields found are
    kept there, and the next start reads only files that changed since.
    """
    declared = order_file_schema()
    known = tables.read_latest(spark, memory) if memory else None
    last = known.first() if known else None
    now = datetime.now(timezone.utc)
    reader = spark.read
    if last:
        since = datetime.fromisoformat(last["inspected_at"]) - OVERLAP
        reader = reader.option("timeZone", "UTC").option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S"))
    try:
        seen = reader.json(path).schema.fieldNames()
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        seen = []  # nothing new has landed
    names = set(declared.fieldNames()) | {"_corrupt_record"}
    extra = list(last["extra_fields"]) if last else []
    extra += [f for f in seen if f not in names and f not in extra]
    if memory:
        found = F.array(*map(F.lit, extra)).cast("array<string>")
        tables.overwrite_table(spark.range(1).select(F.lit(now.isoformat()).alias("inspected_at"), found.alias("extra_fields")), memory)
    return T.StructType(declared.fields + [T.StructField(f, T.StringType()) for f in extra])


def stream_order_files(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       max_files_per_trigger: int | None = None, schema_memory: str | None = None) -> DataFrame:
    """A stream of the order files under ``path``: existing files first, then new ones.

    Without a ``schema`` it is discovered; ``schema_memory``, a folder beside the checkpoint, spares a
    restart from reading old files again.
    """
    schema = schema or discover_schema(spark, path, schema_memory)
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_arrival(reader.json(path), LANDED_AT_FIELD)


def bronze_stream(stream: DataFrame) -> DataFrame:
    """Bronze columns of streamed order records, extra payload columns kept after them."""
    parsed = parse_iso_timestamp(F.col("order_timestamp"))
    extra = [c for c in stream.columns
             if c not in RAW_ORDER_FIELDS and c not in ("source_file", "arrived_at")]
    return stream.select(
        *[F.col(c) for c in RAW_ORDER_FIELDS if c != "order_timestamp"],
        parsed.alias("order_timestamp"), utc_date(parsed).alias("event_date"),
        F.col("arrived_at").alias("ingestion_timestamp"), *extra,
    ).select(*ORDER_COLUMNS, *extra)


def stream_to_bronze(stream: DataFrame, target: str, checkpoint: str,
                     processing_time: str | None = "2 minutes", available_now: bool = False
                     ) -> StreamingQuery:
    """Append the stream to the bronze folder with a checkpoint.

    The file source and the file sink both record progress in the checkpoint
    and the sink log, so each file is processed once across stops and restarts.
    ``available_now`` processes everything present and stops.
    """
    writer = (bronze_stream(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", target)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_bronze(spark: SparkSession, target: str) -> DataFrame:
    """The committed bronze rows; columns added later read NULL in older files."""
    return spark.read.option("mergeSchema", "true").parquet(target)
