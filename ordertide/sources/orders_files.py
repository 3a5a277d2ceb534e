"""Raw order records from JSON-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ordertide.operators.silver import add_ingest_metadata
from ordertide.schemas import RAW_ORDER_SCHEMA
from ordertide.sources import tables

LANDED_AT_FIELD = "landed_at"


def order_file_schema(landed_at_field: str | None = LANDED_AT_FIELD) -> T.StructType:
    """The nine order fields, plus the lander's arrival stamp when the files carry one."""
    fields = list(RAW_ORDER_SCHEMA.fields)
    if landed_at_field:
        fields.append(T.StructField(landed_at_field, T.StringType()))
    return T.StructType(fields)


def read_orders_jsonl(spark: SparkSession, path: str,
                      landed_at_field: str | None = LANDED_AT_FIELD) -> DataFrame:
    """Read JSON lines with the declared order schema (permissive).

    A malformed line becomes an all-NULL row and a mistyped field NULL. Each
    row keeps its source file and an arrival time: the lander's stamp when
    present, otherwise the file's modification time.
    """
    raw = (spark.read.schema(order_file_schema(landed_at_field)).option("mode", "PERMISSIVE")
           .json(path))
    return with_arrival(raw, landed_at_field)


def with_arrival(raw: DataFrame, landed_at_field: str | None = LANDED_AT_FIELD) -> DataFrame:
    """Add ``source_file`` and ``arrived_at`` from file metadata and the optional stamp."""
    file_time = F.col("_metadata.file_modification_time")
    if landed_at_field:
        arrived = F.coalesce(F.col(landed_at_field).try_cast("timestamp"), file_time)
    else:
        arrived = file_time
    out = raw.withColumns({"source_file": F.col("_metadata.file_path"), "arrived_at": arrived})
    return out.drop(landed_at_field) if landed_at_field else out


def bronze_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows of the order files: parsed order time, UTC date, arrival as ingestion time."""
    return add_ingest_metadata(read_orders_jsonl(spark, path), ingested_at="arrived_at")


def ingest_bronze_batch(spark: SparkSession, path: str, bronze_path: str) -> DataFrame:
    """Read all order files under ``path`` and replace the bronze table at ``bronze_path``.

    The replacement is a new complete snapshot; the rows returned are the ones written.
    """
    return spark.read.parquet(tables.overwrite_table(bronze_from_files(spark, path), bronze_path))
