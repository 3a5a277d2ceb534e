"""Order messages from the ``orders`` topic: decoding JSON payloads into bronze rows.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type, so the decoder can take quantities only from JSON integers,
prices only from JSON numbers and text only from JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ordertide.functions.timestamps import parse_iso_timestamp, utc_date
from ordertide.schemas import ORDER_COLUMNS, RAW_ORDER_FIELDS

MESSAGE_KEYS = ["topic", "topic_partition", "msg_offset"]
TEXT_FIELDS = ["order_id", "customer_id", "product_id", "product_name", "region", "order_timestamp"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _path(field: str) -> str:
    return "$['" + field.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _type_of(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, _path(field), "variant"))


def _typed_field(v: Column, field: str) -> Column:
    kind = _type_of(v, field)
    if field in TEXT_FIELDS:
        return F.when(kind == "STRING", F.try_variant_get(v, _path(field), "string"))
    if field == "quantity":
        return F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(v, _path(field), "long"))
    numeric = kind.isin(*INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(v, _path(field), "double"))


def parsed_payload(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Messages with ``_v``, the parsed payload; ``distinct`` takes redelivered copies once.

    Of a key that an object repeats, the last value counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return ((messages.dropDuplicates(MESSAGE_KEYS) if distinct else messages)
            .withColumn("_v", F.try_parse_json(F.col("payload"))))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def decode_order_messages(messages: DataFrame, extra_fields: list[str] | None = None,
                          distinct: bool = True) -> DataFrame:
    """Typed bronze rows of the messages whose payload is a JSON object.

    ``ingestion_timestamp`` is the broker time. ``extra_fields`` adds one text
    column per further payload field.
    """
    parsed = parsed_payload(messages, distinct).where(_is_object(F.col("_v")))
    v = F.col("_v")
    ts = parse_iso_timestamp(_typed_field(v, "order_timestamp"))
    cols = [F.col(k) for k in MESSAGE_KEYS]
    cols += [_typed_field(v, f).alias(f) for f in RAW_ORDER_FIELDS if f != "order_timestamp"]
    cols += [ts.alias("order_timestamp"), utc_date(ts).alias("event_date"),
             F.col("broker_time").cast("timestamp").alias("ingestion_timestamp")]
    cols += [F.try_variant_get(v, _path(f), "string").alias(f) for f in (extra_fields or [])]
    return parsed.select(*cols).select(*MESSAGE_KEYS, *ORDER_COLUMNS, *(extra_fields or []))


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason: null, empty, not JSON or not an object."""
    parsed = parsed_payload(messages).where(~_is_object(F.col("_v")))
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(F.trim(F.col("payload")) == "", F.lit("empty_payload"))
              .when(F.col("_v").isNull(), F.lit("invalid_json"))
              .otherwise(F.lit("not_an_object")))
    return parsed.select(*MESSAGE_KEYS, "payload", reason.alias("reason"))


def extra_payload_fields(messages: DataFrame) -> list[str]:
    """Top-level payload fields beyond the nine order fields, in their usual payload order.

    Fields are ordered by their mean position within the payloads, then name.
    Only field names reach the driver (like schema inference), never rows.
    """
    parsed = parsed_payload(messages).where(_is_object(F.col("_v")))
    keys = (parsed.select(F.posexplode(F.map_keys(F.from_json(F.col("payload"), "map<string,string>"))))
            .where(~F.col("col").isin(*RAW_ORDER_FIELDS))
            .groupBy("col").agg(F.avg("pos").alias("p"))
            .orderBy("p", "col").collect())
    return [r["col"] for r in keys if r["col"] is not None]


def kafka_order_messages(spark, bootstrap_servers: str, topic: str = "orders",
                         starting_offsets: str = "earliest") -> DataFrame:
    """The ``orders`` topic as a stream in the message shape used here.

    Needs the Kafka connector on the classpath; the columns are renamed to
    topic, topic_partition, msg_offset, broker_time, msg_key and payload.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("topic"), F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_time"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"))
