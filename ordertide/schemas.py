"""Declared schemas and column lists of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a raw order record as it arrives in JSON lines.
RAW_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("order_timestamp", T.StringType()),
])

RAW_ORDER_FIELDS = [f.name for f in RAW_ORDER_SCHEMA.fields]

# Bronze and silver share these eleven columns, in this order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "product_name", "quantity",
    "unit_price", "total_price", "region", "order_timestamp", "event_date",
    "ingestion_timestamp",
]

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

NUMERIC_ORDER_COLUMNS = ["quantity", "unit_price", "total_price"]

CUSTOMER_ATTRIBUTES = [
    "customer_name", "email", "loyalty_tier", "registration_date", "country", "city",
]

ENRICHED_COLUMNS = (
    ["order_id", "customer_id"] + CUSTOMER_ATTRIBUTES
    + [c for c in ORDER_COLUMNS if c not in ("order_id", "customer_id")]
)


# One row of a data-quality check.
CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("failed_pct", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("threshold", T.LongType()),
])

# The six region names the quality checks accept.
VALID_REGIONS = [
    "North America", "Europe", "Asia Pacific", "Latin America", "Middle East", "Africa",
]

MATCH_SCHEMA = T.StructType([
    T.StructField("pattern_id", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("matched", T.BooleanType()),
])

INJECTION_CHECK_SCHEMA = T.StructType([
    T.StructField("has_injection", T.BooleanType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("matches", T.ArrayType(MATCH_SCHEMA)),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("input_prompt", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("injection_check", INJECTION_CHECK_SCHEMA),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("request_id", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("token_count", T.LongType()),
])
