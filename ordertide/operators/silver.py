"""Bronze-to-silver cleaning: parse, fill, cast, deduplicate and repair orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.functions.timestamps import parse_iso_timestamp, utc_date
from ordertide.schemas import ORDER_COLUMNS, RAW_ORDER_FIELDS

# Replacement values for missing fields, applied before deduplication.
FILL_DEFAULTS = {
    "product_name": "Unknown Product",
    "region": "Unknown Region",
    "quantity": 0,
    "unit_price": 0.0,
    "total_price": 0.0,
    "order_id": "UNKNOWN",
    "customer_id": "UNKNOWN",
    "product_id": "UNKNOWN",
}

# Order of the tie-break after ingestion time when several versions of one
# order compete: order time, then the remaining columns in table order.
DEDUP_TIE_BREAK = [
    "order_timestamp", "customer_id", "product_id", "product_name", "quantity",
    "unit_price", "total_price", "region", "event_date",
]


def add_ingest_metadata(raw: DataFrame, ingested_at: Column | str | None = None) -> DataFrame:
    """Bronze rows: parse ``order_timestamp``, derive ``event_date``, stamp ingestion time.

    ``ingested_at`` names the arrival column (for example the landing time); by
    default the current time is stamped. Nothing is filtered or filled.
    """
    if ingested_at is None:
        stamp = F.current_timestamp()
    elif isinstance(ingested_at, str):
        stamp = F.col(ingested_at)
    else:
        stamp = ingested_at
    parsed = parse_iso_timestamp(F.col("order_timestamp"))
    return raw.select(
        *[F.col(c) for c in RAW_ORDER_FIELDS if c != "order_timestamp"],
        parsed.alias("order_timestamp"),
        utc_date(parsed).alias("event_date"),
        stamp.cast("timestamp").alias("ingestion_timestamp"),
    ).select(*ORDER_COLUMNS)


def fill_defaults(orders: DataFrame) -> DataFrame:
    """Replace missing ids, names, region, quantity and prices by fixed defaults."""
    # fillna would take NaN for missing in floating columns.
    floating = {c for c, kind in orders.dtypes if kind in ("double", "float")} & set(FILL_DEFAULTS)
    filled = {c: F.coalesce(F.col(c), F.lit(FILL_DEFAULTS[c])) for c in floating}
    return orders.withColumns(filled).fillna({c: v for c, v in FILL_DEFAULTS.items() if c not in floating})


def cast_order_types(orders: DataFrame) -> DataFrame:
    """Quantity as long and both prices as double; text that does not cast becomes NULL."""
    return orders.withColumns({
        "quantity": F.col("quantity").try_cast("long"),
        "unit_price": F.col("unit_price").try_cast("double"),
        "total_price": F.col("total_price").try_cast("double"),
    })


def dedup_latest(df: DataFrame, keys: list[str] | None = None,
                 order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, all descending with NULLs last.

    The filter on ``row_number() = 1`` lets Spark plan a group limit that keeps
    one candidate per key on the map side before the shuffle, so a key holding a
    large share of the rows costs no more than any other.
    """
    keys = keys or ["order_id"]
    order_by = order_by or (["ingestion_timestamp"] + DEDUP_TIE_BREAK)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(window))
            .where(F.col("_rn") == 1).drop("_rn"))


def calculated_total() -> Column:
    """quantity × unit_price in double arithmetic."""
    return F.col("quantity").cast("double") * F.col("unit_price")


def flag_price_mismatch(orders: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``calculated_total`` and ``price_valid``; a NULL comparison counts as invalid."""
    calc = calculated_total()
    if tolerance:
        valid = F.abs(calc - F.col("total_price")) <= F.lit(tolerance)
    else:
        valid = calc == F.col("total_price")
    return orders.withColumns({"calculated_total": calc,
                               "price_valid": F.coalesce(valid, F.lit(False))})


def repair_total_price(orders: DataFrame) -> DataFrame:
    """Replace an invalid total by the calculated one and drop the helper columns."""
    return (orders.withColumn("total_price",
                              F.when(F.col("price_valid"), F.col("total_price"))
                              .otherwise(F.col("calculated_total")))
            .drop("calculated_total", "price_valid"))


def build_silver(bronze: DataFrame, tolerance: float = 0.0,
                 keys: list[str] | None = None, placed_by: str | None = None) -> DataFrame:
    """Fill, cast, deduplicate by ``order_id``, then repair totals: the silver orders.

    ``keys`` may add leading columns (such as a batch id) to deduplicate several
    independent batches in one pass; such columns are kept in front. With
    ``placed_by``, one of the keys, rows with the same value of it end up in one
    task, so that a later window over that column moves no rows.
    """
    keys = keys or ["order_id"]
    extra = [k for k in keys if k not in ORDER_COLUMNS]
    return (bronze.transform(fill_defaults)
            .transform(cast_order_types)
            .transform(lambda df: df.repartition(placed_by) if placed_by else df)
            .transform(lambda df: dedup_latest(df, keys))
            .transform(lambda df: flag_price_mismatch(df, tolerance))
            .transform(repair_total_price)
            .select(*extra, *ORDER_COLUMNS))
