"""Customer enrichment jobs and the skew tooling around the customer key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ordertide.operators import enrich, gold, segments
from ordertide.plans.orders import landed_orders, silver_orders, stored_silver
from ordertide.session import scratch_path
from ordertide.sources import tables


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension as stored, every row and id as it is."""
    return tables.load(spark, data_dir, "customer_accounts")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders left-joined to the customer dimension, with attribute defaults."""
    return enrich.enrich_orders(silver_orders(spark, data_dir), customer_accounts(spark, data_dir))


def customer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched orders and their match metrics; return the enriched table as written."""
    root = scratch_path(spark, "enriched")
    enriched = enrich.enrich_orders(stored_silver(spark, data_dir), customer_accounts(spark, data_dir))
    enriched.write.parquet(tables.table_path(root, "enriched_orders"))
    written = spark.read.parquet(tables.table_path(root, "enriched_orders"))
    enrich.enrichment_metrics(written).write.parquet(tables.table_path(root, "enrichment_metrics"))
    return written


def enrichment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrichment_metrics(enriched_orders(spark, data_dir))


def masked_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders with the customer id masked for analysts."""
    return enrich.mask_columns(enriched_orders(spark, data_dir), ["customer_id"])


def salted_customer_join(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """The enrichment join with hot customer keys spread over ``buckets`` tasks."""
    return enrich.salted_enrich_orders(silver_orders(spark, data_dir),
                                       customer_accounts(spark, data_dir), buckets)


def customer_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per customer key in the landed feed (NULL is one key)."""
    return enrich.key_profile(landed_orders(spark, data_dir), "customer_id")


def skewed_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys with more than twice the mean records per key."""
    return enrich.skewed_keys(customer_key_profile(spark, data_dir))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per physical partition of silver as it leaves the order-id shuffle."""
    return enrich.partition_profile(silver_orders(spark, data_dir))


def region_filtered_revenue(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Daily revenue restricted to the regions granted to ``user_id``.

    Without a user the busiest grantee (most grants, then smallest id) is used,
    so the job always exercises a real grant set.
    """
    grants = tables.load(spark, data_dir, "region_grants")
    if user_id is None:
        top = (grants.groupBy("user_id").count()
               .orderBy(F.col("count").desc(), F.col("user_id")).limit(1).collect())
        user_id = top[0]["user_id"] if top else ""
    daily = gold.daily_revenue(silver_orders(spark, data_dir))
    return enrich.filter_rows_for_user(daily, grants, user_id)


def skewed_partitions(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Partitions far above the mean when silver is spread by customer, as the customer join needs it."""
    return enrich.skewed_partitions(silver_orders(spark, data_dir), partitions=partitions)


def customer_lookup_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the sales assistant's customer lookup, replacing the one at ``target``; the table as written."""
    lookup = segments.customer_lookup(silver_orders(spark, data_dir), customer_accounts(spark, data_dir))
    return spark.read.parquet(tables.overwrite_table(lookup, target or scratch_path(spark, "customer_lookup")))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products per region and loyalty tier."""
    return segments.segment_top_products(silver_orders(spark, data_dir), customer_accounts(spark, data_dir))
