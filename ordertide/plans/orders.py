"""Order pipeline jobs over the landed order records: bronze, silver, gold and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ordertide.operators import feed, gold, reports, segments
from ordertide.operators.silver import (add_ingest_metadata, build_silver, cast_order_types,
                                        dedup_latest, fill_defaults, flag_price_mismatch,
                                        repair_total_price)
from ordertide.operators.upsert import upsert_table
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import scratch_path
from ordertide.sources import tables

GOLD_TABLES = ("daily_revenue", "top_products", "customer_ltv", "regional_performance")


def counts_frame(spark: SparkSession, counts: dict, name_col: str = "table_name",
                 count_col: str = "row_count") -> DataFrame:
    """A small (name, count) table built from literals in the JVM, one row per entry."""
    rows = [F.struct(F.lit(str(k)).alias(name_col), F.lit(int(v)).cast("long").alias(count_col))
            for k, v in counts.items()]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order records, one row per record as it arrived."""
    return tables.load(spark, data_dir, "order_landing")


def bronze_from_landing(landing: DataFrame) -> DataFrame:
    """Bronze rows of landed records: parsed order time, UTC date, landing time as ingestion."""
    return add_ingest_metadata(landing, ingested_at="landed_at")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver orders computed from the landed records (not stored)."""
    return build_silver(bronze_from_landing(landed_orders(spark, data_dir)))


def refresh_silver(spark: SparkSession, bronze: DataFrame, silver_root: str) -> dict:
    """Clean ``bronze`` and upsert it into the versioned silver table at ``silver_root``.

    Returns the run figures (rows before and after dedup, invalid totals) and
    the written snapshot path. The figures are observed during the write, so no
    extra pass over the data is made.
    """
    before, after = Observation("before_dedup"), Observation("after_dedup")
    observed = bronze.observe(before, F.count(F.lit(1)).alias("rows"))
    flagged = (observed.transform(fill_defaults).transform(cast_order_types)
               .transform(dedup_latest).transform(flag_price_mismatch)
               .observe(after, F.count(F.lit(1)).alias("rows"),
                        F.count_if(~F.col("price_valid")).alias("invalid")))
    # Rows that arrived together are alike, so files in that order are about a third smaller.
    silver = (flagged.transform(repair_total_price).select(*ORDER_COLUMNS)
              .sortWithinPartitions("ingestion_timestamp"))
    path = upsert_table(spark, silver_root, silver, ["order_id"], check_unique=False)
    return {"path": path,
            "silver_before_dedup": before.get.get("rows", 0),
            "silver": after.get.get("rows", 0),
            "invalid_prices": after.get.get("invalid", 0)}


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and repair the landed records and upsert them into silver.

    The silver table lives under the checkpoint folder; the job returns the
    table as stored after the upsert.
    """
    root = scratch_path(spark, "silver")
    result = refresh_silver(spark, bronze_from_landing(landed_orders(spark, data_dir)), root)
    log_silver_run(spark, result, f"{root}_runs")
    return spark.read.parquet(result["path"])


def log_silver_run(spark: SparkSession, result: dict, log_path: str) -> None:
    """Append one run-log row: snapshot written, rows before and after dedup, invalid totals."""
    (spark.range(1).select(
        F.lit(result["path"]).alias("snapshot"),
        F.lit(int(result["silver_before_dedup"])).cast("long").alias("rows_before_dedup"),
        F.lit(int(result["silver"])).cast("long").alias("rows_after_dedup"),
        F.lit(int(result["invalid_prices"])).cast("long").alias("invalid_prices"))
     .write.mode("append").parquet(log_path))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_revenue(silver_orders(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.product_daily_sales(silver_orders(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.top_products(silver_orders(spark, data_dir))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.customer_ltv(silver_orders(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.regional_performance(silver_orders(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.kpi_totals(regional_performance(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.revenue_trend(daily_revenue(spark, data_dir))


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.revenue_share(regional_performance(spark, data_dir))


def region_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per region and day, newest first (the timed dashboard query)."""
    return gold.region_day_revenue(silver_orders(spark, data_dir))


def alltime_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.alltime_top_products(silver_orders(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.customer_value_summary(silver_orders(spark, data_dir))


def rolling_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.rolling_customer_value(silver_orders(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.approx_distinct_customers(silver_orders(spark, data_dir))


def regional_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_leaderboard(regional_performance(spark, data_dir))


def daily_revenue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue_listing(daily_revenue(spark, data_dir))


def best_product_days(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.best_product_days(top_products_daily(spark, data_dir), k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.top_customers(customer_ltv(spark, data_dir), k)


def recent_daily_revenue(spark: SparkSession, data_dir: str, region: str | None = None,
                         days: int = 30) -> DataFrame:
    return reports.recent_daily_revenue(daily_revenue(spark, data_dir), region, days)


def recent_top_products(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return reports.recent_top_products(top_products_daily(spark, data_dir), days)


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written once under the checkpoint folder and read back.

    Jobs that feed several outputs from silver read this stored copy, so the
    cleaning and its shuffle run once and the lineage is cut.
    """
    path = scratch_path(spark, "silver-snapshot")
    silver_orders(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def write_gold(silver: DataFrame, gold_root: str) -> dict[str, int]:
    """Compute the four gold tables from ``silver``, replace them under ``gold_root``.

    Row counts are observed while writing. Returns table name to rows written.
    """
    builders = {
        "daily_revenue": gold.daily_revenue,
        "top_products": gold.top_products,
        "customer_ltv": gold.customer_ltv,
        "regional_performance": gold.regional_performance,
    }
    counts = {}
    for name, build in builders.items():
        obs = Observation(f"rows_{name}")
        frame = build(silver).observe(obs, F.count(F.lit(1)).alias("rows"))
        tables.overwrite_table(frame, tables.table_path(gold_root, name))
        counts[name] = obs.get.get("rows", 0)
    return counts


def register_gold_views(spark: SparkSession, gold_root: str) -> None:
    """Session views named after the four gold tables."""
    for name in GOLD_TABLES:
        tables.read_table(spark, tables.table_path(gold_root, name)).createOrReplaceTempView(name)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and replace the four gold tables from silver; one row count per table."""
    silver = stored_silver(spark, data_dir)
    gold_root = scratch_path(spark, "gold")
    counts = write_gold(silver, gold_root)
    register_gold_views(spark, gold_root)
    return counts_frame(spark, counts)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per layer and table for one run: bronze, silver stages and the four gold tables."""
    bronze = bronze_from_landing(landed_orders(spark, data_dir))
    silver_root = scratch_path(spark, "silver")
    run = refresh_silver(spark, bronze, silver_root)
    silver = spark.read.parquet(run["path"])
    counts = {"bronze": run["silver_before_dedup"],
              "silver_before_dedup": run["silver_before_dedup"],
              "silver": run["silver"], "invalid_prices": run["invalid_prices"]}
    counts.update(write_gold(silver, scratch_path(spark, "gold")))
    return counts_frame(spark, counts)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order totals of each gold table checked against silver."""
    silver = stored_silver(spark, data_dir)
    return gold.gold_reconciliation(silver, {
        "daily_revenue": (gold.daily_revenue(silver), "revenue", "order_count"),
        "product_daily_sales": (gold.product_daily_sales(silver), "revenue", "order_count"),
        "customer_ltv": (gold.customer_ltv(silver), "lifetime_value", "total_orders"),
        "regional_performance": (gold.regional_performance(silver), "total_revenue",
                                 "total_orders"),
    })


DASHBOARD_VIEWS = {
    "sales_regional_performance": "regional_performance",
    "sales_daily_revenue": "daily_revenue",
    "sales_top_products": "top_products",
    "sales_customer_ltv": "customer_ltv",
}


def register_views(spark: SparkSession, gold_root: str, database: str = "dashboard") -> list[str]:
    """Create ``database`` when absent and (re)create the five dashboard views in it.

    The gold tables are registered as external tables over their folders; the
    views select all of their rows, and ``sales_total_revenue`` holds the
    headline totals.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{gold_root}/_{database}'")
    for table in GOLD_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.gold_{table}")
        location = tables.latest_path(spark, tables.table_path(gold_root, table))
        spark.sql(f"CREATE TABLE {database}.gold_{table} USING parquet LOCATION '{location}'")
    for view, table in DASHBOARD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT * FROM {database}.gold_{table}")
    spark.sql(f"""CREATE OR REPLACE VIEW {database}.sales_total_revenue AS
                  SELECT SUM(total_revenue) AS total_revenue, SUM(total_orders) AS total_orders,
                         SUM(unique_customers) AS unique_customers
                  FROM {database}.gold_regional_performance""")
    return list(DASHBOARD_VIEWS) + ["sales_total_revenue"]


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard views over freshly written gold tables; rows per view."""
    gold_root = scratch_path(spark, "gold")
    write_gold(stored_silver(spark, data_dir), gold_root)
    names = register_views(spark, gold_root)
    counts = [spark.table(f"dashboard.{v}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(v).alias("view_name"), "row_count") for v in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders landed more than once with changed values, and how their totals moved."""
    return feed.order_corrections(landed_orders(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: unreadable order times, clock skew, lateness and delay percentiles."""
    return feed.late_arrivals(landed_orders(spark, data_dir))


def quarterly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue with growth, average order value and new customers per quarter, by region and in total."""
    return segments.quarterly_sales(silver_orders(spark, data_dir))
