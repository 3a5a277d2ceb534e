"""Reference SQL (DuckDB dialect) for the queries whose results are fully defined.

Each ``<name>.sql`` is one SELECT over the stored tables and over the results
of the files it depends on, which are attached as common table expressions.
Tests run these against DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# What each reference query reads besides the stored tables, in dependency order.
DEPENDENCIES = {
    "silver_orders": [],
    "daily_revenue": ["silver_orders"],
    "region_day_revenue": ["silver_orders"],
    "product_daily_sales": ["silver_orders"],
    "top_products_daily": ["silver_orders", "product_daily_sales"],
    "customer_ltv": ["silver_orders"],
    "regional_performance": ["silver_orders"],
    "kpi_totals": ["silver_orders", "regional_performance"],
    "revenue_trend": ["silver_orders", "daily_revenue"],
    "revenue_share": ["silver_orders", "regional_performance"],
    "alltime_top_products": ["silver_orders"],
    "customer_value_summary": ["silver_orders"],
    "rolling_customer_value": ["silver_orders"],
    "regional_leaderboard": ["silver_orders", "regional_performance"],
    "daily_revenue_listing": ["silver_orders", "daily_revenue"],
    "best_product_days": ["silver_orders", "product_daily_sales", "top_products_daily"],
    "top_customers": ["silver_orders", "customer_ltv"],
    "recent_daily_revenue": ["silver_orders", "daily_revenue"],
    "recent_top_products": ["silver_orders", "product_daily_sales", "top_products_daily"],
    "customer_key_profile": [],
    "skewed_customer_keys": [],
    "customer_enrichment": ["silver_orders"],
    "enrichment_metrics": ["silver_orders", "customer_enrichment"],
    "masked_enriched_orders": ["silver_orders", "customer_enrichment"],
    "order_stats": ["silver_orders"],
    "detect_anomalies": ["silver_orders"],
    "constraint_violations": ["silver_orders"],
    "null_checks": ["silver_orders"],
    "duplicate_check": ["silver_orders"],
    "price_consistency_check": ["silver_orders"],
    "region_domain_check": ["silver_orders"],
    "dq_score": ["silver_orders", "null_checks", "duplicate_check", "price_consistency_check",
                 "region_domain_check"],
    "label_distribution": [],
    "latency_summary": [],
    "order_history_append": [],
    "snapshot_as_of": ["order_history_append"],
    "table_history": ["order_history_append"],
    "expire_versions": ["order_history_append"],
    "guarded_order_append": ["order_history_append"],
    "bronze_orders": [],
    "order_corrections": [],
    "order_message_decode": [],
    "silver_stream_upsert": ["order_message_decode"],
    "live_daily_revenue": ["order_message_decode", "silver_stream_upsert"],
    "unified_order_refresh": ["order_message_decode", "bronze_orders"],
    "customer_lookup_build": ["silver_orders"],
    "segment_top_products": ["silver_orders", "customer_lookup_build"],
    "quarterly_sales_report": ["silver_orders"],
    "incoming_quality_monitor": ["bronze_orders"],
    "serving_rate_report": [],
    "customer_retention": ["silver_orders"],
    "bought_together": ["silver_orders"],
    "revenue_change_drivers": ["silver_orders"],
    "revenue_restatements": ["bronze_orders"],
    "region_correction": ["silver_orders"],
    "order_forecast": ["silver_orders"],
    "stream_order_history": ["order_message_decode"],
}

# Registered queries whose result is exactly the result of another reference query.
ALIASES = {
    "silver_refresh": "silver_orders",
    "partitioned_silver_write": "silver_orders",
    "compact_table": "silver_orders",
    "zorder_layout": "silver_orders",
    "bronze_batch_ingest": "bronze_orders",
    "bronze_stream_ingest": "bronze_orders",
}


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """A self-contained DuckDB statement for ``name`` with its inputs as CTEs."""
    deps = DEPENDENCIES[name]
    body = sql_text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:4].upper() == "WITH":
        return f"WITH {ctes},\n{code[4:].lstrip()}"
    return f"WITH {ctes}\n{code}"


def reference_queries() -> dict[str, str]:
    """Reference SQL for every registered query that has one."""
    out = {name: reference_sql(name) for name in DEPENDENCIES
           if name not in ("silver_orders", "bronze_orders")}
    out.update({name: reference_sql(target) for name, target in ALIASES.items()})
    return out
