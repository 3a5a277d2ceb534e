"""Hand-worked quarters, customers and partitions; reference SQL covers the full tables."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ordertide.operators import enrich, segments
from ordertide.operators.quality import dq_report
from ordertide.plans.messages import unified_order_refresh
from ordertide.session import scratch_path
from ordertide.sources import tables

SALES = "customer_id string, region string, event_date date, total_price double"


def test_growth_needs_a_base_quarter(spark):
    rows = [("a", "Europe", date(2023, 2, 1), 100.0), ("a", "Europe", date(2024, 3, 31), 150.0), ("b", "Europe", date(2024, 4, 1), 75.0),
            ("b", "Africa", date(2023, 5, 1), 0.0), ("b", "Africa", date(2024, 5, 1), 10.0), ("c", "Africa", None, 99.0)]
    got = {(r.region, str(r.quarter_start)): r for r in segments.quarterly_sales(spark.createDataFrame(rows, SALES)).collect()}
    assert len(got) == 9
    first = got["Europe", "2024-01-01"]
    assert (first.growth_yoy_pct, first.growth_qoq_pct, first.new_customers) == (pytest.approx(50.0), None, 0)
    assert got["Europe", "2024-04-01"].growth_qoq_pct == pytest.approx(-50.0)
    assert got["Europe", "2024-04-01"].new_customers == 1 and got[None, "2024-04-01"].new_customers == 0
    assert got["Africa", "2024-04-01"].growth_yoy_pct is None  # no revenue a year earlier
    for quarter in {q for _, q in got}:
        parts = [r for (region, q), r in got.items() if q == quarter and region]
        assert sum(r.revenue for r in parts) == got[None, quarter].revenue
        assert sum(r.order_count for r in parts) == got[None, quarter].order_count


def test_repeated_accounts_never_multiply_orders(spark, silver):
    account = "customer_id string, customer_name string, email string, loyalty_tier string, registration_date date, " \
              "country string, city string, updated_at timestamp"
    old, new = datetime(2024, 1, 1), datetime(2024, 2, 1)
    accounts = spark.createDataFrame([
        ("c1", "Ada", None, "Gold", None, None, "X", old), ("c1", "Ada", None, "Silver", None, None, "X", new),
        ("c1", "Ada", None, "Silver", None, None, "X", new), ("c9", None, None, None, None, None, None, None),
        (None, "nobody", None, "Gold", None, None, None, new)], account)
    got = {r.customer_id: r for r in segments.customer_lookup(silver, accounts).collect()}
    assert sum(r.total_orders for r in got.values()) == silver.count()
    assert got["c1"].loyalty_tier == "Silver" and got["c1"].has_account and not got["c3"].has_account
    assert (got["c9"].customer_name, got["c9"].lifetime_value, got["c9"].top_product_id) == ("Unknown", 0.0, None)
    top = segments.segment_top_products(silver, accounts)
    assert sum(r.order_count for r in top.collect()) == silver.count()


def test_a_heavy_customer_shows_up(spark):
    rows = spark.range(1000).selectExpr("if(id < 600, 'big', concat('c', id)) AS customer_id")
    got = enrich.skewed_partitions(rows, partitions=8).collect()
    assert len(got) == 1 and got[0].row_count >= 600 and got[0].mean_row_count == 125
    layout = rows.repartition(8, "customer_id").selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    assert {r.p: r["count"] for r in layout}[got[0].partition_id] == got[0].row_count
    assert enrich.skewed_partitions(rows.where("customer_id != 'big'"), partitions=4).collect() == []


def test_both_feeds_refresh_one_silver_table_again_and_again(spark, sf0001):
    root = scratch_path(spark, "unified-test")
    first = unified_order_refresh(spark, sf0001, root).collect()
    assert sorted(unified_order_refresh(spark, sf0001, root).collect(), key=repr) == sorted(first, key=repr)
    assert tables.read_latest(spark, f"{root}/silver").count() == len(first)
    assert tables.read_latest(spark, f"{root}/quarantine").count() > 0


def test_report_time_is_utc_on_any_machine(spark, silver, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert dq_report(silver, run_at=datetime(2024, 1, 2, 3, 4, 5)).first().report_id == "dq_report_20240102_030405"
    finally:
        monkeypatch.undo()
        time.tzset()
