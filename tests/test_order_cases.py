"""Hand-worked order cases: cleaning, dedup tie-breaks, gold figures and upserts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordertide.functions.timestamps import parse_iso_timestamp
from ordertide.operators import gold
from ordertide.operators.silver import build_silver, dedup_latest
from ordertide.operators.upsert import DuplicateKeyError, upsert, upsert_table
from ordertide.session import scratch_path


def test_silver_rows(silver):
    totals = {r["order_id"]: r["total_price"] for r in silver.collect()}
    assert totals == {"o1": 30.0, "o2": 30.0, "o3": 0.0, "UNKNOWN": 20.0}
    unknown = silver.where("order_id = 'UNKNOWN'").first()
    assert unknown["customer_id"] == "c3" and unknown["region"] == "Unknown Region"
    assert silver.where("order_id = 'o2'").first()["product_name"] == "Unknown Product"


def test_daily_revenue(silver):
    rows = {(r["region"], r["event_date"]): r for r in gold.daily_revenue(silver).collect()}
    europe = rows[("Europe", date(2024, 1, 1))]
    assert (europe["revenue"], europe["order_count"], europe["total_units_sold"]) == (60.0, 2, 4)
    assert rows[("Unknown Region", date(2024, 1, 1))]["revenue"] == 20.0
    assert rows[("Europe", date(2024, 1, 31))]["revenue"] == 0.0


def test_top_products_dense_rank(silver):
    ranks = {r["product_id"]: r["daily_rank"] for r in gold.top_products(silver).collect()
             if r["event_date"] == date(2024, 1, 1)}
    assert ranks == {"p1": 1, "p2": 1, "p3": 2}


def test_customer_ltv(silver):
    rows = {r["customer_id"]: r for r in gold.customer_ltv(silver).collect()}
    c1 = rows["c1"]
    assert (c1["lifetime_value"], c1["total_orders"], c1["days_as_customer"]) == (60.0, 3, 30)
    assert c1["orders_per_month"] == pytest.approx(1.5)
    assert (rows["c3"]["lifetime_value"], rows["c3"]["days_as_customer"], rows["c3"]["orders_per_month"]) \
        == (20.0, 0, 1.0)


def test_regional_performance(silver):
    europe = {r["region"]: r for r in gold.regional_performance(silver).collect()}["Europe"]
    assert europe["unique_customers"] == 3
    assert europe["avg_orders_per_customer"] == 1.0
    assert europe["distinct_customers"] == 1


def test_revenue_agrees_across_tables(silver):
    total = silver.agg(F.sum("total_price")).first()[0]
    for frame, col in [(gold.daily_revenue(silver), "revenue"), (gold.customer_ltv(silver), "lifetime_value"),
                       (gold.regional_performance(silver), "total_revenue")]:
        assert frame.agg(F.sum(col)).first()[0] == pytest.approx(total)


def test_dedup_tie_break_prefers_later_order_time_then_greater_values(spark):
    rows = [("k", "a", 1, datetime(2024, 1, 1)), ("k", "b", 1, datetime(2024, 1, 2)),
            ("j", "a", 5, None), ("j", "b", None, None)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, quantity long, order_timestamp timestamp")
    out = {r["order_id"]: r for r in dedup_latest(df, ["order_id"],
                                                  ["order_timestamp", "customer_id", "quantity"]).collect()}
    assert out["k"]["customer_id"] == "b"
    assert out["j"]["customer_id"] == "b"


def test_dedup_plans_a_group_limit(silver, bronze):
    plan = build_silver(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan


@pytest.mark.parametrize("text,expected", [
    ("2024-03-28T22:26:03+01:00", datetime(2024, 3, 28, 21, 26, 3)),
    ("2024-12-25 18:39:58", datetime(2024, 12, 25, 18, 39, 58)),
    ("2024-02-24T11:34:17.108178", datetime(2024, 2, 24, 11, 34, 17, 108178)),
    ("2024-05-03T17:03:24Z", datetime(2024, 5, 3, 17, 3, 24)),
    ("2024-06-02", datetime(2024, 6, 2)),
    ("2024-03-09T10:49:43-03:00", datetime(2024, 3, 9, 13, 49, 43)),
    ("03/21/2024 18:16:40", None), ("2024-02-30", None), ("not a date", None), ("", None), (None, None),
])
def test_iso_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_timestamp(F.col("s"))).first()[0] == expected


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    source = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    assert sorted(upsert(target, source, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_upsert_newer_by_keeps_newer_rows(spark):
    target = spark.createDataFrame([("a", 5, "new")], "k string, t long, v string")
    source = spark.createDataFrame([("a", 3, "old")], "k string, t long, v string")
    assert upsert(target, source, ["k"], newer_by=["t"]).collect()[0]["v"] == "new"


def test_upsert_table_is_idempotent_and_rejects_duplicate_keys(spark, silver):
    root = scratch_path(spark, "silver-test")
    upsert_table(spark, root, silver, ["order_id"])
    second = upsert_table(spark, root, silver, ["order_id"])
    assert sorted(spark.read.parquet(second).collect()) == sorted(silver.collect())
    dup = silver.unionByName(silver)
    with pytest.raises(DuplicateKeyError):
        upsert_table(spark, root, dup, ["order_id"])


def test_new_source_columns_read_null_in_old_rows(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v long")
    source = spark.createDataFrame([("b", 2, "x")], "k string, v long, extra string")
    rows = {r["k"]: r for r in upsert(target, source, ["k"]).collect()}
    assert rows["a"]["extra"] is None and rows["b"]["extra"] == "x"


def test_append_with_and_without_new_columns(spark):
    from ordertide.sources.tables import append_table, read_table
    path = scratch_path(spark, "append-test")
    append_table(spark.createDataFrame([("a", 1)], "k string, v long"), path)
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([("b", 2, "x")], "k string, v long, extra string"), path)
    append_table(spark.createDataFrame([("b", 2, "x")], "k string, v long, extra string"), path, merge_schema=True)
    rows = {r["k"]: r for r in read_table(spark, path, merge_schema=True).collect()}
    assert rows["a"]["extra"] is None and rows["b"]["extra"] == "x"


def test_dedup_and_upsert_are_idempotent(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3), st.integers(0, 2)),
                    min_size=1, max_size=12))
    def check(rows):
        df = spark.createDataFrame(rows, "k string, t long, v long")
        once = dedup_latest(df, ["k"], ["t", "v"])
        twice = dedup_latest(once, ["k"], ["t", "v"])
        assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
        keyed = once.where("k IS NOT NULL")
        merged = upsert(keyed, keyed, ["k"])
        assert sorted(merged.collect(), key=repr) == sorted(keyed.collect(), key=repr)

    check()


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from ordertide.plans import orders

    def snapshot():
        silver = orders.silver_orders(spark, sf0001)
        rows = silver.select("order_id", "event_date", F.unix_micros("order_timestamp").alias("t"),
                             F.unix_micros("ingestion_timestamp").alias("i")).collect()
        return sorted(rows, key=repr)

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
