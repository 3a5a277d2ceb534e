"""Quality checks on the hand-worked orders: statistics, anomalies, score, report, drift."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordertide.operators import quality
from ordertide.operators.silver import build_silver


def test_stats_and_anomalies(silver):
    stats = quality.order_stats(silver).first()
    assert stats["total_records"] == 4
    assert stats["avg_price"] == pytest.approx(20.0)
    assert stats["stddev_price"] == pytest.approx(14.142, abs=1e-3)
    anomalies = [r["order_id"] for r in quality.detect_anomalies(silver, quality.order_stats(silver)).collect()]
    assert anomalies == ["o3"]


def test_only_region_check_fails(silver):
    checks = quality.standard_checks(silver)
    failed = [(r["check"], r["failed_pct"]) for r in checks.where("status = 'FAIL'").collect()]
    assert failed == [("valid_region", 25.0)]
    score = quality.dq_score(checks).first()
    assert (score["checks_passed"], score["checks_failed"]) == (13, 1)
    assert score["dq_score"] == pytest.approx(92.857, abs=1e-3)


def test_report_and_alert(silver):
    report = quality.dq_report(silver, "silver.orders", datetime(2024, 3, 1, 12, 30, 5))
    row = report.first()
    assert row["report_id"] == "dq_report_20240301_123005"
    assert row["anomaly_count"] == 1 and len(row["checks"]) == 14
    assert [c["check"] for c in row["checks"]] == sorted(c["check"] for c in row["checks"])
    alert = quality.dq_alerts(report).first()
    assert alert["low_score"] and not alert["many_anomalies"]


def test_empty_table_has_zero_failures(spark, silver):
    empty = silver.limit(0)
    checks = quality.null_checks(empty).collect()
    assert all(r["failed_pct"] == 0.0 and r["status"] == "PASS" for r in checks)
    assert quality.order_stats(empty).first()["avg_price"] is None


def test_constraints(spark, silver):
    got = {r["constraint_name"]: r["violations"] for r in quality.check_constraints(silver).collect()}
    assert got == {"positive_price": 1, "positive_quantity": 1}
    bad = spark.createDataFrame([(-1, 10.0, -10.0)], "quantity long, unit_price double, total_price double")
    got = {r["constraint_name"]: r["violations"] for r in quality.check_constraints(bad).collect()}
    assert got == {"positive_price": 1, "positive_quantity": 1}


def test_sample_is_repeatable_and_sized(spark):
    df = spark.range(50000).withColumn("v", F.col("id") % 7)
    a = quality.sample_rows(df, 1000, seed=7)
    b = quality.sample_rows(df.repartition(13), 1000, seed=7)
    n = a.count()
    assert abs(n - 1000) <= 5 * 1000 ** 0.5
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert quality.sample_rows(df.limit(10), 1000).count() == 10


def _brute_ks(a, b):
    xs = sorted(set(a) | set(b))
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in xs)


def test_drift_matches_brute_force(spark):
    base = [1.0, 2.0, 2.0, 3.0, 5.0, None]
    cur = [2.0, 3.0, 3.0, 4.0, 8.0, 8.0]
    cats_b, cats_c = ["a", "a", "b", None], ["a", "b", "b", "c"]
    b = spark.createDataFrame([(x, c) for x, c in zip(base, cats_b + ["a", "a"])], "x double, c string")
    c = spark.createDataFrame([(x, k) for x, k in zip(cur, cats_c + ["b", "b"])], "x double, c string")
    out = {r["column_name"]: r for r in quality.detect_drift(b, c, ["x"], ["c"]).collect()}
    assert out["x"]["distance"] == pytest.approx(_brute_ks([v for v in base if v is not None], cur))
    shares_b = {"a": 4 / 6, "b": 1 / 6, None: 1 / 6}
    shares_c = {"a": 1 / 6, "b": 4 / 6, "c": 1 / 6}
    tv = 0.5 * sum(abs(shares_b.get(k, 0) - shares_c.get(k, 0)) for k in set(shares_b) | set(shares_c))
    assert out["c"]["distance"] == pytest.approx(tv)
    assert out["x"]["drifted"] and out["c"]["drifted"]
    empty = quality.detect_drift(b.limit(0), c, ["x"], ["c"]).collect()
    assert all(r["distance"] is None and not r["drifted"] for r in empty)


def test_profile_counts(silver):
    prof = {(r["event_date"].isoformat(), r["column_name"]): r for r in quality.profile_table(silver).collect()}
    q = prof[("2024-01-01", "quantity")]
    assert (q["row_count"], q["null_count"], q["min_value"], q["max_value"]) == (3, 0, 1.0, 4.0)
    assert prof[("2024-01-01", "region")]["distinct_count"] == 2
    assert prof[("2024-01-01", "region")]["mean"] is None


def test_build_silver_keeps_all_columns(bronze):
    assert build_silver(bronze).columns[:3] == ["order_id", "customer_id", "product_id"]


def test_approx_distinct_customers_within_bounds(spark, sf001):
    from ordertide.plans import orders
    approx = {r["region"]: r["approx_customers"] for r in orders.approx_distinct_customers(spark, sf001).collect()}
    exact = {r["region"]: r["distinct_customers"] for r in orders.regional_performance(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        if n <= 100:
            assert approx[region] == n
        else:
            assert abs(approx[region] - n) <= 0.1 * n


def test_latency_percentiles_rank_bound(spark, sf001):
    from ordertide.plans import quality as jobs
    requests = jobs.serving_requests(spark, sf001)
    ok = requests.where("status = 'success' AND latency IS NOT NULL").select("endpoint", "latency").collect()
    by_endpoint = {}
    for r in ok:
        by_endpoint.setdefault(r["endpoint"], []).append(r["latency"])
    for row in jobs.latency_percentiles(spark, sf001).collect():
        values = sorted(by_endpoint[row["endpoint"]])
        n = len(values)
        assert row["request_count"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[col]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_profile_holds_only_texts_to_count_distinct_values(silver):
    plan = quality.profile_table(silver)._jdf.queryExecution().optimizedPlan().toString()
    by_text = [line for line in plan.splitlines() if "Aggregate" in line and "_text" in line]
    assert by_text and not any("stddev" in line or "max(" in line for line in by_text)
    for r in quality.profile_table(silver).where("column_name = 'region'").collect():
        assert (r["distinct_count"], r["null_count"], r["mean"]) == (silver.where(F.col("event_date") == r["event_date"]).select("region").distinct().count(), 0, None)
