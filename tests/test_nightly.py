"""The nightly run: layer counts, and a rerun over the same input changes no table rows."""

from __future__ import annotations

from ordertide.plans.nightly import run_nightly
from ordertide.session import scratch_path
from ordertide.sources import tables

TABLES = ["bronze", "gold/daily_revenue.parquet", "gold/top_products.parquet", "gold/customer_ltv.parquet",
          "gold/regional_performance.parquet", "enriched_orders", "enrichment_metrics", "dq_reports"]


def _sorted(rows):
    return sorted(rows, key=repr)


def _rows(spark, root):
    out = {name: _sorted(tables.read_table(spark, f"{root}/{name}").collect()) for name in TABLES}
    out["silver"] = _sorted(tables.read_latest(spark, f"{root}/silver").collect())
    return out


def test_rerun_changes_no_rows(spark, sf0001):
    root = scratch_path(spark, "nightly-test")
    first = dict(run_nightly(spark, sf0001, root))
    before = _rows(spark, root)
    second = dict(run_nightly(spark, sf0001, root))
    assert first == second
    assert _rows(spark, root) == before
    assert first["silver_before_dedup"] == first["bronze"] >= first["silver"]
    assert len(before["dq_reports"]) == 1
    log = spark.read.parquet(f"{root}/silver_runs").collect()
    assert len(log) == 2 and {r["rows_after_dedup"] for r in log} == {first["silver"]}
