"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertide.operators import enrich, gold, guardrails, upkeep
from ordertide.plans import enrichment, governance, orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(orders.daily_revenue(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_file" not in scan and "record_no" not in scan


def test_dedup_and_daily_rank_use_group_limits(spark, sf001):
    silver_plan = _plan(orders.silver_orders(spark, sf001))
    assert "WindowGroupLimit" in silver_plan
    top_plan = _plan(gold.top_products(orders.silver_orders(spark, sf001)))
    assert top_plan.count("WindowGroupLimit") >= 2


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(orders.customer_ltv(spark, sf001))
    assert "partial_sum" in plan


def test_version_filter_reaches_the_scan(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    upkeep.batch_history(orders.bronze_from_landing(orders.landed_orders(spark, sf001))).write.parquet(path)
    snap = upkeep.snapshot_as_of(spark.read.parquet(path), version=3)
    scan = [line for line in _plan(snap).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "_version" in scan.split("PushedFilters")[1]


def test_partitioned_layout_prunes_dates(spark, sf001, tmp_path):
    from ordertide.sources.tables import write_partitioned
    path = str(tmp_path / "by_date")
    write_partitioned(orders.silver_orders(spark, sf001), path)
    df = spark.read.parquet(path).where(F.col("event_date") == "2024-03-01")
    assert "PartitionFilters: [isnotnull(event_date" in _plan(df)
    files = [r[0] for r in df.select(F.input_file_name()).distinct().collect()]
    assert files and all("event_date=2024-03-01" in f for f in files)


def test_small_dimension_is_broadcast_by_size(spark, sf001):
    plan = _plan(enrichment.enriched_orders(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_every_key_above_a_task_share_is_hot_and_they_are_fewer_than_partitions(spark):
    # 3000 keys of 1 row, and 6 keys that each hold more than an average task's rows.
    rows = [(f"k{i}",) for i in range(3000)] + [(f"hot{i}",) for i in range(6) for _ in range(5000)]
    fact = spark.createDataFrame(rows, "customer_id string")
    got = {r.customer_id for r in enrich.hot_keys(fact, "customer_id").collect()}
    assert got == {f"hot{i}" for i in range(6)}
    assert len(got) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_guardrails_stay_in_the_jvm(spark, sf001):
    for df in (governance.response_guardrails(spark, sf001), governance.sanitize_prompts(spark, sf001),
               governance.detect_injection(spark, sf001),
               guardrails.build_audit_log(governance.model_interactions(spark, sf001))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
