"""History, time travel, expiry, layout rewrites and skew tooling."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordertide.operators import enrich, upkeep
from ordertide.operators.positions import row_positions, running_sums
from ordertide.plans.orders import silver_orders
from ordertide.session import scratch_path
from ordertide.sources import tables


@pytest.fixture(scope="module")
def history(spark):
    t0 = datetime(2024, 1, 1, 9)
    rows = [("a", 1, 1, t0), ("b", 1, 1, t0), ("a", 2, 2, t0 + timedelta(days=10)),
            ("c", 3, 3, t0 + timedelta(days=20)), ("a", 4, 4, t0 + timedelta(days=20))]
    return spark.createDataFrame(rows, "order_id string, v long, _version long, _committed_at timestamp")


def test_snapshots(history):
    latest = {r["order_id"]: r["v"] for r in upkeep.snapshot_as_of(history).collect()}
    assert latest == {"a": 4, "b": 1, "c": 3}
    v2 = {r["order_id"]: r["v"] for r in upkeep.snapshot_as_of(history, version=2).collect()}
    assert v2 == {"a": 2, "b": 1}
    t = {r["order_id"]: r["v"] for r in upkeep.snapshot_as_of(history, timestamp=datetime(2024, 1, 5)).collect()}
    assert t == {"a": 1, "b": 1}


def test_table_history(history):
    rows = upkeep.table_history(history, n=2).collect()
    assert [(r["_version"], r["row_count"]) for r in rows] == [(4, 1), (3, 1)]


def test_expire_keeps_what_snapshots_need(history):
    now = datetime(2024, 1, 21, 9)
    kept = upkeep.expire_versions(history, now, retain_hours=24 * 15)
    # The cutoff is 2024-01-06 09:00: a@1 and b@1 are the newest rows before it.
    got = sorted((r["order_id"], r["_version"]) for r in kept.collect())
    assert got == [("a", 1), ("a", 2), ("a", 4), ("b", 1), ("c", 3)]
    for version in (2, 3, 4):
        assert sorted(upkeep.snapshot_as_of(kept, version=version).collect()) == \
            sorted(upkeep.snapshot_as_of(history, version=version).collect())


def test_history_with_replacement_times_expires_by_a_filter(spark, bronze):
    marked = scratch_path(spark, "marked-history")
    upkeep.batch_history(bronze, replaced=True).write.parquet(marked)
    marked, plain = spark.read.parquet(marked), upkeep.batch_history(bronze)
    assert sorted(map(repr, marked.drop("_replaced_at").collect())) == sorted(map(repr, plain.collect()))
    assert sorted(map(repr, upkeep.snapshot_as_of(marked, version=1).collect())) == \
        sorted(map(repr, upkeep.snapshot_as_of(plain, version=1).collect()))
    sizes = []
    for now in (datetime(2024, 2, 1, 7), datetime(2024, 2, 1, 9), datetime(2024, 2, 2, 8), datetime(2024, 2, 3)):
        kept, want = upkeep.expire_versions(marked, now, retain_hours=0), upkeep.expire_versions(plain, now, retain_hours=0)
        assert kept.columns == want.columns
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, want.collect()))
        assert "Exchange" not in kept._jdf.queryExecution().toString()
        sizes.append(kept.count())
    assert sizes == [6, 6, 4, 4]


def test_bulk_history_equals_batches_applied_in_turn(spark, sf0001):
    from ordertide.plans.orders import bronze_from_landing, landed_orders
    from ordertide.functions.timestamps import utc_date
    from ordertide.operators.silver import build_silver
    from ordertide.operators.upsert import upsert
    bronze = bronze_from_landing(landed_orders(spark, sf0001)).cache()
    bulk = upkeep.batch_history(bronze)
    last = upkeep.snapshot_as_of(bulk)
    days = sorted(r[0] for r in bronze.select(utc_date(F.col("ingestion_timestamp"))).distinct().collect())
    silver = None
    for day in days[:6]:
        batch = build_silver(bronze.where(utc_date(F.col("ingestion_timestamp")) == F.lit(day)))
        silver = upsert(silver, batch, ["order_id"])
    assert sorted(upkeep.snapshot_as_of(bulk, version=6).collect()) == sorted(silver.collect())
    assert last.count() == build_silver(bronze).count()


def test_zorder_and_compaction_keep_rows(spark, sf0001):
    silver = silver_orders(spark, sf0001).cache()
    z = scratch_path(spark, "z")
    upkeep.write_zordered(silver, z, ("region", "event_date"), n_files=4)
    assert sorted(spark.read.parquet(z).collect()) == sorted(silver.collect())
    small, big = scratch_path(spark, "small"), scratch_path(spark, "big")
    silver.repartition(16).write.parquet(small)
    upkeep.compact_table(spark, small, big, target_bytes=10 * 1024 * 1024)
    assert upkeep.file_stats(spark, big).first()["file_count"] == 1
    assert sorted(spark.read.parquet(big).collect()) == sorted(silver.collect())


def test_compaction_merges_whole_files(spark):
    small, big = scratch_path(spark, "small-parts"), scratch_path(spark, "big-parts")
    rows = spark.range(0, 160000, numPartitions=16).withColumn("part", F.spark_partition_id())
    rows.write.parquet(small)
    total = upkeep.file_stats(spark, small).first()["total_bytes"]
    upkeep.compact_table(spark, small, big, target_bytes=total // 4)
    parts = spark.read.parquet(big).groupBy("part", F.input_file_name().alias("file")).count().collect()
    assert sorted((r["part"], r["count"]) for r in parts) == [(part, 10000) for part in range(16)]
    per_file = Counter(r["file"] for r in parts)
    assert len(per_file) == 4 and min(per_file.values()) >= 3


def test_zorder_lets_filters_on_either_column_skip_files(spark, sf0001):
    dst = scratch_path(spark, "z-files")
    upkeep.write_zordered(silver_orders(spark, sf0001), dst, n_files=16)
    files = (spark.read.parquet(dst).groupBy(F.input_file_name())
             .agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("region", "event_date") for f in (F.min, F.max)]).collect())
    assert len(files) == 16
    for column, value in (("region", "Europe"), ("region", "North America"), ("event_date", date(2024, 3, 10)), ("event_date", date(2024, 10, 5))):
        assert sum(f[f"min_{column}"] is not None and f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files) <= 8


def test_zorder_spreads_one_value_over_files(spark):
    df = spark.range(4000).select("id", F.lit("Europe").alias("region"), F.lit(None).cast("date").alias("event_date"))
    dst = scratch_path(spark, "z-one")
    upkeep.write_zordered(df, dst, n_files=4)
    sizes = [r["count"] for r in spark.read.parquet(dst).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 4 and max(sizes) < 2000


def test_json_export_keeps_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a long, b double")
    back = tables.json_records(df, scratch_path(spark, "json-nulls"))
    assert back.columns == ["a", "b"] and sorted(map(tuple, back.collect())) == [(1, None), (2, None)]
    assert tables.json_records(df.limit(0), scratch_path(spark, "json-empty")).columns == ["a", "b"]


def test_z_value_interleaves_bits(spark):
    df = spark.createDataFrame([(0b11, 0b00), (0b00, 0b11), (0b10, 0b01)], "a long, b long")
    got = [r[0] for r in df.select(upkeep.z_value(F.col("a"), F.col("b"), bits=2)).collect()]
    assert got == [0b1010, 0b0101, 0b1001]


def test_running_sums_match_python(spark):
    vals = [(i % 17, float(i)) for i in range(500)]
    df = spark.createDataFrame(vals, "k long, v double")
    grouped = df.groupBy("k").agg(F.sum("v").alias("v"))
    got = {r["k"]: r["v_cum"] for r in running_sums(grouped, ["k"], ["v"], num_ranges=5).collect()}
    acc, want = 0.0, {}
    for k in sorted({k for k, _ in vals}):
        acc += sum(v for kk, v in vals if kk == k)
        want[k] = acc
    assert got == pytest.approx(want)
    pos = sorted(r["_position"] for r in row_positions(df, ["k", "v"], num_ranges=7).collect())
    assert pos == list(range(1, 501))


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(f"o{i}", "hot" if i % 3 else f"c{i % 5}") for i in range(300)],
                                 "order_id string, customer_id string")
    dim = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("c0", "Z")], "customer_id string, name string")
    plain = sorted(fact.join(dim, "customer_id", "left").collect())
    for buckets in (1, 4, 9):
        salted = enrich.salted_join(fact, dim, "customer_id", buckets, "left")
        assert sorted(salted.select(*fact.join(dim, "customer_id", "left").columns).collect()) == plain


def test_skewed_keys(spark):
    prof = spark.createDataFrame([("a", 10), ("b", 1), ("c", 1), (None, 1)], "customer_id string, row_count long")
    got = enrich.skewed_keys(prof).collect()
    assert [(r["customer_id"], r["ratio"]) for r in got] == [("a", pytest.approx(10 / 3.25))]


def test_expire_drops_superseded_old_rows(history):
    kept = upkeep.expire_versions(history, datetime(2024, 2, 1), retain_hours=24)
    assert sorted((r["order_id"], r["_version"]) for r in kept.collect()) == [("a", 4), ("b", 1), ("c", 3)]


def test_json_export_round_trips_daily_revenue(spark, sf0001):
    from ordertide.operators import gold
    from ordertide.plans import upkeep as jobs
    back = jobs.gold_json_export(spark, sf0001)
    assert dict(back.dtypes)["event_date"] == "string" and dict(back.dtypes)["order_count"] == "bigint"
    want = gold.daily_revenue(silver_orders(spark, sf0001)).withColumn(
        "event_date", F.date_format("event_date", "yyyy-MM-dd"))
    assert sorted(back.collect(), key=repr) == sorted(want.select(*back.columns).collect(), key=repr)


def test_dashboard_views_cover_whole_tables(spark, sf0001):
    from ordertide.operators import gold
    from ordertide.plans import orders as jobs
    sizes = {r["view_name"]: r["row_count"] for r in jobs.dashboard_views(spark, sf0001).collect()}
    silver = silver_orders(spark, sf0001)
    assert sizes["sales_daily_revenue"] == gold.daily_revenue(silver).count()
    assert sizes["sales_top_products"] == gold.top_products(silver).count()
    assert sizes["sales_total_revenue"] == 1
    total = spark.table("dashboard.sales_total_revenue").first()["total_revenue"]
    assert total == pytest.approx(silver.agg(F.sum("total_price")).first()[0])


def test_salted_enrichment_equals_plain_enrichment(spark, sf0001):
    from ordertide.plans import enrichment as jobs
    plain = jobs.enriched_orders(spark, sf0001)
    for buckets in (3, 16):
        salted = jobs.salted_customer_join(spark, sf0001, buckets)
        assert salted.columns == plain.columns
        assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)
