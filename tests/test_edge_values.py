"""Values at the edge of the rules: NaN, line ends, time zones, null spreads and model errors."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ordertide.functions.timestamps import iso_utc_text, parse_iso_timestamp
from ordertide.operators import quality, silver, training


def test_a_line_end_after_a_time_is_no_time(spark):
    df = spark.createDataFrame([("2024-05-03T17:03:24Z\n",), ("2024-05-03\n",), ("2024-05-03",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_timestamp(F.col("t"))).collect()] == [True, True, False]


def test_iso_text_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 7, 1, 3, 4, 5, 60, tzinfo=timezone.utc),), (None,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(iso_utc_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-07-01T03:04:05.000060Z", None]


def test_nan_is_a_value_and_not_missing(bronze):
    got = silver.fill_defaults(bronze.withColumn("unit_price", F.lit(float("nan")))).select("unit_price").first()[0]
    assert math.isnan(got)


def test_a_null_spread_switches_both_total_rules_off(spark):
    rows = spark.createDataFrame([(1, 1.0, -5.0)], "quantity long, unit_price double, total_price double")
    stats = spark.createDataFrame([(10.0, None)], "avg_price double, stddev_price double")
    assert quality.detect_anomalies(rows, stats).count() == 0


def test_a_conversation_may_start_with_a_line_end(spark):
    df = spark.createDataFrame([('\n[{"role": "customer", "text": "Hi"}]',)], "c string")  # invented
    assert df.select(training.parsed_conversation(F.col("c"))).first()[0][0].text == "Hi"
