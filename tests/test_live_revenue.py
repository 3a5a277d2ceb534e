"""The revenue stream equals the batch rule for any batch boundaries, restarts and replays."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from ordertide.operators import gold
from ordertide.operators.silver import build_silver
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import scratch_path
from ordertide.sources.messages import decode_order_messages
from ordertide.streaming import live_revenue
from tests.conftest import assert_same_rows

MESSAGES = ("topic string, topic_partition int, msg_offset long, broker_time timestamp, msg_key string, payload string")
COLUMNS = ["region", "event_date", "revenue", "order_count", "total_units_sold", "avg_order_value", "max_order_value",
           "min_order_value"]


@pytest.fixture(scope="module")
def messages(spark):
    random.seed(8)
    rows = []
    for i in range(60):
        order = {"order_id": random.choice([None, *(f"O{k}" for k in range(9))]), "quantity": random.randint(0, 4),
                 "unit_price": random.choice([2.5, 10.0, None]), "region": random.choice(["Europe", "Africa", None]),
                 "order_timestamp": random.choice(["2024-05-01", "2024-05-02T10:00:00Z", "unknown", None])}
        # Few different times, so that versions of one order often tie.
        rows.append(("orders", 0, i, datetime(2024, 6, 1, 12, random.randint(0, 5)), None, json.dumps(order)))
    return spark.createDataFrame([*rows, *rows[::7], ("orders", 0, 99, None, None, "no json")], MESSAGES)


@pytest.mark.parametrize("cuts", [[0, 100], [0, 7, 8, 100], [0, 31, 45, 100]])
def test_stream_equals_batch(spark, messages, cuts):
    folder, root, checkpoint = (scratch_path(spark, n) for n in ("msgs", "revenue", "ckpt"))
    assert live_revenue.read_live_revenue(spark, root) is None
    order = sorted(zip(cuts, cuts[1:]), reverse=len(cuts) == 4)  # late batches come first in some runs
    for i, (low, high) in enumerate(order):
        messages.where(f"msg_offset >= {low} and msg_offset < {high}").write.parquet(f"{folder}/w{i}")
        stream = spark.readStream.schema(messages.schema).parquet(f"{folder}/*")
        live_revenue.stream_to_revenue(stream, root, checkpoint, available_now=True).awaitTermination()
    silver = build_silver(decode_order_messages(messages).select(*ORDER_COLUMNS))
    want = gold.daily_revenue(silver).select(*COLUMNS).collect()
    got = live_revenue.read_live_revenue(spark, root)
    assert got.columns == COLUMNS
    assert_same_rows(got.collect(), want)


def test_corrections_leave_their_old_group(spark):
    root, columns = scratch_path(spark, "revenue"), "region string, ordered long, quantity long, unit_price double, n int"
    day = 86_400_000_000
    live_revenue.apply_changes(spark, root, spark.createDataFrame(
        [("Europe", 0, 1, 9.0, 1), ("Europe", 0, 2, 2.0, 1), ("Africa", 0, 1, 5.0, 1)], columns), 0)
    moved = spark.createDataFrame([("Europe", 0, 1, 9.0, -1), ("Europe", day, 1, 9.0, 1), ("Africa", 0, 1, 5.0, -1),
                                   ("Europe", day, 1, 5.0, 1)], columns)
    for _ in range(2):  # a replay changes nothing
        live_revenue.apply_changes(spark, root, moved, 1)
        got = {(r.region, r.event_date.day): (r.revenue, r.order_count, r.max_order_value, r.min_order_value)
               for r in live_revenue.read_live_revenue(spark, root).collect()}
        assert got == {("Europe", 1): (4.0, 1, 4.0, 4.0), ("Europe", 2): (14.0, 2, 9.0, 5.0)}


def test_repeated_json_keys_are_decoded(spark):
    payload = '{"order_id": "A", "quantity": 1, "quantity": 2}'
    rows = spark.createDataFrame([("orders", 0, 1, datetime(2024, 6, 1), None, payload)], MESSAGES)
    assert [(r.order_id, r.quantity) for r in decode_order_messages(rows).collect()] == [("A", 2)]
