"""Topic decoding rules, JSON-line reads, and streams that survive restarts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ordertide.operators.silver import build_silver
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import scratch_path
from ordertide.sources import tables
from ordertide.sources.messages import decode_order_messages, extra_payload_fields, quarantined_messages
from ordertide.sources.orders_files import read_orders_jsonl
from ordertide.streaming.health import stream_health
from ordertide.streaming.ingest import read_bronze, stream_order_files, stream_to_bronze
from ordertide.streaming import silver_stream
from ordertide.streaming.silver_stream import read_silver, stream_to_silver, upsert_batch

MESSAGE_SCHEMA = ("topic string, topic_partition int, msg_offset long, broker_time timestamp, "
                  "msg_key string, payload string")
T0 = datetime(2024, 6, 1, 12, 0, 0)


def _payload(**fields):
    return json.dumps(fields)


# Made-up topic messages for the test, including deliberately broken payloads.
MESSAGES = [
    ("orders", 0, 1, T0, "A", _payload(order_id="A", quantity=3, unit_price=2.5, total_price=7.5,
                                       region="Europe", order_timestamp="2024-05-31T10:00:00Z",
                                       currency="EUR")),
    ("orders", 0, 1, T0, "A", _payload(order_id="A", quantity=3, unit_price=2.5, total_price=7.5,
                                       region="Europe", order_timestamp="2024-05-31T10:00:00Z",
                                       currency="EUR")),
    ("orders", 0, 2, T0, "B", _payload(order_id="B", quantity="3", unit_price="2.5", total_price=3,
                                       region=7, order_timestamp="yesterday")),
    ("orders", 1, 2, T0, "C", _payload(order_id="C", quantity=3.0, product_name=None, channel="web")),
    ("orders", 1, 3, T0, None, '{"order_id": "D", "quantity": 1'),
    ("orders", 1, 4, T0, None, ""),
    ("orders", 1, 5, T0, None, None),
    ("orders-retry", 0, 1, T0, None, "[1, 2]"),
]


def test_decode_types_and_quarantine(spark):
    df = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    rows = {(r["topic_partition"], r["msg_offset"]): r for r in decode_order_messages(df).collect()}
    assert len(rows) == 3
    a, b, c = rows[(0, 1)], rows[(0, 2)], rows[(1, 2)]
    assert (a["quantity"], a["unit_price"], a["total_price"]) == (3, 2.5, 7.5)
    assert a["order_timestamp"] == datetime(2024, 5, 31, 10) and a["ingestion_timestamp"] == T0
    assert (b["quantity"], b["unit_price"], b["total_price"], b["region"]) == (None, None, 3.0, None)
    assert b["order_timestamp"] is None
    assert c["quantity"] is None and c["product_name"] is None
    reasons = {(r["topic"], r["msg_offset"]): r["reason"] for r in quarantined_messages(df).collect()}
    assert reasons == {("orders", 3): "invalid_json", ("orders", 4): "empty_payload",
                       ("orders", 5): "null_payload", ("orders-retry", 1): "not_an_object"}
    assert sorted(extra_payload_fields(df)) == ["channel", "currency"]
    wide = {r["order_id"]: r for r in decode_order_messages(df, ["currency", "channel"]).collect()}
    assert wide["A"]["currency"] == "EUR" and wide["C"]["channel"] == "web" and wide["B"]["currency"] is None


def test_jsonl_reader_is_permissive(spark):
    folder = scratch_path(spark, "jsonl")
    os.makedirs(folder)
    with open(os.path.join(folder, "orders.jsonl"), "w") as fh:
        fh.write(json.dumps({"order_id": "A", "quantity": 2, "unit_price": 1.5, "total_price": 3.0,
                             "order_timestamp": "2024-01-02", "landed_at": "2024-01-02T03:04:05Z"}) + "\n")
        fh.write('{"order_id": "B", "quantity": "many"}\n')
        fh.write("this is not json\n")
    rows = read_orders_jsonl(spark, folder).orderBy(F.col("order_id").asc_nulls_last()).collect()
    assert rows[0]["order_id"] == "A" and rows[0]["arrived_at"] == datetime(2024, 1, 2, 3, 4, 5)
    assert rows[1]["order_id"] == "B" and rows[1]["quantity"] is None
    assert all(rows[2][f] is None for f in ("order_id", "quantity", "unit_price"))
    assert rows[2]["arrived_at"] is not None


def _write_wave(folder, name, records):
    os.makedirs(os.path.join(folder, name))
    with open(os.path.join(folder, name, "part.json"), "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_bronze_stream_survives_restarts_and_new_columns(spark):
    folder, target, ckpt = (scratch_path(spark, n) for n in ("land", "bronze", "ckpt"))
    base = {"customer_id": "c", "product_id": "p", "quantity": 1, "unit_price": 1.0, "total_price": 1.0,
            "region": "Europe", "order_timestamp": "2024-01-01T00:00:00", "landed_at": "2024-01-01T00:05:00Z"}
    _write_wave(folder, "w0", [dict(base, order_id="a"), dict(base, order_id="a")])
    stream_to_bronze(stream_order_files(spark, f"{folder}/*"), target, ckpt, available_now=True).awaitTermination()
    _write_wave(folder, "w1", [dict(base, order_id="b")])
    stream_to_bronze(stream_order_files(spark, f"{folder}/*"), target, ckpt, available_now=True).awaitTermination()
    stream_to_bronze(stream_order_files(spark, f"{folder}/*"), target, ckpt, available_now=True).awaitTermination()
    _write_wave(folder, "w2", [dict(base, order_id="c", channel="web")])
    stream_to_bronze(stream_order_files(spark, f"{folder}/*"), target, ckpt, available_now=True).awaitTermination()
    bronze = read_bronze(spark, target)
    assert sorted(r["order_id"] for r in bronze.collect()) == ["a", "a", "b", "c"]
    channels = {r["order_id"]: r["channel"] for r in bronze.collect()}
    assert channels["c"] == "web" and channels["b"] is None
    assert bronze.select(*ORDER_COLUMNS).where("ingestion_timestamp IS NULL").count() == 0


def test_schema_memory_keeps_fields_of_old_files(spark, monkeypatch):
    from ordertide.streaming import ingest
    folder, memory = scratch_path(spark, "land-m"), scratch_path(spark, "fields")
    _write_wave(folder, "w0", [{"order_id": "a", "channel": "web"}])
    assert ingest.discover_schema(spark, f"{folder}/*", memory).fieldNames()[-1] == "channel"
    # With a negative overlap the first file counts as seen, so only the memory knows its field.
    monkeypatch.setattr(ingest, "OVERLAP", -timedelta(hours=1))
    assert ingest.discover_schema(spark, f"{folder}/*", memory).fieldNames()[-1] == "channel"
    monkeypatch.setattr(ingest, "OVERLAP", timedelta(hours=1))
    _write_wave(folder, "w1", [{"order_id": "b", "coupon": "x"}])
    assert ingest.discover_schema(spark, f"{folder}/*", memory).fieldNames()[-2:] == ["channel", "coupon"]


def test_silver_stream_equals_batch_and_skips_replays(spark):
    folder, root, ckpt = (scratch_path(spark, n) for n in ("msgs", "silver", "ckpt"))
    rows = [("orders", 0, i, datetime(2024, 6, 1, 12, i % 7), None,
             _payload(order_id=f"O{i % 9}", quantity=i % 4, unit_price=2.0, total_price=2.0 * (i % 4),
                      region="Europe", order_timestamp="2024-05-31T10:00:00"))
            for i in range(40)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    progress = []
    for i, part in enumerate([df.where("msg_offset < 15"), df.where("msg_offset >= 10 and msg_offset < 30"),
                              df.where("msg_offset >= 25")]):
        part.write.parquet(f"{folder}/w{i}")
        q = stream_to_silver(spark.readStream.schema(df.schema).parquet(f"{folder}/*"), root, ckpt,
                             available_now=True)
        q.awaitTermination()
        progress.extend(q.recentProgress)
    want = build_silver(decode_order_messages(df).select(*ORDER_COLUMNS))
    assert sorted(read_silver(spark, root).collect()) == sorted(want.collect())
    health = stream_health(spark, progress).collect()
    assert health and all(r["lag_alert"] for r in health)


def test_late_arrivals_counts(spark):
    from ordertide.operators.feed import late_arrivals
    rows = [("2024-01-01T10:00:00Z", datetime(2024, 1, 1, 10, 2)),
            ("2024-01-01T10:00:00Z", datetime(2024, 1, 1, 10, 30)),
            ("2024-01-01T11:00:00Z", datetime(2024, 1, 1, 10, 0)),
            ("not a date", datetime(2024, 1, 1, 12, 0)),
            ("2023-12-30T00:00:00Z", datetime(2024, 1, 1, 13, 0))]
    df = spark.createDataFrame(rows, "order_timestamp string, landed_at timestamp")
    r = late_arrivals(df).first()
    assert (r["records"], r["unparsed_order_times"], r["landed_before_order"], r["late_records"],
            r["over_a_day_late"]) == (5, 1, 1, 2, 1)
    assert r["p50_delay_minutes"] in (2.0, 30.0)


def test_history_stream_gives_the_same_silver(spark):
    from ordertide.streaming.silver_stream import silver_from_history, stream_to_history
    folder, root, ckpt = (scratch_path(spark, n) for n in ("msgs-h", "history", "ckpt-h"))
    rows = [("orders", 1, i, datetime(2024, 6, 2, 9, (i * 7) % 11), None,
             _payload(order_id=None if i % 13 == 0 else f"H{i % 6}", quantity=i % 3, unit_price=1.5,
                      total_price=1.5 * (i % 3) + (i % 2), region="Asia Pacific",
                      order_timestamp="2024-06-01"))
            for i in range(30)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for i, part in enumerate([df.where("msg_offset < 12"), df.where("msg_offset >= 8")]):
        part.write.parquet(f"{folder}/w{i}")
        stream_to_history(spark.readStream.schema(df.schema).parquet(f"{folder}/*"), root, ckpt,
                          available_now=True).awaitTermination()
    want = build_silver(decode_order_messages(df).select(*ORDER_COLUMNS))
    assert sorted(silver_from_history(spark, root).collect(), key=repr) == sorted(want.collect(), key=repr)


def test_total_as_received_decides_ties_across_batches(spark):
    from ordertide.streaming.silver_stream import read_history, silver_from_history, stream_to_history
    folder, silver, history = (scratch_path(spark, n) for n in ("msgs-t", "silver-t", "history-t"))
    rows = [("orders", 0, i, datetime(2024, 6, 1, 12), None,
             _payload(order_id="T", quantity=1, unit_price=5.0, total_price=total, region=region, order_timestamp="2024-06-01"))
            for i, (total, region) in enumerate([(9.0, "Africa"), (7.0, "Europe")])]
    df = spark.createDataFrame(rows + [("orders", 0, 2, datetime(2024, 6, 1, 12), None, "no JSON")], MESSAGE_SCHEMA)
    for i, part in enumerate([df.where("msg_offset = 0"), df]):
        part.write.parquet(f"{folder}/w{i}")
        for start, root in ((stream_to_silver, silver), (stream_to_history, history)):
            start(spark.readStream.schema(df.schema).parquet(f"{folder}/*"), root, f"{root}-ckpt", available_now=True).awaitTermination()
    want = build_silver(decode_order_messages(df).select(*ORDER_COLUMNS)).collect()
    assert want[0]["region"] == "Africa"
    assert read_silver(spark, silver).collect() == silver_from_history(spark, history).collect() == want
    assert sorted(r["received_total"] for r in read_history(spark, history).collect()) == [7.0, 9.0]


def test_batches_store_their_own_orders_between_full_snapshots(spark):
    # Order messages made up for the test; the fourth batch delivers an old version of order 0 again.
    root, schema = scratch_path(spark, "silver"), "topic string, topic_partition int, msg_offset long, broker_time timestamp, payload string"
    for i, (order, minute) in enumerate([(0, 1), (1, 2), (0, 3), (0, 1), (2, 4), (1, 5), (3, 6)]):
        payload = json.dumps({"order_id": str(order), "quantity": minute, "unit_price": 1.0})
        batch = spark.createDataFrame([("orders", 0, i, datetime(2024, 6, 1, 12, minute), payload)], schema)
        assert upsert_batch(spark, root, batch, i) and not upsert_batch(spark, root, batch, i)
    stored = [spark.read.parquet(tables.version_path(spark, root, v)).count() for v in tables.versions(spark, root)]
    assert stored == [1, 2, 1, 2, 1, 1, 1]
    assert {r.order_id: r.quantity for r in read_silver(spark, root).collect()} == {"0": 3, "1": 5, "2": 4, "3": 6}


def test_a_full_snapshot_moves_the_stored_orders_once(spark, monkeypatch):
    # Order messages made up for the test.
    root, schema, merges = scratch_path(spark, "silver"), "topic string, topic_partition int, msg_offset long, broker_time timestamp, payload string", []
    dedup = silver_stream.dedup_latest
    monkeypatch.setattr(silver_stream, "dedup_latest", lambda *args: merges.append(1) or dedup(*args))
    for i in range(4):
        payload = json.dumps({"order_id": str(i % 2), "quantity": i, "unit_price": 1.0})
        upsert_batch(spark, root, spark.createDataFrame([("orders", 0, i, datetime(2024, 6, 1, 12, i), payload)], schema), i)
    assert len(merges) == 4
    assert {r.order_id: r.quantity for r in spark.read.parquet(tables.version_path(spark, root, 4)).collect()} == {"0": 2, "1": 3}
