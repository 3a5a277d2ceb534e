"""Per micro-batch health figures of a streaming query."""

from __future__ import annotations

import json
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

HEALTH_SCHEMA = ("batch_id long, batch_time timestamp, input_rows long, processed_rows long, "
                 "duration_ms long, max_event_time timestamp")


class ProgressLog(StreamingQueryListener):
    """Keeps every progress report of a session's queries; ``recentProgress`` forgets older ones.

    Use as a context manager around the queries. ``wait`` returns once a query's last report is in.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.reports, self._ended = spark, [], {}

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def _end(self, run_id: str) -> Event:
        return self._ended.setdefault(str(run_id), Event())

    def wait(self, query: StreamingQuery, seconds: float = 60) -> None:
        query.awaitTermination()
        if not self._end(query.runId).wait(seconds):
            raise TimeoutError("the query's last progress report did not arrive")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.reports.append(event.progress)

    def onQueryTerminated(self, event) -> None:
        self._end(event.runId).set()


def _ts(text: str | None) -> datetime | None:
    if not text:
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)


def progress_rows(progress: list[dict], metric: str = "order_stream_health") -> list[tuple]:
    """One tuple per progress report: batch id, time, rows in and processed, duration, event time."""
    rows = []
    for p in progress:
        if hasattr(p, "json"):
            p = json.loads(p.json)
        observed = (p.get("observedMetrics") or {}).get(metric) or {}
        rows.append((p.get("batchId"), _ts(p.get("timestamp")), p.get("numInputRows"),
                     observed.get("rows"), (p.get("durationMs") or {}).get("triggerExecution"),
                     _ts(observed.get("max_event_time")) if isinstance(observed.get("max_event_time"), str)
                     else observed.get("max_event_time")))
    return rows


def stream_health(spark: SparkSession, progress: list[dict], max_lag_minutes: float = 5.0,
                  metric: str = "order_stream_health") -> DataFrame:
    """Rows, duration and lag per batch; lag = batch time - newest event time in the batch.

    ``progress`` holds the reports of a ``ProgressLog``, or a query's ``recentProgress``. ``lag_alert`` is true when the lag exceeds the limit.
    """
    df = spark.createDataFrame(progress_rows(progress, metric), HEALTH_SCHEMA)
    lag = (F.unix_micros("batch_time") - F.unix_micros("max_event_time")) / F.lit(60_000_000.0)
    return (df.withColumn("lag_minutes", lag)
            .withColumn("lag_alert", F.coalesce(F.col("lag_minutes") > F.lit(max_lag_minutes), F.lit(False)))
            .orderBy("batch_id"))
