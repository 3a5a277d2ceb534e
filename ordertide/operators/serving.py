"""Summaries of the model-serving request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _successful() -> "F.Column":
    return F.col("status") == F.lit("success")


def latency_summary(requests: DataFrame) -> DataFrame:
    """Totals, success rate (percent) and latency of successful requests."""
    ok = F.coalesce(_successful(), F.lit(False))
    ok_latency = F.when(ok, F.col("latency"))
    return requests.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(ok).alias("successful_requests"),
        F.try_divide(F.count_if(ok) * F.lit(100.0), F.count(F.lit(1))).alias("success_rate"),
        F.avg(ok_latency).alias("avg_latency"),
        F.min(ok_latency).alias("min_latency"),
        F.max(ok_latency).alias("max_latency"),
    )


def latency_percentiles(requests: DataFrame, percentages: tuple = (0.5, 0.95, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 latency of successful requests per endpoint.

    ``percentile_approx`` keeps a bounded sketch per endpoint and task, so memory
    does not grow with the log; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the count. Every returned value is an observed latency.
    """
    ok = requests.where(_successful() & F.col("latency").isNotNull())
    p = ok.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.percentile_approx("latency", list(percentages), accuracy).alias("_p"))
    return p.select("endpoint", "request_count",
                    *[F.col("_p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(percentages)])


def serving_rate_report(requests: DataFrame, interactions: DataFrame, max_requests: int = 60,
                        max_tokens: int = 100_000) -> DataFrame:
    """Requests and tokens per minute of each endpoint, and the minutes that exceed its limits.

    Repeated log rows are one request, placed in the minute of its earliest time. Tokens are summed per request before
    the join, so several answers to one request never multiply it. Requests without a time count in
    ``request_count`` only.
    """
    minute = F.floor(F.unix_micros(F.min("requested_at")) / 60_000_000)
    calls = requests.groupBy("endpoint", "request_id").agg(minute.alias("_minute"))
    tokens = (interactions.where(F.col("request_id").isNotNull()).groupBy("request_id")
              .agg(F.coalesce(F.sum("token_count"), F.lit(0)).alias("_tokens")))
    timed = F.col("_minute").isNotNull()
    minutes = (calls.join(tokens, "request_id", "left").groupBy("endpoint", "_minute")
               .agg(F.count(F.lit(1)).alias("_requests"), F.coalesce(F.sum("_tokens"), F.lit(0)).alias("_tokens")))
    return minutes.groupBy("endpoint").agg(
        F.sum("_requests").alias("request_count"),
        (F.sum("_requests") / (F.max("_minute") - F.min("_minute") + 1)).alias("requests_per_minute"),
        F.max(F.when(timed, F.col("_requests"))).alias("peak_requests_per_minute"),
        F.max(F.when(timed, F.col("_tokens"))).alias("peak_tokens_per_minute"),
        F.count_if(timed & (F.col("_requests") > max_requests)).alias("minutes_over_request_limit"),
        F.count_if(timed & (F.col("_tokens") > max_tokens)).alias("minutes_over_token_limit"))
