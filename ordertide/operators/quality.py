"""Data-quality checks, scores, reports, profiles and drift of the silver orders.

Checks are computed as a few aggregates over the whole table rather than one
job per check; each check row has the shape
``check, column, failed_count, failed_pct, status, threshold``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.functions.timestamps import iso_utc_text
from ordertide.operators.positions import running_sums
from ordertide.schemas import CHECK_SCHEMA, NUMERIC_ORDER_COLUMNS, VALID_REGIONS


def sample_rows(df: DataFrame, n: int = 10000, seed: int = 42, total: int | None = None) -> DataFrame:
    """About ``n`` rows, each kept independently with probability n / N; all rows when N <= n.

    The draw for a row is a hash of its values and the seed, so the same seed
    and input give the same rows however the table is partitioned or retried.
    """
    total = df.count() if total is None else total
    if total <= n:
        return df
    fraction = n / total
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
            .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))
    return df.where(draw < F.lit(fraction))


def order_stats(df: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min and max of totals; mean and sd of quantities."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("total_price").alias("avg_price"),
        F.stddev_samp("total_price").alias("stddev_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
        F.avg("quantity").cast("double").alias("avg_quantity"),
        F.stddev_samp("quantity").alias("stddev_quantity"),
    )


def detect_anomalies(df: DataFrame, stats: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows outside mean ± sigmas·sd of the total (floored at 0), or with quantity/price <= 0.

    ``stats`` is the one-row output of ``order_stats``; a NULL sd switches the
    two total rules off.
    """
    s = F.broadcast(stats.select(F.col("avg_price").alias("_mean"),
                                 F.col("stddev_price").alias("_sd")))
    high = F.col("total_price") > F.col("_mean") + F.lit(sigmas) * F.col("_sd")
    low = F.col("total_price") < F.greatest(F.lit(0.0), F.col("_mean") - F.lit(sigmas) * F.col("_sd"))
    low = F.col("_sd").isNotNull() & low  # greatest() passes over nulls
    rule = (F.coalesce(high, F.lit(False)) | F.coalesce(low, F.lit(False))
            | F.coalesce(F.col("quantity") <= 0, F.lit(False))
            | F.coalesce(F.col("unit_price") <= 0, F.lit(False)))
    return df.crossJoin(s).where(rule).select(*df.columns)


def _check_row(check: str, column: str, failed: Column, total: Column, threshold: int) -> Column:
    pct = F.coalesce(F.try_divide(failed.cast("double") * F.lit(100.0), total), F.lit(0.0))
    return F.struct(
        F.lit(check).alias("check"), F.lit(column).alias("column"),
        failed.cast("long").alias("failed_count"), pct.alias("failed_pct"),
        F.when(pct < F.lit(float(threshold)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.lit(threshold).cast("long").alias("threshold"))


def _explode_checks(agg: DataFrame, rows: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def null_checks(df: DataFrame, threshold: int = 5, columns: list[str] | None = None) -> DataFrame:
    """One ``null_check_<column>`` row per column."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
    return _explode_checks(agg, [_check_row(f"null_check_{c}", c, F.col(f"_null_{i}"), F.col("_n"),
                                            threshold) for i, c in enumerate(columns)])


def duplicate_check(df: DataFrame, key: str = "order_id", threshold: int = 1) -> DataFrame:
    """``duplicate_orders``: the number of key values seen more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    agg = per_key.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_n"),
                      F.count_if(F.col("_c") > 1).alias("_dup"))
    return _explode_checks(agg, [_check_row("duplicate_orders", key, F.col("_dup"), F.col("_n"),
                                            threshold)])


def _price_inconsistent() -> Column:
    q, u, t = F.col("quantity"), F.col("unit_price"), F.col("total_price")
    return (q.isNotNull() & u.isNotNull() & t.isNotNull() & ((q.cast("double") * u) != t))


def price_consistency_check(df: DataFrame, threshold: int = 1) -> DataFrame:
    """``price_consistency``: rows whose total differs from quantity × unit price."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(_price_inconsistent()).alias("_bad"))
    return _explode_checks(agg, [_check_row("price_consistency", "total_price", F.col("_bad"),
                                            F.col("_n"), threshold)])


def domain_check(df: DataFrame, column: str = "region", allowed: list[str] | None = None,
                 threshold: int = 5, check: str = "valid_region") -> DataFrame:
    """Rows whose non-NULL value is not exactly one of ``allowed``."""
    allowed = allowed or VALID_REGIONS
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad"))
    return _explode_checks(agg, [_check_row(check, column, F.col("_bad"), F.col("_n"), threshold)])


def standard_checks(df: DataFrame) -> DataFrame:
    """The fourteen silver checks: nulls per column, duplicates, price consistency, region.

    Null, price and region checks share one aggregate pass; the duplicate check
    needs its own grouping by order id.
    """
    columns = df.columns
    bad_region = F.col("region").isNotNull() & ~F.col("region").isin(*VALID_REGIONS)
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
                 F.count_if(_price_inconsistent()).alias("_price"),
                 F.count_if(bad_region).alias("_region"))
    rows = [_check_row(f"null_check_{c}", c, F.col(f"_null_{i}"), F.col("_n"), 5)
            for i, c in enumerate(columns)]
    rows.append(_check_row("price_consistency", "total_price", F.col("_price"), F.col("_n"), 1))
    rows.append(_check_row("valid_region", "region", F.col("_region"), F.col("_n"), 5))
    return _explode_checks(agg, rows).unionByName(duplicate_check(df))


def daily_checks(orders: DataFrame, day: Column, alert_below: float = 95.0) -> DataFrame:
    """The fourteen checks on the rows of each ``day``, with the day's score and the names of failed checks.

    Rows are summed per day and order id first, which finds repeats within the day and leaves little to
    group by day. A null order id is no value, so it never counts as repeated.
    """
    flags = {f"null_check_{c}": (F.col(c).isNull(), 5) for c in orders.columns}
    flags["price_consistency"] = _price_inconsistent(), 1
    flags["valid_region"] = F.col("region").isNotNull() & ~F.col("region").isin(*VALID_REGIONS), 5
    per_order = (orders.groupBy(day.alias("landing_date"), "order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(bad).alias(name) for name, (bad, _) in flags.items()]))
    repeated = F.col("order_id").isNotNull() & (F.col("_n") > 1)
    days = per_order.groupBy("landing_date").agg(F.sum("_n").alias("record_count"), F.count_if(repeated).alias("duplicate_orders"),
                                                 *[F.sum(name).alias(name) for name in flags])
    limits = {name: limit for name, (_, limit) in flags.items()} | {"duplicate_orders": 1}
    failed = F.array_compact(F.array(*[F.when(100.0 * F.col(name) / F.col("record_count") >= limits[name], F.lit(name))
                                       for name in sorted(limits)]))
    score = 100.0 * (len(limits) - F.size(failed)) / len(limits)
    return days.select("landing_date", "record_count", score.alias("dq_score"), failed.alias("failed_checks"),
                       (score < alert_below).alias("low_score"))


def dq_score(checks: DataFrame) -> DataFrame:
    """Passed and failed checks and the score: passed / all checks × 100."""
    return checks.agg(
        F.count_if(F.col("status") == "PASS").alias("checks_passed"),
        F.count_if(F.col("status") != "PASS").alias("checks_failed"),
        F.coalesce(F.try_divide(F.count_if(F.col("status") == "PASS") * F.lit(100.0),
                                F.count(F.lit(1))), F.lit(0.0)).alias("dq_score"),
    )


def dq_report(silver: DataFrame, table_name: str = "silver.orders",
              run_at: datetime | None = None, sigmas: float = 3.0) -> DataFrame:
    """One nested report row: counts, score, price statistics and every check by name."""
    run_at = run_at or datetime.now(timezone.utc)
    checks = standard_checks(silver)
    stats = order_stats(silver)
    anomalies = detect_anomalies(silver, stats, sigmas).agg(F.count(F.lit(1)).alias("anomaly_count"))
    nested = checks.agg(F.sort_array(F.collect_list(F.struct(*CHECK_SCHEMA.fieldNames())))
                        .alias("checks"))
    # A time without a zone is UTC, whatever the zone of this machine.
    ts = F.lit(run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc)).cast("timestamp")
    return (dq_score(checks).crossJoin(stats).crossJoin(anomalies).crossJoin(nested)
            .select(F.concat(F.lit("dq_report_"), F.translate(F.substring(iso_utc_text(ts), 1, 19), "T-:", "_")).alias("report_id"),
                    F.lit(table_name).alias("table_name"),
                    iso_utc_text(ts).alias("run_timestamp"),
                    F.col("total_records").cast("long").alias("total_records"),
                    F.col("total_records").cast("long").alias("sample_size"),
                    "dq_score", "checks_passed", "checks_failed",
                    F.col("anomaly_count").cast("long").alias("anomaly_count"),
                    "avg_price", "max_price", "checks"))


def dq_alerts(reports: DataFrame, min_score: float = 95.0, max_anomalies: int = 5) -> DataFrame:
    """Reports with a score under ``min_score`` or more than ``max_anomalies`` anomalies."""
    low = F.col("dq_score") < F.lit(min_score)
    many = F.col("anomaly_count") > F.lit(max_anomalies)
    return (reports.where(low | many)
            .select("report_id", "dq_score", "anomaly_count",
                    low.alias("low_score"), many.alias("many_anomalies")))


def profile_table(df: DataFrame, slice_by: str = "event_date",
                  numeric: list[str] | None = None) -> DataFrame:
    """Per slice and column: rows, NULLs, distinct values and numeric min, max, mean, sd.

    All but the distinct counts is summed up per slice. Only the values' texts, each with its slice and the
    place of its column, are grouped to count them exactly, since a task has to hold many of these.
    """
    numeric = numeric if numeric is not None else NUMERIC_ORDER_COLUMNS
    spread = {"min_value": F.min, "max_value": F.max, "mean": F.avg, "stddev": F.stddev_samp}
    sums, columns = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(df.columns):
        sums.append(F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}"))
        if c in numeric:
            sums += [f(F.col(c).cast("double")).alias(f"_{name}_{i}") for name, f in spread.items()]
        columns.append(F.struct(F.lit(i).alias("_column"), F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                                F.col(f"_nulls_{i}").alias("null_count"),
                                *[(F.col(f"_{name}_{i}") if c in numeric else F.lit(None).cast("double")).alias(name)
                                  for name in spread]))
    figures = (df.groupBy(F.col(slice_by).alias("_slice")).agg(*sums)
               .select("_slice", F.explode(F.array(*columns)).alias("c")).select("_slice", "c.*"))
    texts = F.posexplode(F.array(*[F.col(c).cast("string") for c in df.columns])).alias("_place", "_text")
    distinct = (df.select(F.col(slice_by).alias("_of"), texts).where(F.col("_text").isNotNull()).distinct()
                .groupBy("_of", "_place").agg(F.count(F.lit(1)).alias("_distinct")))
    return (figures.join(distinct, F.col("_slice").eqNullSafe(F.col("_of")) & (F.col("_column") == F.col("_place")), "left")
            .select(F.col("_slice").alias(slice_by), "column_name", "row_count", "null_count",
                    F.coalesce("_distinct", F.lit(0)).alias("distinct_count"), *spread))


def _column_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column name, built from literals."""
    return (df.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")))


def _ks_distances(base: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Largest gap between the two empirical CDFs of each column (NULLs left out).

    All columns go through one range-partitioned running sum ordered by
    (column, value); each column's own cumulative counts are the global ones
    minus the totals of the columns before it.
    """
    def long_form(df: DataFrame, is_base: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("double").alias("v")) for c in columns]))
        return (df.select(cells.alias("cell")).select("cell.*")
                .withColumns({"_b": F.lit(is_base), "_c": F.lit(1 - is_base)}))

    values = (long_form(base, 1).unionByName(long_form(current, 0))
              .where(F.col("v").isNotNull())
              .groupBy("column_name", "v").agg(F.sum("_b").alias("nb"), F.sum("_c").alias("nc")))
    cum = running_sums(values, ["column_name", "v"], ["nb", "nc"])
    totals = values.groupBy("column_name").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    prior = Window.orderBy("column_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "tb", "tc",
                            F.coalesce(F.sum("tb").over(prior), F.lit(0)).alias("ob"),
                            F.coalesce(F.sum("tc").over(prior), F.lit(0)).alias("oc"))
    gaps = (cum.join(F.broadcast(offsets), "column_name")
            .groupBy("column_name", "tb", "tc")
            .agg(F.max(F.abs(F.try_divide(F.col("nb_cum") - F.col("ob"), F.col("tb"))
                             - F.try_divide(F.col("nc_cum") - F.col("oc"), F.col("tc")))).alias("d")))
    return _column_names(base, columns).join(gaps, "column_name", "left").select(
        "column_name", F.when((F.col("tb") > 0) & (F.col("tc") > 0), F.col("d")).alias("distance"))


def _tv_distances(base: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Total variation distance between the value shares of each column (NULL is a value).

    All columns are counted in one grouped pass over (column, value).
    """
    def long_form(df: DataFrame, is_base: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("string").alias("v")) for c in columns]))
        return (df.select(cells.alias("cell")).select("cell.*")
                .withColumns({"_b": F.lit(is_base), "_c": F.lit(1 - is_base)}))

    counts = (long_form(base, 1).unionByName(long_form(current, 0))
              .groupBy("column_name", "v").agg(F.sum("_b").alias("nb"), F.sum("_c").alias("nc")))
    totals = counts.groupBy("column_name").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    dist = (counts.join(F.broadcast(totals), "column_name")
            .groupBy("column_name", "tb", "tc")
            .agg(F.sum(F.abs(F.try_divide(F.col("nb"), F.col("tb"))
                             - F.try_divide(F.col("nc"), F.col("tc")))).alias("s")))
    return _column_names(base, columns).join(dist, "column_name", "left").select(
        "column_name", F.when((F.col("tb") > 0) & (F.col("tc") > 0), F.col("s") / 2).alias("distance"))


def detect_drift(baseline: DataFrame, current: DataFrame,
                 numeric: list[str] | None = None, categorical: list[str] | None = None,
                 numeric_threshold: float = 0.1, categorical_threshold: float = 0.05) -> DataFrame:
    """One row per column with its distance, threshold and whether it drifted."""
    numeric = numeric if numeric is not None else NUMERIC_ORDER_COLUMNS
    categorical = categorical if categorical is not None else ["region", "product_id", "customer_id"]
    parts = []
    if numeric:
        parts.append(_ks_distances(baseline, current, numeric).select(
            "column_name", F.lit("numeric").alias("kind"), "distance",
            F.lit(numeric_threshold).alias("threshold")))
    if categorical:
        parts.append(_tv_distances(baseline, current, categorical).select(
            "column_name", F.lit("categorical").alias("kind"), "distance",
            F.lit(categorical_threshold).alias("threshold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("drifted", F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)))


def split_by_date(df: DataFrame, split_date: str, column: str = "event_date") -> tuple[DataFrame, DataFrame]:
    """(rows before ``split_date``, rows on or after it); NULL dates belong to neither."""
    d = F.lit(split_date).cast("date")
    return df.where(F.col(column) < d), df.where(F.col(column) >= d)


def check_constraints(df: DataFrame, constraints: dict[str, Column] | None = None) -> DataFrame:
    """Violations per named rule in one pass; a NULL rule result counts as a violation."""
    constraints = constraints or order_constraints()
    agg = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"_v{i}")
                   for i, rule in enumerate(constraints.values())])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(f"_v{i}").cast("long").alias("violations"))
        for i, name in enumerate(constraints)])).alias("c")).select("c.*")


def order_constraints() -> dict[str, Column]:
    """The two row rules an order batch must satisfy before a guarded append."""
    return {
        "positive_price": (F.col("unit_price") > 0) & (F.col("total_price") > 0),
        "positive_quantity": F.col("quantity") > 0,
    }


# Instruction of the model review of sampled orders.
REVIEW_INSTRUCTION = ("You review e-commerce orders for data-quality anomalies. Answer with ANOMALY or OK, "
                      "a colon and one short reason.")


def anomaly_review_prompts(sample: DataFrame, stats: DataFrame) -> DataFrame:
    """One review prompt per sampled order, holding the order and the table's price statistics."""
    s = F.broadcast(stats.select("avg_price", "stddev_price", "avg_quantity"))
    text = F.format_string(
        "%s\nOrder %s: customer=%s, product=%s, quantity=%s, unit_price=%s, total_price=%s, region=%s, "
        "date=%s\nTable statistics: mean_total=%s, sd_total=%s, mean_quantity=%s",
        F.lit(REVIEW_INSTRUCTION), F.col("order_id"), F.col("customer_id"), F.col("product_id"),
        F.col("quantity").cast("string"), F.col("unit_price").cast("string"),
        F.col("total_price").cast("string"), F.col("region"), F.col("event_date").cast("string"),
        F.col("avg_price").cast("string"), F.col("stddev_price").cast("string"),
        F.col("avg_quantity").cast("string"))
    return sample.crossJoin(s).select("order_id", text.alias("prompt"))


def rule_reviewer(prompt: str) -> str:
    """A model-free reviewer applying the three-sigma and sign rules to one review prompt.

    It lets the review run offline and gives a baseline to compare a language
    model against.
    """
    fields = {}
    for part in prompt.replace("\n", ", ").split(", "):
        if "=" in part:
            key, _, value = part.partition("=")
            fields[key.strip().split(" ")[-1]] = value.strip()

    def num(key):
        try:
            return float(fields.get(key, ""))
        except ValueError:
            return None

    q, u, t = num("quantity"), num("unit_price"), num("total_price")
    mean, sd = num("mean_total"), num("sd_total")
    if q is not None and q <= 0:
        return "ANOMALY: quantity is not positive"
    if u is not None and u <= 0:
        return "ANOMALY: unit price is not positive"
    if t is not None and mean is not None and sd is not None:
        if t > mean + 3 * sd:
            return "ANOMALY: total far above the usual order"
        if t < max(0.0, mean - 3 * sd):
            return "ANOMALY: total far below the usual order"
    return "OK: within the usual range"


def review_findings(responses: DataFrame, report_id: str) -> DataFrame:
    """Structured findings from review answers: verdict, reason and the raw answer."""
    resp = F.coalesce(F.col("response"), F.lit(""))
    verdict = (F.when(F.col("status") != "success", F.lit("error"))
               .when(F.upper(F.trim(resp)).startswith("ANOMALY"), F.lit("anomaly"))
               .when(F.upper(F.trim(resp)).startswith("OK"), F.lit("ok"))
               .otherwise(F.lit("unclear")))
    reason = F.trim(F.regexp_extract(resp, r"^[^:]*:\s*(.*)$", 1))
    return responses.select(F.lit(report_id).alias("report_id"), "order_id", verdict.alias("verdict"),
                            reason.alias("reason"), resp.alias("response"),
                            "latency", "status")
