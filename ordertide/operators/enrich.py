"""Customer enrichment, key profiling, salted joins and analyst-facing projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordertide.schemas import CUSTOMER_ATTRIBUTES, ENRICHED_COLUMNS

# Values given to customer attributes that the join leaves empty.
CUSTOMER_DEFAULTS = {
    "customer_name": "Unknown",
    "country": "Unknown",
    "city": "Unknown",
    "email": "unknown@unknown.com",
    "loyalty_tier": "Standard",
}


def customer_dimension(customers: DataFrame) -> DataFrame:
    """The join side of the customer table: id plus the six attributes, as stored."""
    return customers.select("customer_id", *CUSTOMER_ATTRIBUTES)


def _finish_enriched(joined: DataFrame) -> DataFrame:
    return joined.fillna(CUSTOMER_DEFAULTS).select(*ENRICHED_COLUMNS)


def enrich_orders(silver: DataFrame, customers: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left join of orders to customers on ``customer_id`` with defaults for missing attributes.

    Every order appears once per matching customer row (repeated ids multiply).
    With ``broadcast=None`` Spark chooses the strategy from the dimension's
    estimated size against ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution splits a skewed sort-merge partition; ``True`` forces a broadcast
    for callers who know the dimension is small.
    """
    dim = customer_dimension(customers)
    if broadcast:
        dim = F.broadcast(dim)
    return _finish_enriched(silver.join(dim, "customer_id", "left"))


def enrichment_metrics(enriched: DataFrame) -> DataFrame:
    """Four (metric_name, metric_value) rows: totals, matched, unmatched and match rate."""
    matched = F.col("customer_name") != F.lit("Unknown")
    agg = enriched.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(matched).alias("matched"),
                       F.count_if(~matched).alias("unmatched"))
    rate = F.coalesce(F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")), F.lit(0.0))
    def metric(name, value):
        return F.struct(F.lit(name).alias("metric_name"),
                        value.cast("double").alias("metric_value"))

    return agg.select(F.explode(F.array(
        metric("total_orders", F.col("total")),
        metric("matched_customers", F.col("matched")),
        metric("unmatched_customers", F.col("unmatched")),
        metric("match_rate", rate),
    )).alias("m")).select("m.metric_name", "m.metric_value")


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (NULL is one group), combined on the map side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def skewed_keys(profile: DataFrame, factor: float = 2.0) -> DataFrame:
    """Keys with strictly more than ``factor`` times the mean rows per key, with their ratio."""
    mean = profile.agg(F.avg("row_count").alias("_mean"))
    return (profile.crossJoin(F.broadcast(mean))
            .where(F.col("row_count") > F.lit(factor) * F.col("_mean"))
            .select(*[c for c in profile.columns],
                    (F.col("row_count") / F.col("_mean")).alias("ratio")))


def hot_keys(fact: DataFrame, key: str) -> DataFrame:
    """Keys that hold more rows than an average task of a shuffle.

    There are always fewer of them than shuffle partitions, so the list is safe to broadcast.
    """
    profile = key_profile(fact.where(F.col(key).isNotNull()), key)
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = profile.agg((F.sum("row_count") / tasks).alias("_share"))
    return profile.crossJoin(F.broadcast(share)).where("row_count > _share").select(key)


def salted_join(fact: DataFrame, dim: DataFrame, key: str, buckets: int = 16,
                how: str = "left", hot: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` with hot keys spread over ``buckets`` tasks.

    A fact row of a hot key gets a salt from a hash of its own values (stable
    across task retries); the dimension rows of hot keys are copied once per
    salt. Other keys use salt 0 and are not copied. The rows equal those of the
    plain join for any bucket count.
    """
    hot = (hot if hot is not None else hot_keys(fact, key)).withColumn("_hot", F.lit(True))
    hot = F.broadcast(hot)
    fact_cols = fact.columns
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"),
                                               F.pmod(F.xxhash64(*fact_cols), F.lit(buckets)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop("_hot"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(
                      F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def salted_enrich_orders(silver: DataFrame, customers: DataFrame, buckets: int = 16) -> DataFrame:
    """``enrich_orders`` computed through ``salted_join``; the same rows."""
    return _finish_enriched(salted_join(silver, customer_dimension(customers), "customer_id",
                                        buckets, "left"))


def mask_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mask letters and digits of ``cols``: upper to 'X', lower to 'x', digits to 'n'."""
    return df.withColumns({c: F.mask(F.col(c)) for c in cols})


def filter_rows_for_user(df: DataFrame, grants: DataFrame, user: str,
                         column: str = "region") -> DataFrame:
    """Rows whose ``column`` equals a value granted to ``user``; repeated grants add nothing."""
    allowed = (grants.where(F.col("user_id") == F.lit(user))
               .select(F.col("region").alias(column)))
    return df.join(allowed, column, "left_semi")


def partition_profile(df: DataFrame, by: str | None = None) -> DataFrame:
    """Rows per physical partition ordered by partition id, or per value of ``by``."""
    if by is not None:
        return key_profile(df, by).orderBy(F.col(by).asc_nulls_last())
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy("partition_id"))


def skewed_partitions(profile: DataFrame, factor: float = 2.0) -> DataFrame:
    """Partitions with more than ``factor`` times the mean rows of non-empty partitions."""
    return skewed_keys(profile.where(F.col("row_count") > 0), factor)


def skewed_partitions(df: DataFrame, key: str = "customer_id", partitions: int = 16, factor: float = 2.0) -> DataFrame:
    """Partitions with more than ``factor`` times the mean rows when ``df`` is spread by ``key``.

    Partitions are those of ``df.repartition(partitions, key)``, but only row counts per key are moved. The mean is over
    partitions that hold rows.
    """
    place = F.pmod(F.hash(key), F.lit(partitions))
    filled = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).groupBy(place.alias("partition_id"))
              .agg(F.sum("_rows").alias("row_count")))
    mean = filled.agg(F.avg("row_count").alias("mean_row_count"))
    return (filled.crossJoin(F.broadcast(mean)).withColumn("ratio", F.col("row_count") / F.col("mean_row_count"))
            .where(F.col("ratio") > factor).select("partition_id", "row_count", "mean_row_count", "ratio"))
