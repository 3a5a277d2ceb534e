"""How customers buy: monthly cohorts, and products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordertide.session import scratch_path

#: Baskets with more products are large. A large basket is cut into slices of so many products, which a task pairs with all others.
BASKET_SLICE = 500
#: Pairs that a task makes, about.
TASK_PAIRS = 4_000_000


def customer_retention(silver: DataFrame) -> DataFrame:
    """Per cohort and month since: customers who bought again, their share of the cohort, and revenue.

    A customer belongs to the month of their first dated order. Every month up to the latest one with
    orders has a row, also without buyers.
    """
    month = F.trunc("event_date", "month")
    active = (silver.where(F.col("event_date").isNotNull())
              .groupBy("customer_id", month.alias("month")).agg(F.sum("total_price").alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    bought = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"),
                                                         F.sum("revenue").alias("revenue"))
    months = F.months_between("month", "cohort_month").cast("int")
    last = bought.agg(F.max("month").alias("_last"))
    grid = (bought.where(F.col("month") == F.col("cohort_month"))
            .select("cohort_month", F.col("active_customers").alias("cohort_size"))
            .crossJoin(F.broadcast(last))
            .select("cohort_month", "cohort_size",
                    F.explode(F.expr("sequence(cohort_month, _last, interval 1 month)")).alias("month")))
    return (grid.join(bought, ["cohort_month", "month"], "left")
            .fillna({"active_customers": 0, "revenue": 0.0})
            .select("cohort_month", months.alias("month_number"), "cohort_size", "active_customers",
                    (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"), "revenue"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pairs(baskets: DataFrame) -> DataFrame:
    """``product, partner, reach`` for every two products of a customer; ``reach`` is the smaller number of ``large_baskets``.

    The tasks are as many as the pairs need, however few bytes the baskets have.
    """
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size"))
    pairs = sizes.agg(F.sum(F.col("_size").cast("double") * F.col("_size"))).first()[0] or 0
    tasks = int(pairs / 2 / TASK_PAIRS) + baskets.sparkSession.sparkContext.defaultParallelism
    baskets = baskets.join(sizes.select("customer_id", F.ceil(F.col("_size") / BASKET_SLICE).cast("int").alias("_slices")), "customer_id")
    left = baskets.withColumn("_slice", F.pmod(F.xxhash64("product"), "_slices").cast("int"))
    right = baskets.select("customer_id", F.col("product").alias("partner"), F.col("large_baskets").alias("_partner_large"),
                           F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    return (left.repartition(tasks, "customer_id", "_slice").join(right.repartition(tasks, "customer_id", "_slice"), ["customer_id", "_slice"])
            .where(F.col("product") < F.col("partner"))
            .select("product", "partner", F.least("large_baskets", "_partner_large").alias("reach")))


def bought_together(silver: DataFrame, n: int = 10, min_shared: int = 5) -> DataFrame:
    """For each product the ``n`` products whose buyers overlap most with its own.

    Similarity is the number of customers who bought both over those who bought either. Pairs with fewer
    than ``min_shared`` common customers don't count, so products with fewer buyers are left out before
    pairing.

    A large basket has so many pairs that most have no other customer. So it is only paired as a whole among
    products that lie in at least ``min_shared`` large baskets. Any other pair that counts also lies in a small
    basket; it is found there, and the few large baskets of its rarer product are looked up.
    """
    baskets = (silver.where((F.col("customer_id") != "UNKNOWN") & (F.col("product_id") != "UNKNOWN"))
               .select("customer_id", "product_id").distinct())
    baskets = _stored(baskets, "baskets")
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_shared)
    # Numbers are shorter than ids, and there are many pairs.
    products = _stored(buyers.withColumn("product", F.monotonically_increasing_id()), "products")
    baskets = baskets.join(products, "product_id").select("customer_id", "product")
    large = (baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > BASKET_SLICE)
             .select("customer_id", F.lit(True).alias("large")))
    baskets = baskets.join(large, "customer_id", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    in_large = baskets.groupBy("product").agg(F.count_if("large").alias("large_baskets"))
    baskets = _stored(baskets.join(in_large, "product"), "sized-baskets")
    large = baskets.where("large")

    every = F.col("reach") >= min_shared
    pairs = (_pairs(baskets.where(~F.col("large"))).unionByName(_pairs(large.where(F.col("large_baskets") >= min_shared)))
             .groupBy("product", "partner").agg(F.count(F.lit(1)).alias("found"), F.min("reach").alias("reach"))
             .where(F.col("found") + F.when(every, 0).otherwise(F.col("reach")) >= min_shared))
    pairs = _stored(pairs, "product-pairs")
    sides = baskets.select("product", "large_baskets").distinct()
    rarer = (pairs.where(~every & (F.col("reach") > 0)).join(sides, "product")
             .withColumn("_first", F.col("large_baskets") == F.col("reach"))
             .select("product", "partner", F.when(F.col("_first"), F.col("product")).otherwise(F.col("partner")).alias("_rarer"),
                     F.when(F.col("_first"), F.col("partner")).otherwise(F.col("product")).alias("_other")))
    looked_up = (rarer.join(large.select("customer_id", F.col("product").alias("_rarer")), "_rarer")
                 .join(large.select("customer_id", F.col("product").alias("_other")), ["customer_id", "_other"])
                 .groupBy("product", "partner").agg(F.count(F.lit(1)).alias("_more")))
    shared = (pairs.join(looked_up, ["product", "partner"], "left")
              .select("product", "partner", (F.col("found") + F.coalesce("_more", F.lit(0))).alias("shared_customers"))
              .where(F.col("shared_customers") >= min_shared))

    partners = products.select(F.col("product").alias("partner"), F.col("product_id").alias("partner_id"), F.col("buyers").alias("_partner_buyers"))
    both = (shared.unionByName(shared.select(F.col("partner").alias("product"), F.col("product").alias("partner"), "shared_customers"))
            .join(products, "product").join(partners, "partner")
            .withColumn("similarity", F.col("shared_customers") / (F.col("buyers") + F.col("_partner_buyers") - F.col("shared_customers"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("shared_customers"), "partner_id")
    return (both.withColumn("partner_rank", F.row_number().over(best)).where(F.col("partner_rank") <= n)
            .select("product_id", "partner_id", "partner_rank", "shared_customers", "similarity"))
