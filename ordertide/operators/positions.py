"""Global running sums and row positions without funnelling a table through one task.

The table is range-partitioned on the ordering columns, each range computes its
own running sums, and the totals of the ranges (one row per range) give the
offsets that turn local sums into global ones. Equal ordering keys always fall
in the same range, so the result equals a single sorted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordertide.session import checkpoint_root


def running_sums(df: DataFrame, order_cols: list[str], sum_cols: list[str],
                 num_ranges: int | None = None) -> DataFrame:
    """Add ``<c>_cum``: the inclusive running sum of each ``sum_cols`` in global order.

    Rows with equal ordering keys receive cumulative values in an arbitrary but
    fixed order among themselves. The ranged table is checkpointed so that both
    uses see one and the same partitioning, also after a lost executor.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order_cols])
              .withColumn("_range", F.spark_partition_id()))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumns({f"_{c}_local": F.sum(c).over(local) for c in sum_cols})
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}_total") for c in sum_cols])
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_{c}_total").over(prior), F.lit(0))
                                        .alias(f"_{c}_offset") for c in sum_cols])
    out = with_local.join(F.broadcast(offsets), "_range")
    return out.select(*df.columns, *[(F.col(f"_{c}_local") + F.col(f"_{c}_offset"))
                                     .alias(f"{c}_cum") for c in sum_cols])


def row_positions(df: DataFrame, order_cols: list[str], num_ranges: int | None = None) -> DataFrame:
    """Add ``_position``, 1-based, in global order of ``order_cols``."""
    out = running_sums(df.withColumn("_one", F.lit(1)), order_cols, ["_one"], num_ranges)
    return out.withColumnRenamed("_one_cum", "_position").drop("_one")
