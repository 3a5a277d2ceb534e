"""Parallel reads of a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_dimension(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower_bound: str | int, upper_bound: str | int, partitions: int = 4,
                        fetch_size: int = 10000, properties: dict[str, str] | None = None
                        ) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries over ``partition_column``.

    The bounds only set the stride of the ranges; rows outside them (and NULLs)
    are still read by the first and last partition. ``fetch_size`` rows are
    fetched per round trip.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(partitions))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """(min, max) of ``column``, computed by the database in one pushed-down query."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    row = reader.load().first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], \
        row["HI"] if "HI" in row.asDict() else row["hi"]
