"""Upsert (merge) of a batch into a table keyed by one or more columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.operators.silver import dedup_latest
from ordertide.sources import tables


class DuplicateKeyError(ValueError):
    """The source batch holds a key more than once, so a merge would be ambiguous."""


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           newer_by: list[str] | None = None) -> DataFrame:
    """Rows of ``target`` after merging ``source`` on ``keys``.

    By default the source wins: a matched target row is replaced, new keys are
    inserted and other target rows are kept. With ``newer_by`` a row is only
    replaced by a version that is greater in those columns (descending, NULLs
    last), so a late replay never undoes newer data. Columns present on only one
    side are kept and read NULL on the other.
    """
    if target is None:
        return source
    if newer_by is None:
        kept = target.join(source.select(*keys), keys, "left_anti")
        return kept.unionByName(source, allowMissingColumns=True)
    both = target.unionByName(source, allowMissingColumns=True)
    return dedup_latest(both, keys, newer_by)


def assert_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise DuplicateKeyError when a key occurs twice (one small aggregate job)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source repeats key {dup[0].asDict()}")


def upsert_table(spark: SparkSession, root: str, source: DataFrame, keys: list[str],
                 newer_by: list[str] | None = None, check_unique: bool = True) -> str:
    """Merge ``source`` into the versioned table at ``root``; create it when absent.

    The merged rows are written as a new complete snapshot and readers switch to
    it only once it is complete. Returns the snapshot path.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    target = tables.read_latest(spark, root)
    return tables.write_new_version(upsert(target, source, keys, newer_by), root)
