"""Layer tables stored as Parquet: read, overwrite, append, partitioned and versioned writes.

A *versioned table* is a folder of complete snapshots ``v00000001``,
``v00000002``, ... each finished with Spark's ``_SUCCESS`` marker. Writers add a
new snapshot and never touch the one being read; readers take the newest
complete snapshot, so a failed or half-written job is invisible. This gives
upserts and rewrites a safe switch-over without a table format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ordertide.sources import fs

_VERSION_PREFIX = "v"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, path_or_name: str, merge_schema: bool = False) -> DataFrame:
    """Scan a table by path (anything with a '/' or a scheme) or by catalog name.

    A path holding versioned snapshots reads its newest complete snapshot.
    """
    if "/" in path_or_name or ":" in path_or_name:
        path = latest_path(spark, path_or_name) or path_or_name
        reader = spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(path)
    return spark.table(path_or_name)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` to the new folder ``path`` with zstd, which takes about a quarter less space than the default."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def overwrite_table(df: DataFrame, target: str) -> str:
    """Replace the rows and schema of a table given by path or catalog name.

    A path table gets a new complete snapshot that readers switch to; earlier
    snapshots are left in place. Returns the path read from now on (or the name).
    """
    if "/" in target or ":" in target:
        return write_new_version(df, target)
    df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(target)
    return target


def append_table(df: DataFrame, target: str, merge_schema: bool = False) -> None:
    """Append rows to a table given by path or catalog name.

    With ``merge_schema`` the appended rows may bring new columns; readers of a
    path table then use ``read_table(..., merge_schema=True)`` and older rows
    read NULL in them. Without it, a column mismatch is an error.
    """
    if "/" in target or ":" in target:
        if not merge_schema and fs.exists(df.sparkSession, target):
            existing = df.sparkSession.read.parquet(target).columns
            if sorted(existing) != sorted(df.columns):
                raise ValueError(f"columns {df.columns} do not match {existing}; pass merge_schema=True")
        df.write.mode("append").parquet(target)
    else:
        writer = df.write.mode("append")
        if merge_schema:
            writer = writer.option("mergeSchema", "true")
        writer.saveAsTable(target)


def write_partitioned(df: DataFrame, target: str, by: str = "event_date") -> None:
    """Write one folder per value of ``by`` (NULL gets its own default folder).

    The rebalance hint lets adaptive execution split a value holding many rows
    over several tasks and files instead of funnelling it through one task.
    """
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(target)


def _version_name(n: int) -> str:
    return f"{_VERSION_PREFIX}{n:08d}"


def _complete(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number to folder name of every complete snapshot."""
    out: dict[int, str] = {}
    for name in fs.list_dirs(spark, root):
        number = name[1:].split(".", 1)[0]
        if name.startswith(_VERSION_PREFIX) and number.isdigit():
            if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
                out.setdefault(int(number), name)
    return out


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots of a versioned table, ascending."""
    return sorted(_complete(spark, root))


def version_path(spark: SparkSession, root: str, version: int) -> str | None:
    """Path of the complete snapshot ``version``, or None."""
    name = _complete(spark, root).get(version)
    return f"{root}/{name}" if name else None


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot, or None when the table does not exist."""
    done = _complete(spark, root)
    return f"{root}/{done[max(done)]}" if done else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def fresh_version_path(spark: SparkSession, root: str, version: int) -> str:
    """A folder for snapshot ``version`` that no earlier attempt has used.

    An attempt that failed half-way leaves a folder without ``_SUCCESS``; it is
    left alone and the new attempt writes beside it.
    """
    path = f"{root}/{_version_name(version)}"
    if fs.exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    return path


def write_new_version(df: DataFrame, root: str, num_files: int | None = None) -> str:
    """Write ``df`` as the next snapshot of a versioned table and return its path."""
    spark = df.sparkSession
    found = versions(spark, root)
    path = fresh_version_path(spark, root, (found[-1] if found else 0) + 1)
    out = df.repartition(num_files) if num_files else df
    return write_parquet(out, path)


def json_records(df: DataFrame, path: str) -> DataFrame:
    """Export rows as JSON records and read them back with an inferred schema.

    Nulls are written, so a column without any value is still there (as text). A table without rows
    leaves nothing to infer from and comes back with its own schema.
    """
    written = Observation("json_records")
    (df.observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
    reader = df.sparkSession.read
    return (reader if written.get.get("rows") else reader.schema(df.schema)).json(path)
