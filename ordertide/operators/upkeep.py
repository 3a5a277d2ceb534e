"""Table upkeep on plain Parquet: version history, time travel, compaction, layout, expiry.

A history table is append-only: every upserted batch adds its rows with
``_version`` and ``_committed_at``. Snapshots, listings and expiry are ordinary
filters, windows and aggregates over it. Rewrites always go to a new folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ordertide.functions.timestamps import utc_date
from ordertide.operators.positions import running_sums
from ordertide.operators.quality import check_constraints, order_constraints
from ordertide.operators.silver import FILL_DEFAULTS, build_silver, dedup_latest
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources import tables


def batch_history(bronze: DataFrame, batch_of: Column | None = None, replaced: bool = False) -> DataFrame:
    """History rows of a sequence of batches, each cleaned and deduplicated on its own.

    ``batch_of`` assigns each record to a batch (default: the UTC date of its
    ingestion time). Batches are numbered 1, 2, ... in batch order and committed
    at their latest ingestion time. One pass computes what applying the batches
    one after another would append.

    With ``replaced`` each row also tells in ``_replaced_at`` when the order's next
    version was committed (NULL for its latest), which lets ``expire_versions`` drop
    rows without comparing them again. Batches must then be committed in their order.
    """
    batch_of = batch_of if batch_of is not None else utc_date(F.col("ingestion_timestamp"))
    tagged = bronze.withColumn("_batch", batch_of)
    commits = tagged.groupBy("_batch").agg(F.max("ingestion_timestamp").alias("_committed_at"))
    numbered = commits.select("_batch", "_committed_at",
                              F.row_number().over(Window.orderBy("_batch")).cast("long").alias("_version"))

    def versions(records: DataFrame, placed_by: str | None = None) -> DataFrame:
        cleaned = build_silver(records, keys=["_batch", "order_id"], placed_by=placed_by)
        return (cleaned.join(F.broadcast(numbered), "_batch")
                .select(*ORDER_COLUMNS, "_version", "_committed_at"))

    if not replaced:
        return versions(tagged)
    # Records without an id are all one order: only their latest of each batch may meet in one task.
    no_id = F.coalesce("order_id", F.lit(FILL_DEFAULTS["order_id"])) == FILL_DEFAULTS["order_id"]
    next_commit = F.lead("_committed_at").over(Window.partitionBy("order_id").orderBy("_version"))
    return (versions(tagged.where(~no_id), "order_id").withColumn("_replaced_at", next_commit)
            .unionByName(versions(tagged.where(no_id)).withColumn("_replaced_at", next_commit)))


def snapshot_as_of(history: DataFrame, keys: list[str] | None = None, version: int | None = None,
                   timestamp: datetime | str | None = None) -> DataFrame:
    """The table as it stood at ``version`` or at ``timestamp`` (default: latest)."""
    keys = keys or ["order_id"]
    rows = history
    if version is not None:
        rows = rows.where(F.col("_version") <= F.lit(version))
    if timestamp is not None:
        rows = rows.where(F.col("_committed_at") <= F.lit(timestamp).cast("timestamp"))
    latest = dedup_latest(rows, keys, ["_version"])
    return latest.select(*[c for c in history.columns if c not in ("_version", "_committed_at", "_replaced_at")])


def table_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` versions, newest first, with commit time and rows written."""
    return (history.groupBy("_version")
            .agg(F.max("_committed_at").alias("_committed_at"), F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("_version").desc()).limit(n))


def expire_versions(history: DataFrame, now: datetime, retain_hours: int = 168,
                    keys: list[str] | None = None) -> DataFrame:
    """Rows a snapshot within the retention period can still need.

    Keeps everything committed after ``now - retain_hours`` plus, per key, the
    newest row committed at or before that cutoff. A history with ``_replaced_at``
    (per order) is only filtered; the column is left out of the result.
    """
    keys = keys or ["order_id"]
    cutoff = F.lit(now - timedelta(hours=retain_hours)).cast("timestamp")
    if "_replaced_at" in history.columns and keys == ["order_id"]:
        return history.where(F.col("_replaced_at").isNull() | (F.col("_replaced_at") > cutoff)).drop("_replaced_at")
    history = history.drop("_replaced_at")
    recent = history.where(F.col("_committed_at") > cutoff)
    old = history.where(~(F.col("_committed_at") > cutoff))
    return recent.unionByName(dedup_latest(old, keys, ["_version"]))


def constraint_report(batches: DataFrame, batch_col: str = "batch_date",
                      constraints: dict[str, Column] | None = None) -> DataFrame:
    """Per batch: rows, violations of each rule (NULL violates) and whether it is accepted."""
    constraints = constraints or order_constraints()
    agg = batches.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"{name}_violations")
          for name, rule in constraints.items()])
    ok = reduce(lambda a, b: a & b, [F.col(f"{n}_violations") == 0 for n in constraints])
    return agg.withColumn("accepted", ok)


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """File count and bytes of a stored table (data files only, all sub-folders).

    This reads the file listing only, never the data.
    """
    sizes = [size for _, size in _all_files(spark, path)]
    return spark.range(1).select(
        F.lit(path).alias("table_path"), F.lit(len(sizes)).cast("long").alias("file_count"),
        F.lit(sum(sizes)).cast("long").alias("total_bytes"),
        F.lit(min(sizes) if sizes else None).cast("long").alias("min_file_bytes"),
        F.lit(max(sizes) if sizes else None).cast("long").alias("max_file_bytes"))


def compact_table(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the table at ``src`` into ``dst`` as files of about ``target_bytes``.

    There are at most as many files as the input size holds targets, rounded down. Each
    takes in whole small files, so no row is shuffled and rows keep their neighbours, which
    they compress well with. ``dst`` is written in full before it is returned; readers
    switch to it afterwards.
    """
    total = sum(size for _, size in _all_files(spark, src))
    n_files = max(1, total // target_bytes)
    packing = spark.newSession()  # the caller's session keeps its own read settings
    packing.conf.set("spark.sql.files.maxPartitionBytes", -(-total // n_files) or target_bytes)
    packing.conf.set("spark.sql.files.minPartitionNum", 1)
    packing.conf.set("spark.sql.files.openCostInBytes", 0)
    tables.write_parquet(packing.read.parquet(src).coalesce(n_files), dst)
    return dst


def _all_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    hfs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = hfs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def _quantile_code(df: DataFrame, col: str, bits: int) -> Column:
    """Which of ``2 ** bits`` parts of the rows, in order of ``col``, a value lies in; NULL lies in the last.

    A value that fills several parts is dealt over them by a hash of the row, so all parts hold about the same
    number of rows. The parts' first values, the only rows that reach the driver, become an array in the
    expression, so ``df`` needs no join.
    """
    parts = 2 ** bits
    placed = running_sums(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")), [col], ["_n"])
    total = placed.agg(F.max("_n_cum").alias("_all"))
    firsts = (placed.crossJoin(F.broadcast(total))
              .groupBy(F.floor((F.col("_n_cum") - F.col("_n")) * F.lit(parts) / F.col("_all")).alias("part"))
              .agg(F.min(col).alias("first")).orderBy("part").collect())
    last = F.lit(parts - 1)
    if not firsts:
        return last.cast("long")
    starts = [int(r["part"]) for r in firsts]
    bounds = F.array(*[F.lit(r["first"]) for r in firsts])
    at = F.size(F.filter(bounds, lambda first: first <= F.col(col))) - 1
    widths = F.array(*[F.lit(b - a) for a, b in zip(starts, starts[1:] + [parts])])
    code = F.get(F.array(*map(F.lit, starts)), at) + F.pmod(F.xxhash64(F.lit(col), *df.columns), F.get(widths, at))
    return F.when(F.col(col).isNull(), last).otherwise(code).cast("long")


def z_value(a: Column, b: Column, bits: int = 16) -> Column:
    """Interleave the low ``bits`` bits of two codes into one Morton (z-order) value."""
    terms = []
    for i in range(bits):
        terms.append(F.shiftleft(F.shiftright(a, i).bitwiseAND(F.lit(1)), 2 * i + 1))
        terms.append(F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), 2 * i))
    return reduce(lambda x, y: x.bitwiseOR(y), terms)


def zorder_table(df: DataFrame, cols: tuple[str, str] = ("region", "event_date"),
                 n_files: int = 8, bits: int = 6) -> DataFrame:
    """Rows clustered on a z-order of two columns, ready to be written as ``n_files`` files.

    Each range of the z-value covers a narrow range of both columns, so Parquet
    min/max statistics let filters on either column skip most files.
    """
    first, second = cols
    z = z_value(_quantile_code(df, first, bits), _quantile_code(df, second, bits), bits)
    return (df.withColumns({"_z": z, "_spread": F.xxhash64(*df.columns)})
            .repartitionByRange(n_files, "_z", "_spread").sortWithinPartitions("_z", first, second)
            .drop("_z", "_spread"))


def write_zordered(df: DataFrame, dst: str, cols: tuple[str, str] = ("region", "event_date"),
                   n_files: int = 8) -> str:
    zorder_table(df, cols, n_files).write.mode("errorifexists").parquet(dst)
    return dst
