"""Line dedup: lines that many documents share stay in one of them only.

Lines are compared by a 128-bit hash of the stripped, lower-cased line. The hashes
are range-partitioned and sorted by document, latest first, and then by position; a
partition is streamed once, the first document of each run of equal hashes keeps the
line and the others lose it. What comes back is a compressed bitmap per document,
never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.words import free_name, map_pieces, text_key
from ordertide.session import scratch_path, ship_package

_LINE = "high long, low long, doc_id long, key long, line int"
_NO_ID = np.iinfo(np.int64).min


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line with a key of at least ``min_chars`` code points."""
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        codes, rows, lines = [], [], []
        for row, text in enumerate(piece.column("text").to_pylist()):
            for at, line in enumerate((text or "").split("\n")):
                if len(line) >= min_chars and len(line := line.strip(" \t\n\x0b\x0c\r")) >= min_chars:
                    codes.append(xxhash.xxh3_128_digest(line.encode().lower()))  # of bytes, lower() changes A-Z only
                    rows.append(row)
                    lines.append(at)
        halves = np.frombuffer(b"".join(codes), np.int64).reshape(-1, 2)
        rows = pa.array(rows, pa.int32())
        return pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), piece.column("doc_id").take(rows),
                                piece.column("key").take(rows), pa.array(lines, pa.int32())],
                               ["high", "low", "doc_id", "key", "line"])

    return map_pieces(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("key")),
                      work, _LINE)


def _judge(rows: pa.Table, min_docs: int, first: bool, last: bool) -> pa.Table:
    """Of whole runs, the lines to drop: those beyond a run's first document if it has enough documents.

    The first and the last run of a partition may go on in its neighbours. All their lines
    are returned, with the partition's number and the rank of their document in the run.
    """
    high, low = (rows.column(c).to_numpy() for c in ("high", "low"))
    docs = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
    new_run, new_doc = np.ones(len(high), bool), np.ones(len(high), bool)
    new_run[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_doc[1:] = new_run[1:] | (docs[1:] != docs[:-1])
    run, count = np.cumsum(new_run) - 1, np.cumsum(new_doc)
    starts = np.flatnonzero(new_run)
    rank = count - count[starts][run] + 1
    total = np.diff(np.r_[count[starts], count[-1:] + 1])[run]
    edge = (first & (run == 0)) | (last & (run == run[-1]))
    part = pa.array(np.full(len(run), TaskContext.get().partitionId(), np.int32), mask=~edge)
    return (rows.append_column("part", part).append_column("rank", pa.array(rank.astype(np.int32)))
            .filter(pa.array(edge | ((total >= min_docs) & (rank > 1)))))


def _stream_runs(min_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_run, first = [], None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low = batch.column("high").to_numpy(), batch.column("low").to_numpy()
            end = high[-1], low[-1]
            if end != open_run:
                rows = pa.Table.from_batches([*held, batch])
                cut = rows.num_rows - int(np.count_nonzero((high == end[0]) & (low == end[1])))
                if cut:
                    yield from _judge(rows.slice(0, cut), min_docs, first, False).to_batches()
                    first = False
                held, open_run = rows.slice(cut).to_batches(), end
            else:
                held.append(batch)
        if held:
            yield from _judge(pa.Table.from_batches(held), min_docs, first, True).to_batches()

    return run


def _pack(lines: list[int]) -> bytes:
    keep = np.ones(-(-(max(lines) + 1) // 8) * 8, np.uint8)
    keep[lines] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines that documents keep: ``doc_id, key, keep_bitmap``.

    A line counts if it has ``min_chars`` code points once blanks at both ends are
    stripped; A-Z are lower-cased. Those found in at least ``min_docs`` documents stay only
    in the largest ``doc_id``, with all their repeats there. A bitmap (zlib, one bit per
    line, 1: keep) ends with the last dropped line; documents that lose nothing have no row.
    Rows that share a ``doc_id`` count as one document, null ids as one that sorts last;
    ``key`` is the text's hash and tells such rows apart.
    """
    spark = docs.sparkSession
    lines = scratch_path(spark, "line-hashes")
    _line_hashes(docs, min_chars).write.parquet(lines)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["high", "low", F.desc_nulls_last("doc_id")]
    repeats = scratch_path(spark, "repeated-lines")
    (spark.read.schema(_LINE).parquet(lines)
     .repartitionByRange(parts, *order).sortWithinPartitions(*order, "key", "line")
     .mapInArrow(_stream_runs(min_docs), f"{_LINE}, part int, rank int").write.parquet(repeats))
    found = spark.read.schema(f"{_LINE}, part int, rank int").parquet(repeats)
    # At most two runs of each partition touch its edges, so this table has at most two rows for each partition.
    runs = (found.filter("part is not null").groupBy("high", "low", "part").agg(F.max("rank").alias("docs"))
            .groupBy("high", "low").agg(F.sum("docs").alias("total"), F.min("part").alias("first_part"))
            .filter(F.col("total") >= min_docs))
    split = (found.filter("part is not null").join(F.broadcast(runs), ["high", "low"])
             .filter("part > first_part or rank > 1"))
    columns = ["doc_id", "key", "line"]
    dropped = (found.filter("part is null").select(*columns).unionAll(split.select(*columns))
               .groupBy("doc_id", "key").agg(F.collect_set("line").alias("lines")))
    ship_package(spark)

    @F.arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        return pa.array([_pack(lines) for lines in rows.to_pylist()], pa.binary())

    return dropped.select("doc_id", "key", pack("lines").alias("keep_bitmap"))


def _apply(text: str | None, bitmap: bytes | None) -> dict:
    lines = (text or "").split("\n")
    if bitmap is None:
        return {"text": text or "", "n_lines": len(lines), "n_dropped": 0}
    keep = np.ones(len(lines), np.uint8)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
    keep[:len(bits)] = bits
    return {"text": "\n".join(compress(lines, keep.tolist())), "n_lines": len(lines),
            "n_dropped": int(len(lines) - keep.sum())}


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        report: str = "line_dedup") -> DataFrame:
    """Documents without the lines that other documents keep (see ``keep_bitmaps``).

    Every row and column stays; ``text`` is replaced (null becomes empty, which has one empty
    line) and a struct ``report`` with ``n_lines`` and ``n_dropped`` is added.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    names = {c: free_name(docs, f"_{c}") for c in bitmaps.columns}
    bitmaps = bitmaps.withColumnsRenamed(names)

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def apply(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array([_apply(t.as_py(), m.as_py()) for t, m in zip(texts, masks)],
                        pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    result = free_name(docs, report)
    joined = docs.join(bitmaps, F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"]))
                       & (text_key() == F.col(names["key"])), "left")
    return (joined.withColumn(result, apply("text", names["keep_bitmap"])).drop(*names.values())
            .withColumn("text", F.col(result)["text"])
            .withColumn(result, F.col(result).dropFields("text")))
