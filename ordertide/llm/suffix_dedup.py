"""Suffix dedup: bytes of long strings that start in two places of the corpus are removed.

The suffixes of a corpus are too many to sort at once, so they are sorted one bucket at a
time, and only those that can tie over the whole length are sorted at all. A difference cover
decides which: it is a small set of offsets, repeated with a fixed period, such that any
two places meet a covered offset after the same short distance. Two equal strings therefore hold
equal strings at covered offsets too. Ranking only these (one offset in eleven) leaves the
suffixes near shared ranks; they are sorted by their first bytes, and equal neighbours are repeats.

Strings are compared by 64-bit codes that are built by doubling: the code of a string is made
of the codes of its halves. Texts travel in compressed blocks, and codes in sorted,
compressed runs, so shuffles stay small and a task holds one block or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from ordertide.llm.words import free_name, mix, pieces
from ordertide.session import scratch_path, ship_package

#: Text bytes in a block, unless one text is longer.
BLOCK_BYTES = 1 << 20
#: Places whose codes are made at once; small enough for the processor's cache.
CHUNK = 1 << 17

#: Perfect difference covers by period: every distance modulo the period is a difference of two offsets.
COVERS = {
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_RUN = "bucket int, block long, part int, size int, codes binary, often binary"
_MASK = "block long, part int, bucket int, size int, mask binary"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    code = left * np.uint64(0x9E3779B97F4A7C15)
    code += right
    code ^= code >> np.uint64(29)
    return code


def prefix_codes(data: np.ndarray, length: int) -> np.ndarray:
    """A code for each string of ``length`` bytes that starts in ``data``."""
    codes, size = _BYTE_CODES[data], 1
    while 2 * size <= length:
        codes = _join(codes[:-size], codes[size:])
        size *= 2
    rest = length - size
    return mix(_join(codes[:-rest], codes[rest:]) if rest else codes)


class Block:
    """The texts of some rows, end to end, and the masks that tell which of their codes are shared."""

    def __init__(self, rows: pa.RecordBatch):
        texts = pc.fill_null(rows.column("text").cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def codes(self, length: int, chosen: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For parts of the block, the places where ``length`` bytes of one text start and their codes.

        ``chosen`` takes places and the start of the text at each, and tells which to code.
        """
        for part, begin in enumerate(range(0, len(self.data), BLOCK_BYTES)):
            places, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for low in range(begin, min(begin + BLOCK_BYTES, len(self.data) - length + 1), CHUNK):
                high = min(low + CHUNK, begin + BLOCK_BYTES, len(self.data) - length + 1)
                first, last = np.searchsorted(self.offsets, [low, high - 1], "right") - 1
                counts = np.diff(np.clip(self.offsets[first:last + 2], low, high))
                at = np.arange(low, high)
                fits = at + length <= np.repeat(self.offsets[first + 1:last + 2], counts)
                fits &= chosen(at, np.repeat(self.offsets[first:last + 1], counts))
                if fits.any():
                    places.append(at[fits])
                    codes.append(prefix_codes(self.data[low:high + length - 1], length)[fits])
            yield part, np.concatenate(places), np.concatenate(codes)

    def spread(self, places: np.ndarray, before: int, after: int) -> np.ndarray:
        """True for each byte from ``before`` bytes ahead of a place to ``after`` behind it."""
        count = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(count, np.maximum(places - before, 0), 1)
        np.add.at(count, np.minimum(places + after, len(self.data)), -1)
        return np.cumsum(count[:-1]) > 0


def _bounds(buckets: int) -> np.ndarray:
    return np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)


def _runs(block: int, part: int, codes: np.ndarray, buckets: int, drop: int) -> pa.RecordBatch:
    """The different codes of a part in sorted order, cut into buckets; ``drop`` low bits are zeroed.

    Differences of sorted codes are small, and laid out byte by byte most of them are zeros.
    """
    codes, counts = np.unique(codes >> np.uint64(drop) << np.uint64(drop), return_counts=True)
    cuts = np.r_[np.searchsorted(codes, _bounds(buckets)), len(codes)]
    rows = []
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[bucket], cuts[bucket + 1])
        steps = np.diff(codes[own] >> np.uint64(drop), prepend=np.uint64(0))
        planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
        rows.append((bucket, len(steps), pa.compress(planes.tobytes(), "zstd", asbytes=True),
                     pa.compress(np.packbits(counts[own] > 1).tobytes(), "zstd", asbytes=True)))
    bucket, size, packed, often = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([
        pa.array(bucket, pa.int32()), pa.array([block] * len(rows), pa.int64()), pa.array([part] * len(rows), pa.int32()),
        pa.array(size, pa.int32()), pa.array(packed, pa.binary()), pa.array(often, pa.binary())],
        ["bucket", "block", "part", "size", "codes", "often"])


def _bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(pa.decompress(packed, -(-size // 8), "zstd"), np.uint8), count=size).astype(bool)


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams runs in order of bucket; returns a mask for each run, set for codes that occur more than once."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, group in groupby(rows, key=lambda r: r["bucket"]):
        own, codes, often = [], [], []
        for row in group:
            planes = np.frombuffer(pa.decompress(row.pop("codes"), 8 * row["size"], "zstd"), np.uint8)
            codes.append(np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64))
            often.append(_bits(row.pop("often"), row["size"]))
            own.append(row)
        merged, found = np.concatenate(codes), np.concatenate(often)
        order = np.argsort(merged)
        equal = np.flatnonzero(merged[order[1:]] == merged[order[:-1]])
        found[order[equal]] = found[order[equal + 1]] = True
        ends = np.cumsum([r["size"] for r in own])
        masks = [found[end - r["size"]:end] for r, end in zip(own, ends)]
        kept = [(r, m) for r, m in zip(own, masks) if m.any()]
        yield pa.record_batch([
            pa.array([r["block"] for r, _ in kept], pa.int64()), pa.array([r["part"] for r, _ in kept], pa.int32()),
            pa.array([bucket] * len(kept), pa.int32()), pa.array([r["size"] for r, _ in kept], pa.int32()),
            pa.array([pa.compress(np.packbits(m).tobytes(), "zstd", asbytes=True) for _, m in kept], pa.binary())],
            ["block", "part", "bucket", "size", "mask"])


def _shared(codes: np.ndarray, masks: list[dict], buckets: int, drop: int) -> np.ndarray:
    """Which codes of a part occur more than once in the corpus, by the masks of its runs."""
    kinds, place = np.unique(codes >> np.uint64(drop) << np.uint64(drop), return_inverse=True)
    cuts = np.searchsorted(kinds, _bounds(buckets))
    found = np.zeros(len(kinds), bool)
    for m in masks:
        found[cuts[m["bucket"]]:cuts[m["bucket"]] + m["size"]] = _bits(m["mask"], m["size"])
    return found[place]


class Search:
    """How strings of ``length`` bytes are found: by ranks in a difference cover, then by sorting suffixes."""

    #: Ranks only choose suffixes, so 40 bits do: a chance match costs a little sorting and changes no result.
    RANK_DROP = 24

    def __init__(self, length: int, buckets: int):
        self.length, self.buckets = length, buckets
        self.period = max(p for p in COVERS if 3 * p <= 2 * length)
        self.covered = np.zeros(self.period, bool)
        self.covered[list(COVERS[self.period])] = True

    def ranks(self, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return block.codes(self.length - self.period + 1, lambda at, start: self.covered[(at - start) % self.period])

    def suffixes(self, block: Block, masks: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The suffixes that a shared rank follows within a period."""
        near = [at[_shared(codes, [m for m in masks if m["part"] == part], self.buckets, self.RANK_DROP)]
                for part, at, codes in self.ranks(block)]
        tied = block.spread(np.concatenate([np.zeros(0, np.int64), *near]), self.period - 1, 1)
        return block.codes(self.length, lambda at, start: tied[at])

    def repeats(self, block: Block, ranks: list[dict], masks: list[dict]) -> np.ndarray:
        """Where strings start that also start elsewhere."""
        found = [at[_shared(codes, [m for m in masks if m["part"] == part], self.buckets, 0)]
                 for part, at, codes in self.suffixes(block, ranks)]
        return np.concatenate([np.zeros(0, np.int64), *found])


def _rows(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _blocks(docs: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` in compressed blocks, stored once so that a block stays the same."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in pieces(batch, limit=BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(piece)
                yield pa.record_batch([pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      ["block", "data"])
                block += 1

    path = scratch_path(docs.sparkSession, "text-blocks")
    docs.mapInArrow(run, "block long, data binary").write.parquet(path)
    return docs.sparkSession.read.schema("block long, data binary").parquet(path)


def _find(blocks: DataFrame, codes: Callable, buckets: int, drop: int, name: str) -> DataFrame:
    """Masks of the codes that ``codes(data, row)`` gives for each block, stored: ``block, <name>``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for part, _, found in codes(Block(_rows(row["data"])), row):
                    yield _runs(row["block"], part, found, buckets, drop)

    spark = blocks.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, name)
    (blocks.mapInArrow(run, _RUN).repartition(parts, "bucket").sortWithinPartitions("bucket")
     .mapInArrow(_sort_buckets, _MASK).write.parquet(path))
    found = spark.read.schema(_MASK).parquet(path)
    return found.groupBy("block").agg(F.collect_list(F.struct("part", "bucket", "size", "mask")).alias(name))


def _without(rows: pa.RecordBatch, block: Block, gone: np.ndarray) -> pa.StructArray:
    """What is left of each text, and how much went in how many runs."""
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    texts = block.offsets[:-1][np.diff(block.offsets) > 0]
    starts[texts] = gone[texts]
    removed, spans = (np.r_[0, np.cumsum(x)][block.offsets] for x in (gone, starts))
    kept = pa.Array.from_buffers(pa.large_binary(), rows.num_rows,
                                 [None, pa.py_buffer(block.offsets - removed), pa.py_buffer(block.data[~gone])])
    return pa.StructArray.from_arrays([kept.cast(pa.binary()), *map(pa.array, map(np.diff, (block.offsets, removed, spans)))],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def find_repeated_bytes(docs: DataFrame, length: int = 200, report: str = "suffix_dedup") -> DataFrame:
    """Documents with what is left of each text once repeated strings are out of it.

    Every row and column stays as it is, ``text`` too. The struct ``report`` is added: ``kept``
    (binary: the UTF-8 bytes that stay, end to end; a character may be cut), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (removed runs). A byte goes if a string of ``length`` bytes (20 or more)
    within one text covers it and also starts anywhere else, in the same text or another one. All are
    judged on the input, so every copy goes. A null text is empty. A task needs memory for its longest text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = _blocks(docs)
    # A bucket takes in codes of eight blocks on average, at most 64 MB.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 8)
    search = Search(length, buckets)
    ranks = _find(blocks, lambda block, row: search.ranks(block), buckets, search.RANK_DROP, "ranks")
    repeats = _find(blocks.join(ranks, "block"), lambda block, row: search.suffixes(block, row["ranks"]), buckets, 0, "repeats")
    output = free_name(docs, report)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rows = _rows(row["data"])
                block = Block(rows)
                found = search.repeats(block, row["ranks"], row["repeats"]) if row["repeats"] else np.zeros(0, np.int64)
                yield rows.append_column(output, _without(rows, block, block.spread(found, 0, length)))

    kind = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    schema = T.StructType([*docs.schema.fields, T.StructField(output, kind)])
    return blocks.join(ranks.join(repeats, "block"), "block", "left").mapInArrow(run, schema)
