"""Word scanning over whole Arrow text columns with numpy.

Words are cut, optionally lower-cased (A-Z only) and hashed in one pass over the
bytes of a batch, so no Python object is made per word. Spans of words are hashed
from running sums in constant time each, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ordertide.session import ship_package

#: Batches are worked through in pieces of about this many text bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 18

#: True for bytes that separate words: the blank and \x09-\x0D.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
#: True for every ASCII byte that is neither a letter nor a digit, so punctuation separates words too.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The base and its inverse modulo 2**64, raised to 0 .. n - 1."""
    global _powers
    if _powers.shape[1] < n:
        table = np.ones((2, n), np.uint64)
        table[0, 1:], table[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


class SpanHashes:
    """64-bit hashes of any spans of a sequence: equal spans get equal hashes wherever they lie."""

    def __init__(self, values: np.ndarray):
        table = _power_table(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * table[0, :len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64) * np.uint64(_BASE)
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts] ^ lengths)


@dataclass
class Words:
    """The words of some rows: ``rows[i]:rows[i + 1]`` are those of row i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> SpanHashes:
        """Hashes of spans of bytes."""
        return SpanHashes(_BYTE_CODES[self.data])

    def codes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return self.hashes()(self.starts, self.ends)

    def row_ends(self) -> np.ndarray:
        """For each word, the index after the last word of its row."""
        return np.repeat(self.rows[1:], np.diff(self.rows))

    def windows(self, size: int) -> np.ndarray:
        """Indices of the words at which ``size`` consecutive words of one row start."""
        at = np.arange(len(self.starts))
        return at[at + size <= self.row_ends()]


def scan(texts: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Cut texts (null: none) into words: maximal runs of bytes that are no separators."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside & first[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & first[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` text bytes each, or a single row that is longer."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = done = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
        yield batch.slice(at, upto - at)
        at, done = upto, total[upto - 1]


def map_pieces(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               limit: int = PIECE_BYTES) -> DataFrame:
    """Apply ``work`` to every piece of the rows' ``text`` on the executors."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, limit=limit):
                yield work(piece)

    return df.mapInArrow(run, schema)


def text_key() -> Column:
    """With ``doc_id``, names a row by its content: repeated rows share it, other texts of one id do not."""
    return F.xxhash64("text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
