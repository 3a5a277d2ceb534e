"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared only if they share a seed, a short run of
equal words. The longest common stretches are then marked one after another, never
overlapping and in any order, so an item whose parts were moved around still counts as
covered. Words are runs of letters and digits in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.words import PUNCTUATION, SpanHashes, pieces, scan
from ordertide.session import ship_package

#: Items held by the executors at once; larger benchmarks are compared in several blocks.
BLOCK_ITEMS = 50_000
MATCHES = "array<struct<item_id:long,coverage:double>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))


def _free_windows(free: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words of which none is marked."""
    taken = np.r_[0, np.cumsum(~free)]
    return np.flatnonzero(taken[size:] == taken[:len(taken) - size]) if size < len(taken) else np.zeros(0, int)


def tile(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """Words of ``item`` covered by tiles of at least ``least`` words that also stand in ``text``."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    item_hashes, text_hashes = SpanHashes(item), SpanHashes(text)

    def common(size: int) -> tuple[np.ndarray, ...]:
        a, b = _free_windows(free_item, size), _free_windows(free_text, size)
        left, right = item_hashes(a, a + size), text_hashes(b, b + size)
        return a, b, left, right, np.intersect1d(left, right)

    longest = min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest  # a common stretch contains shorter ones, so bisection finds the longest
        while low < high:
            size = (low + high + 1) // 2
            low, high = (size, high) if len(common(size)[-1]) else (low, size - 1)
        if low < least:
            break
        a, b, left, right, shared = common(low)
        for code in shared:
            places = iter(b[right == code])
            for start in a[left == code]:
                if free_item[start:start + low].all():
                    at = next((p for p in places if free_text[p:p + low].all()), None)
                    if at is None:
                        break
                    free_item[start:start + low] = free_text[at:at + low] = False
        longest = low
    return int((~free_item).sum())


class ItemSeeds:
    """Benchmark items with a sorted list of their seeds."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        words = scan(pc.utf8_lower(pa.array([text for _, text in items], pa.large_string())), PUNCTUATION)
        self.ids, self.least, self.codes, self.rows = [i for i, _ in items], least, words.codes(), words.rows
        starts = words.windows(least)
        seeds = SpanHashes(self.codes)(starts, starts + least)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owners = (np.searchsorted(self.rows, starts, "right") - 1)[order]

    def match(self, texts: pa.Array, threshold: float) -> pa.Array:
        """For each text, the items it covers to at least the threshold."""
        words = scan(pc.utf8_lower(texts), PUNCTUATION)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        codes, starts = words.codes(), words.windows(self.least)
        hashes = SpanHashes(codes)(starts, starts + self.least)
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        hits = np.flatnonzero(last > first)
        owner = np.concatenate([self.owners[a:b] for a, b in zip(first[hits], last[hits])] or [np.zeros(0, int)])
        at = np.repeat(starts[hits], (last - first)[hits])
        row = np.searchsorted(words.rows, at, "right") - 1
        pairs, which = np.unique(np.stack([row, owner]), axis=1, return_inverse=True)
        for k, (r, o) in enumerate(pairs.T):
            # Every tile consists of seeds, so the words outside them are left out, with a gap in their place.
            near = np.unique(at[which.ravel() == k][:, None] + np.arange(self.least))
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            text = np.insert(codes[near], gaps, np.arange(len(gaps), dtype=np.uint64))
            item = self.codes[self.rows[o]:self.rows[o + 1]]
            coverage = tile(item, text, self.least) / len(item)
            if coverage >= threshold:
                out[r].append({"item_id": self.ids[o], "coverage": coverage})
        return pa.array(out, _MATCH_TYPE)


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: int = 5, threshold: float = 0.5,
                       output: str = "benchmark_items") -> DataFrame:
    """Add the benchmark items (``item_id, coverage``) that each whole text contains.

    An item counts if tiles of at least ``least`` words cover ``threshold`` of its words. Items
    with fewer words than that, or without id or text, match nothing; neither do null texts.
    A column that is already named ``output`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)

    def block(number: int):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        shared = spark.sparkContext.broadcast(ItemSeeds([tuple(r) for r in own.collect()], least))

        @F.arrow_udf(MATCHES)
        def match(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                batch = pa.record_batch([pc.fill_null(batch, "")], ["text"])
                parts = [shared.value.match(p.column("text"), threshold) for p in pieces(batch)]
                yield pa.concat_arrays(parts) if parts else pa.array([], _MATCH_TYPE)

        return match("text")

    found = reduce(F.concat, map(block, range(blocks)), F.array().cast(MATCHES))
    return docs.withColumn(output, found)
