"""Substring dedup: passages that occur twice anywhere in the corpus lose all their copies.

Every window of words is led by an anchor, the smallest hash among its short word
groups, and equal windows have equal anchors. Stretches of text around an anchor that
stands in one place only are unique and go no further. The others form reference shards,
one for each anchor, with equal stretches counted once. A suffix automaton of a shard knows
how often each of its substrings occurs; streaming the stretches through it gives
matching statistics, and words of matches that reach the window length and occur
elsewhere are removed.

Sending every shard to every document would cost shards times documents, so shards
meet only the documents that hold their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.words import SpanHashes, free_name, map_pieces, pieces, scan, text_key
from ordertide.session import scratch_path, ship_package

#: Words in the groups that anchors are chosen from.
ANCHOR_WORDS = 8
#: Different stretches that one automaton takes in, which bounds a task's memory. Around the edges of very
#: frequent passages there are more; their windows are counted by hash instead.
SHARD_STRETCHES = 1000

_STRETCH = "doc_id long, key long, start int, windows int, anchor long, content long"


def _table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Maximal runs of windows with one anchor. Each window of a text lies in exactly one."""
    grams = window - ANCHOR_WORDS + 1

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(piece.column("text"))
        hashes = SpanHashes(words.codes())
        at = words.windows(window)
        starts = np.arange(max(0, len(words.starts) - ANCHOR_WORDS + 1))
        gram = hashes(starts, starts + ANCHOR_WORDS)
        # The high bits of the hash decide and the position breaks ties, leftmost first.
        bits = np.uint64(max(1, int(len(gram)).bit_length()))
        low = (gram >> bits << bits) | starts.astype(np.uint64)
        span = 1
        while 2 * span <= grams:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        lead = (np.minimum(low[at], low[at + grams - span]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(int)
        row = np.searchsorted(words.rows, at, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (lead[1:] != lead[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.r_[first, len(at)])
        begin, row = at[first], row[first]
        rows = pa.array(row)
        return pa.record_batch([
            piece.column("doc_id").take(rows), piece.column("key").take(rows),
            pa.array((begin - words.rows[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
            pa.array(gram[lead[first]].view(np.int64)),
            pa.array(hashes(begin, begin + count + window - 1).view(np.int64))],
            ["doc_id", "key", "start", "windows", "anchor", "content"])

    return map_pieces(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("key")),
                      work, _STRETCH)


class SuffixAutomaton:
    """All substrings of some word sequences and how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter strings of ``target`` that end with ``word`` after ``state`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], times: int) -> None:
        """Add a sequence that occurs ``times`` times."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
            else:
                state, new = last, self._state({}, 0, self.length[last] + 1)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    exact = self.length[target] == self.length[state] + 1
                    self.link[new] = target if exact else self._split(state, word, target)
                last = new
            self.count[last] += times

    def close(self) -> None:
        """Pass counts on to the suffixes, once all sequences are in."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[int], window: int) -> int:
        """A bit for each window of the sequence, set if it occurs more than once."""
        state = size = mask = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state, size = self.next[state].get(word, 0), size + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                size = self.length[state]
            if size >= window and self.count[state] > 1:
                mask |= 1 << (end - window)
        return mask


def _search_shards(window: int):
    """Streams stretches sorted by anchor: which windows of each occur more than once."""
    def search(rows: list[dict]) -> pa.RecordBatch:
        own = {r["content"]: r for r in rows}
        automaton = SuffixAutomaton()
        words = {c: np.frombuffer(r["words"], np.uint64).tolist() for c, r in own.items()}
        for content, row in own.items():
            automaton.add(words[content], row["times"])
        automaton.close()
        masks = [automaton.repeated(w, window) for w in words.values()]
        return pa.record_batch([pa.array([rows[0]["anchor"]] * len(own), pa.int64()), pa.array(list(own), pa.int64()),
                                pa.array(masks, pa.int64())], ["anchor", "content", "mask"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["anchor"] != row["anchor"]:
                    yield search(held)
                    held = []
                held.append(row)
        if held:
            yield search(held)

    return run


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows of ``window`` words start that occur anywhere else: ``doc_id, key, starts``.

    ``starts`` holds structs of ``start`` (a word's position) and ``mask`` (bit i: the window at
    start + i is repeated). ``key`` is the text's hash; rows that share both are copies and count
    as such. ``window`` may be 9 to 70 words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stretches = _table(spark, _stretches(docs, window), "stretches")
    kinds = stretches.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "key", "start", "windows")).alias("at"))
    kinds = _table(spark, kinds, "stretch-kinds")
    shards = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("total")).filter("total > 1")
    kinds = kinds.join(shards, "anchor")
    # Stretches that are all alike are repeated throughout.
    alike = kinds.filter("kinds = 1").select(
        "anchor", "content", (F.expr("shiftleft(1L, at.windows)") - 1).alias("mask"))

    wanted = (kinds.filter("kinds > 1")
              .select(F.col("at.doc_id").alias("_id"), F.col("at.key").alias("_key"), F.struct(
                  "anchor", "content", "times", "kinds", "at.start", "at.windows").alias("part"))
              .groupBy("_id", "_key").agg(F.collect_list("part").alias("parts")))
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))).select("text", "parts")

    def spell(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(piece.column("text"))
        codes, parts = words.codes(), piece.column("parts")
        flat = parts.flatten()
        counts = np.diff(parts.offsets.to_numpy())
        begin = np.repeat(words.rows[:-1], counts) + flat.field("start").to_numpy()
        end = begin + flat.field("windows").to_numpy() + window - 1
        spelt = pa.array([codes[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
        names = ["anchor", "content", "times", "kinds"]
        return pa.record_batch([*[flat.field(n) for n in names], spelt], [*names, "words"])

    spelt = _table(spark, map_pieces(texts, spell, "anchor long, content long, times long, kinds long, words binary"),
                   "shards")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = (spelt.filter(F.col("kinds") <= SHARD_STRETCHES).repartition(parts, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_search_shards(window), "anchor long, content long, mask long"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                at = np.arange(len(words) - window + 1)
                n = len(at)
                yield pa.record_batch([pa.array([row["anchor"]] * n, pa.int64()), pa.array([row["content"]] * n, pa.int64()),
                                       pa.array([row["times"]] * n, pa.int64()), pa.array(at.astype(np.int32)),
                                       pa.array(SpanHashes(words)(at, at + window).view(np.int64))],
                                      ["anchor", "content", "times", "at", "code"])

    large = (spelt.filter(F.col("kinds") > SHARD_STRETCHES).dropDuplicates(["anchor", "content"])
             .mapInArrow(hashes, "anchor long, content long, times long, at int, code long"))
    often = large.groupBy("anchor", "code").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor", "code")
    counted = (large.join(often, ["anchor", "code"]).groupBy("anchor", "content")
               .agg(F.expr("bit_or(shiftleft(1L, at))").alias("mask")))
    masks = _table(spark, alike.unionAll(small).unionAll(counted).filter("mask != 0"), "repeated-windows")
    return (stretches.join(masks, ["anchor", "content"]).groupBy("doc_id", "key")
            .agg(F.collect_list(F.struct("start", "mask")).alias("starts")))


def _keep(text: str | None, starts: list[dict] | None, window: int) -> dict:
    words = (text or "").encode().split()  # of bytes, split() cuts at the blank and \x09-\x0D only
    gone = np.zeros(len(words) + 1, np.int64)
    for part in starts or []:
        at = part["start"] + np.flatnonzero([part["mask"] >> i & 1 for i in range(part["mask"].bit_length())])
        np.add.at(gone, at, 1)
        np.add.at(gone, at + window, -1)
    keep = np.cumsum(gone)[:-1] == 0
    return {"text": b" ".join(compress(words, keep.tolist())).decode(), "n_words": len(words),
            "n_removed": int(len(words) - keep.sum())}


def remove_repeats(docs: DataFrame, window: int = 35, report: str = "substring_dedup") -> DataFrame:
    """Documents without the words of repeated windows; what stays is joined by single blanks.

    Every row and column stays; ``text`` is replaced (null: empty) and a struct ``report`` with
    ``n_words`` (before) and ``n_removed`` is added. Windows are judged on the input, so all
    copies go, also within one text.
    """
    found = repeated_windows(docs, window)
    names = {c: free_name(docs, f"_{c}") for c in found.columns}
    found = found.withColumnsRenamed(names)
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(texts: pa.Array, starts: pa.Array) -> pa.Array:
        parts = [pa.array([_keep(t, s, window) for t, s in zip(p.column("text").to_pylist(), p.column("starts").to_pylist())],
                          kind) for p in pieces(pa.record_batch([texts, starts], ["text", "starts"]))]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    output = free_name(docs, report)
    return (docs.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"]))
                      & (text_key() == F.col(names["key"])), "left")
            .withColumn(output, keep("text", names["starts"])).drop(*names.values())
            .withColumn("text", F.col(output)["text"])
            .withColumn(output, F.col(output).dropFields("text")))
