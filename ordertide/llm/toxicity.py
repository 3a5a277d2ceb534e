"""Toxicity by nearest labelled examples under TF-IDF cosine.

All terms of the examples span the vector space, so every text with a known word has
neighbours. Terms weigh more the more surprisingly often they stand in toxic examples, so
ordinary words don't hide a match. Each text is compared with all examples through an inverted
index. The neighbours vote by similarity and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.words import PUNCTUATION, Words, map_pieces, pieces, scan
from ordertide.session import ship_package

#: A term is the beginning of a word, of so many bytes at most, which inflected forms share.
STEM = 8
#: Terms in more than this share of the examples are common.
COMMON = 0.05
#: Texts that are searched together.
TOGETHER = 64
SCORE = "score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>"
_SCORE_TYPE = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])


def _term_counts(words: Words, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Rows, terms and counts of a piece's words; with ``known`` (sorted) only its terms, by position."""
    rows = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    codes = words.hashes()(words.starts, np.minimum(words.ends, words.starts + STEM))
    if known is not None:
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = known[at] == codes
        rows, codes = rows[found], at[found]
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])
    starts = np.flatnonzero(new)
    return rows[starts], codes[starts], np.diff(np.r_[starts, len(rows)])


class NeighbourIndex:
    """Labelled examples as unit vectors over all their terms, in an inverted index.

    Terms of many examples are kept as rows of a matrix, which multiply faster than long lists of postings.
    """

    def __init__(self, doc_ids: np.ndarray, toxic: np.ndarray, terms: np.ndarray, example: np.ndarray, term: np.ndarray,
                 count: np.ndarray, neighbours: int):
        """``example``, ``term`` (its place in the sorted ``terms``) and ``count`` hold one entry for each term of an example.

        There are millions of entries, so what is as long as they are stays narrow and few.
        """
        self.doc_ids, self.toxic, self.neighbours, self.terms = doc_ids, toxic, neighbours, terms
        self.prior = float(toxic.mean()) if len(toxic) else 0.0
        order = np.argsort(term, kind="stable")
        self.example, count = example[order], count[order]
        del order
        df = np.bincount(term, minlength=len(terms))
        self.bounds = np.r_[0, np.cumsum(df)]
        marks = np.add.reduceat(toxic[self.example], self.bounds[:-1]) if len(terms) else df
        idf = np.log((1 + len(doc_ids)) / (1 + df)) + 1
        self.importance = (idf * np.sqrt(1 + _surprise(marks, df, self.prior))).astype(np.float32)
        weight = (1 + np.log(np.arange(1, count.max(initial=0) + 1))).astype(np.float32)[count - 1]
        weight *= np.repeat(self.importance, df)
        length = np.zeros(len(doc_ids))
        for start in range(0, len(weight), 1 << 18):
            part = slice(start, start + (1 << 18))
            np.add.at(length, self.example[part], (weight[part] ** 2).astype(float))
        weight /= np.sqrt(length).astype(np.float32)[self.example]
        self.weight = weight
        common = np.flatnonzero(df > COMMON * len(doc_ids))
        self.row = np.full(len(df), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(doc_ids)), np.float32)
        for row, (start, end) in enumerate(zip(self.bounds[common], self.bounds[common + 1])):
            self.matrix[row, self.example[start:end]] = weight[start:end]

    def search(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples of ``size`` texts and their cosines, best first; ``rows`` ascend."""
        query = (1 + np.log(counts)).astype(np.float32) * self.importance[terms]
        query /= np.sqrt(np.bincount(rows, query ** 2, size)).astype(np.float32)[rows]
        common = self.row[terms] >= 0
        dense = np.zeros((size, len(self.matrix)), np.float32)
        dense[rows[common], self.row[terms[common]]] = query[common]
        cosines = dense @ self.matrix
        rows, terms, query = rows[~common], terms[~common], query[~common]
        bounds = np.searchsorted(rows, np.arange(size + 1))
        for row, (first, last) in enumerate(zip(bounds, bounds[1:])):
            starts, ends = self.bounds[terms[first:last]], self.bounds[terms[first:last] + 1]
            if len(starts):
                spans = [slice(*span) for span in zip(starts.tolist(), ends.tolist())]
                weights = np.concatenate([self.weight[s] for s in spans]) * np.repeat(query[first:last], ends - starts)
                cosines[row] += np.bincount(np.concatenate([self.example[s] for s in spans]), weights, len(self.doc_ids))
        k = min(self.neighbours, len(self.doc_ids))
        found = np.sort(np.argpartition(cosines, -k, axis=1)[:, -k:], axis=1)
        # Single precision leaves differences in the last digits, which depend on the texts searched together.
        similar = np.round(np.take_along_axis(cosines, found, 1).astype(float), 5)
        best = np.argsort(-similar, axis=1, kind="stable")
        return np.take_along_axis(found, best, 1), np.take_along_axis(similar, best, 1)

    def score(self, texts: pa.Array) -> pa.Array:
        """Votes weighted by similarity, with a tenth of a vote for the prior, so hardly similar examples don't decide."""
        scores, sizes, evidence = np.full(len(texts), self.prior), np.zeros(len(texts), int), []
        if len(self.terms):
            rows, terms, counts = _term_counts(scan(texts, PUNCTUATION, lower=True), self.terms)
            for start in range(0, len(texts), TOGETHER):
                size = min(TOGETHER, len(texts) - start)
                own = slice(*np.searchsorted(rows, [start, start + size]))
                found, similar = self.search(rows[own] - start, terms[own], counts[own], size)
                total = similar.sum(axis=1)
                scores[start:start + size] = ((similar * self.toxic[found]).sum(axis=1) + 0.1 * self.prior) / (total + 0.1)
                hits = similar > 0
                sizes[start:start + size] = hits.sum(axis=1)
                evidence.append((found[hits], similar[hits]))
        found, similar = (np.concatenate(part) for part in zip(*evidence)) if evidence else (np.zeros(0, int), np.zeros(0))
        neighbours = pa.StructArray.from_arrays(
            [pa.array(self.doc_ids[found], pa.int64()), pa.array(similar, pa.float64()), pa.array(self.toxic[found], pa.int32())],
            fields=list(_SCORE_TYPE.field("evidence").type.value_type))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), neighbours)
        return pa.StructArray.from_arrays([pa.array(scores), lists], fields=list(_SCORE_TYPE))


def _surprise(toxic: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood ratio of terms' toxic examples against the overall rate; 0 for terms that are not above it."""
    def part(seen: np.ndarray, share: float) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1) / np.maximum(n * share, 1e-9))

    return np.where(toxic > rate * n, 2 * np.maximum(part(toxic, rate) + part(n - toxic, 1 - rate), 0), 0)


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, neighbours: int = 15) -> NeighbourIndex:
    """Index labelled documents; ``labels`` has ``doc_id, toxic`` (0 or 1).

    About ``max_examples`` labelled ids, chosen by a hash, serve as examples; exact copies of a
    text count once. This bounds the index, which every executor gets. All terms of the examples are indexed.
    Ids with several labels are toxic if one is; null labels and ids are left out. Without usable labels
    every score is 0.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_examples / max(1, labels.count())
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("key"))
             .agg(F.min(F.struct("doc_id", "text")).alias("row"), F.max("toxic").cast("int").alias("toxic"))
             .select("row.doc_id", "row.text", "toxic"))

    def count(piece: pa.RecordBatch) -> pa.RecordBatch:
        rows, codes, counts = _term_counts(scan(piece.column("text"), PUNCTUATION, lower=True))
        bounds = pa.array(np.searchsorted(rows, np.arange(len(piece) + 1)), pa.int32())
        return pa.record_batch([piece.column("doc_id"), piece.column("toxic"),
                                pa.ListArray.from_arrays(bounds, pa.array(codes.view(np.int64))),
                                pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))],
                               ["doc_id", "toxic", "terms", "counts"])

    # Only the terms of the chosen examples come here.
    found = map_pieces(texts, count, "doc_id long, toxic int, terms array<long>, counts array<int>").toArrow()
    doc_ids, toxic = found["doc_id"].to_numpy(), found["toxic"].to_numpy()
    order = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    none = np.zeros(0, np.int32)
    example = np.concatenate([none, np.repeat(place, pc.list_value_length(found["terms"]).to_numpy())])
    counts = np.concatenate([none, *(c.flatten().to_numpy() for c in found["counts"].chunks)])
    codes = [c.flatten().to_numpy().view(np.uint64) for c in found["terms"].chunks]
    del found
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, codes)]))
    term = np.concatenate([none, *(np.searchsorted(terms, c).astype(np.int32) for c in codes)])
    del codes
    return NeighbourIndex(doc_ids[order], toxic[order], terms, example, term, counts, neighbours)


def score_toxicity(docs: DataFrame, index: NeighbourIndex, output: str = "toxicity") -> DataFrame:
    """Add a struct with ``score`` (0 to 1) and ``evidence`` (neighbours) of each whole text.

    Texts without any known term, empty and null ones included, get the share of toxic examples.
    A column that is already named ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the examples and terms it was fitted on

    @F.arrow_udf(SCORE)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.score(p.column("text")) for p in pieces(pa.record_batch([batch], ["text"]))]
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCORE_TYPE)

    return docs.withColumn(output, score("text"))
