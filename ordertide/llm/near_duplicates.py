"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined exactly.

Documents with equal shingle sets are one class. Two similar sets must share one of
their first shingles in a common order (about a quarter of each set), so classes meet in
the blocks of those shingles; frequent shingles come last in the order, which keeps blocks
small. Within a block the classes are points: shingles are hashed into groups and the group
sizes are coordinates. An R-tree over the points bounds the overlap of two sets by the sum
of the coordinate minima, and only pairs above the bound that meet in enough blocks are compared shingle by shingle.
Classes that two cheap rounds of links have already joined are not compared again, so a
large group of near copies costs a few comparisons for each member, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.words import PIECE_BYTES, SpanHashes, Words, free_name, map_pieces, scan, text_key
from ordertide.session import scratch_path, ship_package

#: Coordinates of a point; more of them tell larger sets apart.
GROUPS = 128
#: A coordinate is stored as one byte that stands for the next of these sizes: exact below 128, then in steps of
#: an eighth of an octave. Rounding up keeps the bound on the overlap valid; points are shuffled with each block.
STEPS = np.r_[np.arange(128), np.ceil(2 ** (7 + np.arange(128) / 8))].astype(np.int32)
#: Points in a leaf of the R-tree.
LEAF = 64
#: Neighbours that each set of a large block is compared with before the block is searched in full.
NEAREST = 4
#: Shingles that may be known as frequent. They only shape the common order, so results don't depend on them.
MAX_FREQUENT = 1 << 16


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, sorted within each, and where each row's begin.

    A row with fewer words than a shingle has all its words as one shingle.
    """
    hashes = SpanHashes(words.codes())
    starts = words.windows(size)
    lengths = np.diff(words.rows)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    codes = np.r_[hashes(starts, starts + size), hashes(words.rows[short], words.rows[short + 1])]
    rows = np.r_[np.searchsorted(words.rows, starts, "right") - 1, short]
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    codes, rows = codes[new], rows[new]
    return codes, np.searchsorted(rows, np.arange(len(lengths) + 1))


def _set_ids(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each row's set of shingles."""
    return SpanHashes(codes)(bounds[:-1], bounds[1:]).view(np.int64)


def _table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result, so that lost executors can't change it, and read it back."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PointTree:
    """An R-tree of two levels: points sorted by size are packed into leaves with their largest coordinates."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.leaves = [slice(s, s + LEAF) for s in starts]
        self.corners = np.maximum.reduceat(self.points, starts)
        self.least, self.most = self.sizes[starts], np.maximum.reduceat(self.sizes, starts)

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose overlap with ``point`` may reach the similarity: 100 * overlap >= percent * union."""
        def reaches(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            overlap = np.minimum(points, point).sum(1, dtype=np.int64)
            return (100 + percent) * overlap >= percent * (sizes + size)

        fits = (100 * self.most >= percent * size) & (percent * self.least <= 100 * size)
        fits &= reaches(self.corners, self.least)
        found = [np.arange(leaf.start, min(leaf.stop, len(self.sizes)))[reaches(self.points[leaf], self.sizes[leaf])]
                 for leaf, fit in zip(self.leaves, fits) if fit]
        return self.order[np.concatenate(found)] if found else np.zeros(0, int)


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that stand in several texts of one piece, most frequent first, sorted by value."""
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        codes, _ = _shingles(scan(piece.column("text"), lower=True), size)
        codes, counts = np.unique(codes, return_counts=True)
        often = counts > max(3, piece.num_rows // 100)
        return pa.record_batch([pa.array(codes[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    top = (map_pieces(docs.select("text"), work, "shingle long, n long", 4 * PIECE_BYTES).groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _first_shingles(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """``shingle, set`` for the shingles of which two similar sets must share one."""
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        codes, bounds = _shingles(scan(piece.column("text"), lower=True), size)
        sets, sizes = _set_ids(codes, bounds), np.diff(bounds)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        late = np.isin(codes, frequent)
        order = np.lexsort((codes, late, rows))
        rank = np.arange(len(codes)) - bounds[:-1][rows]
        # A partner shares at least percent/100 of the larger set, so of the first ones it can't lack all.
        first = rank <= sizes[rows] - -(-percent * sizes[rows] // 100)
        return pa.record_batch([pa.array(codes[order][first].view(np.int64)), pa.array(sets[rows[first]])],
                               ["shingle", "set"])

    return map_pieces(docs, work, "shingle long, set long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and set, the distinct ones of shingles with several sets.

    Runs at the edges of a partition may go on elsewhere and are kept as well.
    """
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, sets = batch.column("shingle").to_numpy(), batch.column("set").to_numpy()
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (sets[1:] != sets[:-1])
        new[0] = (shingle[0], sets[0]) != before
        before = shingle[-1], sets[-1]
        shingle, sets = shingle[new], sets[new]
        if len(shingle):
            same = shingle[1:] == shingle[:-1]
            keep = np.r_[True, same] | np.r_[same, True]
            yield pa.record_batch([pa.array(shingle[keep]), pa.array(sets[keep])], ["shingle", "set"])


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set, shingles`` of each text."""
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        codes, bounds = _shingles(scan(piece.column("text"), lower=True), size)
        packed = pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        return pa.record_batch([pa.array(_set_ids(codes, bounds)), packed], ["set", "shingles"])

    return map_pieces(docs, work, "set long, shingles binary")


def _verify(pairs: DataFrame, docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough. Only texts of sets in pairs are read again."""
    spark = docs.sparkSession
    pairs = _table(spark, pairs, "candidates")
    ids = pairs.select(F.col("a").alias("set")).unionAll(pairs.select("b")).distinct()
    wanted = (rows.join(ids, "set").groupBy("set").agg(F.min(F.struct("doc_id", "key")).alias("row"))
              .select(F.col("row.doc_id").alias("_id"), F.col("row.key").alias("_key")))
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left_semi")
    sets = _table(spark, _full_sets(texts.select("text"), size).dropDuplicates(["set"]), "full-sets")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    left, right = (sets.select(F.col("set").alias(n), F.col("shingles").alias(f"{n}_shingles")) for n in "ab")
    return pairs.join(left, "a").join(right, "b").filter(similar("a_shingles", "b_shingles")).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for all nodes of links ``a, b``.

    Every round takes the smallest label among neighbours and then the label of that label,
    which halves the length of chains.
    """
    spark = links.sparkSession
    both = _table(spark, links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "links")
    labels = _table(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        best = labels.join(near, labels.node == near.a).select(
            "node", "component", F.least("component", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("component").alias("beyond"))
        step = _table(spark, best.join(jump, "best", "left").select(
            "node", F.least("best", "beyond").alias("component"),
            (F.least("best", "beyond") < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return labels


def _block_pairs(percent: int, nearest: int | None = None):
    """Streams blocks sorted by shingle: pairs of different components whose points allow the similarity.

    A pair is returned once for every block in which it meets. With ``nearest``, each set of a
    block of more than one leaf has only that many partners, those whose points are most alike.
    """
    def reaches(points: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        overlap = np.minimum(points[i], points[j]).sum(1, dtype=np.int64)
        return (100 + percent) * overlap >= percent * (sizes[i] + sizes[j])

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        shingle, sets, sizes, parts = (rows.column(c).to_numpy() for c in ("shingle", "set", "size", "component"))
        points = STEPS[np.frombuffer(b"".join(rows.column("point").to_pylist()), np.uint8)].reshape(-1, GROUPS)
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        counts = np.diff(np.r_[starts, len(shingle)])
        small = np.repeat(counts <= LEAF, counts)
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for step in range(1, min(LEAF, int(counts.max()))):  # blocks of one leaf are compared side by side
            i = np.flatnonzero((shingle[step:] == shingle[:-step]) & small[step:] & (parts[step:] != parts[:-step])
                               & (100 * np.minimum(sizes[step:], sizes[:-step])
                                  >= percent * np.maximum(sizes[step:], sizes[:-step])))
            i = i[reaches(points, sizes, i, i + step)]
            left.append(i)
            right.append(i + step)
        for start, count in zip(starts[counts > LEAF], counts[counts > LEAF]):
            own = slice(start, start + count)
            tree = PointTree(points[own], sizes[own])
            # Members of the largest component are found by the others, so they need no search of their own.
            names, members = np.unique(parts[own], return_counts=True)
            main = names[members.argmax()]
            for i in start + np.flatnonzero(parts[own] != main):
                found = start + tree.search(points[i], sizes[i], percent)
                found = found[(parts[found] != parts[i]) & ((parts[found] == main) | (sets[found] > sets[i]))]
                if nearest is not None and len(found) > nearest:
                    alike = np.minimum(points[found], points[i]).sum(1, dtype=np.int64) / (sizes[found] + sizes[i])
                    found = found[np.lexsort((sets[found], -alike))[:nearest]]
                left.append(np.full(len(found), i))
                right.append(found)
        i, j = np.concatenate(left), np.concatenate(right)
        i, j = np.where(sets[i] < sets[j], i, j), np.where(sets[i] < sets[j], j, i)
        return pa.record_batch([pa.array(x) for x in (sets[i], sets[j], sizes[i], sizes[j])],
                               ["a", "b", "a_size", "b_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch.column("shingle").to_numpy()
            cut = int(np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])[-1])  # the last block may go on
            if held and (cut or held[-1].column("shingle")[0].as_py() != shingle[0]):
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield pairs(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return run


def _may_link(percent: int, n: str = "n"):
    """Whether a pair that meets in ``n`` blocks can be similar, by the sizes of its sets.

    Beyond its first shingles a set has too few left to make up for those that the pair lacks.
    """
    def share(size: str) -> str:
        return f"({percent} * {size} + 99) div 100"

    needed = f"({percent} * (a_size + b_size) + {99 + percent}) div {100 + percent}"
    return F.expr(f"{n} >= {needed} - greatest({share('a_size')}, {share('b_size')}) + 1")


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75,
                         report: str = "near_duplicates") -> DataFrame:
    """Add a struct with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Two documents link if 100 times the shingles they share is at least ``percent`` times those
    of both together. Words are lower-cased (A-Z). A text with fewer words than a shingle has
    one shingle of all its words. Texts without words, null ones included, have none and link
    with nothing, so their component is their own id. Null ids never name a component with other ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    def sets_of(piece: pa.RecordBatch) -> pa.RecordBatch:
        codes, bounds = _shingles(scan(piece.column("text"), lower=True), shingle_words)
        sizes = np.diff(bounds)
        cells = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + (codes % np.uint64(GROUPS)).astype(int)
        counts = np.bincount(cells, minlength=len(sizes) * GROUPS)
        points = np.searchsorted(STEPS, counts).astype(np.uint8).reshape(-1, GROUPS)
        return pa.record_batch([piece.column("doc_id"), piece.column("key"), pa.array(_set_ids(codes, bounds)),
                                pa.array(sizes), pa.array([p.tobytes() for p in points], pa.binary())],
                               ["doc_id", "key", "set", "n_shingles", "point"])

    rows = _table(spark, map_pieces(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("key")),
                                    sets_of, "doc_id long, key long, set long, n_shingles long, point binary"), "shingle-sets")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sorting by set as well splits the block of a shingle that very many sets share.
    first = _first_shingles(docs.select("text"), _frequent(docs, shingle_words), shingle_words, percent)
    blocks = _table(spark, first.repartitionByRange(parts, "shingle", "set").sortWithinPartitions("shingle", "set")
                    .mapInArrow(_shared, "shingle long, set long"), "shingle-blocks")

    # A cheap round: each set is compared with the smallest set in its first blocks, if it meets it there twice.
    few = (blocks.groupBy("set").agg(F.slice(F.sort_array(F.collect_list("shingle")), 1, 3).alias("few"))
           .select("set", F.explode("few").alias("shingle")))
    centres = few.groupBy("shingle").agg(F.min("set").alias("a"))
    near = (few.join(centres, "shingle").filter("a < set").groupBy("a", F.col("set").alias("b")).count()
            .filter("count > 1").select("a", "b"))
    links = _table(spark, _verify(near, docs, rows, shingle_words, percent), "first-links")
    points = rows.groupBy("set").agg(F.min(F.struct(F.col("n_shingles").alias("size"), "point")).alias("at"))

    def search(among: DataFrame, known: DataFrame, nearest: int | None = None) -> DataFrame:
        """Pairs of different components, with the number of blocks in which they were found."""
        placed = _table(spark, among.join(known, F.col("set") == known.node, "left")
                        .select("shingle", "set", F.coalesce("component", "set").alias("component")), "placed-blocks")
        # Blocks that lie within one component are done.
        open_blocks = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .filter("low < high").select("shingle"))
        return (placed.join(open_blocks, "shingle").join(points, "set")
                .select("shingle", "set", "component", "at.size", "at.point")
                .repartition(parts, "shingle").sortWithinPartitions("shingle")
                .mapInArrow(_block_pairs(percent, nearest), "a long, b long, a_size long, b_size long")
                .groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("n")))

    # In large blocks each set first meets its nearest neighbours, and the one met most often on either side of it is
    # compared, if it was met in half of the blocks that a link needs. Sets that this joins to a group need no
    # comparison with all its members; for the others the full search below finds every link.
    large = blocks.groupBy("shingle").count().filter(F.col("count") > LEAF).select("shingle")
    close = _table(spark, search(blocks.join(large, "shingle"), connected_components(links), NEAREST)
                   .filter(_may_link(percent, "2 * n")), "neighbours")
    close = (close.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
             .union(close.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")).distinct())
    links = links.unionAll(_table(spark, _verify(close, docs, rows, shingle_words, percent), "near-links"))
    candidates = search(blocks, connected_components(links)).filter(_may_link(percent))
    more = _table(spark, _verify(candidates.select("a", "b"), docs, rows, shingle_words, percent), "more-links")
    component = connected_components(links.unionAll(more))

    classes = rows.join(component, rows.set == component.node, "left").withColumn("class", F.coalesce("component", "set"))
    smallest = classes.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    found = (classes.select("doc_id", "key", "n_shingles", "class").join(smallest, "class", "left")
             .groupBy("doc_id", "key").agg(F.max(F.struct(
                 "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
                 .alias("component_id"))).alias("found")))
    names = {c: free_name(docs, f"_{c}") for c in found.columns}
    found = found.withColumnsRenamed(names)
    output = free_name(docs, report)
    # With the text's hash taken before the join, the text itself is only shuffled if the caller uses it.
    own = free_name(docs, "_text_key")
    return (docs.withColumn(own, text_key())
            .join(found, F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"]))
                  & (F.col(own) == F.col(names["key"])), "left")
            .withColumn(output, F.col(names["found"])).drop(own, *names.values()))
