"""Language-model scores of whole documents.

A gated recurrent network reads the classes of a text's words and predicts the next
class; the word within its class follows the counts of the whole corpus. This factors
the softmax over a vocabulary without bound into one over a fixed number of classes.
Frequent words are classes of their own, all others share one by their last bytes, which
carry much of a word's grammar and language. Every text trains the network: in each round, tasks
start from the same weights, learn from their own texts by backpropagation through windows
of a few steps, and the mean of their weights starts the next round. The state is carried
from window to window, and scoring carries it through the whole document in the same way.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.words import Words, map_pieces, mix, pieces, scan
from ordertide.session import scratch_path, ship_package

#: Words that are classes of their own, and classes that the other words share.
TOP_WORDS, SHARED = 95, 64
END = TOP_WORDS  # the class of the end of a text, which is also read before its first word
CLASSES = TOP_WORDS + 1 + SHARED
#: Words with more than this share of all tokens are looked up on the executors. There can't be more than its
#: inverse, whatever the corpus; the others are joined.
COMMON_SHARE = 1 / (1 << 18)
#: Tokens that are scored side by side before their classes leave a worker's memory.
BUFFER = 4_000_000
#: Texts that are scored in one numpy step; their odds then fit the processor's cache.
SIDE_BY_SIDE = 1024
#: Rounds of training, and tokens that a round should have: smaller corpora are read in several rounds.
ROUNDS, ROUND_TOKENS = 8, 150_000
#: Weights are averaged in whole multiples of its inverse, so the order of the tasks does not matter.
WEIGHT_SCALE = 1 << 24


def _table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_class(words: Words) -> np.ndarray:
    """The shared class of each word, from its last two bytes."""
    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]
    return (mix(last.astype(np.uint64) << np.uint64(8) | before) % np.uint64(SHARED)).astype(int) + END + 1


class GatedNetwork:
    """A gated recurrent layer between embedded classes and a softmax over classes."""

    def __init__(self, classes: int = CLASSES, size: int = 32, seed: int = 7):
        random = np.random.default_rng(seed)
        # The embedding goes straight into the update and reset gates and the candidate state.
        self.size, self.places, end = size, {}, 0
        for name, shape in {"input": (classes, 3 * size), "gates": (size, 2 * size), "state": (size, size),
                            "output": (size, classes), "bias": (1, classes)}.items():
            start, end = end, end + shape[0] * shape[1]
            self.places[name] = slice(start, end), shape
        self.flat = np.zeros(end, np.float32)
        for name, part in self.weights.items():
            if name != "bias":
                part[:] = random.standard_normal(part.shape) / np.sqrt(part.shape[0]) * (3 if name == "input" else 1)

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parts of a vector that is laid out like the weights."""
        return {name: flat[place].reshape(shape) for name, (place, shape) in self.places.items()}

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return self._named(self.flat)

    def step(self, token: np.ndarray, state: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        n = self.size
        x = w["input"][token]
        gates = state @ w["gates"]
        gates += x[:, :2 * n]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:, :n], gates[:, n:]
        candidate = (reset * state) @ w["state"]
        candidate += x[:, 2 * n:]
        np.tanh(candidate, out=candidate)
        after = candidate - state
        after *= update
        after += state
        return after, update, reset, candidate

    def _odds(self, state: np.ndarray) -> np.ndarray:
        """Logarithms of each class's odds, held where their exponentials stay finite."""
        logits = state @ self.weights["output"]
        logits += self.weights["bias"]
        return np.minimum(logits, 80, out=logits)

    def log_probabilities(self, state: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural log probability of the wanted class after each state."""
        odds = self._odds(state)
        own = odds[np.arange(len(wanted)), wanted]
        return own - np.log(np.exp(odds, out=odds) @ np.ones(odds.shape[1], odds.dtype))

    def _gradients(self, read: np.ndarray, wanted: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of a window (steps x streams; -1 is wanted where a stream has ended) and the state after it."""
        w, n = self.weights, self.size
        flat = np.zeros_like(self.flat)
        grads, trace = self._named(flat), []
        for tokens in read:
            after, *inner = self.step(tokens, state, w)
            trace.append((state, after, *inner))
            state = after
        ones, ones_of_streams = (np.ones(n, state.dtype) for n in (w["output"].shape[1], len(state)))
        to_gates = np.empty((*read.shape, 2 * n), np.float32)
        to_candidate = np.empty((*read.shape, n), np.float32)
        back = np.zeros_like(state)
        for at in range(len(read) - 1, -1, -1):
            before, after, update, reset, candidate = trace[at]
            error = self._odds(after)
            np.exp(error, out=error)
            error *= ((wanted[at] >= 0) / (error @ ones))[:, None].astype(error.dtype)
            live = np.flatnonzero(wanted[at] >= 0)
            error[live, wanted[at, live]] -= 1
            grads["output"] += after.T @ error
            grads["bias"] += ones_of_streams @ error
            back = back + error @ w["output"].T
            to_candidate[at] = back * update * (1 - candidate ** 2)
            through = to_candidate[at] @ w["state"].T
            to_gates[at, :, :n] = back * (candidate - before) * update * (1 - update)
            to_gates[at, :, n:] = through * before * reset * (1 - reset)
            back = back * (1 - update) + through * reset + to_gates[at] @ w["gates"].T
        to_gates, to_candidate = to_gates.reshape(-1, 2 * n), to_candidate.reshape(-1, n)
        before = np.concatenate([t[0] for t in trace])
        grads["state"][:] = (np.concatenate([t[3] for t in trace]) * before).T @ to_candidate
        grads["gates"][:] = before.T @ to_gates
        order = np.argsort(read, axis=None, kind="stable")
        tokens = read.ravel()[order]
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        grads["input"][tokens[starts]] = np.add.reduceat(np.hstack([to_gates, to_candidate])[order], starts)
        return flat, state

    def train(self, runs: Iterable[np.ndarray], rate: float = 0.01, window: int = 16) -> int:
        """Learn to predict every class of some runs of whole texts, with an Adam step per window; returns their number.

        A run is read in parallel streams of equal length, fewer for a short run so that it gives enough steps.
        """
        mean, square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        steps = total = 0
        for run in runs:
            streams = min(max(len(run) // 4096, 16), 256)
            length = -(-len(run) // streams)
            read, wanted = np.full(length * streams, END, np.uint8), np.full(length * streams, -1, np.int16)
            read[1:len(run)], wanted[:len(run)] = run[:-1], run
            read, wanted = (np.ascontiguousarray(x.reshape(streams, length).T) for x in (read, wanted))
            state = np.zeros((streams, self.size), np.float32)
            for at in range(0, length, window):
                grad, state = self._gradients(read[at:at + window], wanted[at:at + window], state)
                grad /= streams * window
                steps += 1
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                self.flat -= rate / (1 - 0.9 ** steps) * mean / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
            total += len(run)
        return total

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole class sequence, all texts in step, longest first."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        begin = np.cumsum(np.r_[0, lengths])[:-1][order]
        flat, lengths = np.concatenate(texts), lengths[order]
        state = np.zeros((len(texts), self.size), np.float32)
        read, out = np.full(len(texts), END), np.zeros(len(texts))
        weights = self.weights
        for at in range(lengths[0]):
            live = int(np.searchsorted(-lengths, -at))
            for part in range(0, live, SIDE_BY_SIDE):
                own = slice(part, min(part + SIDE_BY_SIDE, live))
                state[own] = self.step(read[own], state[own], weights)[0]
                wanted = flat[begin[own] + at]
                out[own] += self.log_probabilities(state[own], wanted)
                read[own] = wanted
        result = np.empty(len(texts))
        result[order] = out
        return result


@dataclass
class CorpusModel:
    """What executors need to score texts: bounded tables, a network, and totals over all training texts."""

    codes: np.ndarray      # common words, sorted by hash
    counts: np.ndarray
    own_class: np.ndarray  # class of a common word that is one of its own, else -1
    class_size: np.ndarray  # log10 of N + 0.1 (V + 1) within each class
    network: GatedNetwork
    texts: int
    words: int
    distinct: int

    @property
    def tokens(self) -> int:
        """Training tokens: all words and one end per text."""
        return self.words + self.texts

    def classify(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place in the table of common words (-1: none) and class of each word."""
        codes, classes = words.codes(), _shared_class(words)
        if not len(self.codes):
            return codes, np.full(len(codes), -1), classes
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        at = np.where(self.codes[at] == codes, at, -1)
        own = np.where(at >= 0, self.own_class[at], -1)
        return codes, at, np.where(own >= 0, own, classes)


def _count_words(docs: DataFrame) -> DataFrame:
    """``code, shared, n`` for every distinct word."""
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = scan(piece.column("text"), lower=True)
        codes, first, counts = np.unique(words.codes(), return_index=True, return_counts=True)
        return pa.record_batch([pa.array(codes.view(np.int64)), pa.array(_shared_class(words)[first].astype(np.int32)),
                                pa.array(counts)], ["code", "shared", "n"])

    return (map_pieces(docs.select("text"), work, "code long, shared int, n long")
            .groupBy("code").agg(F.min("shared").alias("shared"), F.sum("n").alias("n")))


def _train(model: CorpusModel, docs: DataFrame) -> None:
    """Train the model's network on every ``text``; only weights come to the driver."""
    spark = docs.sparkSession
    shared_model = spark.sparkContext.broadcast(model)

    def classes(piece: pa.RecordBatch) -> pa.RecordBatch:
        found = scan(piece.column("text"), lower=True)
        own = shared_model.value.classify(found)[2].astype(np.uint8)
        return pa.record_batch([pa.array([own[a:b].tobytes() + bytes([END]) for a, b in zip(found.rows, found.rows[1:])],
                                         pa.binary())], ["classes"])

    # Every text is in one part, by its place in the table, so that copies are spread over all parts.
    parts = 1
    while parts < ROUNDS and model.tokens >= 2 * parts * ROUND_TOKENS:
        parts *= 2
    path = scratch_path(spark, "class-sequences")
    (map_pieces(docs.select("text"), classes, "classes binary")
     .withColumn("part", (F.monotonically_increasing_id() % parts).cast("int")).write.partitionBy("part").parquet(path))
    sequences = spark.read.schema("classes binary, part int").parquet(path)
    for turn in range(ROUNDS):
        network, rate = spark.sparkContext.broadcast(model.network), 0.01 * (1 - 0.9 * turn / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def runs() -> Iterator[np.ndarray]:
                held, size = [], 0
                for batch in batches:
                    for text in batch.column("classes"):
                        held.append(text.as_buffer())
                        size += held[-1].size
                        if size > BUFFER:
                            yield np.frombuffer(b"".join(held), np.uint8)
                            held, size = [], 0
                if held:
                    yield np.frombuffer(b"".join(held), np.uint8)

            own = copy.deepcopy(network.value)
            tokens = own.train(runs(), rate)
            if tokens:
                yield pa.record_batch([pa.array(np.arange(len(own.flat))), pa.array(np.full(len(own.flat), tokens)),
                                       pa.array(np.rint(own.flat.astype(float) * WEIGHT_SCALE).astype(np.int64))],
                                      ["place", "tokens", "weight"])

        mean = (sequences.filter(F.col("part") == turn % parts).select("classes")
                .mapInArrow(learn, "place long, tokens long, weight long").groupBy("place")
                .agg((F.sum(F.col("weight").cast("decimal(19,0)") * F.col("tokens")).cast("double")
                      / F.sum("tokens") / WEIGHT_SCALE).alias("weight")).toPandas())
        model.network.flat[mean["place"].to_numpy()] = mean["weight"].to_numpy()


def fit_model(docs: DataFrame) -> tuple[CorpusModel, DataFrame]:
    """Learn from all ``text``; returns the model and the table of all word counts (``code, shared, n``).

    Counts, classes and the network cover every text. An empty corpus gives a model in which all words are unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = _table(spark, _count_words(docs), "word-counts")
    texts = docs.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = (counts.filter(F.col("n") > COMMON_SHARE * words).toPandas()
              .sort_values("code", key=lambda c: c.to_numpy(np.int64).view(np.uint64)))
    codes, n = common["code"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    top = np.argsort(-n, kind="stable")[:TOP_WORDS]
    own_class = np.full(len(n), -1)
    own_class[top] = np.arange(len(top))
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for shared, total, different in counts.groupBy("shared").agg(F.sum("n"), F.count("*")).collect():
        size[shared], kinds[shared] = total, different
    np.subtract.at(size, common["shared"].to_numpy(int)[top], n[top])
    np.subtract.at(kinds, common["shared"].to_numpy(int)[top], 1)
    class_size = np.log10(np.maximum(size, 0) + 0.1 * (kinds + 1))
    class_size[:END + 1] = 0  # these classes have one member, which is certain
    model = CorpusModel(codes, n, own_class, class_size, GatedNetwork(), texts, words, distinct)
    if texts:
        _train(model, docs)
    return model, counts


def score_texts(docs: DataFrame, model: CorpusModel, counts: DataFrame) -> DataFrame:
    """Scores of whole texts: ``doc_id, n_tokens, n_known, base_score, score``, one row for each row.

    Tokens are the lower-cased words and one end per text, so null and empty texts have one
    token. ``n_known`` counts tokens seen in training. ``base_score`` is the log10 probability under
    word counts with 0.1 added to each, ``score`` that of the network; within a class it smooths
    counts in the same way.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, n_known long, logs double, log_sizes double, network double, rare array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, texts, size = shared.value, [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, texts, size
            if held:
                scores, at = model.network.score(texts), 0
                for batch in held:
                    own = scores[at:at + batch.num_rows] / np.log(10)
                    at += batch.num_rows
                    yield batch.append_column("network", pa.array(own)).select(
                        ["doc_id", "n_tokens", "n_known", "logs", "log_sizes", "network", "rare"])
            held, texts, size = [], [], 0

        for batch in batches:
            for piece in pieces(batch):
                words = scan(piece.column("text"), lower=True)
                codes, at, classes = model.classify(words)
                rows, known = np.repeat(np.arange(piece.num_rows), np.diff(words.rows)), at >= 0
                n = piece.num_rows
                logs = np.where(known, np.log10(model.counts[at] + 0.1) if len(model.counts) else 0.0, 0.0)
                # A class of one word adds nothing within the class.
                single = classes < END
                rare = np.r_[0, np.cumsum(~known)][words.rows]
                held.append(pa.record_batch([
                    piece.column("doc_id"), pa.array(np.diff(words.rows) + 1), pa.array(np.bincount(rows, known, n).astype(int)),
                    pa.array(np.bincount(rows, logs, n).astype(float)),
                    pa.array(np.bincount(rows, np.where(single, logs, model.class_size[classes]), n).astype(float)),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(codes[~known].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "logs", "log_sizes", "rare"]))
                bounds = words.rows
                texts += [np.r_[classes[a:b], END].astype(np.uint8) for a, b in zip(bounds, bounds[1:])]
                size += len(codes) + n
                if size > BUFFER:
                    yield from flush()
        yield from flush()

    ship_package(spark)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
    scored = _table(spark, scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = counts.filter(F.col("n") <= COMMON_SHARE * model.words).select("code", "n")
    rare = (scored.select("row", F.explode("rare").alias("code")).join(others, "code", "left").groupBy("row").agg(
        F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs")))
    known = int(model.texts > 0)
    end, total = np.log10(model.texts + 0.1), np.log10(model.tokens + 0.1 * (model.distinct + known + 1))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0)) + known).alias("n_known"),
        (logs + float(end) - F.col("n_tokens") * float(total)).alias("base_score"),
        (F.col("network") + logs - F.col("log_sizes")).alias("score"))
