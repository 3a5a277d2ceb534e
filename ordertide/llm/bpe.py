"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The automaton reads tokens. Which token brought it into a state decides which
tokens may follow, so a state stands for its last token. It is built merge by merge:
the gadget of a merge ``u v -> w`` adds an arc ``w`` wherever ``u`` then ``v`` could be
read, leads it to a copy of the state after ``v``, and removes the arc ``v`` after ``u``.
Exactly one path then spells a word, and it is the word's encoding. The arcs of all
states would fill a table of billions of cells, so an arc is derived from the gadgets
when it is first asked for and kept in the transition table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.words import pieces
from ordertide.session import ship_package

#: Cuts texts into the words that are encoded one by one: the split rule of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries that a worker keeps of encoded words and of arcs before it starts afresh.
KEPT = 150_000
#: Ids that are turned into text at once, unless one list is longer.
PIECE_IDS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Spelt(dict):
    """Ids of words, as the bytes of 32-bit integers; those of new words come from the automaton.

    A full table becomes the old one and words move on from there when they recur, so frequent words stay.
    """

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton, self.old = automaton, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word) or array("i", self.automaton.spell(word.encode())).tobytes()
        if len(self) >= KEPT // 2:
            self.old = dict(self)
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class TokenAutomaton:
    """The automaton of one vocabulary. ``labels`` are the tokens' bytes by id, ``merges`` pairs of ids in order."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int]], special: dict[str, int]):
        self.labels, self.special = list(labels), special
        self.bytes = pa.array(labels, pa.binary())
        self.ids = {label: i for i, label in enumerate(labels) if label}
        self.merged = {pair: rank for rank, pair in enumerate(merges)}
        self.parts, self.born = {}, [-1] * len(labels)
        single = {label: i for label, i in self.ids.items() if len(label) == 1}
        arcs = dict(single)
        for rank, (left, right) in enumerate(merges):
            whole = self.labels[left] + self.labels[right]
            # A merge whose parts can't meet any more adds no arc.
            if whole not in arcs and self._follows(left, right, rank):
                token = arcs[whole] = self.ids[whole]
                self.parts[token], self.born[token] = (left, right), rank
        self.sizes = list(map(len, self.labels))
        #: By token, the next shorter one that its label starts with, or -1; and the longest labels by their first four bytes.
        self.shorter, self.longest = [-1] * len(labels), {}
        for label, token in arcs.items():
            self.longest[label[:4]] = max(self.longest.get(label[:4], 1), len(label))
            self.shorter[token] = next((arcs[label[:k]] for k in range(len(label) - 1, 0, -1) if label[:k] in arcs), -1)
        self.arcs = arcs
        self.table: dict[int, bool] = {}
        self.words = _Spelt(self)
        self.cut = regex.compile(SPLIT).findall
        marks = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if special else None

    def _follows(self, last: int, token: int, rank: int) -> bool:
        """Whether, after the gadgets before ``rank``, an arc ``token`` leaves the state of ``last``."""
        while self.merged.get((last, token), rank) >= rank:
            a, b = self.born[last], self.born[token]
            if a == b == -1:
                return True
            if a == b:  # a token after itself
                last, token, rank = self.parts[last][1], self.parts[token][0], a
            elif a > b:  # the state was copied from that of its second part
                last, rank = self.parts[last][1], a
            else:  # the arc was added where its first part could be read, after that gadget's removal
                token, rank = self.parts[token][0], b + 1
        return False

    def follows(self, last: int, token: int) -> bool:
        known = self.table.get(last << 32 | token)
        if known is None:
            if len(self.table) >= KEPT:
                self.table.clear()
            known = self.table[last << 32 | token] = self._follows(last, token, len(self.merged))
        return known

    def spell(self, word: bytes) -> tuple[int, ...]:
        """The one path whose labels spell ``word``, found by longest arcs first."""
        path: list[int] = []
        at, last, token, dead, sizes, known = 0, -1, None, set(), self.sizes, self.table.get
        arc, longest, end = self.arcs.get, self.longest.get, len(word)
        while at < end:
            if token is None:
                size = min(longest(word[at:at + 4], 3), end - at)
                while (token := arc(word[at:at + size])) is None:
                    size -= 1
            # The way to a position is unique, so a position that failed once fails always.
            while token >= 0 and (last >= 0 and not (known(last << 32 | token) or self.follows(last, token))
                                  or dead and at + sizes[token] in dead):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at, last, token = at + sizes[token], token, None
            else:
                dead.add(at)
                path.pop()
                at, token, last = at - sizes[last], self.shorter[last], path[-1] if path else -1
        return tuple(path)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; strings of special tokens are those tokens."""
        parts = self.marks.split(text) if self.marks else [text]
        return np.frombuffer(b"".join([
            np.int32(self.special[part]).tobytes() if part in self.special else b"".join(map(self.words.__getitem__, self.cut(part)))
            for part in parts]), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.bytes.take(ids.flatten())), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> tuple:
    """Labels, merges and special tokens of a byte-level vocabulary in a ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, ids = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        labels[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        labels[i] = token.encode()
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    return tuple(labels), tuple((ids[a], ids[b]) for a, b in pairs), tuple(special.items())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_compiled: dict[str, TokenAutomaton] = {}


def _automaton(name: str, vocabulary) -> TokenAutomaton:
    if name not in _compiled:
        labels, merges, special = vocabulary.value
        _compiled.clear()
        _compiled[name] = TokenAutomaton(list(labels), list(merges), dict(special))
    return _compiled[name]


def _share(spark: SparkSession, path: str):
    """The vocabulary for all executors; a file of fixed size, whatever the corpus."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_vocabulary(path))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, output: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole ``text`` (null: empty) as an array of ints.

    A column of the output's name is replaced; all others stay.
    """
    path = vocabulary or default_vocabulary()
    shared = _share(docs.sparkSession, path)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(path, shared)
        for batch in texts:
            ids = [automaton.encode(t or "") for piece in pieces(pa.record_batch([batch], ["text"]))
                   for t in piece.column("text").to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            ids = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.ListArray.from_arrays(ends, pa.array(ids))

    return docs.withColumn(output, encode("text"))


def decode_ids(docs: DataFrame, vocabulary: str | None = None, ids: str = "token_ids",
               output: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for; bytes that are no UTF-8 become U+FFFD."""
    path = vocabulary or default_vocabulary()
    shared = _share(docs.sparkSession, path)

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(path, shared)
        for batch in arrays:
            # A few lists at a time, so that the labels of a whole batch are never in memory together.
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy())
            cuts = np.unique(np.r_[0, np.searchsorted(sizes, np.arange(PIECE_IDS, sizes[-1:].sum(), PIECE_IDS)), len(batch)])
            yield pa.concat_arrays([automaton.decode(batch.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
                                   or [pa.array([], pa.string())])

    return docs.withColumn(output, decode(ids))
