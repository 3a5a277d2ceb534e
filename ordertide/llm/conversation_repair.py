"""Conversation repair: the cheapest edits that make a conversation alternate between user and assistant.

A conversation may start with a system turn; after it, user and assistant take turns and the
assistant has the last word. Rows can be kept, given the other role or deleted, and empty turns can be
inserted. Costs to the end come from dynamic programming over rows and the role of the last turn, for all
conversations of a batch at once. Several edits can be equally cheap, so the arcs of cheapest paths are ranked
by the edits that follow: first by one edit, then by two, four and so on, as each ranking and its pointers give
those of twice the length. The least arc at the start, followed through the pointers, spells the audit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from ordertide.session import ship_package

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: What the last turn was: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an inserted or reroled row becomes after each of them.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
#: Edits in ASCII order; a path that is over comes before all of them.
EDITS = np.frombuffer(b"\0DIKR", np.uint8)
NEVER = 1 << 40

BLANKS = " \t\n\x0b\x0c\r"
REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


class Faults:
    """What is wrong with each row; ``chat`` numbers the conversations and ``ends`` holds where they end."""

    def __init__(self, roles: pa.Array, texts: pa.Array, ends: np.ndarray):
        self.ends, self.sizes = ends, np.diff(ends, prepend=0)
        self.chat = np.repeat(np.arange(len(ends)), self.sizes)
        bare = pc.utf8_trim(texts, BLANKS)
        self.blank = pc.equal(bare, "").to_numpy(zero_copy_only=False)
        keys = [pc.dictionary_encode(x).indices.to_numpy().astype(np.int64) for x in (roles, texts)]
        kinds = (self.chat * (keys[0].max(initial=0) + 1) + keys[0]) * (keys[1].max(initial=0) + 1) + keys[1]
        repeat = np.ones(len(kinds), bool)
        repeat[np.unique(kinds, return_index=True)[1]] = False
        self.duplicate = repeat & ~self.blank
        finished = pc.is_in(pc.utf8_slice_codeunits(bare, -1), pa.array([".", "!", "?"]))
        self.truncated = ~(finished.to_numpy(zero_copy_only=False) | self.blank | self.duplicate)
        initial = pc.index_in(pc.utf8_slice_codeunits(roles, 0, 1), pa.array(["s", "u", "a"])).fill_null(-1)
        self.role = initial.to_numpy(zero_copy_only=False).astype(int) + 1
        before, after = self.role[:-1], self.role[1:]
        legal = ((before == SYSTEM) | (before == ASSISTANT)) & (after == USER) | (before == USER) & (after == ASSISTANT)
        self.illegal = np.r_[False, ~legal & (self.chat[1:] == self.chat[:-1])]

    def count(self, what: np.ndarray) -> np.ndarray:
        return np.bincount(self.chat[what], minlength=len(self.ends))


def _arcs(f: Faults) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs to the end of each node, and the arcs on cheapest paths with their targets.

    Node ``4 * row + last`` stands before a row; those after a conversation's last row follow all rows.
    """
    rows, chats = len(f.role), len(f.ends)
    after = np.arange(1, rows + 1)
    after[f.ends[f.sizes > 0] - 1] = rows + np.flatnonzero(f.sizes > 0)
    last = np.arange(4)
    keeps = (f.role[:, None] == FOLLOWS) | ((f.role[:, None] == SYSTEM) & (last == NONE))
    kept_as = np.where(f.role[:, None] == SYSTEM, SYSTEM, FOLLOWS)
    base = np.where(f.blank | f.duplicate, NEVER, TRUNCATED * f.truncated)[:, None]
    weights = np.stack([np.full((rows, 4), DELETE), np.full((rows, 4), INSERT),
                        np.where(keeps, base, NEVER), np.broadcast_to(base + REROLE, (rows, 4))], 2)
    here = np.arange(rows)[:, None]
    targets = np.stack([4 * after[:, None] + last, 4 * here + FOLLOWS, 4 * after[:, None] + kept_as,
                        4 * after[:, None] + FOLLOWS], 2)

    cost = np.empty((rows + chats, 4), np.int64)
    cost[rows:] = 0, 2 * INSERT, INSERT, 0
    flat = cost.reshape(-1)
    distance = f.ends[f.chat] - np.arange(rows)
    order = np.argsort(distance, kind="stable")
    for at in np.split(order, np.cumsum(np.bincount(distance)[1:])[:-1]) if rows else []:
        steps = weights[at] + flat[np.where(np.arange(4) == 1, 0, targets[at])]
        steps[:, :, 1] = NEVER
        best = steps.min(2)
        for _ in range(2):  # two inserted turns lead to every role
            best = np.minimum(best, INSERT + best[:, FOLLOWS])
        cost[at] = best
    # After the last row, turns are inserted until the assistant has the last word; then the path stays where it is.
    end = 4 * (rows + np.arange(chats))[:, None] + last
    targets = np.concatenate([targets, np.repeat(np.where((last == NONE) | (last == ASSISTANT), end, end - last + FOLLOWS)[:, :, None], 4, 2)])
    weights = np.concatenate([weights, np.full((chats, 4, 4), NEVER)])
    weights[rows:, [SYSTEM, USER], 1] = INSERT
    return cost, targets, weights + flat[targets] == cost[:, :, None]


def cheapest_edits(f: Faults) -> tuple[np.ndarray, list[bytes]]:
    """For each conversation the cost of its cheapest edits and, of equally cheap ones, the first audit in ASCII order."""
    cost, targets, best = _arcs(f)
    rows = len(f.role)
    rank = np.where(best, np.arange(1, 5), 9).reshape(-1, 4)
    over = np.zeros(len(rank), bool)
    over[4 * rows:] = np.tile([True, False, False, True], len(f.ends))
    rank[over] = 0
    target = targets.reshape(-1, 4)
    nodes = np.arange(len(rank))
    first = rank.min(1)
    pointers = []
    # No audit is longer than two edits for each row and two more.
    levels = np.ceil(np.log2(2 * f.sizes + 3)).astype(int)
    for _ in range(levels.max(initial=0)):
        least = rank.argmin(1)
        onward = target[nodes, least]
        pointers.append(onward.astype(np.int32))
        pairs = rank * (rank.max() + 1) + rank[target, least[target]]
        rank = np.unique(pairs, return_inverse=True)[1].reshape(rank.shape)
        target = onward[target]
    starts = 4 * np.where(f.sizes > 0, f.ends - f.sizes, rows + np.arange(len(f.ends)))
    audits = [b""] * len(f.ends)
    for level in np.unique(levels):
        chats = np.flatnonzero(levels == level)
        path = starts[chats][:, None]
        for pointer in reversed(pointers[:level]):
            path = np.stack([path, pointer[path]], 2).reshape(len(chats), -1)
        for chat, edits in zip(chats.tolist(), EDITS[first[path]]):
            audits[chat] = edits.tobytes().rstrip(b"\0")
    return cost.reshape(-1)[starts], audits


def _apply(audit: bytes, rows: list[tuple[str, str]]) -> list[dict]:
    turns, row = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == ord("I") else next(row)
        if edit == ord("D"):
            continue
        if edit != ord("K"):
            role = "assistant" if turns and turns[-1]["role"][:1] == "u" else "user"
        turns.append({"role": role, "text": text})
    return turns


def _gaps(turn: pa.Array, f: Faults) -> np.ndarray:
    """Turn numbers missing in each conversation; its rows are sorted by turn, nulls first."""
    known, number = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
    first = known.copy()
    first[1:] &= ~known[:-1] | (f.chat[1:] != f.chat[:-1])
    new = first.copy()
    new[1:] |= known[1:] & (number[1:] != number[:-1])
    gaps = np.zeros(len(f.ends), np.int64)
    chats = f.chat[first]
    gaps[chats] = number[f.ends[chats] - 1] - number[first] + 1
    return gaps - f.count(new)


def _repair(rows: pa.Table) -> pa.RecordBatch:
    """Repairs whole conversations, whose rows lie together."""
    conv_id, turn, roles, texts = (pa.concat_arrays(rows.column(c).chunks) for c in ("conv_id", "turn", "role", "text"))
    runs = pc.run_end_encode(conv_id)
    f = Faults(roles, texts, runs.run_ends.to_numpy().astype(np.int64))
    cost, audits = cheapest_edits(f)
    pairs = list(zip(roles.to_pylist(), texts.to_pylist()))
    turns = [_apply(a, pairs[end - size:end]) for a, end, size in zip(audits, f.ends.tolist(), f.sizes.tolist())]
    counts = [f.count(x) for x in (f.blank, f.duplicate, f.truncated, f.illegal)]
    return pa.record_batch([
        runs.values, *map(pa.array, [_gaps(turn, f), *counts, cost]), pa.array([a.decode() for a in audits], pa.string()),
        pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations as they end; only the last one of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("conv_id"))
        if held and held[-1].column("conv_id")[-1].as_py() != runs.values[0].as_py():
            yield _repair(pa.Table.from_batches(held))
            held = []
        cut = runs.run_ends[-2].as_py() if len(runs.run_ends) > 1 else 0
        if cut:
            yield _repair(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _repair(pa.Table.from_batches(held))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns``.

    ``turns`` has ``conv_id, turn, role, text``; rows follow by turn (nulls first), then role and text. Null roles
    and texts are empty, and null ids are one conversation. A row's first fault counts: it is blank, it repeats the
    role and text of an earlier row, or its last character that is no blank is none of ``.!?``. ``illegal`` counts
    neighbours whose roles may not follow each other, and ``gaps`` the turn numbers missing between the first and the last.
    ``audit`` has a letter for each edit in order: Keep (free), Rerole (1), Delete (2; blank rows and duplicates
    have to go) or Insert an empty turn (5). A truncated row that stays adds 5. ``turns`` is the repaired conversation.
    Roles count by their first letter. A conversation is one row, so a task needs memory for its longest one.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(REPAIR).fields])
    return (rows.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_stream, schema))
