"""Suffix dedup, spelling variants and conversation repair against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from ordertide.llm import conversation_repair, spelling_variants, suffix_dedup


def test_every_distance_is_covered():
    for period, offsets in suffix_dedup.COVERS.items():
        assert {(a - b) % period for a in offsets for b in offsets} == set(range(period))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random.seed(11)

    def noise(n: int) -> str:
        return "".join(random.choice("abcdé 中\n") for _ in range(n))

    shared = noise(900)
    rows = [(i, noise(random.randint(0, 400))) for i in range(30)]
    rows += [(40 + i, noise(i) + shared[7 * i:400 + 31 * i] + noise(50)) for i in range(12)]
    rows += [(60, None), (61, ""), (62, "ab" * 600), (None, shared), (40, rows[30][1]), (63, noise(300_000) + shared[:150])]
    return rows


@pytest.mark.parametrize("length", [20, 64, 200])
def test_suffix_dedup(spark, rows, length, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20_000)  # the longest text then has many parts
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    want = Counter()
    for (i, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        want[i, bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), len(re.findall(b"\1+", gone))] += 1
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, suffix_dedup string").repartition(3)
    got = suffix_dedup.find_repeated_bytes(docs, length)
    assert got.columns == [*docs.columns, "suffix_dedup_"]
    assert Counter((r.doc_id, *r.suffix_dedup_) for r in got.collect()) == want
    assert suffix_dedup.find_repeated_bytes(docs.limit(0), length).collect() == []


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def test_spelling_variants(spark):
    random.seed(4)
    words = {"".join(random.choice("abé") for _ in range(random.randint(4, 8))): random.choice([1, 2, 15, 30, 400])
             for _ in range(400)}
    near = {w: {v for v in words if _near(w, v)} for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            forms[w] = best

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    want = {(w, n, len(near[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w, n in words.items()}
    table = spark.createDataFrame([*words.items(), (None, 5), ("abc", 9)], "word string, n long")
    got = spelling_variants.group_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert spelling_variants.group_variants(table.limit(0)).collect() == []


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Élan élan ÉLAN x",), (None,), ("",), ("x-Éa2b",)], "text string").repartition(2)
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == {"Élan": 2, "élan": 1, "x": 2, "Éa": 1, "b": 1}


def _cheapest(chat: list[tuple[str, str]]) -> tuple:
    """Faults, illegal neighbours, cost and audit by best-first search."""
    faults, seen = [], set()
    for role, text in chat:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    count = Counter(faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, row, last = heapq.heappop(queue)
        if row == len(chat) and last in ("", "a"):
            return count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit
        if (row, last) in done:
            continue
        done.add((row, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", row, new))
        if row < len(chat):
            heapq.heappush(queue, (cost + 2, audit + "D", row + 1, last))
            if faults[row] in ("", "truncated"):
                extra, role = 5 * (faults[row] == "truncated"), chat[row][0][:1]
                heapq.heappush(queue, (cost + extra + 1, audit + "R", row + 1, new))
                if role == new or (role == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", row + 1, role))


def test_conversation_repair(spark):
    random.seed(9)
    rows, chats = [], defaultdict(list)
    for chat in [None, *range(300)]:
        for turn in range(random.randint(1, 9) if chat else 60):
            role = random.choice(["user", "user", "assistant", "assistant", "system", "tool", ""])
            text = random.choice(["a.", "b!", "c? ", "d.", "e.", "f.", "cut", "", " \n"])
            chats[chat].append((role, text))
            rows.append((chat, 2 * turn, role or None, text or None))
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert set(got) == set(chats)
    for chat, own in chats.items():
        r = got[chat]
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == _cheapest(own)
        assert r.gaps == len(own) - 1
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[:1] for t in r.turns))
    assert conversation_repair.repair_conversations(turns.limit(0)).collect() == []


def test_repaired_turns_keep_their_texts(spark):
    turns = spark.createDataFrame([("x", None, "user", "Hi."), ("x", 1, "user", "Hello!"), ("x", 4, "assistant", "So?"),
                                   ("x", 4, "assistant", "So?")], "conv_id string, turn int, role string, text string")
    r = conversation_repair.repair_conversations(turns).first()
    assert (r.gaps, r.duplicate, r.cost, r.audit) == (2, 1, 4, "DKKD")
    assert [tuple(t) for t in r.turns] == [("user", "Hello!"), ("assistant", "So?")]
