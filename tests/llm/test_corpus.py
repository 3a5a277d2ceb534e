"""Corpus operators against plain Python on small rows; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import (bpe, chat_format, decontamination, language_model, line_dedup, near_duplicates,
                           personal_data, quality_rules, substring_dedup, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    random.seed(5)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "ing", "ó", "ur")]

    def prose(n: int) -> str:
        return " ".join(random.choice(words) for _ in range(n))

    passage, line = prose(60), prose(12)
    rows = [(i, prose(random.randint(1, 120))) for i in range(40)]
    rows += [(40 + i, f"{prose(30)} {passage}\n{line}") for i in range(8)]
    rows += [(50 + i, passage + " " + prose(i)) for i in range(6)]  # near copies
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "one two"), (64, "One  two"), (65, "a " * 300),
             (66, "x" * 200_000), (None, passage), (7, passage), (50, rows[48][1]), (50, rows[48][1])]
    return rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like helpers must not get in the way.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, _key string, size int")


def test_line_dedup(docs, rows):
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "line_dedup"]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\x0c\r").lower()].add(-1 if i is None else i)
    want = Counter()
    for i, text in rows:
        kept = [x for x in (text or "").split("\n") if len(k := x.strip(" \t\n\x0b\x0c\r").lower()) < 40
                or len(holders[k]) < 5 or max(holders[k]) == (-1 if i is None else i)]
        want[i, "\n".join(kept)] += 1
    assert Counter((r.doc_id, r.text) for r in got.collect()) == want


def test_substring_dedup(docs, rows, monkeypatch):
    split = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    want = Counter()
    for (i, _), w in zip(rows, split):
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        want[i, " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    for stretches in (1000, 2):  # by automata, and by counting for large shards
        monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", stretches)
        assert Counter((r.doc_id, r.text) for r in substring_dedup.remove_repeats(docs).collect()) == want


def test_near_duplicates(docs, rows):
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k, h in enumerate(group) if h == g and rows[k][0] is not None), default=None)
             for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))
    got = near_duplicates.link_near_duplicates(docs).select("doc_id", "near_duplicates.*").collect()
    assert Counter(map(tuple, got)) == want


def test_point_tree_misses_no_similar_pair():
    import numpy as np
    random_ = np.random.default_rng(1)
    points = random_.integers(0, 4, (500, near_duplicates.GROUPS)).astype(np.int32)
    points[100:200] = points[:100]
    sizes = points.sum(1)
    tree = near_duplicates.PointTree(points, sizes)
    for i in range(0, 500, 25):
        overlap = np.minimum(points, points[i]).sum(1)
        want = np.flatnonzero(175 * overlap >= 75 * (sizes + sizes[i]))
        assert sorted(tree.search(points[i], sizes[i], 75)) == want.tolist()


def test_encoding_equals_the_tokenizers_library(spark, docs, rows):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    labels, merges, special = bpe.read_vocabulary(bpe.default_vocabulary())
    automaton = bpe.TokenAutomaton(list(labels), list(merges), dict(special))
    kind = pa.list_(pa.int32())
    random.seed(2)
    parts = ["a", "the", " ", "\n", "é", "ß", "12", "'s", "!!", "中", "😀", "\x1c", "<|endoftext|>", "ation", "　"]
    for _ in range(1500):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 30)))
        ids = known.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text).tolist() == ids and automaton.decode(pa.array([ids], kind)).to_pylist() == [text]
    cut = known.encode("é中", add_special_tokens=False).ids[:1] + [known.token_to_id("Ġ")]
    broken = pa.array([[known.token_to_id("Ã")], None, [], known.encode("中文", add_special_tokens=False).ids, cut], kind)
    assert automaton.decode(broken).to_pylist() == [known.decode(ids or [], skip_special_tokens=False) for ids in broken.to_pylist()]
    got = bpe.decode_ids(bpe.encode_texts(docs)).select("text", "decoded").collect()
    assert all(r.decoded == (r.text or "") for r in got)


def test_quality_measures(docs, rows):
    measured, name = quality_rules.measure_texts(docs)
    for r in measured.select("text", name).collect():
        w = WORD.findall(r.text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        assert (r[name].n_words, r[name].word_chars, r[name].n_repeat_words) == (len(w), sum(map(len, w)), len(again))


def test_chat_log_is_folded_and_read_back(spark):
    tricky = "</turn> &lt; <turn user>"  # made up to break out of its turn
    events = spark.createDataFrame([
        (1, 1, 1, "delta", "user", tricky), (1, 2, 1, "delta", "assistant", "Hel"), (1, 2, 2, "delta", None, "lo"),
        (1, 3, 1, "delta", "assistant", "wrong"), (1, 3, 2, "regenerate", None, "right"), (1, 3, 3, "delta", None, "!"),
        (2, 1, 1, "delta", "assistant", None)], "conv_id int, message int, seq int, kind string, role string, text string")
    chats = chat_format.format_conversations(chat_format.fold_messages(events))
    got = {r.conv_id: r for r in chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                              chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", "Hello"), ("assistant", "right!")]
    assert got[1].loss == "Helloright!" and got[2].loss == ""


def test_personal_data(spark):
    text = "Mail a.b@c.example.org or +1 (555) 010-0199, ip 10.0.0.255, card 4111 1111 1111 1111, 300.1.1.1"  # invented
    spans = {text[a:b]: kind for kind, a, b in personal_data.certain_spans(text)}
    assert spans == {"a.b@c.example.org": "email", "+1 (555) 010-0199": "phone", "10.0.0.255": "ip",
                     "4111 1111 1111 1111": "card"}
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 100_000)], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()} == {1: 4, 2: 0, 3: 0}


def test_reordered_benchmark_item_is_found(spark):
    item = [f"w{i}" for i in range(30)]
    moved = " ".join(["new"] * 9 + item[15:] + ["more"] + item[:15]).upper()
    docs = spark.createDataFrame([(1, moved), (2, " ".join(item[:10])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    got = {r.doc_id: [(m.item_id, m.coverage) for m in r.benchmark_items]
           for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {1: [(5, 1.0)], 2: [], 3: []}
    assert all(r.benchmark_items == [] for r in decontamination.find_contamination(docs, items.limit(0)).collect())


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    index = toxicity.fit_examples(docs, labels.filter(~held_out))
    got = toxicity.score_toxicity(docs, index).join(labels.filter(held_out), "doc_id").select("toxicity.score", "toxic").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in got) >= 0.9 * len(got)
    empty = toxicity.fit_examples(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs.limit(5), empty).select("toxicity.score").collect()} == {0.0}


def test_toxic_texts_are_found_with_few_labels(spark):
    # Texts and labels are made up for the test.
    random.seed(3)
    rude, plain = ["scum", "moron", "loser"], [f"{a}{b}" for a in "bdfgklmnprst" for b in ("alo", "eni", "iru", "osa", "uve")]
    rows = [(i, " ".join(random.sample(plain, 12) + random.sample(rude, 2) * (i % 8 == 0)), int(i % 8 == 0)) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(docs, docs.filter("doc_id < 80").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs.filter("doc_id >= 80"), index).select("toxicity.score", "toxic").collect()
    assert {r.score >= 0.5 for r in got if r["toxic"] == 1} == {True}
    assert {r.score >= 0.5 for r in got if r["toxic"] == 0} == {False}


def test_an_index_of_many_examples_needs_little_memory():
    random_numbers, examples, terms = np.random.default_rng(1), 2000, 50_000
    term = random_numbers.integers(0, terms, examples * 400).astype(np.int32)
    known, term = np.unique(term, return_inverse=True)
    example = np.repeat(np.arange(examples, dtype=np.int32), 400)
    term, count = term.astype(np.int32), np.ones(len(term), np.int32)
    tracemalloc.start()
    toxicity.NeighbourIndex(np.arange(examples), np.arange(examples) % 9 == 0, known.astype(np.uint64), example, term, count, 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * len(term)


def test_toxicity_compares_ordinary_texts_with_all_examples(spark):
    # Texts and labels are made up for the test.
    random.seed(4)
    plain = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("alo", "eni", "iru", "osa", "uve")]
    texts = [random.sample(plain, 12) + ["scum"] * (i % 8 == 0) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t), int(i % 8 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(docs, docs.filter("doc_id < 40").select("doc_id", "toxic"))
    got = {r.doc_id: r.evidence for r in toxicity.score_toxicity(docs, index).select("doc_id", "toxicity.evidence").collect()}
    terms = {t: i for i, t in enumerate(sorted({w for t in texts[:40] for w in t}))}
    seen = [sum(t in text for text in texts[:40]) for t in terms]
    marks = [sum(t in text for text in texts[:40:8]) for t in terms]
    weights = (np.log(41 / (1 + np.array(seen))) + 1) * np.sqrt(1 + toxicity._surprise(np.array(marks), np.array(seen), 5 / 40))
    vectors = np.array([[weights[i] * (t in text) for t, i in terms.items()] for text in texts])
    cosines = vectors @ vectors[:40].T / np.outer(*(np.linalg.norm(v, axis=1) for v in (vectors, vectors[:40])))
    for i, evidence in got.items():
        assert evidence and np.allclose([e.similarity for e in evidence], np.sort(cosines[i])[::-1][:len(evidence)], atol=1e-4)
        assert np.allclose([cosines[i, e.doc_id] for e in evidence], [e.similarity for e in evidence], atol=1e-4)


def test_network_beats_word_counts_on_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model, counts = language_model.fit_model(docs.filter(~held_out))
    got = language_model.score_texts(docs.filter(held_out), model, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert got[1] < got[0] < 0


def test_network_learns_from_every_text(spark):
    texts = [" ".join(f"{a} {b} {b} {a}".split() * 3) for a, b in ("ab", "cd", "ef", "gh", "ij")]
    docs = spark.range(0, 10_000, 1, 4).select(
        F.col("id").alias("doc_id"), F.get(F.array(*map(F.lit, texts)), (F.col("id") % 5).cast("int")).alias("text"))
    model, counts = language_model.fit_model(docs)
    got = language_model.score_texts(docs.limit(5), model, counts).select("score", "base_score").collect()
    assert len(got) == 5 and all(r.score > 0.5 * r.base_score for r in got)


def test_texts_without_words_are_scored(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string")
    for known in (docs, spark.createDataFrame([(4, "one two two")], docs.schema)):
        model, counts = language_model.fit_model(known)
        got = language_model.score_texts(docs, model, counts).collect()
        assert {(r.n_tokens, r.n_known) for r in got} == {(1, 1)} and len({r.score for r in got}) == 1
    assert language_model.score_texts(docs.limit(0), model, counts).collect() == []
