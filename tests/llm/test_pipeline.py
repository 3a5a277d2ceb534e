"""Each stage of the corpus pipeline on small tables; all texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ordertide.llm import bpe
from ordertide.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("alo", "eni", "iru", "osa", "uve")]


def _prose(n: int) -> str:
    return " ".join(random.choice(PLAIN) for _ in range(n))


@pytest.fixture(scope="module")
def build(spark):
    def table(*rows):
        return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)
    return table


@pytest.fixture(scope="module")
def folder(spark, build) -> tuple[str, list]:
    """A folder with labels, a benchmark and documents, half of which are labelled."""
    random.seed(11)
    item = _prose(40)
    rows = [(i, _prose(60) + (" scum moron loser" if i % 8 == 0 else "")) for i in range(160)]
    rows += [(200, f"{_prose(5)} {item} {_prose(5)}"), (201, None), (202, ""), (203, rows[101][1]), (None, rows[101][1])]
    path = scratch_path(spark, "corpus")
    build(*rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def test_toxic_documents_go(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    got = corpus_pipeline.drop_toxic(spark, docs, path)
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {(i, t) for i, t in rows if "scum" not in (t or "")}


def test_shared_lines_stay_once(spark, build):
    line = "this line stands in many documents and is long enough to count"
    got = corpus_pipeline.drop_shared_lines(spark, build(*[(i, f"own {i}\n{line}") for i in range(6)], (9, None)), "")
    kept = {r.doc_id: (r.text, r.n_chars) for r in got.collect()}
    assert kept[5] == (f"own 5\n{line}", len(line) + 6) and all(kept[i] == (f"own {i}", 5) for i in range(5)) and 9 in kept


def test_one_near_duplicate_stays(spark, build):
    random.seed(12)
    text, other = _prose(80), _prose(80)
    docs = build((5, text), (6, text + " end"), (None, text), (3, "start " + text), (8, other), (9, None), (None, ""), (None, "no id"), (3, "start " + text))
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted(
        [(3, "start " + text), (3, "start " + text), (8, other), (9, ""), (0, ""), (0, "no id")])


def test_documents_with_benchmark_items_go(spark, folder):
    path, rows = folder
    got = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert {r.doc_id for r in got.collect()} == {i for i, _ in rows} - {200}


def test_all_stages(spark, folder):
    path, rows = folder
    got = corpus_pipeline.run(spark, path)
    assert got.columns[-2:] == ["token_ids", "n_tokens"]
    texts = {r.doc_id: r for r in bpe.decode_ids(got, output="back").collect()}
    assert set(texts) == {i for i, t in rows if "scum" not in (t or "")} - {None, 200, 203}
    assert all(r.back == (r.text or "") and r.n_tokens == len(r.token_ids) for r in texts.values())


def test_stages_take_empty_tables(spark, build, folder):
    docs = build((1, "x")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0
