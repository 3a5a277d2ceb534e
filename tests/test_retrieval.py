"""Chunking laws, exact top-k against brute force, documents and answer scoring."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ordertide.functions.chunking import split_text

WORDS = st.sampled_from(["alpha", "beta", "gamma", "delta", "x" * 30, "y" * 250, "\n", "\n\n", " ", "  "])


def _covered(text: str, chunks: list[str]) -> bool:
    """Chunks, in order, cover every non-white character of the text."""
    flat = "".join(text.split())
    pos = 0
    for chunk in chunks:
        piece = "".join(chunk.split())
        start = flat.rfind(piece, 0, pos + len(piece))
        if start < 0:
            return False
        pos = max(pos, start + len(piece))
    return pos == len(flat)


@settings(max_examples=150, deadline=None)
@given(st.lists(WORDS, min_size=0, max_size=80), st.sampled_from([(100, 20), (60, 0), (1000, 200), (50, 49)]))
def test_chunk_laws(parts, params):
    size, overlap = params
    text = "".join(p if p.strip() == "" else p + " " for p in parts)
    chunks = split_text(text, size, overlap)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c == c.strip() for c in chunks)
    assert _covered(text, chunks)


def test_chunk_small_cases():
    assert split_text(None) == [] and split_text("  \n ") == []
    assert split_text("  Short text.\n\nSecond para.  ") == ["Short text.\n\nSecond para."]
    long = "\n\n".join(f"Paragraph {i} " + "word " * 60 for i in range(10))
    chunks = split_text(long, 1000, 200)
    assert len(chunks) > 1 and all(len(c) <= 1000 for c in chunks)
    unbroken = "h" * 2500
    assert [len(c) for c in split_text(unbroken, 1000, 200)] == [1000, 1000, 900]


def _brute(corpus, queries, k):
    out = []
    for qid, q in queries:
        scored = []
        for cid, v in corpus:
            s = None
            if q is not None and v is not None and len(q) == len(v):
                nq, nv = math.sqrt(sum(x * x for x in q)), math.sqrt(sum(x * x for x in v))
                if nq > 0 and nv > 0:
                    s = sum(a * b for a, b in zip(q, v)) / (nq * nv)
            scored.append((s is None, -(s or 0.0), cid, s))
        for rank, (_, _, cid, s) in enumerate(sorted(scored)[:k], 1):
            out.append((qid, rank, cid, s))
    return out
