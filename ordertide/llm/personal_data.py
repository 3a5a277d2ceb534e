"""Personal data: e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find the certain spans. Looser patterns propose more, such as addresses
written with "[at]" or phone numbers without a country code. Labelers of three kinds
vote on every span: its shape, gazetteers of domain endings, card issuers and dialling codes, and
words nearby. Expectation-maximisation learns from all votes how reliable each labeler
is, and its estimates train the classifier that decides about the proposed spans.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.words import map_pieces
from ordertide.session import scratch_path

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Matches start at the first digit of a run and never give digits back, so long numbers take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT_AT = re.compile(r"\x20?[\[(]\x20?at\x20?[\])]\x20?", re.I)
_SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]{1,63})+", re.I)
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])")

#: Frequent top-level domains.
DOMAIN_ENDS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at"}
#: First digits of card numbers by issuer.
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "2")
#: Dialling codes of countries with many speakers of the corpus languages.
DIAL_CODES = ("1", "44", "33", "49", "34", "41", "43", "32", "52", "54", "57", "61")
#: Words before a span that speak for each kind, and words that speak against any.
CUES = {
    "email": re.compile(r"mail|contact|write|address|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|addr", re.I),
    "card": re.compile(r"card|visa|credit|payment|tarjeta|carte|karte", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobile|whatsapp|numéro|teléfono", re.I),
}
COUNTER_CUES = re.compile(r"version|isbn|order|invoice|serial|article|chapter|\bv\.?\s*$", re.I)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    double = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost first and without overlaps within a kind."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 38 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def proposed_spans(text: str, certain: list[Span]) -> list[Span]:
    """Spans of the looser patterns that touch no certain one."""
    found: list[Span] = []
    for m in _SPELT_AT.finditer(text):
        local, domain = _LOCAL.search(text[max(0, m.start() - 64):m.start()]), _SPELT_DOMAIN.match(text, m.end())
        if local and domain:
            found.append(("email", m.start() - len(local[0]), domain.end()))
    found += [("phone", m.start(), m.end()) for m in _LOCAL_PHONE.finditer(text)]
    taken = sorted((start, end) for _, start, end in certain)
    return [s for s in found if not any(start < s[2] and s[1] < end for start, end in taken)] if found else []


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What the shape, gazetteer and context labelers say: 1 for, 2 against, 0 nothing."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(body)
    if kind == "email":
        shape = 1 if len(body) <= 80 and not body.startswith(".") else 2
        known = body.rpartition(".")[2].strip(" )]").lower() in DOMAIN_ENDS or re.search(r"\W(com|org|net)\W*\Z", body)
    elif kind == "ip":
        shape, known = (1 if all(str(int(p)) == p for p in body.split(".")) else 2), not body.startswith(("0.", "255."))
    elif kind == "card":
        shape, known = (1 if len(digits) in (15, 16) else 2), digits.startswith(CARD_STARTS)
    else:
        shape = 1 if body.count("(") == body.count(")") and len(digits) <= 13 else 2
        known = body.startswith("+") and digits.startswith(DIAL_CODES)
    around = text[start - 1:start] + text[end:end + 1]
    context = 1 if CUES[kind].search(before) else 2 if COUNTER_CUES.search(before) or "/" in around else 0
    return shape, 1 if known else 0 if kind == "phone" else 2, context


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are real, by expectation-maximisation.

    ``patterns`` has a row of votes (0, 1, 2) for each pattern and ``counts`` its frequency. Every
    labeler has its own odds for each vote on real and on false spans; they start out as
    mildly reliable and are re-estimated from the posterior until it settles.
    """
    says = patterns[:, :, None] == np.arange(3)
    odds = np.log(np.array([[0.3, 0.6, 0.1], [0.4, 0.2, 0.4]]))[:, None, :].repeat(patterns.shape[1], 1)
    share = 0.5
    for _ in range(rounds):
        real, false = ((says * o).sum((1, 2)) for o in odds)
        real = 1 / (1 + np.exp(np.clip(false - real + np.log((1 - share) / share), -500, 500)))
        share = float(np.clip((counts * real).sum() / counts.sum(), 0.01, 0.99))
        for side, weight in enumerate((counts * real, counts * (1 - real))):
            seen = (says * weight[:, None, None]).sum(0) + 10 * np.exp(odds[side])  # ten spans' worth of what was believed
            odds[side] = np.log(seen / seen.sum(1, keepdims=True))
    return real


def fit_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier trained on the estimated probabilities."""
    weights, scale = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-features @ weights)) - target
        weights -= 2.0 * (features.T @ (scale * error) + 1e-4 * weights)
    return weights


def _features(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Constant, kind and each labeler's vote as indicators."""
    said = (patterns[:, :, None] == np.arange(1, 3)).reshape(len(patterns), -1)
    return np.hstack([np.ones((len(kinds), 1)), kinds[:, None] == np.arange(len(KINDS)), said]).astype(float)


SPANS = "array<struct<kind:int,start:int,end:int,certain:boolean,pattern:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("certain", pa.bool_()), ("pattern", pa.int32())]))


def _spans(text: str) -> list[dict]:
    certain = certain_spans(text)
    out = []
    for sure, spans in ((True, certain), (False, proposed_spans(text, certain))):
        for span in spans:
            shape, known, context = votes(text, span)
            kind = KINDS.index(span[0])
            out.append({"kind": kind, "start": span[1], "end": span[2], "certain": sure,
                        "pattern": kind * 27 + shape * 9 + known * 3 + context})
    return sorted(out, key=lambda s: (s["start"], s["kind"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in whole texts: ``doc_id, spans``, one row for each row of ``docs``.

    A span has ``kind`` (position in ``KINDS``), ``start`` and ``end`` in code points (end
    exclusive) and ``certain``, true for the strict patterns. Spans are sorted by start and
    kind. Null and empty texts have none.
    """
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        spans = [_spans(t or "") for t in piece.column("text").to_pylist()]
        return pa.record_batch([piece.column("doc_id"), pa.array(spans, _SPAN_TYPE)], ["doc_id", "spans"])

    spark, schema = docs.sparkSession, f"doc_id long, spans {SPANS}"
    path = scratch_path(spark, "personal-data")
    map_pieces(docs.select(F.col("doc_id").cast("long"), "text"), work, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    # There are 27 vote patterns for each kind, whatever the number of spans.
    seen = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().toPandas()
    accepted: list[int] = []
    if len(seen):
        code, counts = seen["pattern"].to_numpy(int), seen["count"].to_numpy(float)
        patterns = np.stack([code // 9 % 3, code // 3 % 3, code % 3], axis=1)
        features = _features(code // 27, patterns)
        weights = fit_classifier(features, estimate_reliability(patterns, counts), counts)
        accepted = code[features @ weights >= 0].tolist()
    return found.select("doc_id", F.filter("spans", lambda s: s["certain"] | s["pattern"].isin(accepted)).alias("spans"))
