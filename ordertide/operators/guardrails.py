"""Text guardrails of the sales assistant: injection detection, sanitising, redaction, audit.

Every rule is a column expression (``rlike`` / ``regexp_replace``) evaluated in
the JVM; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ordertide.functions.patterns import (CASE_INSENSITIVE_INJECTION_IDS, CONFIDENTIAL_TERMS,
                                          FILTER_MARKER, INJECTION_PATTERNS, PII_RULES,
                                          REDACTED_MARKER, UNICODE, UNICODE_IGNORE_CASE)
from ordertide.functions.timestamps import iso_utc_text
from ordertide.schemas import AUDIT_SCHEMA


def _detect_regex(pattern_id: int, pattern: str) -> str:
    flags = UNICODE_IGNORE_CASE if pattern_id < CASE_INSENSITIVE_INJECTION_IDS else UNICODE
    return flags + pattern


def matched_ids(text: Column, patterns: list[str] | None = None) -> Column:
    """Ascending ids of the patterns found anywhere in ``text`` (empty for NULL)."""
    patterns = patterns or INJECTION_PATTERNS
    hits = F.array(*[F.when(text.rlike(_detect_regex(i, p)), F.lit(i)) for i, p in enumerate(patterns)])
    return F.filter(hits, lambda x: x.isNotNull())


def injection_check(text: Column, patterns: list[str] | None = None) -> Column:
    """Struct of has_injection, confidence (matched / patterns) and the matched patterns."""
    patterns = patterns or INJECTION_PATTERNS
    ids = matched_ids(text, patterns)
    texts = F.array(*[F.lit(p) for p in patterns])
    matches = F.transform(ids, lambda i: F.struct(
        i.alias("pattern_id"), F.element_at(texts, i + 1).alias("pattern"),
        F.lit(True).alias("matched")))
    return F.struct((F.size(ids) > 0).alias("has_injection"),
                    (F.size(ids) / F.lit(float(len(patterns)))).alias("confidence"),
                    matches.alias("matches"))


def detect_injection(df: DataFrame, col: str = "input_prompt", id_col: str = "interaction_id",
                     patterns: list[str] | None = None) -> DataFrame:
    """Per row: has_injection, confidence and the ascending matched pattern ids."""
    patterns = patterns or INJECTION_PATTERNS
    ids = matched_ids(F.col(col), patterns)
    return df.select(id_col, (F.size(ids) > 0).alias("has_injection"),
                     (F.size(ids) / F.lit(float(len(patterns)))).alias("confidence"),
                     ids.alias("matched_ids"))


def sanitize_text(text: Column, patterns: list[str] | None = None) -> Column:
    """Replace every match of each pattern, in id order and ignoring case, by the marker.

    With the standard patterns, ``system:`` takes the white space after it along.
    """
    patterns = patterns or [p + r"\s*" if p.endswith(":") else p for p in INJECTION_PATTERNS]
    return reduce(lambda acc, p: F.regexp_replace(acc, UNICODE_IGNORE_CASE + p, FILTER_MARKER),
                  patterns, text)


def sanitize_prompts(df: DataFrame, col: str = "input_prompt",
                     id_col: str = "interaction_id") -> DataFrame:
    return df.select(id_col, sanitize_text(F.col(col)).alias("sanitized_prompt"))


def redact_pii_text(text: Column) -> Column:
    """SSNs, 16-digit card numbers, e-mails and phone numbers masked, in that order."""
    return reduce(lambda acc, rule: F.regexp_replace(acc, UNICODE + rule[0], rule[1]),
                  PII_RULES, text)


def redact_terms_text(text: Column, terms: list[str] | None = None) -> Column:
    """Every occurrence of each term, in any case and without word boundaries, masked."""
    terms = terms or CONFIDENTIAL_TERMS
    return reduce(lambda acc, t: F.regexp_replace(acc, UNICODE_IGNORE_CASE + r"\Q" + t + r"\E",
                                                  REDACTED_MARKER), terms, text)


def redact_pii(df: DataFrame, col: str = "output", id_col: str = "interaction_id") -> DataFrame:
    return df.select(id_col, redact_pii_text(F.col(col)).alias("redacted_output"))


def redact_terms(df: DataFrame, col: str = "output", id_col: str = "interaction_id",
                 terms: list[str] | None = None) -> DataFrame:
    return df.select(id_col, redact_terms_text(F.col(col), terms).alias("redacted_output"))


def response_guardrails(df: DataFrame, col: str = "output",
                        id_col: str = "interaction_id") -> DataFrame:
    """Personal data first, then confidentiality terms."""
    return df.select(id_col, redact_terms_text(redact_pii_text(F.col(col))).alias("safe_output"))


def build_audit_log(interactions: DataFrame, max_chars: int = 1000) -> DataFrame:
    """Audit rows: ISO time, default user, texts cut to ``max_chars``, injection check, metadata.

    The injection check runs on the uncut prompt. ``request_id``, ``latency_ms``
    and ``token_count`` pass through when present and read NULL otherwise.
    """
    cols = set(interactions.columns)

    def passthrough(name: str) -> Column:
        return (F.col(name) if name in cols else F.lit(None)).cast("long").alias(name)

    empty_map = F.create_map().cast("map<string,string>")
    out = interactions.select(
        F.col("interaction_id").cast("long").alias("interaction_id"),
        iso_utc_text(F.col("logged_at")).alias("timestamp"),
        F.col("model_name"),
        F.coalesce(F.col("user_id"), F.lit("system")).alias("user_id"),
        F.substring(F.col("input_prompt"), 1, max_chars).alias("input_prompt"),
        F.substring(F.col("output"), 1, max_chars).alias("output"),
        injection_check(F.col("input_prompt")).alias("injection_check"),
        F.coalesce(F.col("metadata"), empty_map).alias("metadata"),
        passthrough("request_id"), passthrough("latency_ms"), passthrough("token_count"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])


def audit_metrics(audit: DataFrame) -> DataFrame:
    """Requests, blocked requests (metadata blocked = true), injection attempts and their rate."""
    blocked = F.lower(F.try_element_at(F.col("metadata"), F.lit("blocked"))) == F.lit("true")
    agg = audit.agg(F.count(F.lit(1)).alias("total_requests"),
                    F.count_if(F.coalesce(blocked, F.lit(False))).alias("blocked_requests"),
                    F.count_if(F.coalesce(F.col("injection_check.has_injection"), F.lit(False)))
                    .alias("injection_attempts"))
    return agg.withColumn("injection_rate",
                          F.try_divide(F.col("injection_attempts").cast("double"),
                                       F.col("total_requests")))
