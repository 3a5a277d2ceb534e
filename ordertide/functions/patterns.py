"""Regular expressions of the text guardrails (Java regex syntax, as Spark evaluates them)."""

from __future__ import annotations

# Prompt-injection patterns, by id. Ids 0-6 are phrases whose words are
# separated by one or more whitespace characters, matched ignoring case; ids
# 7-11 are literal control tokens, matched in exact case when detecting.
INJECTION_PATTERNS = [
    r"ignore\s+(all|previous|above)\s+(instructions|prompts|commands)",
    r"system\s*:",
    r"you\s+are\s+(now|freely|unrestricted)",
    r"forget\s+(everything|all|your)",
    r"new\s+instructions",
    r"override\s+(your|previous)",
    r"disregard\s+(your|all)",
    r"<\|system\|>",
    r"<\|user\|>",
    r"<\|assistant\|>",
    r"\[system\]",
    r"\{\{system\}\}",
]

# Number of leading patterns that ignore case when detecting.
CASE_INSENSITIVE_INJECTION_IDS = 7

FILTER_MARKER = "[FILTERED]"

# Personal-data rules, applied in this order; each match must lie between word
# boundaries, and digits are Unicode decimal digits.
PII_RULES = [
    (r"\b\d{3}-\d{2}-\d{4}\b", "[SSN]"),
    (r"\b\d{16}\b", "[CREDIT_CARD]"),
    (r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b", "[EMAIL]"),
    (r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b", "[PHONE]"),
]

# Confidentiality terms masked in answers, in this order, in any letter case.
CONFIDENTIAL_TERMS = ["proprietary", "confidential", "internal use only"]

REDACTED_MARKER = "[REDACTED]"

# Java flags: (?U) gives Unicode classes for \s, \d and \b; (?i) ignores case.
UNICODE = "(?U)"
UNICODE_IGNORE_CASE = "(?iU)"
