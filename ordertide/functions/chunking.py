"""Recursive character splitting of one text into overlapping chunks.

This is the per-document helper that the chunking operator runs inside
``mapInPandas``; Spark distributes the documents.

Rules: split on the first separator that occurs in the text, keeping each
separator at the start of the following piece; pieces longer than ``size`` are
split again with the later separators (the empty separator splits between
characters). Consecutive pieces are packed greedily into chunks of at most
``size`` characters. When the next piece does not fit, the chunk is emitted
trimmed of white space, and the next chunk starts with the current chunk's
trailing pieces that total at most ``overlap`` characters and still leave room
for the next piece.
"""

from __future__ import annotations

import re
from collections import deque

# Separators tried in order: blank line, newline, space, then between characters.
DEFAULT_SEPARATORS = ["\n\n", "\n", " ", ""]


def _split_keep_start(text: str, separator: str) -> list[str]:
    if separator == "":
        return list(text)
    parts = re.split(f"({re.escape(separator)})", text)
    pieces = [parts[0]] + [parts[i] + parts[i + 1] for i in range(1, len(parts), 2)]
    return [p for p in pieces if p != ""]


def _emit(pieces) -> str | None:
    text = "".join(pieces).strip()
    return text or None


def _merge(pieces: list[str], size: int, overlap: int) -> list[str]:
    chunks: list[str] = []
    current: deque[str] = deque()
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size:
            if current:
                chunk = _emit(current)
                if chunk is not None:
                    chunks.append(chunk)
                while total > overlap or (total + n > size and total > 0):
                    total -= len(current.popleft())
        current.append(piece)
        total += n
    chunk = _emit(current)
    if chunk is not None:
        chunks.append(chunk)
    return chunks


def split_text(text: str | None, size: int = 1000, overlap: int = 200,
               separators: list[str] | None = None) -> list[str]:
    """The chunks of ``text`` in order; none for NULL or blank text."""
    if text is None or not text.strip():
        return []
    separators = DEFAULT_SEPARATORS if separators is None else separators
    return _split(text, size, overlap, separators)


def _split(text: str, size: int, overlap: int, separators: list[str]) -> list[str]:
    separator, rest = separators[-1], []
    for i, sep in enumerate(separators):
        if sep == "":
            separator, rest = sep, []
            break
        if sep in text:
            separator, rest = sep, separators[i + 1:]
            break
    out: list[str] = []
    fitting: list[str] = []
    for piece in _split_keep_start(text, separator):
        if len(piece) <= size:
            fitting.append(piece)
            continue
        if fitting:
            out.extend(_merge(fitting, size, overlap))
            fitting = []
        if rest:
            out.extend(_split(piece, size, overlap, rest))
        else:
            out.append(piece)
    if fitting:
        out.extend(_merge(fitting, size, overlap))
    return out
