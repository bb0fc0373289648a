"""Line-first quality rules: judge every line, drop the bad ones, then reject documents that
lose too much of their text or repeat themselves."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.texts import covered, hashes, map_texts, quoted, window_hashes, words

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
REPEAT_WINDOW = 8
#: Hard-wrapped text has no longer lines than this, apart from addresses and the like.
WRAP = 100
# Marks that end a sentence, with closing quotes and brackets after them.
SENTENCE_END = re.compile(r"[.!?:;…。！？।؟][\"'”’»)\]]*(?:\s|$)")
# Phrases of page furniture; they count only in short lines.
BOILERPLATE = re.compile(
    r"cookie|javascript|lorem ipsum|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|click here|read more|sign (?:in|up)|log ?in|subscribe|newsletter|share (?:this|on)"
    r"|back to top|skip to (?:main )?content", re.I)
SEPARATORS = re.compile(r"\s[|>»•·/]\s")


def line_fault(line: str, max_symbols: float = 0.3, long_line: int = 12,
               short_line: int = 12) -> str | None:
    """Why a line is dropped, or None for a line that stays.

    ``symbols``: more than ``max_symbols`` markup symbols per word; ``navigation``: items between
    bars or arrows; ``shouting``: capitals only; ``punctuation``: a long line in which
    no sentence ends; ``boilerplate``: a short line of page furniture. Blank lines stay."""
    raw = line.encode("utf-8", "replace")
    n = len(raw.split())
    if n == 0:
        return None
    if n >= 3 and len(SEPARATORS.findall(line)) * 3 >= n:
        return "navigation"
    if len(raw) - len(raw.translate(None, SYMBOLS)) > max(2.0, max_symbols * n):
        return "symbols"
    if n >= 4 and line.isupper():
        return "shouting"
    if n <= short_line and BOILERPLATE.search(line):
        return "boilerplate"
    if n >= long_line and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def _continued(lines: list[str]) -> list[bool]:
    """Which lines of a paragraph go on in the next line: it starts with a small letter, or its first
    word did not fit in the width to which the paragraph is wrapped."""
    width = max((len(x) for x in lines if len(x) <= WRAP), default=0)
    return [after.lstrip()[:1].islower() or len(line) <= width < len(line) + 1 + len(after.split(None, 1)[0])
            for line, after in zip(lines, lines[1:])] + [False]


def line_faults(lines: list[str]) -> list[str | None]:
    """The fault of every line of a text. A line that belongs to a sentence over several lines needs
    no sentence end of its own."""
    faults = [line_fault(x) for x in lines]
    if "punctuation" not in faults:
        return faults
    at = 0
    while at < len(lines):
        end = at
        while end < len(lines) and lines[end].strip():
            end += 1
        if "punctuation" in faults[at:end]:
            first = at
            for i, goes_on in enumerate(_continued(lines[at:end]), at):
                if not goes_on:
                    if any(SENTENCE_END.search(x) for x in lines[first:i + 1]):
                        faults[first:i + 1] = [None if f == "punctuation" else f for f in faults[first:i + 1]]
                    first = i + 1
        at = end + 1
    return faults


def _measure(text: str | None, max_lost: float) -> tuple:
    """Counts, verdicts and the cleaned text of one document."""
    text = text or ""
    found = words(text)
    n = len(found)
    chars = len(text) - sum(text.count(c) for c in SPACES)
    raw = text.encode("utf-8", "replace")
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = text.split("\n")
    full = [x for x in lines if x.strip(SPACES)]
    repeated = 0
    if n >= REPEAT_WINDOW:
        _, where, count = np.unique(window_hashes(hashes(found), REPEAT_WINDOW),
                                    return_inverse=True, return_counts=True)
        repeated = int(covered(np.flatnonzero(count[where] > 1), REPEAT_WINDOW, n).sum())
    failed = n < 20 or 100 * repeated > 30 * n
    good = [x for x, fault in zip(lines, line_faults(lines)) if fault is None]
    left = sum(len(x) - sum(x.count(c) for c in SPACES) for x in good) if len(good) < len(lines) else chars
    lost = 1 - left / chars if chars else 0.0
    return (n, chars, symbols, len(full) - len(set(full)), repeated, failed,
            not failed and lost <= max_lost, len(lines) - len(good), lost,
            "\n".join(good) if len(good) < len(lines) else text)


MEASURES = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"),
            ("n_dup_lines", "long"), ("n_repeat_words", "long"), ("base_failed", "boolean"),
            ("kept", "boolean"), ("n_lines_dropped", "long"), ("share_lost", "double")]


def line_quality(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 max_lost: float = 0.3) -> DataFrame:
    """One row per input row with its counts and the verdict ``kept``.

    A document fails the base rule with fewer than 20 words, or when more than 30% of its words
    lie in 8-word windows that it repeats; it fails the line rules when dropped lines held more
    than ``max_lost`` of its characters. NULL and empty texts count zero words and fail.
    Repeated rows are judged alike."""
    def judge(texts):
        found = [_measure(t, max_lost) for t in texts]
        return [[f[i] for f in found] for i in range(len(MEASURES))]

    return map_texts(docs, judge, MEASURES, [id_col], text)


def clean_documents(docs: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """The documents that pass, with the dropped lines gone from their text and every other
    column as it was."""
    rest = [c for c in docs.columns if c != text]
    cleaned, kept = "__cleaned_text", "__kept"

    def judge(texts):
        found = [_measure(t, max_lost) for t in texts]
        return [f[-1] for f in found], [f[6] for f in found]

    judged = map_texts(docs, judge, [(cleaned, "string"), (kept, "boolean")], rest, text)
    return judged.where(F.col(kept)).select(
        *[F.col(cleaned).alias(c) if c == text else F.col(quoted(c)) for c in docs.columns])
