"""Finding credentials in text: known forms, and strings too random to be words.

A string of one character class is scanned with a sliding window.  The window's Shannon entropy follows
from counts that change by one character in and one out, so a string of any length costs a few steps per
character.  An allow-list drops strings that are random but public, such as identifiers and checksums.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known forms: kind, pattern, the group that must be long enough, and its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),  # a run is taken whole, so the least length may stand in the pattern
)
KINDS = ("assign", "access", "hex", "entropy")
#: Characters in the entropy window, and the least length of a candidate.
WINDOW = 20
#: Character classes from narrow to wide: the candidates, what each must also hold, and the least bits per character of a window.
CLASSES = (
    (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])"), (re.compile("[0-9]"), re.compile("[A-Fa-f]")), 3.0),
    (re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"), (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]")), 3.8),
    (re.compile(r"(?<![0-9A-Za-z])[0-9a-z]{20,}(?![0-9A-Za-z])"), (re.compile("[a-z][0-9]+[a-z]"),), 3.4),
    (re.compile(r"(?<![0-9A-Za-z])[0-9A-Z]{20,}(?![0-9A-Za-z])"), (re.compile("[A-Z][0-9]+[A-Z]"),), 3.4),
)
#: Random-looking strings that are no secrets: UUIDs, labelled checksums, dates and documented examples.
ALLOWED = (
    re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$", re.IGNORECASE),
    re.compile(r"^(?:sha|md)[0-9]{1,3}[-=_]", re.IGNORECASE),
    re.compile(r"^\d{4}-\d{2}-\d{2}"),
    re.compile(r"example", re.IGNORECASE),
)
#: Strings that are no secrets if they are made of words: paths, and strings of one letter case.
WORDY = re.compile(r"^/|/.*/.*/|^[^a-z]+$|^[^A-Z]+$")
LETTERS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Letters that can be spoken: vowels with few consonants in between.
WORD = re.compile("(?=.{3})(?:[^aeiouy]{0,3}[aeiouy]{1,3})+[^aeiouy]{0,3}", re.IGNORECASE)
#: c log2 c for a count c within a window, which holds one character more while it moves.
COST = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 2))]

Span = tuple[int, int, int]


def random_window(text: str, least: float) -> bool:
    """Whether some window of ``text`` has at least ``least`` bits of entropy per character."""
    counts: dict[str, int] = {}
    total = 0.0
    limit = (math.log2(WINDOW) - least) * WINDOW  # entropy = log2 w - sum(c log2 c) / w
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        total += COST[c + 1] - COST[c]
        counts[new] = c + 1
        if i >= WINDOW:
            old = text[i - WINDOW]
            c = counts[old]
            total += COST[c - 1] - COST[c]
            counts[old] = c - 1
        if i >= WINDOW - 1 and total <= limit + 1e-9:
            return True
    return False


def known_spans(text: str) -> list[Span]:
    """``(start, kind number, end)`` of the known forms, sorted."""
    return sorted((m.start(), kind, m.end()) for kind, (_, form, group, least) in enumerate(FORMS) for m in form.finditer(text) if m.end(group) - m.start(group) >= least)


def of_words(text: str) -> bool:
    """Whether each part of ``text`` is short, a number, or mostly words."""
    for part in re.split("[/+_=-]+", text):
        if len(part) > 7 and not part.isdigit() and 4 * sum(len(x) for x in LETTERS.findall(part) if WORD.fullmatch(x)) < 3 * len(part):
            return False
    return True


def covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether ``spans`` together hold everything from ``start`` to ``end``."""
    for a, _, b in sorted(spans):
        if a <= start < b:
            start = b
    return start >= end


def random_spans(text: str, known: list[Span], allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[Span]:
    """``(start, kind number, end)`` of random strings that aren't allowed and that the known forms don't hold wholly."""
    found: list[Span] = []
    for candidates, also, least in CLASSES:
        for m in candidates.finditer(text):
            own, (a, b) = m.group(), m.span()
            if not all(x.search(own) for x in also) or covered(a, b, known + found) or not random_window(own, least):
                continue
            if not any(x.search(own) for x in allowed) and not (WORDY.search(own) and of_words(own)):
                found.append((a, KINDS.index("entropy"), b))
    return found


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(documents: DataFrame) -> DataFrame:
    """``(row, n_assign, n_access, n_hex, base_sha256, spans)`` for each row of ``documents (text, ...)``.

    ``row`` holds the document's own columns.  ``spans`` lists every finding as ``kind:start:end``, in code
    points with the end left out, by start and then kind; the counts and the digest cover the known forms
    alone.  A null text counts as empty; repeated rows are scanned alike; no rows give no rows.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                known = known_spans(text)
                kinds = [kind for _, kind, _ in known]
                out.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(spelled(known).encode()).hexdigest(), spelled(known + random_spans(text, known))))
            yield pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.struct("*").alias("row"), found(F.coalesce("text", F.lit(""))).alias("found")).select("row", "found.*")


def redacted(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with each finding in ``text`` replaced by ``mask``; texts without findings, and nulls, stay as they are."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                if text is not None:
                    known = known_spans(text)
                    parts, at = [], 0
                    for start, _, end in sorted(known + random_spans(text, known)):
                        if start >= at:
                            parts += [text[at:start], mask]
                        at = max(at, end)
                    text = "".join(parts) + text[at:]
                out.append(text)
            yield pd.Series(out, dtype=object)

    return documents.withColumn("text", clean("text"))
