"""Entropy windows against a plain count, and scans of odd rows."""

import math
import random
from collections import Counter

import pytest

from vitalwatch.llm import secrets


def plain(text: str, least: float) -> bool:
    """Whether some window reaches ``least`` bits per character, each window counted anew."""
    w = secrets.WINDOW
    entropy = lambda part: -sum(c / w * math.log2(c / w) for c in Counter(part).values())
    return any(entropy(text[i : i + w]) >= least - 1e-9 for i in range(len(text) - w + 1))


@pytest.mark.parametrize("letters", ["ab", "A", "abcdef0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFG0123456789"])
def test_moving_windows_equal_plain_counts(letters):
    draw = random.Random(5)
    for _ in range(100):
        text = "".join(draw.choices(letters, k=draw.randrange(60))) + draw.choice(letters) * draw.randrange(30)
        for least in (0.5, 3.0, 3.4, 3.8):
            assert secrets.random_window(text, least) == plain(text, least)


def test_odd_texts_are_scanned(spark):
    # Made up for the test: a long run of one letter, and a credential.
    texts = ["b1" + "A" * 40, None, "", "token = abcdefghijkl", "token = abcdefghijkl"]
    rows = spark.createDataFrame([(t, "own") for t in texts], "text string, spans string")
    found = secrets.scan(rows).collect()
    assert [(r.row.text, r.row.spans, r.n_assign, r.n_access, r.n_hex) for r in found] == [(t, "own", int("token" in (t or "")), 0, 0) for t in texts]
    assert [r.text for r in secrets.redacted(rows).collect()] == [*texts[:3], "[secret]", "[secret]"]
    assert secrets.scan(rows.limit(0)).count() == 0
