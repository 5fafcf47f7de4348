"""Counts against plain ones, and bands on texts made up for the test."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vitalwatch.llm import fertility

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times, marked = Counter(windows), set()
    for i, x in enumerate(windows):
        if times[x] > 1:
            marked |= set(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked)]


def test_counts_equal_plain_ones():
    rng = np.random.default_rng(2)
    parts = ["é", "a", "bb", " ", "  ", "\n", "\n\n", "\t", "#", "|x", "\x0b", "語", "a b a b a b a b", "line\n"]
    texts = ["", "\n", "one", "one\none\n one", *("".join(rng.choice(parts, rng.integers(1, 60))) for _ in range(400))]
    found = fertility.counted(pa.array(texts))
    assert [[int(found[name][i]) for name in fertility.COUNTS] for i in range(len(texts))] == [plain(t) for t in texts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_unusual_texts_are_rejected(spark):
    rng = np.random.default_rng(1)
    usual = "the of and in to a is that for it was on are as with his they at be this from have or by one had not but what all were when we there can an your which their said if do will each about how up out them then she many some so these would other into has more her two like him see time could no make than first been its who now people my made over did down only way find use may water long little very after words called just where most know".split()
    texts = [" ".join(rng.choice(usual, 80)) for _ in range(200)] + [None, "", "few words", "same again and more " * 30, " ".join(f"{w}&%$#" for w in usual[:16]), "⺀⺁ " * 5 + "слово и дело " * 2]
    rows = spark.createDataFrame([(i, t, None if i % 2 else "en", "own") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.row.doc_id: r for r in fertility.judged(rows, vocabulary).collect()}
    assert len(found) == len(texts) and found[0].row.kept == "own"
    assert sum(found[i].kept for i in range(200)) >= 196
    assert [found[i].base_failed for i in range(200, 205)] == [True, True, True, True, False]
    assert not any(found[i].kept for i in range(200, 205))
    assert found[205].script == "Cyrillic" and found[1].script == "Latin"
    assert fertility.judged(rows.limit(0), vocabulary).count() == 0
