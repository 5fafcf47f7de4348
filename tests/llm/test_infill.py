"""Ranks and cuts against plain counts, and the exact way back."""

import hashlib
import re

import numpy as np
import pytest

from vitalwatch.llm import infill


def test_ranks_equal_plain_counts():
    codes = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(codes)
    places = np.arange(1001)
    for code in range(8):
        assert (matrix.rank(code, places) == np.concatenate([[0], np.cumsum(codes == code)])).all()


def rows(spark):
    rng = np.random.default_rng(5)
    parts = ["é", "word", " ", "\n", "語", "\U0001f600", "<", "P>", "<S", ">", "\t", "a"]
    texts = [None, "", "x", "a <M> b", " lead\n\nand more \n", *("".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(300))]
    return texts, spark.createDataFrame([*((i, t, "own") for i, t in enumerate(texts)), (None, "no id", "own")], "doc_id long, text string, form string")


def test_characters_are_cut_where_the_draws_say(spark):
    texts, frame = rows(spark)
    found = {r.row.doc_id: r for r in infill.rearranged(frame).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), *want) and r.row.form == "own"
    assert len(found) == len(texts) + 1 and infill.rearranged(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("unit", "starts"), [("character", r"(?s)."), ("word", r"(?<![^ \t\n])[^ \t\n]"), ("line", r"(?s)(?<![^\n]).")])
def test_texts_are_cut_between_units_and_restored(spark, unit, starts):
    texts, frame = rows(spark)
    done = infill.rearranged(frame.where("doc_id is not null"), seed=7, unit=unit, percent=100, suffix_first=50)
    found = done.withColumn("back", infill.restored(done.output, done.form)).collect()
    assert {r.row.doc_id: r.back for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        places = [m.start() for m in re.finditer(starts, r.row.text or "")]
        assert r.n == len(places)
        if r.form != "plain":
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= {*places, len(r.row.text)}
