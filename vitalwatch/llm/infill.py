"""Rearranging texts for fill-in-the-middle training: prefix, suffix and middle change places.

A text is cut in two places, each after a drawn number of units: characters, words or lines.  The texts of
a batch lie end to end as UTF-8, and each byte has a class that says which units start with it.  A wavelet
matrix over the classes answers how many bytes of a class stand before any place.  Sums of such ranks count
the units before a place, and bisection on them finds all cuts of a batch at once, in a few steps for any
length of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.wordhash import IS_SPACE, pieces, utf8

#: Marks before the prefix, the suffix and the middle.  A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bits of a byte's class: it starts a character, a line, a word.
CHARACTER, LINE, WORD = 4, 2, 1
UNITS = {"character": CHARACTER, "line": LINE, "word": WORD}


def classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte's class; ``starts`` lists where (non-empty) texts start."""
    first = np.zeros(len(data), bool)
    first[starts] = True
    before = np.roll(data, 1)
    own = np.where((data & 0xC0) != 0x80, CHARACTER, 0).astype(np.uint8)
    own[first | (before == 0x0A)] |= LINE
    own[~IS_SPACE[data] & (first | IS_SPACE[before])] |= WORD
    return own


class WaveletMatrix:
    """How often each class stands before any place, from one bit vector for each bit of a class."""

    def __init__(self, codes: np.ndarray, bits: int = 3) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            one = (codes >> bit) & 1 == 1
            raw = np.zeros(len(codes) // 64 * 8 + 8, np.uint8)
            packed = np.packbits(one, bitorder="little")
            raw[: len(packed)] = packed
            words = raw.view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, counts, len(codes) - int(counts[-1])))
            codes = np.concatenate([codes[~one], codes[one]])

    def rank(self, code: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bytes have the class ``code``."""
        start, end = np.zeros(1, np.int64), places
        for bit, words, counts, zeros in self.levels:
            ones = [counts[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (start, end)]
            start, end = (zeros + x for x in ones) if code >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start

    def units(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many units of ``kind`` start before each place."""
        return sum(self.rank(code, places) for code in range(8) if code & kind)

    def cuts(self, kind: int, begin: np.ndarray, end: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each text from ``begin`` to ``end``, the place right before the unit that follows its first ``after`` ones."""
        wanted = self.units(kind, begin) + after
        low, high = begin.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.units(kind, middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def rearranged(documents: DataFrame, seed: int = 1, unit: str = "character", percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``(row, n, form, prefix_chars, middle_chars, output)`` for each row of ``documents (doc_id, text, ...)``.

    ``row`` holds the document's own columns and ``n`` counts its units.  Of the texts, ``percent`` % are
    rearranged: most as prefix, suffix, middle (``psm``) and ``suffix_first`` % of them as suffix, prefix,
    middle (``spm``), each part after its mark.  The others, empty and null texts and those that hold a mark
    are ``plain``, and their parts have no length.  A cut stands right before a unit, so white space between
    words goes with the word before it.  Equal rows and rows without an id are treated alike, run after run.
    """
    kind = UNITS[unit]

    def arrange(texts: pa.Array, *drawn: pa.Array) -> pa.StructArray:
        drawn = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in drawn]
        out: list[list] = [[], [], [], [], []]
        at = 0
        for piece in pieces(texts):
            data, offsets = utf8(piece)
            begin, end = offsets[:-1], offsets[1:]
            matrix = WaveletMatrix(classes(data, begin[end > begin]))
            n = matrix.units(kind, end) - matrix.units(kind, begin)
            first, second, third, fourth = (x[at : at + len(piece)] for x in drawn)
            after = np.sort([first % (n + 1), second % (n + 1)], axis=0)
            one, two = (matrix.cuts(kind, begin, end, x) for x in after)
            chars = [matrix.units(CHARACTER, x) for x in (begin, one, two)]
            raw = data.tobytes()
            for i, (a, b, c, d) in enumerate(zip(begin.tolist(), one.tolist(), two.tolist(), end.tolist(), strict=True)):
                whole = raw[a:d]
                plain = not whole or third[i] % 100 >= percent or any(mark.encode() in whole for mark in (PREFIX, SUFFIX, MIDDLE))
                parts = [PREFIX.encode() + raw[a:b], SUFFIX.encode() + raw[c:d]]
                swapped = fourth[i] % 100 < suffix_first
                out[1].append("plain" if plain else "spm" if swapped else "psm")
                out[2].append(None if plain else int(chars[1][i] - chars[0][i]))
                out[3].append(None if plain else int(chars[2][i] - chars[1][i]))
                out[4].append(whole if plain else b"".join([*(parts[::-1] if swapped else parts), MIDDLE.encode(), raw[b:c]]))
            out[0] += n.tolist()
            at += len(piece)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(x, kind) for x, kind in zip(out, kinds, strict=True)]
        return pa.StructArray.from_arrays([*columns[:4], columns[4].cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    cut = F.arrow_udf(arrange, "n long, form string, prefix_chars long, middle_chars long, output string", F.ArrowUDFType.SCALAR)
    return documents.select(F.struct("*").alias("row"), cut(F.coalesce("text", F.lit("")), *draws(F.col("doc_id"), seed)).alias("cut")).select("row", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged ``output`` was made from."""
    rest = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    halves = F.split(rest, F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX)), 2)
    ends = F.split(halves[1], MIDDLE, 2)
    whole = F.when(form == "psm", F.concat(halves[0], ends[1], ends[0])).otherwise(F.concat(ends[0], ends[1], halves[0]))
    return F.when(form == "plain", output).otherwise(whole)
