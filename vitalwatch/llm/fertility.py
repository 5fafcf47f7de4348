"""Rules that tell good texts from junk, by counts and by how a public tokenizer sees them.

Plain counts reject texts that are short or repeat themselves.  For the others, a vocabulary made for
ordinary text is the measure: how many characters its tokens cover, how many tokens are single bytes for
want of a better one, and how evenly tokens are used.  What is usual depends on the language and on the
text's length, so the band of each language and length comes from the corpus itself, and texts far outside
of it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.storage import written
from vitalwatch.llm.wordhash import MIX, hashed_runs, mixed, pieces, utf8, words

#: Words in a window; windows found again mark repeated words.
WINDOW = 5
IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
#: The first byte of a character, and the script that it mostly stands for; earlier bytes are Latin.
SCRIPTS = ((0xCE, "Greek"), (0xD0, "Cyrillic"), (0xD4, "Armenian"), (0xD6, "Hebrew"), (0xD8, "Arabic"), (0xE0, "Indic"), (0xE1, "other"), (0xE3, "Han and kana"), (0xEA, "Hangul"), (0xEE, "other"))
SCRIPT = np.searchsorted([first for first, _ in SCRIPTS], np.arange(256), side="right")
#: Widths of the band of usual values, beyond its middle half, within which a text stays; and the least width.
REACH = 2.5
LEAST = {"chars_per_token": 0.05, "byte_share": 0.005, "entropy": 0.1}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double, script string"


def within(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of ``marked`` are set between one edge and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[edges])


def repeated_words(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words stand in a window that its text holds twice or more."""
    gram = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))  # windows of different texts differ
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(word)) + WINDOW <= last)
    gram = gram[at]
    for k in range(WINDOW):
        gram = mixed((gram ^ word[at + k]) * MIX)
    _, place, times = np.unique(gram, return_inverse=True, return_counts=True)
    at = at[times[place] > 1]
    return np.cumsum(np.bincount(at, minlength=len(word) + 1) - np.bincount(at + WINDOW, minlength=len(word) + 1))[:-1] > 0


def counted(texts: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS of each text, and the number of its main script."""
    word, starts, ends, first, data = words(texts, lower=False)
    _, offsets = utf8(texts)
    many = len(texts)
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.repeat(np.arange(many), np.diff(first))
    breaks = np.flatnonzero(data == 0x0A)
    line_start, line_end = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    line_text = np.repeat(np.arange(many), within(data == 0x0A, offsets) + 1)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = line_text[worded]
    lines = np.unique(mixed(hashed_runs(data, line_start[worded], line_end[worded]) ^ (line_text.astype(np.uint64) * MIX)), return_index=True)[1]
    script = np.bincount(np.repeat(np.arange(many), np.diff(offsets)) * (len(SCRIPTS) + 1) + SCRIPT[data], (data >= 0xC0) | (data & 0xDF >= 0x41) & (data < 0x80), many * (len(SCRIPTS) + 1))
    return {
        "n_words": np.diff(first),
        "word_chars": np.bincount(text, character[ends] - character[starts], many).astype(np.int64),
        "n_symbols": within(IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=many) - np.bincount(line_text[lines], minlength=many),
        "n_repeat_words": within(repeated_words(word, first), first),
        "script": script.reshape(many, -1).argmax(axis=1),
    }


def measured(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(row, n_words, ..., n_tokens, chars_per_token, byte_share, entropy, script)`` for each row of ``documents (text, ...)``.

    ``vocabulary`` is the path of a sentencepiece model with byte fallback, which the Spark driver reads.  A
    text without tokens has no shares.
    """
    with open(vocabulary, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    names = np.array(["Latin", *(name for _, name in SCRIPTS)])

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        single = np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])
        for texts in batches:
            parts = []
            for piece in pieces(texts, 2_000_000):
                own = counted(piece)
                tokens = []
                for text in piece.to_pylist():
                    ids = np.array(tokenizer.encode(text, num_threads=1), np.int64)
                    times = np.bincount(ids)
                    times = times[times > 0]
                    n = len(ids)
                    tokens.append((n, len(text) / n, single[ids].mean(), np.log2(n) - (times * np.log2(times)).sum() / n) if n else (0, None, None, None))
                columns = [pa.array(own[name], pa.int64()) for name in COUNTS]
                columns += [pa.array(x, kind) for x, kind in zip(zip(*tokens, strict=True), (pa.int64(), *[pa.float64()] * 3), strict=True)]
                parts.append(pa.StructArray.from_arrays([*columns, pa.array(names[own["script"]], pa.string())], [x.split()[0] for x in MEASURES.split(", ")]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    judge = F.arrow_udf(measure, MEASURES, F.ArrowUDFType.SCALAR_ITER)
    return documents.select(F.struct("*").alias("row"), judge(F.coalesce("text", F.lit(""))).alias("measures")).select("row", "measures.*")


def judged(documents: DataFrame, vocabulary: str, least_words: int = 10, most_repeated: int = 20, reach: float = REACH) -> DataFrame:
    """``documents (text, ...)`` as ``(row, ..., base_failed, kept)``, with all measures in between.

    ``row`` holds the document's own columns.  Texts of fewer than ``least_words`` words, and those with more
    than ``most_repeated`` % of their words in repeated windows, fail the base rules.  The others are kept
    unless a measure lies further than ``reach`` widths of the band from it: characters per token on either
    side, single bytes above, entropy below.  Bands are the middle half of all texts of a language (the column
    ``lang`` where there is one, else the script) whose numbers of tokens have the same power of two.  Null and
    empty texts fail; equal texts in one language are judged alike; no rows give no rows.
    """
    language = F.coalesce(F.col("row.lang"), "script") if "lang" in documents.columns else F.col("script")
    texts = measured(documents, vocabulary).withColumns({"language": language, "length": F.floor(F.log2("n_tokens"))})
    texts = written(texts.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "measures")
    quarter = [F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(f"{name}_band") for name in LEAST]
    bands = texts.where("n_tokens > 0").groupBy("language", "length").agg(*quarter)

    def beyond(name: str, side: int) -> Column:
        low, high = F.col(f"{name}_band")[0], F.col(f"{name}_band")[1]
        width = reach * F.greatest(high - low, F.lit(LEAST[name]))
        return F.col(name) > high + width if side > 0 else F.col(name) < low - width

    unusual = beyond("chars_per_token", 1) | beyond("chars_per_token", -1) | beyond("byte_share", 1) | beyond("entropy", -1)
    return texts.join(bands, ["language", "length"], "left").withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(True))).drop(*(f"{name}_band" for name in LEAST))
