"""Token ids against the tokenizer library run on whole texts."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from vitalwatch.llm import bpe

ODD = ["", None, " ", "\n", "a", "'s", "it's 'tis we'll 'll  've\n're", "''s 's's 'sam", "a  b   c \n\n d\t\te", "x\n\ny \n", "  ", "12ab३४ ½", "é́ 中文字 😀😀!", "  x 　", "\x1c\x1da\x85b​ c", "<|endoftext|>", "w" * 5000, "' '  's don't'"]


def random_texts(n: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choice(" \n\t'strevlmdabZ09.,!é中  ½\U0001F600") for _ in range(pick.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_words_start_where_the_pattern_matches():
    for text in [x for x in ODD if x] + random_texts(3000):
        code = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if len(code):
            first = np.zeros(len(code), bool)
            first[0] = True
            pattern = bpe.PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"(?!\S)", r"(?!\P{White_Space})")
            assert bpe.word_starts(code, first).tolist() == [m.start() for m in regex.finditer(pattern, text)], repr(text)


def test_ids_and_bytes_equal_those_of_the_library(spark, ranks):
    texts = ODD + random_texts(300) + ["the same the same"] * 5
    rows = spark.createDataFrame([(i if i % 50 else None, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    library = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode(bpe.encode(rows, ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        if row.doc_id is not None:
            assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
            assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_no_rows_give_no_rows(spark, ranks):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
