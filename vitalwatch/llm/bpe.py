"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

A block of texts becomes a vocabulary and, for each text, the places of its words in that vocabulary.
The vocabularies are shuffled by word, so that one task sees all uses of a word and encodes it once;
its ids return to the blocks, where the texts are put together again by position.  What moves are
packed vocabularies and positions, never a row for each word of each text.  Positions are needed only at
the end, so the texts are read twice instead of sending positions along with the words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame

from vitalwatch.llm.wordhash import MIX, hashed_runs, mixed, pieces

#: How a text is split before merging, as the vocabulary's authors publish it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of the texts that share a vocabulary, unless a single text is longer.
BLOCK_BYTES = 7_000_000
#: Characters that are split at once.
SPLIT_CHARS = 2_000_000
#: log2 of the parts into which words are dealt by hash.
SHARD_BITS = 9

SPACE, LETTER, NUMBER, OTHER = range(4)
PACKED = "block long, shard int, slot int, payload binary, doc_ids array<long>, words array<int>"
PACKED_ARROW = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("slot", pa.int32()), ("payload", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("words", pa.list_(pa.int32()))])


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for each code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start() : m.end()] = kind
    return kinds


def word_starts(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where PATTERN's matches start in the code points ``text``; ``first`` marks where each text starts."""
    kind = character_kinds()[text]
    n = len(text)
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last blank before a word: a space belongs to the word, any other stands alone.
    next_word = np.flatnonzero(start[1:] & ~first[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    start[next_word - 1] = True
    start[next_word[text[next_word - 1] == 0x20]] = False
    # English endings after an apostrophe that starts a word.
    at = np.flatnonzero(start & (text == 0x27))
    after = lambda k: np.where((at + k < n) & ~first[np.minimum(at + k, n - 1)], text[np.minimum(at + k, n - 1)], 0)
    one = after(1)
    two = np.where(one > 0, after(2), 0)
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 3
    at, length = at[length > 0], length[length > 0]
    start[at + 1] = False
    end = at + length
    start[end[end < n]] = True
    return np.flatnonzero(start)


def packed(*arrays: np.ndarray | bytes) -> bytes:
    return zstandard.compress(b"".join(x if isinstance(x, bytes) else x.tobytes() for x in arrays), 3)


def block_rows(doc_ids: pa.Array, texts: list[str], places_only: bool) -> pa.RecordBatch:
    """One row with the texts as places in the block's vocabulary, or one for each part of that vocabulary.

    The block's number follows from its ids and words, so both kinds of rows find each other only if they
    were made from the same texts.
    """
    hashes, counts, spelled, known = [], [], [], np.zeros(0, np.uint64)
    at = 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and (end == at or chars + len(texts[end]) <= SPLIT_CHARS):
            chars += len(texts[end])
            end += 1
        joined = "".join(texts[at:end])
        sizes = np.array([len(x) for x in texts[at:end]])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        code = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        first = np.zeros(len(code), bool)
        first[edges[:-1][sizes > 0]] = True
        starts = word_starts(code, first) if len(code) else np.zeros(0, np.int64)
        data = np.frombuffer(joined.encode(), np.uint8)
        place = np.flatnonzero((data & 0xC0) != 0x80)[starts] if len(code) else starts
        ends = np.append(place[1:], len(data))[: len(place)]
        own = hashed_runs(data, place, ends)
        hashes.append(own)
        counts.append(np.diff(np.searchsorted(starts, edges)))
        at = end
        if places_only:
            continue
        new, index = np.unique(own, return_index=True)
        fresh = ~np.isin(new, known)
        known = np.concatenate([known, new[fresh]])
        raw = data.tobytes()
        spelled += [raw[a:b] for a, b in zip(place[index[fresh]].tolist(), ends[index[fresh]].tolist(), strict=True)]
    hashes = np.concatenate(hashes)
    named = np.concatenate([doc_ids.cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64), hashes])
    block = int(np.bitwise_xor.reduce(mixed(mixed(named * MIX) ^ (np.arange(1, len(named) + 1, dtype=np.uint64) * MIX))).astype(np.int64))
    used, places, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(known)
    common = np.empty(len(used), np.uint32)
    common[np.argsort(-uses, kind="stable")] = np.arange(len(used), dtype=np.uint32)
    if places_only:
        places = common[places]  # frequent words have small numbers, which pack well
        rows = [(block, 0, -1, packed((places & 255).astype(np.uint8), (places >> 8).astype(np.uint8), (places >> 16).astype(np.uint16)), doc_ids.to_pylist(), np.concatenate(counts).tolist())]
    else:
        rows = []
        shards = (used >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
        edges = np.searchsorted(shards, np.arange((1 << SHARD_BITS) + 1)).tolist()
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                words = [spelled[i] for i in order[a:b].tolist()]
                rows.append((block, shard, b - a, packed(common[a:b], np.array([len(x) for x in words], np.uint32), b"".join(words)), None, None))
    columns = zip(*rows, strict=True) if rows else [[]] * len(PACKED_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, PACKED_ARROW, strict=True)], schema=PACKED_ARROW)


def blocks(documents: DataFrame, places_only: bool) -> DataFrame:
    """The rows of one kind for all blocks of ``documents (doc_id, text)``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text"), BLOCK_BYTES):
                yield block_rows(batch.column("doc_id").slice(at, len(piece)), piece.fill_null("").to_pylist(), places_only)
                at += len(piece)

    return documents.select("doc_id", "text").mapInArrow(split, PACKED)


def rank_table(path: str) -> dict[bytes, int]:
    """The token bytes of a ``.tiktoken`` file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids array<int>)``: the tokens of each row of ``documents (doc_id, text)``.

    Special tokens' strings are ordinary text.  A null or empty text has no tokens; repeated rows and
    null ids stay as they are; other columns are ignored.  ``documents`` is read twice and must give the same
    rows in the same order each time, as stored tables do; otherwise the job fails.  ``ranks`` holds the vocabulary, whose size is
    fixed, and goes to every task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        shard = None
        for batch in batches:
            out = []
            for own, slot, payload in zip(batch.column("shard").to_pylist(), batch.column("slot").to_pylist(), batch.column("payload").to_pylist(), strict=True):
                if own != shard:
                    known, shard = {}, own
                raw = zstandard.decompress(payload)
                edges = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint32, slot, 4 * slot), dtype=np.int64)]) + 8 * slot
                ids = []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    word = raw[a:b]
                    if (found := known.get(word)) is None:
                        found = known[word] = tokenizer.encode_ordinary(word.decode())
                    ids.append(found)
                out.append(packed(raw[: 4 * slot], np.array([len(x) for x in ids], np.uint32), np.array([y for x in ids for y in x], np.uint32)))
            yield batch.set_column(3, "payload", pa.array(out, pa.binary()))

    def assemble(block: pa.Table) -> pa.Table:
        slots, payloads = block.column("slot").to_pylist(), block.column("payload").to_pylist()
        names, sizes, tokens = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
        for n, payload in zip(slots, payloads, strict=True):
            if n >= 0:
                raw = np.frombuffer(zstandard.decompress(payload), np.uint32)
                names.append(raw[:n])
                sizes.append(raw[n : 2 * n])
                tokens.append(raw[2 * n :])
        names, sizes, tokens = (np.concatenate(x) for x in (names, sizes, tokens))
        most = int(names.max()) + 1 if len(names) else 0
        begin, size = np.empty(most, np.int64), np.empty(most, np.int64)
        begin[names], size[names] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
        out = []
        for texts in (i for i, n in enumerate(slots) if n < 0):  # several only if whole blocks of rows repeat
            words = np.array(block.column("words")[texts].as_py(), np.int64)
            total = int(words.sum())
            raw = zstandard.decompress(payloads[texts])
            places = np.frombuffer(raw, np.uint8, total).astype(np.uint32) | (np.frombuffer(raw, np.uint8, total, total).astype(np.uint32) << 8) | (np.frombuffer(raw, np.uint16, total, 2 * total).astype(np.uint32) << 16)
            own = size[places]
            end = np.concatenate([[0], np.cumsum(own)])
            ids = tokens[np.arange(end[-1]) + np.repeat(begin[places] - end[:-1], own)].astype(np.int32)
            edges = end[np.concatenate([[0], np.cumsum(words)])].astype(np.int32)
            out.append(pa.table({"doc_id": block.column("doc_ids")[texts].values, "ids": pa.ListArray.from_arrays(pa.array(edges), pa.array(ids))}))
        if not out:
            raise ValueError("the documents changed between two reads; store them first")
        return pa.concat_tables(out)

    by_word = blocks(documents, places_only=False).repartition("shard").sortWithinPartitions("shard").mapInArrow(encode_words, PACKED)
    return by_word.unionByName(blocks(documents, places_only=True)).groupBy("block").applyInArrow(assemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes of ``ids``, looked up in the token table.

    An id outside the table fails the job; null ids give null.
    """
    by_id = sorted((i, token) for token, i in ranks.items())
    spelled = np.frombuffer(b"".join(token for _, token in by_id), np.uint8)
    size = np.zeros(by_id[-1][0] + 1, np.int64)
    size[[i for i, _ in by_id]] = [len(token) for _, token in by_id]
    table = encoded.sparkSession.sparkContext.broadcast((spelled, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, size = table.value
        begin = np.cumsum(size) - size
        for batch in batches:
            out = []
            for ids in batch.column(batch.schema.get_field_index("ids")):
                if not ids.is_valid:
                    out.append(None)
                    continue
                ids = ids.values.to_numpy()
                own = size[ids]
                if len(ids) and not own.all():
                    raise ValueError("a token id that the table lacks")
                end = np.cumsum(own)
                out.append(spelled[np.arange(end[-1] if len(ids) else 0) + np.repeat(begin[ids] - end + own, own)].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(read, f"{schema}, decoded binary")
