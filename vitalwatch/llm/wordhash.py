"""Words of many texts at once: byte positions and 64-bit hashes, worked out with numpy.

A batch of texts arrives as one Arrow string column, whose UTF-8 bytes lie end to end.  Finding and
hashing words over that one buffer costs a few array operations per batch, not a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9)
#: Keeps the first n bytes of a little-endian 64-bit word.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
#: Space and the five control characters that separate words.
IS_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * MIX_AGAIN
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each text starts and the last one ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, most: int = 4_000_000) -> Iterator[pa.Array]:
    """The column in order, in slices of about ``most`` bytes of text (a longer text is a slice of its own)."""
    _, offsets = utf8(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield column.slice(at, end - at)
        at = end


def hashed_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * MIX
    at, rows = starts, None
    while len(at):
        part = eight[at] & FIRST_BYTES[np.minimum(left, 8)]
        if rows is None:
            out = mixed((out ^ part) * MIX)
            rows = np.flatnonzero(left > 8)
            at, left = at[rows] + 8, left[rows] - 8
        else:
            out[rows] = mixed((out[rows] ^ part) * MIX)
            more = left > 8
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def words(column: pa.Array, lower: bool = True, space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, start and end, the number of the first word of each text (and the total), and the bytes.

    A word is a run of bytes that ``space`` doesn't mark: by default, other than space, tab and line breaks.
    With ``lower``, A-Z count as a-z.
    """
    data, offsets = utf8(column)
    if lower:
        data = LOWER[data]
    word = np.concatenate([[False], ~space[data], [False]])
    starts = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word ends with its text
    starts[edges] = word[1:-1][edges]
    ends[edges - 1] = word[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return hashed_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data
