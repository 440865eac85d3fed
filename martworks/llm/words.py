"""Array-at-a-time word splitting and hashing for Arrow text columns.

Python tasks that look at every word of a corpus cannot afford a Python
object per word.  These helpers view a text column as one array of bytes,
find word borders by comparing neighbouring bytes and give each word a
64-bit hash, so a task handles millions of words with a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Work on a slice takes up to a hundred times its bytes, and each core of an executor runs a task of its own.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2**64, and their inverses."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def runs_hash(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per run of ``values``; a run lasts until the next start in ``first``."""
    if not len(first):
        return np.zeros(0, np.uint64)
    up, down = powers(len(values))
    return mix(np.add.reduceat(values * up, first) * down[first])


def byte_classes(separators: bytes) -> np.ndarray:
    """Class 0 for the given separator bytes, 1 for all others."""
    kinds = np.ones(256, np.uint8)
    kinds[list(separators)] = 0
    return kinds


def letter_values(kinds: np.ndarray, fold_case: bool) -> np.ndarray:
    """A fixed value per byte: 0 for separators; A-Z count as a-z on request."""
    values = constants(256, 17)
    if fold_case:
        values[65:91] = values[97:123]
    return np.where(kinds == 0, np.uint64(0), values)


SPACES = byte_classes(b" \t\n\v\f\r")
# ASCII letters and digits and everything beyond ASCII make up words
ALNUM = byte_classes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
ALNUM[65:91] = 1
SPACE_LETTERS = letter_values(SPACES, True)
ALNUM_LETTERS = letter_values(ALNUM, True)


class Words(NamedTuple):
    """Words of a slice of rows: the row, hash and place of each, and bounds by row."""

    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # words of row i: bounds[i]:bounds[i + 1]
    first: np.ndarray  # first byte of each word


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a text column; a null counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``size`` bytes.

    Yields the first row, the byte offsets of the rows and their bytes; a
    longer text makes a run of its own, so memory follows the longest text.
    """
    offsets, data = text_buffers(column)
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, offsets[at : end + 1] - offsets[at], data[offsets[at] : offsets[end]]
        at = end


def split_words(offsets: np.ndarray, data: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> Words:
    """Words are the longest runs of bytes of one class; class 0 separates them."""
    rows = len(offsets) - 1
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), np.zeros(0, np.int64))
    kind = kinds[data]
    start = kind != 0
    start[1:] &= kind[1:] != kind[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = kind[heads] != 0
    first = np.flatnonzero(start)
    bounds = np.searchsorted(first, offsets)
    return Words(np.repeat(np.arange(rows), np.diff(bounds)), runs_hash(values[data], first), bounds, first)


def stems(words: Words, data: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of every word, or of all it has."""
    total, goes_on = np.full(len(words.first), size, np.uint64), np.ones(len(words.first), bool)
    for i, c in enumerate(constants(size, 23)):
        value = values[data[np.minimum(words.first + i, len(data) - 1)]]
        goes_on &= (value != 0) & (words.first + i < len(data))
        total += np.where(goes_on, value * c, np.uint64(0))
    return mix(total)


def windows(words: Words, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of k words that stays within one row."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, c in enumerate(constants(k, seed)):
        total += words.hash[i : i + n] * c
    start = np.flatnonzero(words.row[:n] == words.row[k - 1 :])
    return start, mix(total[start])


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every k-word shingle; a shorter text is one shingle.

    Rows come in ascending order.  Rows without words have no shingle.
    """
    start, hashed = windows(words, k, 101)
    row = words.row[start]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < k))
    if len(short):
        c = constants(k, 101)
        size = count[short]
        whole = np.zeros(len(short), np.uint64)
        for i in range(k - 1):
            has = size > i
            whole[has] += words.hash[words.bounds[short[has]] + i] * c[i]
        whole = mix(whole + size.astype(np.uint64) * np.uint64(_BASE))
        order = np.argsort(np.concatenate([row, short]), kind="stable")
        row, hashed = np.concatenate([row, short])[order], np.concatenate([hashed, whole])[order]
    return row, hashed


def join_words(offsets: np.ndarray, data: np.ndarray, words: Words, kinds: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words of each row that ``keep`` marks, joined by one space.

    For words of a single class: whatever separates them is dropped.
    """
    inside = kinds[data] != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[words.first] = True
    word = np.cumsum(edge[:-1]) - 1
    kept = np.flatnonzero(keep)
    taken = inside & keep[word] if len(keep) else inside
    # a kept word with a kept successor in its row ends before a separator, which becomes the space
    joined = kept[:-1][words.row[kept[:-1]] == words.row[kept[1:]]]
    length = np.bincount(word[inside], minlength=len(keep)) if len(keep) else np.zeros(0, np.int64)
    space = words.first[joined] + length[joined]
    taken[space] = True
    out = data.copy()
    out[space] = 32
    ends = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)),
                                            pa.py_buffer(out[taken])).cast(pa.string())


def listed(cuts: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Lists of structs: row i has the values from cuts[i] to cuts[i + 1]."""
    structs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields.values()], names=list(fields))
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), structs)
