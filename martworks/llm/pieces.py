"""Split texts into the pieces that byte-pair tokenizers encode one by one.

The split follows the common pattern: contractions, runs of letters, of
numbers and of other signs, each with a space before it if asked, and white
space.  Texts are split as arrays of code points.  Each distinct piece is
encoded once per task and looked up by hash afterwards, since a few million
pieces make up most of any corpus.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from martworks.llm.words import SLICE_BYTES, mix, runs_hash

LETTER, NUMBER, SIGN, SPACE = 1, 2, 3, 4
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def code_classes() -> np.ndarray:
    """Class of every Unicode code point."""
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for code in range(sys.maxunicode + 1):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
    kinds[WHITE] = SPACE
    return kinds


def split_pieces(codes: np.ndarray, texts: np.ndarray, join_space: bool) -> np.ndarray:
    """Starts of the pieces of texts laid end to end; ``texts`` has their starts.

    With ``join_space`` a piece takes the space before it and white space is
    kept; otherwise numbers are cut into single characters, and the caller
    drops the pieces of white space.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kinds = code_classes()[codes]
    start = np.ones(n + 1, bool)
    start[1:n] = kinds[1:] != kinds[:-1]
    edge = np.zeros(n + 1, bool)
    edge[texts] = edge[n] = True
    start |= edge
    if not join_space:
        start[:n] |= kinds == NUMBER
    # an apostrophe that begins a piece takes the letters of a contraction
    quote = np.flatnonzero((codes == 39) & start[:n] & start[1:])
    if join_space:
        quote = quote[(quote == 0) | edge[quote] | (codes[quote - 1] != 32)]
    for at in quote[~edge[quote + 1]].tolist():
        end = at + 1
        while end < at + 3 and end < n and not edge[end]:
            end += 1
        after = "".join(map(chr, codes[at + 1 : end]))
        tail = next((c for c in CONTRACTIONS if after.startswith(c)), None)
        if tail:
            start[at + 1] = False
            start[at + 1 + len(tail)] = True
    if join_space:
        # the last character of white space before a piece stands alone, or joins the piece if it is a space
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:n])
        start[last] = True
        start[last[codes[last] == 32] + 1] = False
    return np.flatnonzero(start[:n])


class PieceTable:
    """Ids of the pieces seen so far, found by hash.

    ``encode`` turns a list of pieces into lists of ids.  The table starts
    afresh beyond ``limit`` pieces, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 1 << 20):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        new = self.encode(pieces)
        size = np.array([len(x) for x in new], np.int64)
        first = np.cumsum(size) - size + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32, int(size.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size = (np.insert(a, at, b) for a, b in (
            (self.keys, keys), (self.first, first), (self.size, size)))

    def look_up(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids in order."""
        keys, sample, place = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == keys[at < len(self.keys)]
        if not known.all():
            at = sample[~known]
            pieces = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(start[at].tolist(), end[at].tolist())]
            self._learn(keys[~known], pieces)
        row = np.searchsorted(self.keys, keys)[place]
        size = self.size[row]
        total = np.cumsum(size)
        index = np.repeat(self.first[row] - total + size, size) + np.arange(total[-1] if len(total) else 0)
        return size, self.ids[index]


def encode_texts(texts: list[str], table: PieceTable, join_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the bounds of each text's ids."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    start = split_pieces(codes, bounds[:-1], join_space)
    end = np.append(start[1:], len(codes)) if len(start) else start
    hashed = runs_hash(mix(codes.astype(np.uint64) + np.uint64(1)), start)
    if not join_space:
        kept = code_classes()[codes[start]] != SPACE
        start, end, hashed = start[kept], end[kept], hashed[kept]
    if not len(start):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    size, ids = table.look_up(codes, start, end, hashed)
    return ids, np.append(0, np.cumsum(size))[np.searchsorted(start, bounds)]


def text_lists(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Whole texts of a column in lists of about ``size`` characters; null is empty."""
    held: list[str] = []
    total = 0
    for text in column:
        text = text.as_py() or ""
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held
