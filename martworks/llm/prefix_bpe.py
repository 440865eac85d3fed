"""Exact byte-pair encoding by dynamic programming over prefixes.

Merging pairs in order of rank gives every string one encoding.  Two facts
let it be found from left to right: each prefix of a string has a unique last
token, and a sequence of tokens is the encoding of its string exactly if every
two neighbours are, on their own, the encoding of theirs.  So for each prefix
one tries the vocabulary tokens that are suffixes of it, found by an automaton
over all tokens, and keeps the one that is compatible with the last token of the
prefix before it.  Following the last tokens back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martworks.llm.pieces import WHITE, PieceTable, encode_texts, text_lists

_SPACES = {code: " " for code in WHITE}
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The customary stand-ins for bytes: printable Latin-1 characters are themselves, the rest follow from U+0100.
BYTE_SIGNS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PrefixEncoder:
    """A byte-pair vocabulary whose words end in a marked character."""

    def __init__(self, model: dict, special: dict[str, int]):
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.special = special
        self.names = {i: t for t, i in (self.ids | special).items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.compatible: dict[tuple[str, str], bool] = {}
        # the end mark becomes one character, so that a token's length is its number of symbols and one
        self.finder = ahocorasick.Automaton()
        whole = {a + b for a, b in pairs} | {s + e for s in BYTE_SIGNS.values() for e in ("", self.end)}
        for token in whole & self.ids.keys():
            if self.merge(token) == [token]:
                self.finder.add_word(self._marked(token), token)
        self.finder.make_automaton()

    def _marked(self, token: str) -> str:
        return token[: -len(self.end)] + "\0" if self.end and token.endswith(self.end) else token

    def _symbols(self, text: str) -> list[str]:
        if self.end and text.endswith(self.end) and len(text) > len(self.end):
            body = text[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(text)

    def merge(self, text: str) -> list[str]:
        """Encode a short string by merging pairs in order of rank."""
        parts = self._symbols(text)
        while len(parts) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are the encoding of their string."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > 1 << 20:
                self.compatible.clear()
            known = self.compatible[left, right] = self.merge(left + right) == [left, right]
        return known

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given as stand-ins for its bytes."""
        n = len(word)
        last: list[str | None] = [""] + [None] * n
        text = word + "\0" if self.end else word
        for at, token in self.finder.iter(text):
            marked = at == n
            stop = n if marked else at + 1
            if self.end and not marked and stop == n or last[stop] is not None:
                continue
            before = last[stop - len(token) + (len(self.end) if marked else 0)]
            if before == "" or before is not None and self.fits(before, token):
                last[stop] = token
        out = []
        while n:
            token = last[n]
            out.append(self.ids[token])
            n -= len(token) - (len(self.end) if token.endswith(self.end) and n == len(word) else 0)
        return out[::-1]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode("".join(map(BYTE_SIGNS.__getitem__, p.encode()))) for p in pieces]


@lru_cache(1)
def load_encoder(definition: str) -> tuple[PrefixEncoder, PieceTable]:
    """Encoder and piece table of a tokenizer definition, kept by each Python worker."""
    rules = json.loads(definition)
    encoder = PrefixEncoder(rules["model"], {t["content"]: t["id"] for t in rules["added_tokens"]})
    return encoder, PieceTable(encoder.encode_pieces)


def normal(text: str) -> str:
    """Composed characters, plain spaces and lower case, one character at a time."""
    return unicodedata.normalize("NFC", text).translate(_SPACES).replace("Σ", "σ").lower()


def encode_batch(texts: list[str], encoder: PrefixEncoder, table: PieceTable) -> list[np.ndarray]:
    """Ids of each text; strings of special tokens become their ids."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        rest = [text]
        for name in encoder.special:
            if name in text:
                rest = [y for x in rest for y in (_cut(x, name) if x not in encoder.special else [x])]
        parts += rest
        owner += [i] * len(rest)
    ids, bounds = encode_texts(["" if p in encoder.special else normal(p) for p in parts], table, False)
    if len(parts) == len(texts) and not any(p in encoder.special for p in parts):
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]
    out: list[list[np.ndarray]] = [[] for _ in texts]
    for i, part, a, b in zip(owner, parts, bounds, bounds[1:]):
        out[i].append(np.array([encoder.special[part]], np.uint32) if part in encoder.special else ids[a:b])
    return [np.concatenate(x) if x else ids[:0] for x in out]


def _cut(text: str, name: str) -> list[str]:
    """Split a text at a name and keep the name."""
    parts = text.split(name)
    return [x for p in parts[:-1] for x in (p, name)] + parts[-1:]


def decode(ids: np.ndarray, names: dict[int, str]) -> str:
    """Token texts joined by spaces, as tokenizers without a decoder give them."""
    return " ".join(map(names.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of (doc_id, text).

    ``tokenizer`` is the path of a definition with byte-pair merges and an
    end-of-word mark.  The driver reads it and ships its text, whose size is
    fixed by the vocabulary.  With ``digests`` the ids (little-endian, 32
    bits) and the decoded text are replaced by their SHA-256 in hex, as
    ids_sha256 and decoded_sha256.  A null text counts as empty and gives no
    ids; repeated rows are encoded alike.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = load_encoder(shared.value)
        kind = pa.string() if digests else pa.list_(pa.int32())
        for batch in batches:
            at = 0
            for texts in text_lists(batch.column("text")):
                counts, first, second = [], [], []
                for ids in encode_batch(texts, encoder, table):
                    text = decode(ids, encoder.names)
                    counts.append(len(ids))
                    first.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() if digests else ids.astype(np.int32))
                    second.append(hashlib.sha256(text.encode()).hexdigest() if digests else text)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), pa.array(counts, pa.int64()),
                                                  pa.array(first, kind), pa.array(second, pa.string())], names)
                at += len(texts)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["doc_id", "n_tokens", "ids", "decoded"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, {names[2]} {'string' if digests else 'array<int>'}, {names[3]} string")


def encoded_documents_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table; returns digests of both.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path, digests=True)
