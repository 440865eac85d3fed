"""Score texts for toxicity after undoing disguised spelling.

Disguised words (letters replaced by look-alike signs, stretched, or spelled
with gaps) are read as noisy versions of plain ones.  A lattice holds what
each sign may stand for, and the Viterbi path through it under a character
language model of the corpus is taken as the plain word.  The restored text
is then scored by the words that mark toxic documents among labelled ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.llm.words import ALNUM, ALNUM_LETTERS, split_words, stems, text_slices

#: Labelled rows that fit the word weights, chosen by hash.
TRAINING_ROWS = 20_000
#: A word marks toxic texts if its log odds and its number of them reach these.
LEAST_ODDS, LEAST_TEXTS = 3.5, 4
#: It does so for sure if its log odds less so many standard errors reach the second number.
ERRORS, SURE_ODDS = 3, 2.5
#: Beginnings of words, in bytes, that count beside whole words: insults are inflected and compounded.
STEMS = (4, 6)

LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
GAPS = " .-_*"
SYMBOLS = 28  # others, a-z, characters beyond ASCII

_symbol = np.zeros(256, np.uint8)
_symbol[97:123] = _symbol[65:91] = np.arange(1, 27)
_symbol[128:] = 27
_disguise = np.zeros(256, bool)
_disguise[[ord(c) for c in LOOK_ALIKES]] = True
_gap = np.zeros(256, bool)
_gap[[ord(c) for c in GAPS]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a symbol after two others, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, _, data in text_slices(batch.column("text")):
                s = _symbol[data].astype(np.int32)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["triple", "n"])

    sums = docs.select("text").mapInArrow(run, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(SYMBOLS**3, 0.5)
    counts[sums.column("triple").to_numpy()] += sums.column("n").to_numpy()
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray, swap: float = -0.5, skip: float = -2.0) -> str:
    """Most likely plain form of a disguised word in lower case.

    Letters stand for themselves, look-alikes for one of their letters, gaps
    for nothing; the third and later of equal letters, and then also those
    before, may stand for nothing at the price of ``skip``.
    """
    paths = {(0, 0): (0.0, "")}
    for i, sign in enumerate(word):
        if sign in GAPS:
            continue
        options = [(c, swap) for c in LOOK_ALIKES.get(sign, "")] or [(sign, 0.0)]
        stretched = any(word[j : j + 3] == sign * 3 for j in range(max(0, i - 2), i + 1))
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            moves = [((b, int(_symbol[ord(c)] if ord(c) < 128 else 27)), cost, c) for c, cost in options]
            moves = [(state, score + cost + float(model[a, b, state[1]]), text + c) for state, cost, c in moves]
            if stretched and text.endswith(sign):
                moves.append(((a, b), score + skip, text))
            for state, total, plain in moves:
                if state not in ahead or total > ahead[state][0]:
                    ahead[state] = (total, plain)
        paths = ahead
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items())[1]


def disguised_spans(offsets: np.ndarray, data: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans that look like disguised words, in order and apart."""
    if len(data) < 5:
        return []
    letter = (_symbol[data] > 0) & (_symbol[data] < 27)
    lower = np.where(letter, data | 32, data)
    inside = letter | _disguise[data]
    heads = np.unique(offsets[1:-1])
    heads = heads[(heads > 0) & (heads < len(data))]
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    before[heads] = after[heads - 1] = False
    pairs = _disguise[data[:-1]] & letter[1:]
    pairs[heads - 1] = False
    triples = letter[:-2] & (lower[:-2] == lower[1:-1]) & (lower[1:-1] == lower[2:])
    triples[heads[heads < len(data) - 1] - 1] = triples[np.maximum(heads - 2, 0)] = False
    seeds = np.union1d(np.flatnonzero(pairs), np.flatnonzero(triples))
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hit = np.unique(np.searchsorted(first, seeds, "right") - 1)
    spans = [(a, b) for a, b in zip(first[hit].tolist(), last[hit].tolist()) if b - a > 3 and letter[a:b].sum() > 1]
    # single characters with one gap between each two, at least four of them
    beyond = data >= 128
    alone = inside & ~before & ~after & ~np.append(False, beyond[:-1]) & ~np.append(beyond[1:], False)
    linked = np.flatnonzero(alone[:-2] & alone[2:] & _gap[data[1:-1]])
    for group in np.split(linked, np.flatnonzero(np.diff(linked) != 2) + 1) if len(linked) else []:
        a, b = int(group[0]), int(group[-1]) + 3
        if len(group) > 2 and letter[a:b].sum() > 2:
            spans.append((a, b))
    cuts = offsets[1:-1]
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        crossed = np.searchsorted(cuts, a, "right") != np.searchsorted(cuts, b, "left")
        if not crossed and (not out or a >= out[-1][1]):
            out.append((a, b))
    return out


def restored_slice(offsets: np.ndarray, data: np.ndarray, plain: Callable[[str], str]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a slice of texts with disguised words replaced."""
    spans = disguised_spans(offsets, data)
    if not spans:
        return offsets, data
    parts, shifts, at = [], np.zeros(len(offsets), np.int64), 0
    for a, b in spans:
        word = np.frombuffer(plain(data[a:b].tobytes().decode().lower()).encode(), np.uint8)
        parts += [data[at:a], word]
        shifts[np.searchsorted(offsets, b)] += len(word) - (b - a)
        at = b
    return offsets + np.cumsum(shifts), np.concatenate([*parts, data[at:]])


def _restored_words(texts: pa.Array, model: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and hash of the words of restored texts and of their stems, for slices of rows."""
    plain = lru_cache(1 << 16)(lambda word: restore(word, model))
    for _, offsets, data in text_slices(texts):
        bounds, data = restored_slice(offsets, data, plain)
        words = split_words(bounds, data, ALNUM, ALNUM_LETTERS)
        features = [words.hash, *(stems(words, data, ALNUM_LETTERS, size) for size in STEMS)]
        yield np.tile(words.row, len(features)), np.concatenate(features), len(offsets) - 1


class Lexicon(NamedTuple):
    """Words that mark toxic texts, by sorted hash, and the log odds without any."""

    words: np.ndarray
    odds: np.ndarray
    prior: float


def _marking_words(rows: DataFrame, model: np.ndarray, known: np.ndarray, least: str) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Words, log odds, texts and toxic texts of the rows that hold no ``known`` word.

    ``least`` is the condition on ``odds`` and their standard ``error``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        for batch in batches:
            toxic = np.array(batch.column("toxic"), np.int64)
            rest, found, at = np.ones(len(toxic), bool), [], 0
            for row, hashed, n in _restored_words(batch.column("text"), model):
                order = np.lexsort((hashed, row))
                row, hashed = at + row[order], hashed[order]
                rest[row[np.isin(hashed, known)]] = False
                new = rest[row]
                new[1:] &= (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])
                found.append((hashed[new], toxic[row[new]]))
                at += n
            # hash 0 counts the texts themselves
            found.append((np.zeros(rest.sum(), np.uint64), toxic[rest]))
            words, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            marks = np.bincount(place, np.concatenate([f[1] for f in found]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(place, minlength=len(words))),
                                              pa.array(marks)], ["word", "n", "toxic"])

    counts = stored(rows.mapInArrow(run, "word bigint, n bigint, toxic bigint").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(f"word = 0 OR toxic >= {LEAST_TEXTS}"), "toxic-words")
    texts = counts.filter("word = 0").first()
    total, marked = (texts.n, texts.toxic) if texts else (0, 0)
    inside, outside = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    odds = F.log(inside / (marked + 1)) - F.log(outside / (total - marked + 1))
    kept = (counts.filter("word != 0").select("word", odds.alias("odds"), F.sqrt(1 / inside + 1 / outside).alias("error"))
            .filter(f"odds >= {LEAST_ODDS} AND {least}").toArrow())
    return kept.column("word").to_numpy().view(np.uint64), kept.column("odds").to_numpy(), total, marked


def fit_lexicon(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> Lexicon:
    """Learn word weights from (doc_id, toxic) rows, at most TRAINING_ROWS of them.

    Words that mark toxic texts for sure come first.  Rarer ones are learned
    from the texts without any of these: many words only come along with an
    insult, and each of them would flag clean texts.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), "toxic").filter("_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id")).limit(TRAINING_ROWS))
    rows = stored(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select("text", "toxic").dropDuplicates(), "toxic-rows")
    sure, odds, total, marked = _marking_words(rows, model, np.zeros(0, np.uint64), f"odds - {ERRORS} * error >= {SURE_ODDS}")
    rare, rare_odds, _, _ = _marking_words(rows, model, sure, "true")
    words, odds = np.concatenate([sure, rare]), np.concatenate([odds, rare_odds])
    order = np.argsort(words)
    return Lexicon(words[order], odds[order], float(np.log((marked + 0.5) / (total - marked + 0.5))))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text); scores lie in 0 to 1.

    ``labels`` (doc_id, toxic 0 or 1) are the only rows learned from; without
    any, no word has a weight.  A null or empty text has no words and gets
    the score of a text in which nothing was found.  Repeated rows score alike.
    """
    docs = docs.select("doc_id", "text")
    model = character_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast((model, fit_lexicon(docs, labels, model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lexicon = shared.value
        for batch in batches:
            scores = []
            for row, hashed, n in _restored_words(batch.column("text"), model):
                total = np.full(n, lexicon.prior)
                if len(lexicon.words):
                    at = np.minimum(np.searchsorted(lexicon.words, hashed), len(lexicon.words) - 1)
                    known = lexicon.words[at] == hashed
                    pairs = np.unique(row[known] * len(lexicon.words) + at[known])
                    total += np.bincount(pairs // len(lexicon.words), lexicon.odds[pairs % len(lexicon.words)], n)
                scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a quarter, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the ``documents`` table, learning from labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
