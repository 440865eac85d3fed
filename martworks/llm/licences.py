"""Find licence notices by the positions of their rarest words.

Each template is a notice with a phrase that must stand in it.  Its words are
posted by position.  A document is searched only where it has one of the
template's words of highest inverse document frequency: such a word fixes
where the notice would start, the other rare words must stand at the same
distance, and then the mandatory phrase is compared word by word.  The score
is the share of the whole notice that is in place, so edited notices count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.vocabulary import count_words
from martworks.llm.words import ALNUM, ALNUM_LETTERS, Words, split_words, text_slices

RARE = 2

#: label, notice, phrase that must stand in it.  Plain phrases are found wherever they stand.
PHRASES = (
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
)
TEMPLATES = PHRASES + (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0"),
)


class Posting(NamedTuple):
    """A template as word hashes, with its rare words and mandatory phrase by position."""

    label: str
    words: np.ndarray
    rare: np.ndarray
    phrase: np.ndarray


def _hashes(texts: list[str]) -> list[np.ndarray]:
    [(_, offsets, data)] = text_slices(pa.array(texts))
    words = split_words(offsets, data, ALNUM, ALNUM_LETTERS)
    return [words.hash[a:b] for a, b in zip(words.bounds, words.bounds[1:])]


def post_templates(docs: DataFrame, templates: tuple[tuple[str, str, str], ...]) -> list[Posting]:
    """Order each template's words by their document frequency in ``docs``."""
    notices, phrases = (_hashes([t[i] for t in templates]) for i in (1, 2))
    wanted = np.unique(np.concatenate(notices))
    seen = count_words(docs, wanted, by_text=True)
    out = []
    for (label, _, _), notice, phrase in zip(templates, notices, phrases):
        at = next(i for i in range(len(notice)) if np.array_equal(notice[i : i + len(phrase)], phrase))
        inside = np.arange(at, at + len(phrase))
        rare = inside[np.argsort(seen[np.searchsorted(wanted, notice[inside])], kind="stable")][:RARE]
        out.append(Posting(label, notice, rare, inside))
    return out


def find_notices(words: Words, postings: list[Posting]) -> Iterator[tuple[int, int, str, float]]:
    """(row, first word of the phrase, label, score) of every notice in a slice of rows."""
    anchors = np.unique([p.words[p.rare[0]] for p in postings])
    at = np.minimum(np.searchsorted(anchors, words.hash), len(anchors) - 1)
    places = np.flatnonzero(anchors[at] == words.hash)
    for p in postings:
        hit = places[words.hash[places] == p.words[p.rare[0]]]
        row, start = words.row[hit], hit - p.rare[0]

        def stands(i: int) -> np.ndarray:
            where = start + i
            inside = (where >= words.bounds[row]) & (where < words.bounds[row + 1])
            return inside & (words.hash[np.clip(where, 0, len(words.hash) - 1)] == p.words[i])

        for i in [*p.rare[1:], *p.phrase]:
            fits = stands(i)
            row, start = row[fits], start[fits]
        share = sum((stands(i).astype(float) for i in range(len(p.words))), np.zeros(len(start))) / len(p.words)
        first = start + p.phrase[0] - words.bounds[row]
        yield from zip(row.tolist(), first.tolist(), [p.label] * len(row), share.tolist())


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str, str], ...] = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, notices) for every row of (doc_id, text).

    ``notices`` lists (word, label, score) by position, words counted from 0.
    A null or empty text has no words and no notices; repeated rows are
    scanned alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(post_templates(docs, templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, notices = [], [[] for _ in range(batch.num_rows)]
            for first, offsets, data in text_slices(batch.column("text")):
                words = split_words(offsets, data, ALNUM, ALNUM_LETTERS)
                counts.append(np.diff(words.bounds))
                if len(words.hash):
                    for row, word, label, score in find_notices(words, shared.value):
                        notices[first + row].append({"word": word, "label": label, "score": score})
            for found in notices:
                found.sort(key=lambda x: (x["word"], x["label"]))
            kind = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(notices, kind)],
                ["doc_id", "n_words", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, notices array<struct<word: bigint, label: string, score: double>>")


def licence_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan the ``documents`` table for licence phrases and notices."""
    found = scan_licences(spark.read.parquet(f"{root}/documents.parquet"))
    plain = F.filter("notices", lambda x: x["label"].isin([label for label, _, _ in PHRASES]))
    labels = lambda items: F.array_join(F.array_sort(F.array_distinct(F.transform(items, lambda x: x["label"]))), ",")
    places = F.transform(plain, lambda x: x["word"])
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("bigint").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(plain).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0)).alias("score"), "notices")
