"""Corpus frequencies of a bounded set of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.words import ALNUM, ALNUM_LETTERS, split_words, text_slices


def count_words(docs: DataFrame, wanted: np.ndarray, by_text: bool) -> np.ndarray:
    """How often all of ``docs`` have each of the wanted words (sorted hashes).

    With ``by_text`` a word counts once per text.  Each task sends one row
    for each wanted word that it has seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, offsets, data in text_slices(batch.column("text")):
                words = split_words(offsets, data, ALNUM, ALNUM_LETTERS)
                at = np.searchsorted(wanted, words.hash)
                at[at == len(wanted)] = 0
                found = wanted[at] == words.hash
                place = at[found]
                if by_text:
                    place = np.unique(words.row[found] * len(wanted) + place) % len(wanted)
                total += np.bincount(place, minlength=len(wanted))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    total = np.zeros(len(wanted), np.int64)
    if len(wanted):
        counts = docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        total[counts.column("word").to_numpy()] = counts.column("n").to_numpy()
    return total
