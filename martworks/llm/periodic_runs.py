"""Find and collapse periodic runs: stretches of text that repeat themselves.

The method is a dictionary of basic factors.  For every power of two L, all
stretches of L words get a name, made from the names of their halves.  Where a
stretch occurs again at most L words later, its occurrences follow each other
at equal steps, and the step is a period of the text there.  Neighbouring
places with the same step make up one run.  Each period is taken from the
smallest L that is not below it, so every run is found once, with its full
extent and its smallest period.

A stretch that occurs once in its text has no longer repeat, so most places
drop out after the first lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.words import SPACES, Words, constants, join_words, letter_values, listed, mix, split_words, text_slices

LETTERS = letter_values(SPACES, False)
LEAST_WORDS = 6
LEAST_TIMES = 4


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """[start, length, period] of every run in a slice of rows, in ascending order.

    ``start`` counts words from the start of the slice.  ``least_times`` must
    be 3 or more: shorter runs may hide from the names.
    """
    a, b, c = constants(3, 61)
    name = mix(words.hash + words.row.astype(np.uint64) * a)  # equal names never span two rows
    at, alive = np.arange(len(name)), np.zeros(len(name) + 1, bool)
    found, size = [np.zeros((3, 0), np.int64)], 1
    while len(at):
        order = np.argsort(name[at], kind="stable")
        place = at[order]
        same = np.flatnonzero(name[place[1:]] == name[place[:-1]])
        step = place[same + 1] - place[same]
        fits = (step <= size) & (2 * step > size)
        by_place = np.argsort(place[same[fits]])
        start, step = place[same[fits]][by_place], step[fits][by_place]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(start) != 1) | (np.diff(step) != 0)
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(start)) - 1 if len(first) else first
        found.append(np.stack([start[first], start[last] - start[first] + size + step[first], step[first]]))

        alive[:] = False
        alive[place[same]] = alive[place[same + 1]] = True
        at = np.flatnonzero(alive[: len(name)])
        at = at[alive[np.minimum(at + size, len(name))]]
        name[at] = mix(name[at] * b + name[at + size] * c)
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    long = (length >= least_words) & (length >= least_times * period)
    order = np.lexsort((period[long], start[long]))
    return np.stack([start, length, period])[:, long][:, order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of (doc_id, text).

    ``runs`` lists start, length and period, in words, of each maximal
    stretch of at least ``LEAST_WORDS`` words that repeats its period at least
    ``LEAST_TIMES`` times, by start, then period.  ``collapsed`` is the text
    with only the first period of each run, its words joined by one space.
    Words are separated by ASCII white space.  A null or empty text has no runs
    and collapses to the empty text; rows that repeat a doc_id or have none
    are each judged alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                words = split_words(offsets, data, SPACES, LETTERS)
                start, length, period = find_runs(words)
                ends = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(ends, start + period, 1)
                np.add.at(ends, start + length, -1)
                runs = listed(np.searchsorted(start, words.bounds), start=start - words.bounds[words.row[start]],
                              length=length, period=period)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(offsets) - 1), pa.array(np.diff(words.bounds)), runs,
                     join_words(offsets, data, words, SPACES, np.cumsum(ends[:-1]) == 0)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of each document, its most repetitive one, and digests for comparing corpora.

    The run with the greatest length over period comes in ``start``,
    ``length``, ``period`` and ``exponent_milli`` (ties: the smallest start,
    then period); they are null without a run.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
