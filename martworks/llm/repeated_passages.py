"""Remove passages that stand in an earlier document, word for word.

A passage counts if it has at least ``PASSAGE`` words.  The search runs in
three passes over the corpus:

1. Every document files its non-overlapping blocks of ``BLOCK`` words, and all
   its rolling windows of that size probe the index.  A block is so short that
   any passage of the least length contains a whole one, wherever it starts.
2. Hits are extended: every passage-sized window around a block that other
   documents have, too, is looked up for the first document that has it.
3. Overlapping windows with an earlier holder join to the maximal repeats,
   whose words go.

Documents are packed into slices of a few megabytes.  A slice asks about each
window once, however often it occurs there, so a passage that a third of the
corpus shares sends one short entry per slice, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.llm.words import SPACES, Words, join_words, letter_values, listed, split_words, text_slices, windows

PASSAGE = 13
BLOCK = (PASSAGE + 1) // 2
SLICE = 4 << 20
#: Text whose windows meet in one task.  Pass 1 takes about as many bytes there, pass 2 less unless most text repeats.
BUCKET = 32 << 20
LETTERS = letter_values(SPACES, False)
LAST = np.iinfo(np.int64).max


def _packed(docs: DataFrame) -> DataFrame:
    """(slice, size, packed): rows of (doc_id, text) in compressed slices of about ``SLICE`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for at, offsets, data in text_slices(batch.column("text"), SLICE):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(at, len(offsets) - 1))
                yield pa.RecordBatch.from_arrays([pa.array([len(data)]), pa.array([sink.getvalue().to_pybytes()])], ["size", "packed"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "size bigint, packed binary")
    return stored(rows.select(F.monotonically_increasing_id().alias("slice"), "size", "packed"), "slices")


def _unpack(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _order(batch: pa.RecordBatch) -> np.ndarray:
    """Document ids; a missing one comes after all others."""
    return np.asarray(batch.column("doc_id").fill_null(LAST), np.int64)


def _split(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    for at, offsets, data in text_slices(batch.column("text")):
        yield at, offsets, data, split_words(offsets, data, SPACES, LETTERS)


def _by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the values and, in that order, the first place of each distinct one."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])


def block_codes(hashed: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in the upper half, 30 bits of the hash above two free bits in the lower one.

    Blocks that share a code by chance only bring windows to pass 2 in vain.
    """
    return (hashed >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashed & np.uint64(0xFFFFFFFC)


def block_entries(batch: pa.RecordBatch, buckets: int) -> np.ndarray:
    """Sorted codes of all windows of BLOCK words; bit 0 marks a filed block, bit 1 one that two documents have."""
    ids, codes, holders, filed = _order(batch), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, _, _, words in _split(batch):
        start, hashed = windows(words, BLOCK, 71)
        row = words.row[start]
        codes.append(block_codes(hashed, buckets))
        holders.append(ids[row + at])
        filed.append(((start - words.bounds[row]) % BLOCK == 0).astype(np.uint64))
    code = np.concatenate(codes)
    order, first = _by_value(code)
    if not len(first):
        return code
    holder = np.concatenate(holders)[order]
    several = np.minimum.reduceat(holder, first) != np.maximum.reduceat(holder, first)
    return (code[order][first] | several.astype(np.uint64) << np.uint64(1)
            | np.bitwise_or.reduceat(np.concatenate(filed)[order], first))


def _ask_for_blocks(slices: DataFrame, buckets: int) -> DataFrame:
    """(bucket, slice, codes): windows of BLOCK words of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed in zip(batch.column("slice"), batch.column("packed")):
                entries = block_entries(_unpack(packed), buckets)
                places, cuts = np.unique((entries >> np.uint64(32)).astype(np.int64), return_index=True)
                parts = [x.astype(np.uint32).tobytes() for x in np.split(entries, cuts[1:])] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array([own.as_py()] * len(places), pa.int64()),
                                                  pa.array(parts, pa.binary())], ["bucket", "slice", "codes"])

    return slices.select("slice", "packed").mapInArrow(run, "bucket bigint, slice bigint, codes binary")


def shared_blocks(asked: pa.Table) -> pa.Table:
    """(slice, codes): filed blocks of one bucket that several documents have, for each slice that has them."""
    parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in asked.column("codes")]
    entries = np.concatenate(parts)
    order, first = _by_value(entries >> np.uint32(2))
    many = np.diff(np.append(first, len(entries)))
    flags = np.bitwise_or.reduceat(entries[order], first)
    shared = np.empty(len(entries), bool)
    shared[order] = np.repeat((flags & 1 == 1) & ((many > 1) | (flags & 2 == 2)), many)
    bucket = np.uint64(asked.column("bucket")[0].as_py()) << np.uint64(32)
    found, at = [], 0
    for part in parts:
        mine = part[shared[at : at + len(part)]] & np.uint32(0xFFFFFFFC)
        found.append((mine.astype(np.uint64) | bucket).tobytes())
        at += len(part)
    return pa.table([asked.column("slice"), pa.array(found, pa.binary())], ["slice", "codes"])


def _with_answers(slices: DataFrame, answers: DataFrame) -> DataFrame:
    """Each slice with the answers from all buckets."""
    others = [c for c in answers.columns if c != "slice"]
    lists = answers.groupBy("slice").agg(F.collect_list(F.struct(*others)).alias("answers"))
    return slices.select("slice", "packed").join(lists.hint("merge"), "slice", "left")


def _joined(answers: pa.Scalar, name: str, kind: type) -> np.ndarray:
    parts = [] if not answers.is_valid else [np.frombuffer(x, kind) for x in answers.values.field(name).to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts])


def _ask_for_passages(slices: DataFrame, buckets: int) -> DataFrame:
    """(bucket, slice, hashes, holders): windows of PASSAGE words around shared blocks, with their first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed, answers in zip(*(batch.column(c) for c in ("slice", "packed", "answers"))):
                rows, shared = _unpack(packed), np.sort(_joined(answers, "codes", np.uint64))
                ids, hashes, holders = _order(rows), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for at, _, _, words in _split(rows):
                    place, block = windows(words, BLOCK, 71)
                    before = np.zeros(len(words.hash) + 1, np.int64)
                    before[place[_known(block_codes(block, buckets), shared)[1]] + 1] = 1
                    before = np.cumsum(before)
                    start, hashed = windows(words, PASSAGE, 73)
                    near = before[start + PASSAGE - BLOCK + 1] > before[start]
                    hashes.append(hashed[near])
                    holders.append(ids[words.row[start[near]] + at])
                hashed, holder = first_holders(np.concatenate(hashes), np.concatenate(holders))
                bucket = (hashed >> np.uint64(32)) % np.uint64(buckets)
                order, cuts = _by_value(bucket)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order][cuts].astype(np.int64)), pa.array([own.as_py()] * len(cuts), pa.int64()),
                     *(pa.array([x.tobytes() for x in np.split(v[order], cuts[1:])] if len(cuts) else [], pa.binary())
                       for v in (hashed, holder))], ["bucket", "slice", "hashes", "holders"])

    return slices.mapInArrow(run, "bucket bigint, slice bigint, hashes binary, holders binary")


def first_holders(hashed: np.ndarray, holder: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, each with its smallest holder."""
    order, first = _by_value(hashed)
    return hashed[order][first], np.minimum.reduceat(holder[order], first) if len(first) else holder


def earlier_holders(asked: pa.Table) -> pa.Table:
    """(slice, hashes, holders): windows of one bucket that a document outside the slice has first."""
    parts = [[np.frombuffer(x.as_buffer(), kind) for x in asked.column(c)] for c, kind in (("hashes", np.uint64), ("holders", np.int64))]
    known, holder = first_holders(*map(np.concatenate, parts))
    found = []
    for hashed, own in zip(*parts):
        first = holder[np.searchsorted(known, hashed)]
        found.append((hashed[first < own].tobytes(), first[first < own].tobytes()))
    return pa.table([asked.column("slice"), *(pa.array(x, pa.binary()) for x in zip(*found))], ["slice", "hashes", "holders"])


def _known(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _remove(slices: DataFrame) -> DataFrame:
    """Drop the words of every window that an earlier document has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("packed"), batch.column("answers")):
                rows = _unpack(packed)
                ids, parts = _order(rows), []
                hashes, holders = [_joined(answers, "hashes", np.uint64)], [_joined(answers, "holders", np.int64)]
                for part in _split(rows):
                    start, hashed = windows(part[3], PASSAGE, 73)
                    parts.append((*part, start, hashed))
                    hashes.append(hashed)
                    holders.append(ids[part[3].row[start] + part[0]])
                known, holder = first_holders(np.concatenate(hashes), np.concatenate(holders))
                for at, offsets, data, words, start, hashed in parts:
                    again = start[holder[np.searchsorted(known, hashed)] < ids[words.row[start] + at]]
                    depth = np.zeros(len(words.hash) + 1, np.int64)
                    depth[again] += 1
                    depth[again + PASSAGE] -= 1
                    gone = np.cumsum(depth[:-1]) > 0
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").slice(at, len(offsets) - 1), pa.array(np.diff(words.bounds)),
                         removed_spans(words, gone), join_words(offsets, data, words, SPACES, ~gone)],
                        ["doc_id", "n_words", "removed", "kept"])

    return slices.mapInArrow(run, "doc_id bigint, n_words bigint, removed array<struct<start:bigint,length:bigint>>, kept string")


def removed_spans(words: Words, gone: np.ndarray) -> pa.Array:
    """The stretches of marked words of each row."""
    new_row = np.ones(len(gone) + 1, bool)
    new_row[1:-1] = words.row[1:] != words.row[:-1]
    padded = np.concatenate([[False], gone, [False]])
    start = np.flatnonzero(gone & (new_row[:-1] | ~padded[:-2]))
    end = np.flatnonzero(gone & (new_row[1:] | ~padded[2:])) + 1
    return listed(np.searchsorted(start, words.bounds), start=start - words.bounds[words.row[start]], length=end - start)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, removed, kept) for every row of (doc_id, text).

    A word goes if it lies in ``PASSAGE`` consecutive words that also stand in
    a document with a smaller doc_id; whether that document loses them itself
    does not matter.  ``removed`` lists the stretches that went by start and
    length in words, ``kept`` the other words joined by one space.  Words are
    separated by ASCII white space and compared exactly.

    A null or empty text has no words.  Rows that repeat a doc_id never take
    words from each other; a missing doc_id counts as larger than all others.
    """
    slices = _packed(docs)
    buckets = 1 + (slices.agg(F.sum("size")).first()[0] or 0) // BUCKET
    shared = _ask_for_blocks(slices, buckets).groupBy("bucket").applyInArrow(shared_blocks, "slice bigint, codes binary")
    asked = _ask_for_passages(_with_answers(slices, shared), buckets)
    earlier = asked.groupBy("bucket").applyInArrow(earlier_holders, "slice bigint, hashes binary, holders binary")
    return _remove(_with_answers(slices, earlier))


def shortened_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from the ``documents`` table; the texts left come as digests."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["length"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
