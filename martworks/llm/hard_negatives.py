"""Hard negatives for contrastive training, from exact integer scores.

Vectors become small integers, and the score of two vectors is their inner
product.  Anchors are scored against all rows with precomputed sums: for each
group of eight dimensions, a table holds the sum of an anchor's components
over every subset of the group.  A row's components are cut into bit planes;
the eight bits that a plane has in a group form a byte, which looks up the sum
of just those components.  Adding the groups and shifting from plane to plane
gives the full product without a multiplication.

Anchors are taken in blocks of bounded size.  A block is sent to all tasks,
each of which returns only its best rows for every anchor, so no shuffle grows
with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.storage import stored

#: Anchors in one block.  Their tables take 256 sums for each eight dimensions: 16 MB at 64 dimensions.
ANCHORS = 2048
ROWS_AT_ONCE = 128


class Vectors(NamedTuple):
    """Rows that take part: ids, labels and integer components, 0 beyond a vector's end."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray


def coded(rows: pa.RecordBatch | pa.Table, size: int | None = None) -> Vectors:
    """Turn rows (vec_id, label, embedding) into integers floor(256 * x).

    Rows with a null id, label or vector and rows with a null, infinite or
    NaN component are left out.  ``size`` is the number of dimensions.
    """
    ids, labels, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                            for c in (rows.column(n) for n in ("vec_id", "label", "embedding")))
    row = np.asarray(pc.list_parent_indices(vectors), np.int64)
    values = np.asarray(pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), np.nan), np.float64)
    good = np.array(pc.and_(pc.and_(ids.is_valid(), labels.is_valid()), vectors.is_valid()), bool)
    good[row[~np.isfinite(values)]] = False
    place = np.arange(len(row)) - np.searchsorted(row, row)
    size = int(place.max(initial=-1)) + 1 if size is None else size
    codes = np.zeros((len(good), -(-size // 8) * 8), np.int64)
    fits = good[row] & (place < size)
    codes[row[fits], place[fits]] = np.floor(256 * values[fits])
    return Vectors(*(np.asarray(pc.fill_null(c, 0), np.int64)[good] for c in (ids, labels)), codes[good])


def subset_sums(codes: np.ndarray, kind: type) -> np.ndarray:
    """[group, byte, anchor]: sum of the components whose bits the byte sets."""
    groups = codes.T.reshape(codes.shape[1] // 8, 8, len(codes)).astype(kind)
    sums = np.zeros((len(groups), 256, len(codes)), kind)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """[plane, row, group]: bytes of the components in two's complement, lowest plane first."""
    bits = max(int(codes.max(initial=0)), ~int(codes.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((codes >> i & 1).astype(np.uint8), axis=1, bitorder="little") for i in range(bits)])


def look_up(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[row, anchor]: exact inner products; the highest plane holds the signs."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for i in reversed(range(len(planes))):
        total *= 2
        add = np.subtract if i == len(planes) - 1 else np.add
        for group, table in enumerate(sums):
            np.take(table, planes[i, :, group], axis=0, out=part, mode="clip")
            add(total, part, out=total)
    return total


def score_blocks(anchors: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First row and scores of a few rows at a time against all anchors."""
    widest = np.abs(anchors).sum(axis=1).max(initial=0) * 2.0 * (np.abs(codes).max(initial=0) + 1)
    sums = subset_sums(anchors, np.int32 if widest < 2**31 else np.int64)
    planes = bit_planes(codes)
    for at in range(0, len(codes), ROWS_AT_ONCE):
        yield at, look_up(sums, planes[:, at : at + ROWS_AT_ONCE])


class Best:
    """The k highest scores of each slot, ties by smaller id."""

    def __init__(self, slots: int, k: int) -> None:
        self.k, self.rows = k, [np.zeros((3, 0), np.int64)]
        self.least = np.full(slots, np.iinfo(np.int64).min)
        self.waiting = 0

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.rows.append(np.stack([slot, score.astype(np.int64), ids]))
        self.waiting += len(slot)
        if self.waiting > 4 * self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """(slot, score, id) of the best so far."""
        slot, score, ids = np.concatenate(self.rows, axis=1)
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.k - 1
        self.least[slot[full]] = score[full]
        self.rows, self.waiting = [np.stack([slot, score, ids])[:, rank < self.k]], 0
        return self.rows[0]


def _best_rows(vectors: DataFrame, anchors: Vectors, slots: int, k: int,
               offers: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """(slot, score, id): the k best rows of every slot.

    ``offers`` takes the scores of some rows, their labels and ids, and
    yields masks of the same shape with the slot of each anchor.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, anchors = Best(slots, k), shared.value
        for batch in batches:
            rows = coded(batch, anchors.codes.shape[1])
            for at, scores in score_blocks(anchors.codes, rows.codes):
                ids, labels = (x[at : at + len(scores)] for x in (rows.ids, rows.labels))
                for slot, mask in offers(scores, labels, ids):
                    row, anchor = np.nonzero(mask & (scores >= best.least[slot]))
                    best.add(slot[anchor], scores[row, anchor], ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.settle()], ["slot", "score", "id"])

    found = vectors.select("vec_id", "label", "embedding").mapInArrow(run, "slot bigint, score bigint, id bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _mine_block(vectors: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    every = np.arange(len(anchors.ids))

    def same_label(scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield every, (labels[:, None] == anchors.labels) & (ids[:, None] != anchors.ids)

    near = _best_rows(vectors, anchors, len(every), positives, same_label).toArrow()
    slot, score, ids, rank = (near.column(c).to_numpy().astype(np.int64) for c in ("slot", "score", "id", "rank"))
    # a pair is an anchor and one of its positives; 1 and 0 as bounds let no score pass where there is none
    least, most = np.ones((positives, len(every)), np.int64), np.zeros((positives, len(every)), np.int64)
    least[rank - 1, slot], most[rank - 1, slot] = -(-low * score // 100), high * score // 100

    def between(scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        other = labels[:, None] != anchors.labels
        for i in range(positives):
            yield i * len(every) + every, other & (scores >= least[i]) & (scores <= most[i])

    far = _best_rows(vectors, anchors, positives * len(every), negatives, between)
    pairs = vectors.sparkSession.createDataFrame(
        pa.table([pa.array(x) for x in ((rank - 1) * len(every) + slot, anchors.ids[slot], ids, score)],
                 ["slot", "anchor_id", "positive_id", "positive_score"]))
    return far.join(pairs, "slot").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                          "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` has vec_id, label (integers) and embedding (array of numbers);
    ``is_anchor`` tells which rows are anchors.  An anchor's positives are its
    highest-scoring rows of the same label.  For each of them, its negatives
    are the highest-scoring rows of another label whose score lies between
    ``low`` and ``high`` percent of the positive's.  Ties go to the smaller
    vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  A row takes no part if its id, label, vector or any
    component is null, or a component is not finite.  A shorter vector counts
    as 0 in the dimensions it lacks.  Rows that repeat a vec_id count each,
    but never for an anchor of that id; an anchor repeated as a whole gives
    its result once.  Scores beyond the range of a long wrap around.
    """
    chosen = stored(vectors.filter(is_anchor).select("vec_id", "label", "embedding").distinct(), "anchors")
    blocks = max(1, -(-chosen.count() // ANCHORS))
    found = []
    for i in range(blocks):
        part = chosen.filter(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)) == i)
        mined = _mine_block(vectors, coded(part.toArrow()), positives, negatives, low, high)
        found.append(mined if blocks == 1 else stored(mined, "negatives"))
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result
