"""Select documents that look like a target corpus by importance resampling.

Two generative models of hashed word and word-pair counts are fitted, one on
target documents and one on the whole raw corpus.  The ratio of a document's
probabilities under them is its importance weight.  Sampling without
replacement in proportion to the weights is done by adding Gumbel noise to
their logarithms and keeping the k largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.llm.words import ALNUM, SPACES, letter_values, split_words, text_slices, windows
from martworks.operators.relational import global_row_number

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
#: The target model starts as the raw one, seen in so many words; few target documents then say little.
PRIOR = 64 * BUCKETS
#: Features after which the errors of the models, which add up with a text's length, are held back.
LENGTH_SCALE = 400

# runs of letters and digits, and runs of other signs, are words of their own
_KINDS = np.where(SPACES == 0, 0, np.where(ALNUM == 1, 1, 2)).astype(np.uint8)
_VALUES = letter_values(_KINDS, True)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and bucket of every word and word pair, for slices of rows."""
    for _, offsets, data in text_slices(texts):
        words = split_words(offsets, data, _KINDS, _VALUES)
        start, pairs = windows(words, 2, 5)
        yield (np.concatenate([words.row, words.row[start]]),
               (np.concatenate([words.hash, pairs]) % np.uint64(BUCKETS)).astype(np.int64), len(offsets) - 1)


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability per bucket, from (text, target) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            wanted = np.flatnonzero(np.array(batch.column("target").fill_null(False)))
            for column, total in ((batch.column("text"), raw), (batch.column("text").take(pa.array(wanted)), target)):
                for _, bucket, _ in _features(column):
                    total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)],
                                         ["bucket", "raw", "target"])

    sums = (docs.select("text", "target").mapInArrow(run, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for name, total in (("raw", raw), ("target", target)):
        total[sums.column("bucket").to_numpy()] += sums.column(name).to_numpy()
    raw /= raw.sum()
    return np.log((target + PRIOR * raw) / (target.sum() + PRIOR)) - np.log(raw)


def log_weights(docs: DataFrame, ratio: np.ndarray, length_scale: float | None = LENGTH_SCALE) -> DataFrame:
    """(doc_id, log_weight): 0 for a text without words.

    The log ratio of a text of n features is divided by 1 + n / length_scale;
    with ``length_scale`` None it is taken as it is.
    """
    slope = 0.0 if length_scale is None else 1 / length_scale
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.bincount(row, shared.value[bucket], n) / (1 + slope * np.bincount(row, minlength=n))
                    for row, bucket, n in _features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sums) if sums else [], pa.float64())], ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, log_weight double")


def resample(docs: DataFrame, target_ids: DataFrame, k: int | None = None, slack: float = 5.0, seed: int = 0,
             length_scale: float | None = LENGTH_SCALE) -> DataFrame:
    """(doc_id, log_weight, kept) for every row of ``docs``.

    ``target_ids`` names the target documents by doc_id; at most TARGET_ROWS
    of them, chosen by hash, fit the target model, while the raw model counts
    the whole corpus.  ``k`` documents are kept; by default as many as
    rejection sampling would accept if weights down to exp(-slack) counted
    in full.  Without target documents all weights are equal and all rows are
    kept.  Ties fall by doc_id; the noise depends only on the row and
    ``seed``, so a repeated task draws the same.  ``length_scale`` is explained
    at ``log_weights``.
    """
    chosen = (target_ids.select(F.col("doc_id").alias("_target")).filter("_target IS NOT NULL").distinct()
              .orderBy(F.xxhash64("_target")).limit(TARGET_ROWS))
    docs = docs.select("doc_id", "text")
    marked = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_target"], "left").select(
        "text", F.col("_target").isNotNull().alias("target"))
    weights = stored(log_weights(docs, fit_ratio(marked), length_scale), "weights")
    if k is None:
        k = weights.agg(F.round(F.sum(F.least(F.lit(1.0), F.exp(F.col("log_weight") + slack))))).first()[0] or 0
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "log_weight", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = global_row_number(drawn, [F.col("draw").desc(), F.col("doc_id").asc()], "place")
    return ranked.select("doc_id", "log_weight", (F.col("place") <= int(k)).alias("kept"))


def resampled_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Resample the ``documents`` table towards those labelled as good quality."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return resample(spark.read.parquet(f"{root}/documents.parquet"), labels.filter("quality = 1"))


def keep_sampled(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` that resampling keeps; a rejected doc_id loses all its rows."""
    gone = stored(resample(docs, target_ids).filter("NOT kept").select(F.col("doc_id").alias("_gone")).distinct(), "rejected")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]), "left_anti")
