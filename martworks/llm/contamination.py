"""Find benchmark passages in a corpus by their rarest words.

A window is a fixed number of consecutive words of a benchmark item; an item
with fewer words is one window.  For a window to occur in a document, each of
its words must, so it is enough to look where its rarest word stands: words
are ordered by how often the corpus has them, and each window is filed under
the first.  A hit of that word fixes where the window would start; it must
then lie within the document, and its words are compared one by one.

The benchmark is read in parts of bounded size, one pass over the corpus for
each, so a task never holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored
from martworks.llm.vocabulary import count_words
from martworks.llm.words import ALNUM, ALNUM_LETTERS, Words, split_words, text_slices

WINDOW = 10
PART_WINDOWS = 500_000
HITS_AT_ONCE = 1 << 20


class Windows(NamedTuple):
    """Windows of one part, sorted by ``anchor``, their rarest word."""

    anchor: np.ndarray
    offset: np.ndarray  # of the anchor in its window
    size: np.ndarray
    words: np.ndarray  # one row of word hashes per window, 0 beyond its size
    item: list  # item_id as text


def _item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, words): distinct windows as arrays of word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for at, offsets, data in text_slices(batch.column("text")):
                words = split_words(offsets, data, ALNUM, ALNUM_LETTERS)
                for row in range(len(offsets) - 1):
                    own = words.hash[words.bounds[row] : words.bounds[row + 1]].view(np.int64)
                    for i in range(max(1, len(own) - size + 1) if len(own) else 0):
                        ids.append(at + row)
                        found.append(own[i : i + size])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(ids, pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                ["item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words array<bigint>").distinct()


def index_windows(part: pa.Table, docs: DataFrame, size: int) -> Windows:
    """File each window of a part under the word that the corpus has least often."""
    lengths = np.array(pc.list_value_length(part.column("words")), np.int64)
    inside = np.arange(size) < lengths[:, None]
    words = np.zeros(inside.shape, np.uint64)
    words[inside] = np.array(pc.list_flatten(part.column("words")), np.int64).view(np.uint64)
    wanted = np.unique(words[inside])
    rarity = np.full(words.shape, np.iinfo(np.int64).max)
    rarity[inside] = count_words(docs, wanted, False)[np.searchsorted(wanted, words[inside])]
    offset = rarity.argmin(axis=1)
    anchor = words[np.arange(len(words)), offset]
    order = np.argsort(anchor, kind="stable")
    items = part.column("item_id").cast(pa.string()).to_pylist()
    return Windows(anchor[order], offset[order], lengths[order], words[order], [items[i] for i in order])


def occurrences(words: Words, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of every occurrence of an indexed window in a slice of rows."""
    if not len(index.anchor) or not len(words.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(index.anchor, words.hash, "left")
    places = np.flatnonzero(index.anchor[np.minimum(low, len(index.anchor) - 1)] == words.hash)
    low = low[places]
    many = np.searchsorted(index.anchor, words.hash[places], "right") - low
    starts, found = [], []
    cuts = np.unique(np.searchsorted(np.cumsum(many), np.arange(0, many.sum() + 1, HITS_AT_ONCE), "right"))
    for a, b in zip([0, *cuts], [*cuts, len(many)]):
        n = many[a:b]
        window = np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        anchor_at = np.repeat(places[a:b], n)
        start, row = anchor_at - index.offset[window], words.row[anchor_at]
        fits = (start >= words.bounds[row]) & (start + index.size[window] <= words.bounds[row + 1])
        start, window = start[fits], window[fits]
        for i in range(index.words.shape[1]):
            inside = i < index.size[window]
            same = ~inside | (words.hash[np.minimum(start + i, len(words.hash) - 1)] == index.words[window, i])
            start, window = start[same], window[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _match(docs: DataFrame, index: Windows) -> DataFrame:
    """Add the occurrences of one part to rows (doc_id, text, n_words, spans, items)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            counts = []
            spans = batch.column("spans").to_pylist()
            items = [set(x) for x in batch.column("items").to_pylist()]
            for at, offsets, data in text_slices(batch.column("text")):
                words = split_words(offsets, data, ALNUM, ALNUM_LETTERS)
                counts.append(np.diff(words.bounds))
                start, window = occurrences(words, index)
                row = words.row[start]
                first = start - words.bounds[row]
                for r, a, b, w in zip((row + at).tolist(), first.tolist(), (first + index.size[window]).tolist(), window.tolist()):
                    spans[r].append((a, b))
                    if index.item[w] is not None:
                        items[r].add(index.item[w])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"),
                 pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array([merged(x) for x in spans], pa.list_(pa.list_(pa.int64()))),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``docs``.

    ``spans`` are the half-open word ranges inside any occurrence of a
    benchmark window, merged and in order; ``items`` the ids, as text, of the
    items they come from.  Words are runs of ASCII letters, digits and
    characters beyond ASCII; A-Z are folded to a-z.  A null or empty text has
    no words; a null item_id marks its passages but is not listed; repeated
    rows of either table give repeated rows or nothing new.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<array<bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    windows = stored(_item_windows(benchmark, size), "windows")
    parts = max(1, -(-windows.count() // PART_WINDOWS))
    for i in range(parts):
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(parts)) == i).toArrow()
        found = _match(found if i == 0 else stored(found, "searched"), index_windows(part, docs, size))
    return found.drop("text")


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Search the ``documents`` table for passages of the ``benchmark`` table."""
    found = contamination(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Rows of ``docs`` in which no benchmark passage occurs.

    Rows that share a doc_id with a contaminated one go with it; rows with a
    null doc_id are dropped if any of them is contaminated.
    """
    hit = contamination(docs, benchmark, size).filter("size(spans) > 0").select(F.col("doc_id").alias("_hit")).distinct()
    hit = stored(hit, "contaminated")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")
