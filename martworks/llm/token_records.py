"""Token ids as framed binary records with a separate offset index.

A record file is a sequence of records in document order:

    length      8 bytes, little-endian, of the data
    check       4 bytes, masked CRC-32 of the length bytes
    data        has-id flag (1), doc_id (8), bytes per id (1), ids (2 or 4 bytes each)
    check       4 bytes, masked CRC-32 of the data

The mask (rotate, then add a constant) keeps a checksum of data that itself
holds checksums from being trivially right.  The index is a Parquet table
with one row per record: its file, offset, length and place in the sequence
of all tokens.  Any subset in any order can be read through it.

Each task writes a file of its own name, and only the index, which Spark
commits as a whole, makes files count: those of failed or repeated attempts
are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm.pieces import PieceTable, encode_texts, text_lists
from martworks.llm.storage import open_folder
from martworks.session import scratch_root

_HEAD = struct.Struct("<?qB")


def masked(data: bytes) -> bytes:
    """Masked checksum of some bytes, as 4 bytes."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record; ids below 65,536 take two bytes each."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    data = _HEAD.pack(doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, masked(length), data, masked(data)))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """doc_id and ids of a record; raises ValueError if it is damaged."""
    length, data = record[:8], record[12:-4]
    if masked(length) != record[8:12] or struct.unpack("<Q", length)[0] != len(data) or masked(data) != record[-4:]:
        raise ValueError("damaged token record")
    has_id, doc_id, width = _HEAD.unpack_from(data)
    return doc_id if has_id else None, np.frombuffer(data, f"<u{width}", offset=_HEAD.size).astype("<u4")


@lru_cache(1)
def load_tokenizer(definition: str) -> tuple[Tokenizer, PieceTable, tuple[str, ...]]:
    """Tokenizer, its table of known pieces and its special strings, kept by each Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return tokenizer, PieceTable(encode), tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def encode_whole(texts: list[str], tokenizer: Tokenizer, table: PieceTable, special: tuple[str, ...]) -> list[np.ndarray]:
    """Ids of each text as the tokenizer gives them.

    Byte-level tokenizers encode the pieces of a text one by one, so each
    distinct piece goes through the library once.  A text with the string of
    a special token goes through it whole.
    """
    whole = {i for i, t in enumerate(texts) if any(s in t for s in special)}
    ids, bounds = encode_texts(["" if i in whole else t for i, t in enumerate(texts)], table, True)
    return [np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) if i in whole else ids[bounds[i] : bounds[i + 1]]
            for i, t in enumerate(texts)]


def write_token_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode ``docs`` and write record files and their index below ``folder``.

    ``tokenizer`` is the path of a byte-level definition for the tokenizers
    library, read on the driver.  Records follow ascending doc_id (long; null
    first, repeated ids by a hash of the text).  A null text counts as empty
    and gives only ``end_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    target = f"{folder}/data"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tools = load_tokenizer(shared.value)
        files, path = open_folder(target)
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.records"
        files.create_dir(path)
        offset = start = 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = []
                for texts in text_lists(batch.column("text")):
                    for tokens in encode_whole(texts, *tools):
                        record = frame(ids[len(rows)], np.append(tokens, np.uint32(end_id)))
                        out.write(record)
                        rows.append((shard, name, ids[len(rows)], offset, len(record), start, len(tokens) + 1))
                        offset += len(record)
                        start += len(tokens) + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                                                 [pa.array([], t) for t in kinds], names)

    names = ["shard", "file", "doc_id", "offset", "length", "start", "n_tokens"]
    kinds = [pa.int32(), pa.string(), *[pa.int64()] * 5]
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, "shard int, file string, doc_id bigint, offset bigint, length bigint, start bigint, n_tokens bigint")
     .write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start`` counted over all files in order."""
    index = spark.read.parquet(f"{folder}/index")
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(shards, "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of the records that rows of the index name.

    ``ids`` is binary: unsigned 32-bit little-endian integers.  Neighbouring
    records of one file are read at once, others one by one.
    """
    source = f"{folder}/data"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(source)
        name, file = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "start"))))
            at = 0
            while at < len(rows):
                end, size = at + 1, rows[at][2]
                while end < len(rows) and rows[end][:2] == (rows[at][0], rows[at][1] + size) and size < 1 << 22:
                    size += rows[end][2]
                    end += 1
                if rows[at][0] != name:
                    name = rows[at][0]
                    file = files.open_input_file(f"{path}/{name}")
                data = memoryview(file.read_at(size, rows[at][1]))
                found = [unframe(bytes(data[r[1] - rows[at][1] : r[1] - rows[at][1] + r[2]])) for r in rows[at:end]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0] for f in found], pa.int64()), pa.array([r[3] for r in rows[at:end]], pa.int64()),
                     pa.array([f[1].tobytes() for f in found], pa.binary())], ["doc_id", "start", "ids"])
                at = end

    return index.select("file", "offset", "length", "start").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def token_records_job(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ``documents`` table as token records, read them back and digest them.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names.
    """
    folder = scratch_root(spark, "token-records")
    write_token_records(spark.read.parquet(f"{root}/documents.parquet"),
                        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id)
    index = read_index(spark, folder)
    tasks = max(1, index.select("shard").distinct().count())
    spread = index.repartitionByRange(tasks, "shard", "offset").sortWithinPartitions("shard", "offset")
    return read_token_records(spread, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
