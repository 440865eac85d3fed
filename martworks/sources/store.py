"""Versioned Parquet tables with a commit log (the load-table sink).

Plain Parquet has no MERGE and a job must never overwrite the files it is
reading.  Each write therefore lands in a new version folder; a numbered
commit file then publishes it together with its metadata (cursor, batch id,
high-water marks).  Commit files are created with ``overwrite=false`` on the
Hadoop file system, so of two writers racing for one number only one wins,
and a crash before the commit leaves the previous version in force.  A
reader takes the highest committed number.

Layout of a table ``t`` under the store root::

    t/v-<n>-<token>/part-*.parquet     data of version n
    t/_commits/<n>.json                {"version": ..., "meta": {...}}
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file through the Hadoop API; False if it exists.

    The text is written under another name first, so a crash leaves no
    half-written file.
    """
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        return False
    folder, name = path.rsplit("/", 1)
    _, draft = _hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):  # another writer was first
        fs.delete(draft, False)
        return False
    return True


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class TableStore:
    """Publish and read versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _latest_commit(self, name: str) -> tuple[int, dict[str, Any]] | None:
        numbers = [int(n.split(".")[0]) for n in list_names(self.spark, f"{self.path(name)}/_commits") if not n.startswith(".")
                   if n.endswith(".json") and n.split(".")[0].isdigit()]
        if not numbers:
            return None
        top = max(numbers)
        text = read_text_file(self.spark, f"{self.path(name)}/_commits/{top:010d}.json")
        return top, json.loads(text)

    def exists(self, name: str) -> bool:
        return self._latest_commit(name) is not None

    def meta(self, name: str) -> dict[str, Any]:
        latest = self._latest_commit(name)
        return dict(latest[1].get("meta", {})) if latest else {}

    def version(self, name: str) -> int:
        latest = self._latest_commit(name)
        return latest[0] if latest else 0

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The published version, or None (or an empty frame of ``schema``)."""
        latest = self._latest_commit(name)
        if latest is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(latest[1]["version"])

    def publish(self, name: str, df: DataFrame, meta: dict[str, Any] | None = None,
                partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and commit it; return it read back.

        Reading the written files back cuts the lineage, so loops of loads
        never grow their plans.
        """
        latest = self._latest_commit(name)
        number = (latest[0] if latest else 0) + 1
        version_path = f"{self.path(name)}/v-{number:010d}-{uuid.uuid4().hex[:8]}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version_path)
        record = {"version": version_path, "meta": meta or {}}
        self._commit(name, number, record)
        return self.spark.read.parquet(version_path)

    def _commit(self, name: str, number: int, record: dict[str, Any]) -> None:
        if not write_text_file(self.spark, f"{self.path(name)}/_commits/{number:010d}.json",
                               json.dumps(record, default=str)):
            raise RuntimeError(f"concurrent commit on table {name!r} version {number}")

    def save_mark(self, name: str, meta: dict[str, Any]) -> None:
        """Save how far a load has come; ``meta(name)`` returns it.

        For tables that are changed in place: the mark follows the data, and
        repeating the last batch after a stop changes nothing.
        """
        self._commit(name, self.version(name) + 1, {"version": None, "meta": meta})


def job_store(spark: SparkSession, name: str) -> TableStore:
    """A store in a fresh folder under the shared checkpoint folder."""
    from martworks.session import apply_job_conf, scratch_root

    apply_job_conf(spark)
    return TableStore(spark, scratch_root(spark, name))
