"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from martworks.session import scratch_root


#: Lets Spark drop the shuffle files of a write as soon as it is done.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    The plan after it starts from files, so a lost executor costs only the
    tasks it ran, and a join after it exchanges both of its sides directly,
    which lets adaptive execution split a hot key.  Its shuffle files go once
    it is written, so a chain of such tables needs the disk of one step only.
    """
    path = scratch_root(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(RELEASE, None)
    conf.set(RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(RELEASE) if before is None else conf.set(RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names, for use in tasks."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").removeprefix("//")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)
