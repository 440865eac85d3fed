"""File sources and sinks: Parquet, CSV, raw text lines, partitioned layouts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, dates: Sequence | None = None, date_col: str = "date") -> DataFrame:
    """Scan a date-partitioned lake, all of it or some dates.

    The dates filter the partition column, so Spark never opens the other
    partition folders.
    """
    df = spark.read.parquet(path)
    return df if dates is None else df.filter(F.col(date_col).isin(list(dates)))


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str,
             sep: str = ",", header: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Bulk CSV load with a declared schema; an empty field is NULL.

    ``"`` quotes and escapes, as in a PostgreSQL or Vertica COPY.  FAILFAST
    makes a value that does not fit its declared type fail the load.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("quote", '"').option("escape", '"')
            .option("nullValue", "").option("mode", mode)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Headerless UTF-8 CSV export with double-quote quoting."""
    writer = (df.write.mode(mode).option("header", "false").option("quote", '"')
              .option("escape", '"').option("encoding", "UTF-8")
              .option("nullValue", "").option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_raw_lines(spark: SparkSession, path: str | list[str], load_ts) -> DataFrame:
    """Each line whole in one text column ``data``, stamped with ``load_ts``.

    The file name stays with each line so a load can be traced back.
    """
    return (spark.read.text(path)
            .select(F.col("value").alias("data"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.lit(load_ts).cast("timestamp_ntz").alias("data_load")))


def write_partitioned(df: DataFrame, path: str, date: str | None = None,
                      date_col: str = "date") -> None:
    """Replace the partitions of a date-partitioned table.

    With ``date`` all rows are that date's, and its folder is replaced, also
    by nothing.  Otherwise the dates present in ``df`` are replaced and every
    other stays.  Adaptive execution brings the rows of a date together and
    splits a large date over several tasks.
    """
    if date is not None:
        df.drop(date_col).write.mode("overwrite").parquet(f"{path}/{date_col}={date}")
        return
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def write_clustered(df: DataFrame, table: str, keys: list[str], sort: list[str],
                    buckets: int, path: str | None = None) -> None:
    """Hash-distribute rows on ``keys`` into buckets, sorted inside each.

    A later join or aggregation on the keys reads the buckets without a
    shuffle; the sort lets Parquet statistics skip row groups.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*sort)
    if path:
        writer = writer.option("path", path)
    writer.format("parquet").saveAsTable(table)


def age_tier(date_col: Column, as_of) -> tuple[Column, Column]:
    """(tier, partition_start) of a date by calendar distance from ``as_of``.

    ``years`` and ``months`` are differences of year and month numbers, not
    elapsed time: yearly partitions when two or more years apart, monthly
    from three months, else daily.
    """
    ref = F.lit(as_of).cast("date")
    years = F.year(ref) - F.year(date_col)
    months = years * 12 + F.month(ref) - F.month(date_col)
    tier = (F.when(years >= 2, F.lit("year"))
            .when(months >= 3, F.lit("month")).otherwise(F.lit("day")))
    start = (F.when(years >= 2, F.trunc(date_col, "year"))
             .when(months >= 3, F.trunc(date_col, "month")).otherwise(date_col))
    return tier, start


def write_age_tiered(df: DataFrame, path: str, date_col: str, as_of) -> None:
    """Write rows partitioned by (tier, partition_start) of their date."""
    tier, start = age_tier(F.to_date(F.col(date_col)), as_of)
    (df.withColumn("tier", tier).withColumn("partition_start", start)
     .write.mode("overwrite").partitionBy("tier", "partition_start").parquet(path))


def check_files(spark: SparkSession, paths: Mapping[str, str],
                reader: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Open every named file and fail before anything is loaded if one is
    missing or empty (the presence and size check before a staging load)."""
    from martworks.sources.store import path_exists

    frames = {}
    for name, path in paths.items():
        if not path_exists(spark, path):
            raise FileNotFoundError(f"source {name!r} is missing: {path}")
        df = reader(path)
        if df.limit(1).count() == 0:
            raise ValueError(f"source {name!r} has no rows: {path}")
        frames[name] = df
    return frames


def read_increments(spark: SparkSession, path: str, schema: StructType | str, key: str, after=None,
                    most_columns: int = 64) -> DataFrame:
    """Daily CSV files whose columns change over time, in folders ``day=<date>``.

    Each file's first line names its columns, ``key`` among them.  Columns are
    taken by name: one that a file lacks is NULL, one that ``schema`` lacks is
    dropped.  Returns the columns of ``schema`` and ``day``; with ``after``
    only later days are read.  All files come in one scan, and the headers,
    one row a file, go to the tasks that read the lines, which are not shuffled.
    """
    fields = spark.createDataFrame([], schema).schema
    names = [f"_c{i}" for i in range(most_columns)]
    cells = (spark.read.schema(", ".join(f"{c} string" for c in names) + ", day date").option("escape", '"')
             .option("mode", "PERMISSIVE").csv(path))
    if after is not None:
        cells = cells.filter(F.col("day") > F.lit(after))
    lines = cells.select("day", F.col("_metadata.file_path").alias("file"), F.array(*names).alias("cells"))
    is_header = F.coalesce(F.array_contains("cells", key), F.lit(False))
    headers = lines.filter(is_header).select("file", F.col("cells").alias("names"))
    found = lines.filter(~is_header).join(F.broadcast(headers), "file")
    return found.select(*[F.get("cells", F.array_position("names", f.name).cast("int") - 1).cast(f.dataType).alias(f.name)
                          for f in fields], "day")
